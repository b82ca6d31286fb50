"""Tests for PII detection against reference regexes. All addresses and numbers are fictitious."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import regexp_replace

from shelfwise.llm import queries
from shelfwise.llm.pii import find_personal_data
from shelfwise.llm.pii_bootstrap import BootstrapConfig
from shelfwise.llm.pii_rules import PII_KINDS, extract_trigger_chars, rule_spans
from tests.helpers import apply, assert_same_rows, collect_tuples
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..+-_ ()a😀\n0",
    "1.2",
    "255",
    "256",
    "007",
    "b.c",
    "x@y.z",
    "4111 1111 1111 1111",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    matches = (
        (match, kind)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text or "")
    )
    valid_spans = [
        (*match.span(), kind) for match, kind in matches if is_valid(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[0])


def detect_rule_based_spans(spark, texts):
    results = apply(
        spark, lambda text: rule_spans(text, extract_trigger_chars(text)), texts
    )
    return [list(map(tuple, spans)) for spans in results]


def extract_span_texts(result, texts):
    rows = result.findings.collect()
    spans = [
        (row.doc_id, span)
        for row in rows
        for span in set(row.spans) - set(row.rule_spans)
    ]
    assert all(
        row.spans == sorted(row.spans, key=lambda span: span.start) for row in rows
    )
    return sorted(texts[doc_id][span.start : span.end] for doc_id, span in spans)


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.400 00000000001.2.3.4",
        "1.2.3.99999999999",
    ]
    texts += [
        "+1 (555) 010-0199.",
        "+000000000000",
        "0" * 11,
        "0" * 19,
        "0" * 20,
        "1.1.1.1@a.b",
    ]
    expected = list(map(plain_spans, texts))
    assert {kind for spans in expected for *_, kind in spans} == set(PII_KINDS)
    assert detect_rule_based_spans(spark, texts) == expected


def test_long_adversarial_texts_do_not_cause_stack_overflow(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000 + "1a",
        "a" * 300_000 + " @",
        "+1" + " " * 300_000,
    ]
    texts += ["a@b" + ".c" * 150_000, "é x@y.z " * 20_000]
    documents_df = create_documents_df(spark, texts)
    redacted = sorted(
        collect_tuples(find_personal_data(documents_df).redact(documents_df))
    )
    assert [row[1] for row in redacted] == [
        *texts[:4],
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]


@pytest.fixture(scope="module")
def leaflets():
    """Texts where seeds bootstrap one context pattern, whose other matches lead to a second, unseeded one."""
    seeds = [f"+1 555 010 {number:04}" for number in range(60)]
    local_numbers = [f"555-01{number:02}" for number in range(12)]
    sentences = [f"Call me on {number}" for number in seeds + local_numbers]
    sentences += [f"Pager: {number}" for number in [*local_numbers, "PG-88412"]]
    sentences += [
        f"Order {number}" for number in [*seeds[:3], *range(700_000, 700_020)]
    ]
    sentences += ["I lost pg-88412"] + ["Gate 1.2.3.4 or gate B-1234567"] * 40
    return [
        f"{generate_prose(index, 10)} {sentence}"
        for index, sentence in enumerate(sentences)
    ], local_numbers


@pytest.mark.usefixtures("without_broadcasts")
def test_bootstrap_propagates_confidence_to_unseeded_patterns(spark, leaflets):
    texts, local_numbers = leaflets
    result = find_personal_data(create_documents_df(spark, texts))
    assert extract_span_texts(result, texts) == sorted(
        [*local_numbers, *local_numbers, "PG-88412", "pg-88412"]
    )
    patterns = {pattern for pattern, _ in collect_tuples(result.patterns)}
    assert {"me on {}", "pager: {}"} <= patterns
    assert not {"order {}", "gate {}"} & patterns


def test_single_bootstrap_iteration_propagates_one_hop(spark, leaflets):
    texts, local_numbers = leaflets
    result = find_personal_data(
        create_documents_df(spark, texts), BootstrapConfig(iterations=1)
    )
    assert extract_span_texts(result, texts) == sorted(local_numbers * 2)
    assert dict(collect_tuples(result.patterns))["me on {}"] == pytest.approx(60 / 73)


def test_detects_every_occurrence_of_declared_secret(spark):
    texts = [
        'API_TOKEN = "made4up5secret"',
        "I typed made4up5secret.",
        "a token of 2031-04-05",
    ]
    assert (
        extract_span_texts(find_personal_data(create_documents_df(spark, texts)), texts)
        == ["made4up5secret"] * 2
    )


def test_redaction_preserves_surrounding_text(spark):
    texts = [
        "\ufeff😀 a@b.example,\ufeff10.0.0.1",
        "+1 555 010 0199 é",
        "1.1.1.1@a.b!",
        "none",
    ]
    documents_df = create_documents_df(spark, texts)
    redacted = sorted(
        collect_tuples(find_personal_data(documents_df).redact(documents_df))
    )
    expected = ["\ufeff😀 <EMAIL>,\ufeff<IP>", "<PHONE> é", "<EMAIL>!", "none"]
    assert [row[1] for row in redacted] == expected


def test_handles_edge_case_rows(odd_documents):
    with_emails_df = odd_documents.withColumn(
        "text", regexp_replace("text", "Of ", "a@b.example ")
    )
    rows = [
        (doc_id, text and text.replace("Of ", "a@b.example "))
        for doc_id, text in make_edge_case_rows()
    ]
    result = find_personal_data(with_emails_df)
    expected = [(doc_id, plain_spans(text)) for doc_id, text in rows]
    assert_same_rows(result.findings.select("doc_id", "spans").collect(), expected)

    redacted_df = result.redact(with_emails_df)
    assert redacted_df.columns == with_emails_df.columns
    expected = [
        (doc_id, text and text.replace("a@b.example", "<EMAIL>"))
        for doc_id, text in rows
    ]
    assert_same_rows(redacted_df.select("doc_id", "text").collect(), expected)


def test_handles_empty_input(no_documents):
    result = find_personal_data(no_documents)
    assert (
        collect_tuples(result.findings)
        == collect_tuples(result.redact(no_documents))
        == []
    )


def test_query_matches_reference_on_sample_corpus(spark, data_dir):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    for document in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans, row = plain_spans(document["text"]), results_by_id.pop(
            document["doc_id"]
        )
        serialised_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:email|\bip|card|phone):\d+:\d+", row.spans)
            == serialised_spans
        )
    assert not results_by_id
