"""Tests for quality metrics against a Python reference, and boilerplate removal on hand-computed cases."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import queries
from shelfwise.llm.lookups import BROADCAST_BYTES_CONF
from shelfwise.llm.quality_rules import QualityRules, apply_quality_rules
from shelfwise.llm.staging import materialise
from shelfwise.llm.text_statistics import basic_counts
from shelfwise.llm.words import split_lines, split_on_whitespace
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_prose

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def plain_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def append_low_quality_flag(counts):
    return *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]


@settings(max_examples=300)
@given(st.lists(st.text(" \n\r\tab#é\u00a0😀", max_size=40), min_size=1, max_size=6))
def test_basic_counts_match_reference(texts):
    array = pa.array(texts, pa.string())
    counts = basic_counts(array, split_on_whitespace(array), split_lines(array))
    assert list(zip(*(counts[name] for name in COUNTS))) == list(
        map(plain_counts, texts)
    )


def test_handles_edge_case_rows(odd_documents):
    result_df = apply_quality_rules(odd_documents).select(
        "doc_id", "text", *COUNTS, "base_failed"
    )
    expected = [
        (i, text or "", *append_low_quality_flag(plain_counts(text or "")))
        for i, text in make_edge_case_rows()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("broadcast", [True, False])
def test_boilerplate_removal_is_scoped_to_host(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    menus = [
        "Home | Été | Page 1",
        "home, été: page 2",
        "  HOME  ÉTÉ  PAGE 7\r",
        "Home Été Page 3",
    ]
    notice = " ".join(generate_prose("notice", 60).split())
    footer = "Back to top"
    rows = [
        (n, f"{menu}\n{generate_prose(n, 90)}\n---\n\n{notice}", None)
        for n, menu in enumerate(menus)
    ]
    rows += [
        (4, f"{notice}\n{generate_prose(4, 60)}", None),
        (5, f"{notice}\n{generate_prose(5, 59)}", None),
    ]
    rows += [
        (n, f"{menus[0]}\n{footer}\n{footer}\n{generate_prose(n)}", "three")
        for n in (6, 7, 8)
    ]
    rows += [(n, generate_prose("copied"), "copies") for n in range(9, 15)]
    rules = QualityRules(max_line_documents=3)
    results = sorted(
        apply_quality_rules(create_documents_df(spark, rows), rules=rules).collect()
    )

    assert [row.text for row in results[:4]] == [
        f"{generate_prose(n, 90)}\n---\n\n" for n in range(4)
    ]
    assert (results[3].n_lines_removed, results[3].n_words_removed) == (2, 64)
    assert [row.text for row in results[4:6]] == [
        generate_prose(4, 60),
        generate_prose(5, 59),
    ]
    assert [row.text for row in results[6:]] == [text for _, text, _ in rows[6:]]
    assert [(row.doc_id, row.depleted) for row in results if not row.kept] == [
        (5, True)
    ]


def test_removes_all_lines_above_document_frequency_limit(spark):
    rows = [
        (n, f"{'Next' if n < 4 else 'Rare' if n < 7 else ''}\n{generate_prose(n)}")
        for n in range(30)
    ]
    rules = QualityRules(max_line_documents=1)
    result_df = apply_quality_rules(
        create_documents_df(spark, rows), rules=rules
    ).filter("n_lines_removed > 0")
    assert sorted(row.doc_id for row in result_df.collect()) == [0, 1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("broadcast", [True, False])
def test_document_frequency_limit_is_independent_of_host_size(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    expected = [
        f"Read on\n{generate_prose(n)}" if 6 <= n < 11 else generate_prose(n)
        for n in range(1000)
    ]
    texts = [
        f"Back to top\n{text}" if n < 6 else text for n, text in enumerate(expected)
    ]
    results = sorted(apply_quality_rules(create_documents_df(spark, texts)).collect())
    assert [row.doc_id for row in results if row.n_lines_removed] == [0, 1, 2, 3, 4, 5]
    assert [row.text for row in results] == expected


@pytest.mark.usefixtures("without_broadcasts")
def test_removing_widespread_boilerplate_does_not_shuffle_texts(spark, capsys):
    spark.conf.set(BROADCAST_BYTES_CONF, "100")
    documents_df = materialise(
        create_documents_df(
            spark, [f"Back to top\n{generate_prose(n)}" for n in range(200)]
        )
    )
    cleaned_df = apply_quality_rules(documents_df)
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        generate_prose(n) for n in range(200)
    ]
    cleaned_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_handles_empty_input(no_documents):
    assert collect_tuples(apply_quality_rules(no_documents)) == []


def test_query_matches_reference_on_sample_corpus(spark, data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    results = queries.quality_rule_verdicts(spark, data_dir).collect()
    expected = [
        (row["doc_id"], *append_low_quality_flag(plain_counts(row["text"])))
        for row in documents
    ]
    assert_same_rows([row[:7] for row in results], expected)
    assert not any(row.kept and row.base_failed for row in results)
    assert any(row.n_lines_removed and row.kept for row in results)
