"""PII detection and redaction using only built-in Spark functions.

Rules detect email addresses, IP addresses, card numbers and international phone numbers. These
matches, and values following a label such as "password:", seed a search for identifiers that match
no rule but appear in the same contexts, such as a local phone number after "call me on".
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from shelfwise.llm.blocks import select_id_and_text
from shelfwise.llm.lookups import ROW_KEY, join_lookup, join_to_documents, row_key
from shelfwise.llm.pii_bootstrap import BootstrapConfig, score_graph
from shelfwise.llm.pii_rules import (
    extract_trigger_chars,
    find_identifier_candidates,
    has_sensitive_label,
    label_span,
    rule_spans,
)
from shelfwise.llm.spans import let, replace_spans, transform_with_prior_max_end
from shelfwise.llm.staging import Workspace, materialise

DEFAULT_BOOTSTRAP = BootstrapConfig()
DISCOVERED_KIND = "identifier"


@dataclass(frozen=True)
class PiiScanResult:
    """The result of a PII scan.

    ``findings`` has one row per input row, with ``doc_id``, the ``ROW_KEY`` columns, ``rule_spans``
    and all ``spans`` sorted by start. A span has a ``start`` and an exclusive ``end``, both in code
    points, and a ``kind``. ``patterns`` holds the trusted lexical patterns and their confidence.
    """

    findings: DataFrame
    patterns: DataFrame

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each span in the scanned documents with a tag such as ``<EMAIL>``.

        Overlapping spans use the tag of the first. Texts without spans, including null texts, and
        all other columns are unchanged.
        """
        affected = self.findings.filter(size("spans") > 0).select(*ROW_KEY, "spans")
        joined = join_to_documents(
            documents, materialise(affected.dropDuplicates(list(ROW_KEY)))
        )
        text = col("document.text")
        spans = col("spans")
        tagged_text = replace_spans(text, spans, _redaction_tag)
        redacted_text = when(spans.isNotNull(), tagged_text).otherwise(text)
        redacted_document = (
            col("document").withField("text", redacted_text).alias("document")
        )
        return joined.select(redacted_document).select("document.*")


def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = DEFAULT_BOOTSTRAP
) -> PiiScanResult:
    """Scan each text for PII once, shuffling only the identifiers and their context.

    Every occurrence of a discovered identifier, ignoring case, gets a ``DISCOVERED_KIND`` span
    unless it overlaps a rule span. Rule spans are always retained.

    Null and empty texts have no spans, and long texts are scanned in full. Spans with the same start
    follow rule order. Rows with a null id and duplicate rows are scanned normally, but duplicates
    add no evidence. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(documents).select(
        "*", *row_key(), extract_trigger_chars(col("text")).alias("cues")
    )
    text, trigger_chars = col("text"), col("cues")
    extracted = texts.select(
        "doc_id",
        *ROW_KEY,
        rule_spans(text, trigger_chars).alias("rule_spans"),
        find_identifier_candidates(text, trigger_chars).alias("candidates"),
    )
    with Workspace(documents.sparkSession) as workspace:
        scanned = workspace.store(extracted)
        mentions = workspace.store(_extract_mentions(scanned))
        patterns, known_identifiers = score_graph(workspace, mentions, bootstrap)

        unmatched_mentions = mentions.filter(~col("is_ruled")).select(
            *ROW_KEY, "identifier", "span"
        )
        discovered = join_lookup(
            unmatched_mentions, known_identifiers, ["identifier"], "left_semi"
        ).groupBy(*ROW_KEY)
        discovered_spans = workspace.store(
            discovered.agg(collect_set("span").alias("added"))
        )
        joined = join_lookup(scanned.drop("candidates"), discovered_spans, ROW_KEY)
        all_spans = concat("rule_spans", coalesce("added", array()))
        sorted_spans = array_sort(
            all_spans, lambda left, right: left["start"] - right["start"]
        )
        findings = joined.select(
            "doc_id", *ROW_KEY, "rule_spans", sorted_spans.alias("spans")
        )
        return PiiScanResult(materialise(findings), materialise(patterns))


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate, with ``is_ruled`` set if it overlaps a rule span."""

    def to_candidate(span: Column) -> Column:
        null_fields = [
            lit(None).cast("string").alias(name)
            for name in ("value", "before", "after")
        ]
        return struct(
            span["start"].alias("start"), span["end"].alias("end"), *null_fields
        )

    # Candidates never overlap each other, so any overlap with a candidate comes from a rule span.
    def flag_overlaps(spans: Column) -> Column:
        def flag_span(span: Column, index: Column, prior_max_end: Column) -> Column:
            next_start = coalesce(get(spans, index + 1)["start"], span["end"])
            return span.withField(
                "is_ruled", (prior_max_end > span["start"]) | (next_start < span["end"])
            )

        return transform_with_prior_max_end(spans, flag_span)

    merged = sort_array(concat("candidates", transform("rule_spans", to_candidate)))
    with_candidates = scanned.filter(size("candidates") > 0)
    exploded = with_candidates.select(
        *ROW_KEY, explode(let(merged, flag_overlaps)).alias("mention")
    )
    mention = col("mention")
    return exploded.filter(mention["value"].isNotNull()).select(
        *ROW_KEY,
        xxhash64(lower(mention["value"])).alias("identifier"),
        label_span(mention, lit(DISCOVERED_KIND)).alias("span"),
        "mention.before",
        "mention.after",
        "mention.is_ruled",
        (mention["is_ruled"] | has_sensitive_label(mention["before"])).alias("is_seed"),
    )


def _redaction_tag(span: Column) -> Column:
    return concat(lit("<"), upper(span["kind"]), lit(">"))
