"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

Each query applies one operator to the full ``documents`` table and reports on every document. Texts
and token ids are reduced to digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfwise.llm.decontamination import contamination_report, find_leaks
from shelfwise.llm.licences import scan_licences
from shelfwise.llm.near_duplicates import find_near_duplicate_groups
from shelfwise.llm.packing import chunk_documents, pack_pieces
from shelfwise.llm.pii import find_personal_data
from shelfwise.llm.pii_rules import PII_KINDS
from shelfwise.llm.quality_classifier import QualityModel, fit_quality_model
from shelfwise.llm.quality_rules import apply_quality_rules
from shelfwise.llm.repeated_passages import remove_repeated_passages
from shelfwise.llm.tables import read_corpus_table, read_documents
from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.token_files import read_token_files, write_token_files
from shelfwise.llm.vocabulary import Vocabulary
from shelfwise.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 1024


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document quotes or paraphrases, with similarity scores."""
    documents = read_documents(spark, data_dir)
    leaks = find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))
    return contamination_report(documents, leaks).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        _format_struct_array("leaks", "item_id", "kind").alias("items"),
        coalesce(array_max("leaks.lcs_share"), lit(0.0)).alias("lcs_share"),
        coalesce(F.round(array_max("leaks.cosine"), 3), lit(0.0)).alias("cosine"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    write_token_files(read_documents(spark, data_dir), vocabulary, output_dir, end_id=1)
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents = read_documents(spark, data_dir)
    scores = train_quality_classifier(documents, data_dir).score(documents)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag those over 4,096 tokens."""
    vocabulary = Vocabulary.load("piece_bpe_32k.model")
    return count_tokens(read_documents(spark, data_dir), vocabulary, limit=4096)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report removal statistics per document."""
    return remove_repeated_passages(read_documents(spark, data_dir), window=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, similarity=0.85
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 1,024 tokens and return their positions."""
    chunks = build_training_pieces(read_documents(spark, data_dir))
    return pack_pieces(chunks.drop("token_ids"), SEQUENCE_TOKENS)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licences in each document, their strictest terms and their line ranges."""
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        size("licences").cast("long").alias("n_licences"),
        array_join("licences", ",").alias("licences"),
        "terms",
        _format_struct_array("matches", "spdx_id", "first_line", "last_line").alias(
            "matches"
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the rule-based matches."""

    def count_rule_spans(kind: str) -> Column:
        spans = F.filter("rule_spans", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_documents(spark, data_dir)).findings.select(
        "doc_id",
        *map(count_rule_spans, PII_KINDS),
        sha2(_format_struct_array("rule_spans", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array("spans", "kind", "start", "end").alias("spans"),
        (size("spans") - size("rule_spans")).cast("long").alias("n_discovered"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, per-source boilerplate counts and ``kept`` flag."""
    return apply_quality_rules(read_documents(spark, data_dir), host="source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_words_removed",
        sha2("text", 256).alias("text_sha256"),
    )


def train_quality_classifier(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set.

    The only metadata feature is ``n_chars``. Language and source are excluded so that a document
    is never scored on its origin.
    """
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(
        documents, labels.filter(~_is_held_out()), metadata=["n_chars"]
    )


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into byte-level BPE chunks that fit a sequence, and add ``ids_crc32``."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    chunks = chunk_documents(documents, vocabulary, end_id=2, capacity=SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _format_struct_array(column: str, *fields: str) -> Column:
    """Format a struct array as a string, with colons between fields and commas between structs."""
    formatted = transform(
        column, lambda struct: concat_ws(":", *[struct[name] for name in fields])
    )
    return array_join(formatted, ",")
