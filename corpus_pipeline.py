"""Pipeline that turns raw documents into packed training sequences.

Each stage processes the full output of the previous stage and writes its result as Parquet to the
cluster's shared storage, so losing an executor only reruns some tasks of the current stage.

All stages handle null and very long texts, null and duplicate ids, and empty tables, as documented
by their operators. All but the last preserve the input columns, regardless of their names.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfwise.llm.decontamination import drop_contaminated, find_leaks
from shelfwise.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfwise.llm.packing import assemble_sequences, pack_pieces
from shelfwise.llm.pii import find_personal_data
from shelfwise.llm.queries import (
    SEQUENCE_TOKENS,
    train_quality_classifier,
    build_training_pieces,
)
from shelfwise.llm.staging import Workspace, materialise
from shelfwise.llm.tables import read_corpus_table, read_documents
from shelfwise.session import build_session


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all rows if none are labelled."""
    return train_quality_classifier(docs, sf_dir).keep_accepted(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, with the lowest id. Rows with a null id are kept."""
    return drop_near_duplicates(
        docs, find_near_duplicate_groups(docs, shingle_words=5, similarity=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that leak a benchmark item. Texts with no words are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    redacted = find_personal_data(docs).redact(docs)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and positions in the packed sequences."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, which also holds labels and a benchmark."""
    *filters, (_, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in filters:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialise(last_stage(spark, docs, sf_dir))


def main(arguments: Sequence[str] | None = None) -> None:
    """Convert a corpus into training sequences and write them as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(arguments)
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
