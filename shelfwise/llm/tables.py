"""Schemas and readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.hadoop import get_file_system, hadoop_path
from shelfwise.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string, answer string",
}

# Spark does not create input splits smaller than this, although each takes seconds to process.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if the input is too small to use all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    path = table_path(data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    n_bytes = (
        get_file_system(spark, path)
        .getContentSummary(hadoop_path(spark, path))
        .getLength()
    )
    return (
        documents.repartition(parallelism)
        if n_bytes < parallelism * _MIN_SPLIT_BYTES
        else documents
    )
