"""Sketch-based approximate queries. Tests check their error bounds against exact counts."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.ml.features import FEATURES, labelled_examples
from shelfwise.operators import sketches
from shelfwise.sources.tables import read_table


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians of the five model features, with at most 0.1% rank error."""
    examples = labelled_examples(read_table(spark, data_dir, "products"))
    return sketches.approx_medians(examples, FEATURES)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate four price quantiles per category, with at most 0.1% rank error."""
    return sketches.approx_price_quantiles(read_table(spark, data_dir, "products"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count of a raw scrape, per category and overall."""
    return sketches.approx_product_counts(read_table(spark, data_dir, "raw_products"))


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title words with a frequency of at least 0.1%, with their estimated counts."""
    return sketches.approx_frequent_words(read_table(spark, data_dir, "products"))
