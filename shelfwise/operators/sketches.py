"""Single-pass approximate aggregations that shuffle only mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    floor,
    get,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from shelfwise.functions.numbers import null_to_zero
from shelfwise.functions.text import collapse_spaces, split_words

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The error of a frequent-items sketch with M counters over N items is at most this factor * N / M.
_FREQUENT_ITEMS_ERROR = 3.5

# The rank error of a KLL sketch of size k is below this factor / k, with 99% confidence.
_KLL_ERROR = 3

# Sketches are merged in two stages, so no single task merges every sketch from a large scan.
SKETCHES_PER_MERGE = 1024


def approx_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return each column's exact non-null count and approximate median within ``rank_error``.

    The sketch is randomised, and sized so that ``rank_error`` is about eight standard deviations.
    """
    sketch_size = math.ceil(3 * _KLL_ERROR / rank_error)

    def build_sketch(name: str) -> Column:
        sketch = kll_sketch_agg_double(col(name).cast("double"), sketch_size)
        return struct(F.count(name).alias("count"), sketch.alias("sketch")).alias(name)

    def estimate_median(name: str) -> Column:
        count = null_to_zero(F.sum(f"{name}.count"))
        sketch = kll_merge_agg_double(f"{name}.sketch", sketch_size)
        median = when(count > 0, kll_sketch_get_quantile_double(sketch, lit(0.5)))
        feature = lit(name).alias("feature")
        return struct(feature, count.alias("value_count"), median.alias("median_value"))

    partial_sketches = _group_by_adjacent_partitions(df).agg(
        *map(build_sketch, columns)
    )
    return partial_sketches.agg(
        array(*map(estimate_median, columns)).alias("medians")
    ).select(inline("medians"))


def approx_price_quantiles(products: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return each category's exact price count and approximate quantiles within ``rank_error``."""
    quantiles = percentile_approx(
        "price", list(PRICE_QUANTILES.values()), _rank_error_to_accuracy(rank_error)
    )
    aggregated = (
        products.filter(col("price").isNotNull())
        .groupBy("category_name")
        .agg(F.count("*").alias("price_count"), quantiles.alias("quantiles"))
    )
    quantile_cols = [
        get("quantiles", i).alias(name) for i, name in enumerate(PRICE_QUANTILES)
    ]
    return aggregated.select("category_name", "price_count", *quantile_cols)


def approx_product_counts(raw: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Count rows and estimate distinct products, per whitespace-normalised category and overall.

    A theta sketch is exact up to ``2 ** log2_entries`` products and by default has a standard
    error of 0.8% above that. It depends only on the set of IDs, so duplicates do not affect it.
    The overall estimate comes from the union of the category sketches.
    """
    # Hash the IDs because sketches skip empty strings.
    asin_hash = when(col("asin").isNotNull(), xxhash64("asin"))
    by_category = raw.groupBy(
        collapse_spaces("category_name").alias("category_name")
    ).agg(
        lit("category").alias("group_level"),
        F.count("*").alias("row_count"),
        theta_sketch_agg(asin_hash, log2_entries).alias("sketch"),
    )
    overall = by_category.agg(
        lit("all").alias("group_level"),
        null_to_zero(F.sum("row_count")).alias("row_count"),
        theta_union_agg("sketch", log2_entries).alias("sketch"),
    )
    estimate = theta_sketch_estimate("sketch").alias("product_estimate")
    combined = by_category.unionByName(overall, allowMissingColumns=True)
    return combined.select("group_level", "category_name", "row_count", estimate)


def approx_frequent_words(products: DataFrame, support: float = 0.001) -> DataFrame:
    """Find all title words with relative frequency of at least ``support``, and none below half.

    Memory depends on ``support``, not on vocabulary size. The sketch is sized for an error of
    ``support / 4``, so a threshold of ``0.75 * support`` satisfies both bounds.
    """
    num_counters = lit(math.ceil(_FREQUENT_ITEMS_ERROR / (support / 4)))
    max_words = lit(math.ceil(2 / support))
    occurrences = products.select(explode(split_words("title")).alias("word"))
    partial_sketches = _group_by_adjacent_partitions(occurrences).agg(
        call_function("approx_top_k_accumulate", col("word"), num_counters).alias(
            "sketch"
        ),
        F.count("*").alias("words"),
    )
    # Without a grouping key, a task that gets no sketch fails to serialise its empty result.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("words").alias("total_words"),
    )
    top_words = call_function("approx_top_k_estimate", col("sketch"), max_words)
    summary = merged.withColumn("frequent", top_words)
    estimates = summary.select(
        inline("frequent").alias("word", "count_estimate"), "total_words"
    )
    return estimates.filter(
        col("count_estimate") >= 0.75 * support * col("total_words")
    )


def _rank_error_to_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy for half of ``rank_error``, as a safety margin."""
    return math.ceil(2 / rank_error)


def _group_by_adjacent_partitions(df: DataFrame) -> GroupedData:
    bucket_id = floor(spark_partition_id() / SKETCHES_PER_MERGE)
    return df.withColumn("part", bucket_id).groupBy("part")
