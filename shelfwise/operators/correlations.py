"""Pairwise correlations between numeric product columns."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfwise.functions import products as rules
from shelfwise.functions.numbers import finite, null_to_zero
from shelfwise.sources.scratch import checkpoint
from shelfwise.sources.tables import create_literal_df

CORRELATION_COLUMNS = (
    "bought_in_last_month",
    "is_best_seller",
    "popularity_score",
    "price",
    "price_diff",
    "reviews",
    "stars",
)

_PAIR_SCHEMA = {"measure_a": "string", "measure_b": "string"}


def compute_pairwise_correlations(products: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Each pair covers a different subset of rows. To avoid exploding every row into 21 pairs,
    moments are aggregated once per null pattern, and each pair merges the patterns in which both
    its columns are non-null (Chan, Golub and LeVeque, 1979). Constant columns are detected from
    their min and max, since a variance merged across tasks may not be exactly zero.
    """
    pairs = list(combinations(CORRELATION_COLUMNS, 2))
    moments = _compute_moments_by_null_pattern(products).select(
        "n", inline(array(*map(_pair_moments_struct, pairs)))
    )
    moments = moments.filter(col("a.mean").isNotNull() & col("b.mean").isNotNull())

    n = col("n")
    pair_window = Window.partitionBy(*_PAIR_SCHEMA)
    mean_offsets = {
        f"offset_{side}": mean
        - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
        for side, mean in {"a": col("a.mean"), "b": col("b.mean")}.items()
    }
    sum_aa, sum_bb, sum_ab = (
        F.sum(col(x + y) + n * col(f"offset_{x}") * col(f"offset_{y}"))
        for x, y in ("aa", "bb", "ab")
    )
    has_variance = (F.min("a.min") < F.max("a.max")) & (F.min("b.min") < F.max("b.max"))
    correlation = when(
        has_variance, finite(try_divide(sum_ab, sqrt(sum_aa) * sqrt(sum_bb)))
    )
    all_pairs = create_literal_df(products.sparkSession, pairs, _PAIR_SCHEMA)
    return (
        moments.withColumns(mean_offsets)
        .unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(*_PAIR_SCHEMA)
        .agg(
            null_to_zero(F.sum(n)).alias("pair_count"), correlation.alias("correlation")
        )
    )


def _compute_moments_by_null_pattern(products: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and centred cross-product sums per null pattern.

    Seven columns have at most 128 null patterns, which bounds the broadcast size.
    """
    derived_cols = {
        "popularity_score": rules.popularity_score(),
        "price_diff": rules.price_diff(),
    }
    null_mask = sum(
        col(name).isNull().cast("int") * 2**bit
        for bit, name in enumerate(CORRELATION_COLUMNS)
    )
    values = products.withColumns(derived_cols).select(
        null_mask.alias("gaps"),
        *[col(name).cast("double") for name in CORRELATION_COLUMNS],
    )
    stats = values.groupBy("gaps").agg(
        count("*").alias("n"), *map(_summary_stats_struct, CORRELATION_COLUMNS)
    )
    stats = broadcast(checkpoint(stats))
    centred = values.join(stats, "gaps").select(
        "gaps",
        *[
            (col(name) - col(f"{name}_summary.mean")).alias(name)
            for name in CORRELATION_COLUMNS
        ],
    )
    cross_product_sums = [
        F.sum(col(a) * col(b)).alias(f"{a}_by_{b}")
        for a, b in combinations_with_replacement(CORRELATION_COLUMNS, 2)
    ]
    return centred.groupBy("gaps").agg(*cross_product_sums).join(stats, "gaps")


def _summary_stats_struct(name: str) -> Column:
    stats = avg(name).alias("mean"), F.min(name).alias("min"), F.max(name).alias("max")
    return struct(*stats).alias(f"{name}_summary")


def _pair_moments_struct(pair: tuple[str, str]) -> Column:
    a, b = pair
    return struct(
        lit(a).alias("measure_a"),
        lit(b).alias("measure_b"),
        col(f"{a}_summary").alias("a"),
        col(f"{b}_summary").alias("b"),
        col(f"{a}_by_{a}").alias("aa"),
        col(f"{b}_by_{b}").alias("bb"),
        col(f"{a}_by_{b}").alias("ab"),
    )
