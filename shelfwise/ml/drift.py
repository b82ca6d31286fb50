"""Measure feature drift between the training data and later scrapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    greatest,
    inline,
    struct,
    try_divide,
    when,
)

from shelfwise.functions.numbers import null_to_zero
from shelfwise.ml.features import FEATURES, labelled_examples, with_features
from shelfwise.operators.ordering import with_running_totals
from shelfwise.operators.updates import get_latest_weekly_listings
from shelfwise.sources.scratch import checkpoint

_WEEK_AND_FEATURE = ("week_start", "feature")


def weekly_feature_drift(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` from the baseline per week and feature.

    The labelled products are the baseline. Only each product's latest scrape of the week is used.
    Nulls are counted but not compared, and the distance is null if either sample has no values.
    """
    listings = get_latest_weekly_listings(with_features(updates), *FEATURES)
    weekly_counts = checkpoint(_value_counts(listings, "week_start"))
    baseline_counts = checkpoint(_value_counts(labelled_examples(products)).dropna())

    is_null = col("value").isNull()
    weekly_sizes = weekly_counts.groupBy(*_WEEK_AND_FEATURE).agg(
        null_to_zero(F.sum(when(~is_null, col("count")))).alias("week_count"),
        null_to_zero(F.sum(when(is_null, col("count")))).alias("week_null_count"),
    )
    baseline_sizes = baseline_counts.groupBy("feature").agg(
        F.sum("count").alias("baseline_count")
    )
    sample_sizes = weekly_sizes.join(broadcast(baseline_sizes), "feature", "left")
    distances = _compute_ks_distances(baseline_counts, weekly_counts.dropna())
    return sample_sizes.join(distances, list(_WEEK_AND_FEATURE), "left").select(
        *_WEEK_AND_FEATURE,
        null_to_zero("baseline_count").alias("baseline_count"),
        "week_count",
        "week_null_count",
        "distance",
    )


def _value_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    unpivoted = df.unpivot(list(group_cols), list(FEATURES), "feature", "value")
    return unpivoted.groupBy(*unpivoted.columns).count()


def _compute_ks_distances(
    baseline_counts: DataFrame, weekly_counts: DataFrame
) -> DataFrame:
    """Compute the maximum difference between the weekly and baseline empirical CDFs.

    The maximum occurs at or just below a value observed in that week, so the baseline is ranked
    once among the values of all weeks instead of being replicated per week.
    """
    is_weekly = col("week_start").isNotNull()
    combined = weekly_counts.unionByName(baseline_counts, allowMissingColumns=True)
    counts_by_value = combined.groupBy("feature", "value").agg(
        null_to_zero(F.sum(when(~is_weekly, col("count")))).alias("base"),
        collect_list(when(is_weekly, struct("week_start", "count"))).alias("weeks"),
    )
    baseline_cumulative = with_running_totals(
        counts_by_value, ["feature"], ["value"], base="base"
    )
    per_week = baseline_cumulative.select("*", inline("weeks")).drop("weeks")
    cumulative = with_running_totals(
        per_week, _WEEK_AND_FEATURE, ["value"], count="count"
    )

    def cdf_difference(include_current: int) -> Column:
        week_cdf, baseline_cdf = (
            try_divide(
                col(f"{name}_before") + include_current * col(name), f"{name}_total"
            )
            for name in ("count", "base")
        )
        return F.abs(week_cdf - baseline_cdf)

    ks_distance = F.max(greatest(cdf_difference(0), cdf_difference(1))).alias(
        "distance"
    )
    return cumulative.groupBy(*_WEEK_AND_FEATURE).agg(ks_distance)
