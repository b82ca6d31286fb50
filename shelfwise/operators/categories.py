"""Reports with one row per category. Names are matched exactly, and null is its own category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    struct,
    try_divide,
)

from shelfwise.functions import products as rules
from shelfwise.functions.numbers import whole_sum, sum_as_decimal
from shelfwise.operators.cleaning import derive_features
from shelfwise.operators.joins import join_null_safe
from shelfwise.operators.ordering import (
    compute_exact_medians,
    get_top_n,
    with_row_number,
)

# Tolerance for stored values: relative to the recomputed value, or absolute below magnitude 1.
MISMATCH_TOLERANCE = 1e-6


def compute_category_metrics(products: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate all per-category metrics. Spark prunes those that a report does not select.

    Integer totals are null on 64-bit overflow. Any ``extra_aggs`` are computed in the same pass.
    """
    units_are_integer = dict(products.dtypes)["bought_in_last_month"] != "double"
    return products.groupBy("category_name").agg(
        count("*").alias("product_count"),
        count_if(rules.is_bestseller()).alias("bestseller_count"),
        count_if(rules.is_premium()).alias("premium_count"),
        count_if(rules.is_top_rated()).alias("top_rated_count"),
        count("price").alias("priced_count"),
        avg("stars").alias("avg_rating"),
        avg("price").alias("avg_price"),
        avg(rules.popularity_score()).alias("avg_popularity"),
        avg(rules.price_diff()).alias("avg_price_diff"),
        whole_sum(col("reviews").try_cast("bigint")).alias("total_reviews"),
        (whole_sum if units_are_integer else F.sum)("bought_in_last_month").alias(
            "total_units"
        ),
        *extra_aggs,
    )


def build_ratings_report(metrics: DataFrame) -> DataFrame:
    """Return the average rating per category, in descending order."""
    return _build_sorted_report(metrics, "avg_rating")


def build_bestsellers_report(metrics: DataFrame) -> DataFrame:
    """Return the non-zero best-seller counts per category, in descending order."""
    return _build_sorted_report(
        metrics.filter(col("bestseller_count") > 0), "bestseller_count"
    )


def build_demand_report(metrics: DataFrame) -> DataFrame:
    """Return the units sold per category, in descending order."""
    return _build_sorted_report(metrics, "total_units")


def build_popularity_report(metrics: DataFrame) -> DataFrame:
    """Return the average popularity and list price difference per category, most popular first."""
    return _build_sorted_report(
        metrics, "avg_popularity", "avg_price_diff", "product_count"
    )


def build_stored_feature_report(export_df: DataFrame) -> DataFrame:
    """Build the popularity report from an export's stored features, alongside recomputed values.

    A row is a mismatch if only one of a feature's two values is null, or they differ by more than
    the tolerance.
    """
    features = ("discount_percent", "popularity_score", "price_diff")
    comparison_df = derive_features(export_df.withColumn("stored", struct(*features)))

    def count_mismatches(feature: str) -> Column:
        stored = col(f"stored.{feature}")
        recomputed = col(feature)
        tolerance = MISMATCH_TOLERANCE * greatest(F.abs(recomputed), lit(1))
        exceeds_tolerance = F.abs(stored - recomputed) > tolerance
        return count_if((stored.isNull() != recomputed.isNull()) | exceeds_tolerance)

    report = comparison_df.groupBy("category_name").agg(
        count("*").alias("product_count"),
        avg("stored.popularity_score").alias("avg_popularity"),
        avg("stored.price_diff").alias("avg_price_diff"),
        avg("popularity_score").alias("recomputed_avg_popularity"),
        avg("price_diff").alias("recomputed_avg_price_diff"),
        count_mismatches("discount_percent").alias("discount_mismatches"),
        count_mismatches("popularity_score").alias("popularity_mismatches"),
        count_mismatches("price_diff").alias("price_diff_mismatches"),
    )
    return report.orderBy(desc_nulls_last("avg_popularity"), "category_name")


def most_reviewed_categories(metrics: DataFrame, n: int = 8) -> DataFrame:
    """Return the top ``n`` categories by total reviews, excluding null and empty names."""
    reviewed = metrics.filter(
        (col("category_name") != "") & col("total_reviews").isNotNull()
    )
    return _get_top_categories(reviewed, "total_reviews", n)


def largest_categories(metrics: DataFrame, n: int = 8) -> DataFrame:
    """Return the top ``n`` categories by product count, including the empty name but not null."""
    return _get_top_categories(
        metrics.filter(col("category_name").isNotNull()), "product_count", n
    )


def get_distinct_categories(df: DataFrame) -> DataFrame:
    """Return the distinct categories with their rank (``place``) in code point order, null first."""
    ranked = with_row_number(
        df.select("category_name").distinct(), [], ["category_name"]
    )
    return ranked.withColumn("place", col("place").cast("int")).orderBy("place")


def category_scorecard(products: DataFrame) -> DataFrame:
    """Summarise product counts, rating, price, reviews and share of demand per category."""
    metrics = compute_category_metrics(products)
    medians = compute_exact_medians(products, ["category_name"], "price")
    grand_total_units = products.agg(
        sum_as_decimal("bought_in_last_month").cast("double")
    ).scalar()
    return join_null_safe(metrics, medians, ["category_name"], "left").select(
        "category_name",
        "product_count",
        "bestseller_count",
        "premium_count",
        "top_rated_count",
        "avg_rating",
        "avg_price",
        (col("lower_median") / 2 + col("upper_median") / 2).alias("median_price"),
        "total_reviews",
        "total_units",
        try_divide("total_units", grand_total_units).alias("unit_share"),
    )


def _build_sorted_report(
    metrics: DataFrame, sort_col: str, *extra_cols: str
) -> DataFrame:
    report = metrics.select("category_name", sort_col, *extra_cols)
    return report.orderBy(desc_nulls_last(sort_col), "category_name")


def _get_top_categories(metrics: DataFrame, metric_col: str, n: int) -> DataFrame:
    top_categories = get_top_n(metrics, [desc(metric_col), "category_name"], n)
    return top_categories.select("category_name", "place", metric_col)
