"""Operators for the scrape update feed, which contains late, out-of-order and duplicate rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    trunc,
    unix_date,
)

from shelfwise.functions import products as rules
from shelfwise.operators.ordering import with_lag

# Columns that order a product's listings from oldest to newest. Nulls sort first.
RECENCY_COLUMNS = ("scraped_at", "update_id")


def has_key_and_timestamp() -> Column:
    """Check that an update has a non-null ``asin`` and ``scraped_at``."""
    return col("asin").isNotNull() & col("scraped_at").isNotNull()


def to_baseline_listings(products: DataFrame) -> DataFrame:
    """Add null recency columns to catalogue rows so that any update supersedes them."""
    null_recency = {
        "scraped_at": lit(None).cast("timestamp_ntz"),
        "update_id": lit(None).cast("long"),
    }
    return products.withColumns(null_recency)


def get_latest_listings(updates: DataFrame, *period_cols: str) -> DataFrame:
    """Return the latest update for each product, overall or per ``period_cols``.

    Updates missing a key or timestamp are ignored. Uses an aggregation rather than a window, so
    frequently updated products are reduced map-side.
    """
    keys = ["asin", *period_cols]
    listing = struct(*[name for name in updates.columns if name not in keys])
    latest = max_by(listing, struct(*RECENCY_COLUMNS)).alias("newest")
    return (
        updates.filter(has_key_and_timestamp())
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "newest.*")
    )


def filter_newer_listings(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep incoming listings that are newer than the existing row, which is added as ``old``.

    ``old`` is null for a new product. Both inputs have one row per asin. ``existing`` is first
    semi-joined to the updated products, which avoids shuffling it when ``incoming`` is small.
    """
    affected = existing.join(incoming.select("asin"), "asin", "left_semi")
    old_listings = affected.select("asin", struct(*existing.columns).alias("old"))
    is_newer = struct(*RECENCY_COLUMNS) > struct(
        *[f"old.{name}" for name in RECENCY_COLUMNS]
    )
    return incoming.join(old_listings, "asin", "left").filter(is_newer)


def get_latest_weekly_listings(updates: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each product's latest scrape per week; ``week_start`` is Monday."""
    week_start = trunc(col("scraped_at").cast("date"), "week").alias("week_start")
    return get_latest_listings(
        updates.select("asin", week_start, *RECENCY_COLUMNS, *columns), "week_start"
    )


def compute_weekly_bestseller_trend(updates: DataFrame) -> DataFrame:
    """Count best sellers per category and week, using each product's latest scrape that week."""
    weekly_counts = (
        get_latest_weekly_listings(updates, "category_name", "is_best_seller")
        .groupBy("week_start", "category_name")
        .agg(
            count("*").alias("product_count"),
            count_if(rules.is_bestseller()).alias("bestseller_count"),
        )
    )
    # Large categories cannot skew this window: each has one row per week after aggregation.
    category_window = Window.partitionBy("category_name").orderBy(
        unix_date("week_start")
    )
    previous_week_count = F.max("bestseller_count").over(
        category_window.rangeBetween(-7, -7)
    )
    return weekly_counts.withColumns(
        {
            "bestseller_share": col("bestseller_count") / col("product_count"),
            "bestseller_change": col("bestseller_count") - previous_week_count,
        }
    )


def price_changes(updates: DataFrame) -> DataFrame:
    """Return updates whose price differs from the product's previous priced scrape."""
    new_price = col("new_price")
    old_price = col("old_price")
    priced = updates.filter(has_key_and_timestamp() & (col("price") > 0)).select(
        "update_id", "asin", "scraped_at", col("price").alias("new_price")
    )
    lagged = with_lag(
        priced.distinct(), ["asin"], RECENCY_COLUMNS, "new_price", "old_price"
    )
    return lagged.filter(new_price != old_price).select(
        "update_id",
        "asin",
        "scraped_at",
        old_price,
        new_price,
        ((new_price - old_price) / old_price * 100).alias("change_percent"),
    )
