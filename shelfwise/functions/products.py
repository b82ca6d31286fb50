"""Business rules over the standard product columns, shared by reports, jobs and models."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from shelfwise.functions.numbers import finite

# Price bands as (exclusive upper bound in dollars, label), followed by the fallback label.
PRICE_BANDS = (
    (10, "<$10"),
    (25, "$10-25"),
    (50, "$25-50"),
    (100, "$50-100"),
    (250, "$100-250"),
    (500, "$250-500"),
)
TOP_PRICE_BAND = "$500+"

# Thresholds for the product filters, in dollars, stars and review counts.
PREMIUM_PRICE_THRESHOLD = 100
BUDGET_PRICE_THRESHOLD = 20
LUXURY_PRICE_THRESHOLD = 200
TOP_RATED_MIN_STARS = 4.5
TOP_RATED_MIN_REVIEWS = 100
WELL_RATED_MIN_STARS = 4.0
AFFORDABLE_PRICE_THRESHOLD = 50


def price_segment() -> Column:
    """Return the product's price band. Null prices fall through to the top band."""
    bands = [
        when(col("price") < upper_bound, label) for upper_bound, label in PRICE_BANDS
    ]
    return coalesce(*bands, lit(TOP_PRICE_BAND))


def is_bestseller() -> Column:
    """Check whether the best-seller flag is set. Supports both 0/1 and boolean columns."""
    return col("is_best_seller").cast("int") == 1


def is_labelled() -> Column:
    """Check whether the best-seller flag is non-null."""
    return col("is_best_seller").isNotNull()


def is_premium() -> Column:
    """Check whether the price is strictly above the premium threshold."""
    return col("price") > PREMIUM_PRICE_THRESHOLD


def is_budget() -> Column:
    """Check whether the price is strictly below the budget threshold, even if zero or negative."""
    return col("price") < BUDGET_PRICE_THRESHOLD


def is_luxury() -> Column:
    """Check whether the price is strictly above the luxury threshold."""
    return col("price") > LUXURY_PRICE_THRESHOLD


def is_top_rated() -> Column:
    """Check whether the rating and review count both meet the top-rated minimums (inclusive)."""
    return (col("stars") >= TOP_RATED_MIN_STARS) & (
        col("reviews") >= TOP_RATED_MIN_REVIEWS
    )


def is_well_rated_and_affordable() -> Column:
    """Check whether the rating meets its minimum and the price is strictly below its threshold."""
    return (col("stars") >= WELL_RATED_MIN_STARS) & (
        col("price") < AFFORDABLE_PRICE_THRESHOLD
    )


def is_list_price_missing() -> Column:
    """Check whether the list price is null or 0, which shops use for unknown. Never returns null."""
    return col("list_price").isNull() | (col("list_price") == 0)


def effective_list_price() -> Column:
    """Return the list price, falling back to the price if it is missing."""
    return when(is_list_price_missing(), col("price")).otherwise(col("list_price"))


def price_diff() -> Column:
    """Return the list price minus the price, in dollars."""
    return finite(col("list_price") - col("price"))


def discount_percent() -> Column:
    """Return the discount as a percentage of the list price; null if the list price is zero."""
    return finite(try_divide(col("list_price") - col("price"), "list_price") * 100)


def popularity_score() -> Column:
    """Return the review count weighted by the rating."""
    return finite(col("reviews") * col("stars"))
