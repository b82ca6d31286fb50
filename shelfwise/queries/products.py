"""Product-level listing, filtering and ranking queries on ``products``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import audits, cleaning, demand, selections
from shelfwise.queries import sql
from shelfwise.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def _log_row_count(df: DataFrame, description: str) -> DataFrame:
    """Log the row count and return ``df``. The count scans only the filter columns."""
    log.info("%d products are %s", df.count(), description)
    return df


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and null count of each catalogue column."""
    return audits.profile_columns(_read_products(spark, data_dir))


PROFILE_COLUMNS_SQL = """
    SELECT column_name, (ordinal_position - 1)::INT AS column_index,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(data_type) END AS data_type,
           non_null_count, (SELECT count(*) FROM products) - non_null_count AS null_count
    FROM (SELECT count(COLUMNS(*)) FROM products)
        UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))
    JOIN information_schema.columns USING (column_name) WHERE table_name = 'products'"""


def first_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five products by ASIN as a preview of the catalogue."""
    return selections.first_products(_read_products(spark, data_dir))


FIRST_PRODUCTS_SQL = "SELECT * FROM products ORDER BY asin LIMIT 5"


def derive_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's discount percentage, popularity score and price difference."""
    features_df = cleaning.derive_features(_read_products(spark, data_dir))
    return features_df.select(
        "asin", "discount_percent", "popularity_score", "price_diff"
    )


DERIVE_PRODUCT_FEATURES_SQL = """
    SELECT asin, (full_price - price) / nullif(full_price, 0) * 100 AS discount_percent,
           reviews * stars AS popularity_score, full_price - price AS price_diff
    FROM (SELECT *, coalesce(nullif(list_price, 0), price) AS full_price FROM products)"""


def title_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's title, truncated for display, and its price."""
    return selections.title_price_list(_read_products(spark, data_dir))


TITLE_PRICE_LIST_SQL = """
    SELECT asin, left(title, 60) AS short_title, coalesce(price, 0) AS price FROM products"""


def list_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's discount in dollars, rounded to cents."""
    return selections.list_discounts(_read_products(spark, data_dir))


LIST_DISCOUNTS_SQL = f"""
    SELECT asin, {sql.round_to_cents("coalesce(list_price, 0) - coalesce(price, 0)")} AS discount
    FROM products"""


def selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each named selection and price tier in a single scan."""
    return selections.selection_counts(_read_products(spark, data_dir))


SELECTION_COUNTS_SQL = sql.selection_counts("products")


def premium_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced above 100 dollars and log the row count."""
    return _log_row_count(
        selections.premium_products(_read_products(spark, data_dir)), "premium"
    )


PREMIUM_PRODUCTS_SQL = (
    "SELECT asin, title, category_name, price FROM products WHERE price > 100"
)


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with at least 4.5 stars and 100 reviews, and log the row count."""
    top_rated_df = selections.top_rated_products(_read_products(spark, data_dir))
    return _log_row_count(top_rated_df, "top rated")


TOP_RATED_PRODUCTS_SQL = """
    SELECT asin, stars, reviews, coalesce(price, 0) AS price, left(title, 50) AS short_title
    FROM products WHERE stars >= 4.5 AND reviews >= 100"""


def bestseller_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products flagged as best sellers and log the row count."""
    bestsellers_df = selections.bestseller_products(_read_products(spark, data_dir))
    return _log_row_count(bestsellers_df, "best sellers")


BESTSELLER_PRODUCTS_SQL = """
    SELECT asin, title, category_name, price, bought_in_last_month
    FROM products WHERE is_best_seller = 1"""


def well_rated_under_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products under 50 dollars with at least 4 stars, and log the row count."""
    filtered_df = selections.well_rated_affordable_products(
        _read_products(spark, data_dir)
    )
    return _log_row_count(filtered_df, "well rated and affordable")


WELL_RATED_UNDER_50_SQL = """
    SELECT asin, category_name, price FROM products WHERE stars >= 4 AND price < 50"""


def price_tier_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budget and luxury products labelled by tier, and log per-tier and total counts."""
    products_df = _read_products(spark, data_dir)
    counts_df = selections.selection_counts(products_df)[
        "budget_count", "luxury_count", "tier_count"
    ]
    log.info("%d budget and %d luxury products, %d together", *counts_df.first())
    return selections.price_tier_products(products_df)


PRICE_TIER_PRODUCTS_SQL = """
    SELECT asin, price, 'budget' AS tier FROM products WHERE price < 20
    UNION ALL SELECT asin, price, 'luxury' FROM products WHERE price > 200"""


def top_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products."""
    return selections.most_reviewed_products(_read_products(spark, data_dir))


TOP_REVIEWED_PRODUCTS_SQL = """
    SELECT asin, row_number() OVER (ORDER BY reviews DESC, asin)::INT AS place,
           title, category_name, reviews, stars
    FROM products WHERE reviews IS NOT NULL QUALIFY place <= 10"""


def top_reviewed_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products in each category."""
    return selections.most_reviewed_per_category(_read_products(spark, data_dir))


TOP_REVIEWED_PER_CATEGORY_SQL = """
    SELECT asin, category_name,
           row_number() OVER (PARTITION BY category_name ORDER BY reviews DESC, asin)::INT AS place,
           title, reviews, stars
    FROM products WHERE reviews IS NOT NULL QUALIFY place <= 10"""


def demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with sales by units sold, including the cumulative share of total units."""
    return demand.demand_ranking(_read_products(spark, data_dir))


DEMAND_RANKING_SQL = """
    SELECT asin, bought_in_last_month, row_number() OVER ranking AS place,
           (sum(bought_in_last_month) OVER ranking)::BIGINT AS running_units,
           running_units / sum(bought_in_last_month) OVER () AS running_share
    FROM products WHERE bought_in_last_month > 0
    WINDOW ranking AS (ORDER BY bought_in_last_month DESC, asin)"""
