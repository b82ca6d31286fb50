"""Price distribution queries on the ``products`` table."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import prices
from shelfwise.queries import sql
from shelfwise.sources.tables import read_table


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products in each of seven price bands."""
    return prices.price_distribution(read_table(spark, data_dir, "products"))


PRICE_DISTRIBUTION_SQL = f"""
    SELECT {sql.PRICE_SEGMENT} AS price_segment, count(*) AS product_count
    FROM products GROUP BY 1"""


def category_price_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products, best sellers and units by category and price band, with subtotals."""
    return prices.compute_price_band_totals(read_table(spark, data_dir, "products"))


CATEGORY_PRICE_BAND_TOTALS_SQL = f"""
    SELECT ['cell', 'category', 'band', 'all'][grouping(category_name, price_segment) + 1]
               AS group_level,
           category_name, price_segment, count(*) AS product_count,
           count(*) FILTER (is_best_seller = 1) AS bestseller_count,
           sum(bought_in_last_month)::BIGINT AS total_units
    FROM (SELECT *, {sql.PRICE_SEGMENT} AS price_segment FROM products)
    GROUP BY CUBE (category_name, price_segment) HAVING count(*) > 0"""


def price_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact-match and cumulative product counts for six common price points."""
    return prices.count_products_by_price_point(read_table(spark, data_dir, "products"))


PRICE_POINT_COUNTS_SQL = """
    SELECT price_point, (SELECT count(*) FROM products WHERE price = price_point) AS at_count,
           (SELECT count(*) FROM products WHERE price <= price_point) AS up_to_count
    FROM unnest([9.99, 24.99, 49.99, 99.99, 199.99, 499.99]::DOUBLE[]) points(price_point)"""


def category_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's five lowest prices; see ``category_full_price_lists`` for all."""
    return prices.lowest_prices(read_table(spark, data_dir, "products"))


CATEGORY_PRICE_LISTS_SQL = f"""
    SELECT category_name, count(*) AS price_count,
           list_sort(list({sql.round_to_cents("price")}))[1:5] AS lowest_prices, count(*) > 5 AS has_more
    FROM products WHERE category_name <> '' AND price IS NOT NULL GROUP BY 1"""


def category_full_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per priced product, numbered by ascending price within its category."""
    return prices.get_full_price_lists(read_table(spark, data_dir, "products"))


CATEGORY_FULL_PRICE_LISTS_SQL = f"""
    SELECT category_name,
           row_number() OVER (PARTITION BY category_name ORDER BY p.price, asin) AS place,
           asin, {sql.round_to_cents("price")} AS price
    FROM products p WHERE category_name <> '' AND p.price IS NOT NULL"""


def price_position_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's price within its category and compare it with the category average."""
    return prices.compute_price_positions(read_table(spark, data_dir, "products"))


PRICE_POSITION_IN_CATEGORY_SQL = """
    SELECT asin, category_name, price, avg(price) OVER category AS category_avg_price,
           price / nullif(category_avg_price, 0) AS price_ratio,
           rank() OVER (category ORDER BY price) - 1 AS cheaper_count,
           cheaper_count / count(*) OVER category AS cheaper_share
    FROM products WHERE price IS NOT NULL WINDOW category AS (PARTITION BY category_name)"""
