"""Category-level reports on the ``products`` table."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.products import is_bestseller
from shelfwise.operators import categories
from shelfwise.plans.reports import unpivot_reports, publish_reports
from shelfwise.queries.prices import PRICE_DISTRIBUTION_SQL
from shelfwise.sources.scratch import new_scratch_path
from shelfwise.sources.tables import read_table


def _load_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.compute_category_metrics(read_table(spark, data_dir, "products"))


def avg_rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average star rating per category, in descending order."""
    return categories.build_ratings_report(_load_category_metrics(spark, data_dir))


AVG_RATING_BY_CATEGORY_SQL = """
    SELECT category_name, avg(stars) AS avg_rating FROM products GROUP BY 1 ORDER BY 2 DESC"""


def bestsellers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count best sellers per category, in descending order, omitting categories with none."""
    bestsellers = read_table(spark, data_dir, "products").filter(is_bestseller())
    return categories.build_bestsellers_report(
        categories.compute_category_metrics(bestsellers)
    )


BESTSELLERS_BY_CATEGORY_SQL = """
    SELECT category_name, count(*) AS bestseller_count FROM products WHERE is_best_seller = 1
    GROUP BY 1 ORDER BY 2 DESC"""


def demand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold last month per category, in descending order."""
    return categories.build_demand_report(_load_category_metrics(spark, data_dir))


DEMAND_BY_CATEGORY_SQL = """
    SELECT category_name, sum(bought_in_last_month)::BIGINT AS total_units FROM products
    GROUP BY 1 ORDER BY 2 DESC"""


def popularity_vs_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average popularity and price gap (list price minus price) per category."""
    return categories.build_popularity_report(_load_category_metrics(spark, data_dir))


POPULARITY_VS_PRICE_GAP_SQL = """
    SELECT category_name, avg(reviews * stars) AS avg_popularity,
           avg(list_price - price) AS avg_price_diff, count(*) AS product_count
    FROM products GROUP BY 1 ORDER BY 2 DESC"""


def catalog_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five standard reports for the dashboard and return them in long format."""
    read_table(spark, data_dir, "products").createOrReplaceTempView("current_products")
    reports = publish_reports(
        spark, "current_products", new_scratch_path(spark, "reports")
    )
    return unpivot_reports(reports)


CATALOG_REPORTS_JOB_SQL = f"""
    WITH popularity AS ({POPULARITY_VS_PRICE_GAP_SQL})
    SELECT 'ratings' AS report, category_name AS group_name, 'avg_rating' AS measure,
           avg_rating AS measure_value FROM ({AVG_RATING_BY_CATEGORY_SQL})
    UNION ALL SELECT 'prices', price_segment, 'product_count', product_count
        FROM ({PRICE_DISTRIBUTION_SQL})
    UNION ALL SELECT 'bestsellers', category_name, 'bestseller_count', bestseller_count
        FROM ({BESTSELLERS_BY_CATEGORY_SQL})
    UNION ALL SELECT 'demand', category_name, 'total_units', total_units
        FROM ({DEMAND_BY_CATEGORY_SQL})
    UNION ALL SELECT 'popularity', category_name, 'avg_popularity', avg_popularity FROM popularity
    UNION ALL SELECT 'popularity', category_name, 'avg_price_diff', avg_price_diff FROM popularity
    UNION ALL SELECT 'popularity', category_name, 'product_count', product_count FROM popularity"""


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price and the count of non-null prices per category."""
    return _load_category_metrics(spark, data_dir).select(
        "category_name", "avg_price", "priced_count"
    )


AVG_PRICE_BY_CATEGORY_SQL = """
    SELECT category_name, avg(price) AS avg_price, count(price) AS priced_count
    FROM products GROUP BY 1"""


def top_categories_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight categories by review count."""
    return categories.most_reviewed_categories(_load_category_metrics(spark, data_dir))


TOP_CATEGORIES_BY_REVIEWS_SQL = """
    SELECT category_name,
           row_number() OVER (ORDER BY sum(reviews) DESC, category_name)::INT AS place,
           sum(reviews)::BIGINT AS total_reviews
    FROM products WHERE category_name <> '' AND reviews IS NOT NULL
    GROUP BY 1 QUALIFY place <= 8"""


def top_categories_by_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight categories by product count."""
    return categories.largest_categories(_load_category_metrics(spark, data_dir))


TOP_CATEGORIES_BY_PRODUCTS_SQL = """
    SELECT category_name, row_number() OVER (ORDER BY count(*) DESC, category_name)::INT AS place,
           count(*) AS product_count
    FROM products WHERE category_name IS NOT NULL GROUP BY 1 QUALIFY place <= 8"""


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories sorted by name, with row numbers."""
    return categories.get_distinct_categories(read_table(spark, data_dir, "products"))


DISTINCT_CATEGORIES_SQL = """
    SELECT category_name, row_number() OVER (ORDER BY category_name NULLS FIRST)::INT AS place
    FROM products GROUP BY 1"""


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard row per category with product counts, rating, price, reviews and demand."""
    return categories.category_scorecard(read_table(spark, data_dir, "products"))


CATEGORY_SCORECARD_SQL = """
    SELECT category_name, count(*) AS product_count,
           count(*) FILTER (is_best_seller = 1) AS bestseller_count,
           count(*) FILTER (price > 100) AS premium_count,
           count(*) FILTER (stars >= 4.5 AND reviews >= 100) AS top_rated_count,
           avg(stars) AS avg_rating, avg(price) AS avg_price, median(price) AS median_price,
           sum(reviews)::BIGINT AS total_reviews, sum(bought_in_last_month)::BIGINT AS total_units,
           total_units / nullif(sum(total_units) OVER (), 0) AS unit_share
    FROM products GROUP BY 1"""
