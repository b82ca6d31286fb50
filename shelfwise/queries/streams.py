"""Queries that run each streaming job until it has processed its entire source table."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.queries import sql
from shelfwise.queries.exports import LINE_DEMAND_SQL, TYPED_LINES_SQL
from shelfwise.queries.words import WORD_COUNTS_SQL
from shelfwise.sources.scratch import new_scratch_path
from shelfwise.sources.tables import read_table, stream_table
from shelfwise.streaming.exports import CategoryDemand, ExportLoader
from shelfwise.streaming.products import CleanedCatalog, TitleWordCounts
from shelfwise.streaming.updates import (
    DailyCategoryStats,
    PriceDistribution,
    UpdateScorer,
)


def stream_load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export lines into a typed table, quarantining malformed lines."""
    job = ExportLoader(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "export_lines"))


STREAM_LOAD_EXPORT_SQL = f"""
    SELECT * EXCLUDE (malformed) FROM ({TYPED_LINES_SQL}) WHERE NOT malformed"""


def stream_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate demand per category from a stream of export lines."""
    job = CategoryDemand(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "export_lines"))


STREAM_CATEGORY_DEMAND_SQL = LINE_DEMAND_SQL


def stream_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a cleaned, deduplicated catalogue from a stream of scraped rows."""
    job = CleanedCatalog(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "raw_products"))


STREAM_CLEAN_PRODUCTS_SQL = sql.clean_products("raw_products", "row_id")


def stream_title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of each title word from a stream of products."""
    job = TitleWordCounts(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "products"))


STREAM_TITLE_WORD_COUNTS_SQL = WORD_COUNTS_SQL


def stream_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain product counts per price segment, using each product's latest update."""
    job = PriceDistribution(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "product_updates"))


STREAM_PRICE_DISTRIBUTION_SQL = f"""
    SELECT {sql.PRICE_SEGMENT} AS price_segment, count(*) AS product_count
    FROM {sql.LATEST_UPDATES} GROUP BY 1"""


def stream_daily_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily rating, price and best-seller metrics per category.

    Handles late-arriving and duplicate rows.
    """
    job = DailyCategoryStats(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "product_updates"))


STREAM_DAILY_CATEGORY_STATS_SQL = """
    SELECT scraped_at::DATE AS scrape_date, category_name, count(*) AS update_count,
           count(*) FILTER (is_best_seller = 1) AS bestseller_updates,
           avg(stars) AS avg_rating, avg(price) AS avg_price
    FROM (SELECT DISTINCT * FROM product_updates)
    WHERE asin IS NOT NULL AND scraped_at IS NOT NULL GROUP BY 1, 2"""


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the catalogue, then score each incoming update once."""
    job = UpdateScorer(spark, new_scratch_path(spark, "stream"))
    job.train_once(read_table(spark, data_dir, "products"))
    return job.catch_up(stream_table(spark, data_dir, "product_updates"))
