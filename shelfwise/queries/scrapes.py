"""Queries that parse, validate and clean ``scrape_records`` and ``raw_products``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfwise.operators import audits, cleaning, parsing
from shelfwise.plans.cleaning import check_types, clean_scrape
from shelfwise.plans.end_to_end import run_end_to_end
from shelfwise.queries import sql
from shelfwise.sources.scratch import new_scratch_path
from shelfwise.sources.tables import read_table, table_path


def parse_scrape_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scraped CSV into string columns, preserving commas, quotes and newlines in titles."""
    records_df = read_table(spark, data_dir, "scrape_records")
    return parsing.parse_scrape_records(records_df).drop("file_name", "rejected_text")


PARSE_SCRAPE_RECORDS_SQL = f"""
    SELECT record_id, len(f)::INT AS field_count, f[1] AS asin, f[2] AS title, f[3] AS img_url,
           f[4] AS product_url, f[5] AS stars, f[6] AS reviews, f[7] AS price, f[8] AS list_price,
           f[9] AS category_name, f[10] AS is_best_seller, f[11] AS bought_in_last_month
    FROM (SELECT *, {sql.split_csv_fields("record_text")} AS f FROM scrape_records)
    WHERE NOT {sql.is_blank("record_text")} AND f[1] IS DISTINCT FROM 'asin'"""


def clean_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean scraped records and publish the catalogue, quarantined records and data profile."""
    records_df = parsing.parse_scrape_records(
        read_table(spark, data_dir, "scrape_records")
    )
    return clean_scrape(records_df, new_scratch_path(spark, "cleaned"))


CLEAN_PRODUCTS_JOB_SQL = sql.clean_products(
    f"(FROM ({PARSE_SCRAPE_RECORDS_SQL}) WHERE field_count = 11)", "record_id"
)


def catalog_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from scraped records to reports and model; return a category summary."""
    source_path = table_path(data_dir, "scrape_records")
    return run_end_to_end(
        spark, source_path, new_scratch_path(spark, "end-to-end"), "parquet"
    )


CATALOG_END_TO_END_JOB_SQL = f"""
    SELECT nullif(category_name, '') AS category_name, count(*) AS product_count,
           count(*) FILTER (is_best_seller = 1) AS bestseller_count, avg(stars) AS avg_rating,
           avg(popularity_score) AS avg_popularity, avg(price_diff) AS avg_price_diff,
           sum(bought_in_last_month)::BIGINT AS total_units
    FROM ({CLEAN_PRODUCTS_JOB_SQL}) GROUP BY 1"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each scraped column's data type and count its values by type."""
    return audits.infer_column_types(read_table(spark, data_dir, "raw_products"))


INFER_COLUMN_TYPES_SQL = f"""
    WITH kinds AS (
        SELECT column_name, CASE
            WHEN row_id IS NULL THEN NULL
            WHEN {sql.is_blank("cell")} THEN 'missing'
            WHEN lower({sql.strip("cell")}) IN ('true', 'false') THEN 'boolean'
            WHEN {sql.parse_integer("cell", "BIGINT")} IS NOT NULL THEN 'integer'
            WHEN {sql.number("cell")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS kind
        FROM {sql.with_null_row_if_empty("raw_products")} UNPIVOT INCLUDE NULLS (
            cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id)))))
    SELECT column_name, count(*) FILTER (kind = 'missing') AS missing_count,
           count(*) FILTER (kind = 'boolean') AS boolean_count,
           count(*) FILTER (kind = 'integer') AS integer_count,
           count(*) FILTER (kind = 'decimal') AS decimal_count,
           count(*) FILTER (kind = 'text') AS text_count,
           CASE greatest(text_count, decimal_count, integer_count, boolean_count)
               WHEN text_count THEN 'string' WHEN decimal_count THEN 'double'
               WHEN integer_count THEN 'bigint' ELSE 'boolean' END AS inferred_type
    FROM kinds GROUP BY 1"""


def strict_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that fail strict type checks, writing valid and invalid rows separately."""
    return check_types(
        read_table(spark, data_dir, "raw_products"), new_scratch_path(spark, "checked")
    )


STRICT_TYPE_VIOLATIONS_SQL = f"""
    SELECT row_id, column_name, raw_value, CASE
        WHEN {sql.is_blank("raw_value")}
            THEN if(column_name IN ('stars', 'price', 'list_price'), NULL, 'missing')
        WHEN column_name = 'is_best_seller'
            THEN if({sql.parse_flag("raw_value")} IS NULL, 'not_flag', NULL)
        WHEN {sql.number("raw_value")} IS NULL THEN 'not_number' END AS reason
    FROM raw_products UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        stars, reviews, price, list_price, bought_in_last_month, is_best_seller))
    WHERE reason IS NOT NULL"""


def safe_cast_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast scraped strings to numbers and a 0/1 best-seller flag; invalid values become null."""
    typed_df = cleaning.cast_columns(read_table(spark, data_dir, "raw_products"))
    return typed_df.drop("title", "img_url", "product_url", "category_name")


SAFE_CAST_PRODUCTS_SQL = f"""
    SELECT row_id, asin, {sql.number("stars")} AS stars, {sql.parse_truncated_number("reviews")} AS reviews,
           {sql.number("price")} AS price, {sql.number("list_price")} AS list_price,
           {sql.parse_flag("is_best_seller")} AS is_best_seller,
           {sql.parse_truncated_number("bought_in_last_month")} AS bought_in_last_month
    FROM raw_products"""


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ratings, review counts and list prices, and flag the imputed values."""
    typed_df = cleaning.cast_columns(read_table(spark, data_dir, "raw_products"))
    return cleaning.fill_missing(
        typed_df.select("row_id", "stars", "reviews", "price", "list_price")
    )


FILL_MISSING_VALUES_SQL = f"""
    SELECT row_id, coalesce(t.stars, avg(t.stars) OVER ()) AS stars,
           coalesce(t.reviews, 0) AS reviews, price,
           coalesce(nullif(t.list_price, 0), price) AS list_price, t.stars IS NULL AS stars_filled,
           t.reviews IS NULL AS reviews_filled, coalesce(t.list_price, 0) = 0 AS list_price_filled
    FROM ({SAFE_CAST_PRODUCTS_SQL}) t"""


def normalize_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim scraped titles and normalise whitespace in category names."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return cleaning.tidy_text(raw_df).select("row_id", "title", "category_name")


NORMALIZE_PRODUCT_TEXT_SQL = f"""
    SELECT row_id, {sql.strip("title")} AS title, {sql.normalise_whitespace("category_name")} AS category_name
    FROM raw_products"""


def dedup_products_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by ASIN, keeping the first scraped row and adding the original row count."""
    raw_df = read_table(spark, data_dir, "raw_products")
    return cleaning.keep_first(raw_df, "row_id", row_count=count("*"))


DEDUP_PRODUCTS_KEEP_FIRST_SQL = """
    SELECT *, count(*) OVER (PARTITION BY asin) AS row_count FROM raw_products
    QUALIFY row_id = min(row_id) OVER (PARTITION BY asin)"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped rows that cleaning would drop, impute or normalise, per category."""
    return audits.cleaning_audit(read_table(spark, data_dir, "raw_products"))


CLEANING_AUDIT_SQL = f"""
    SELECT {sql.normalise_whitespace("r.category_name")} AS category_name, count(*) AS rows_in,
           count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_dropped,
           count(*) FILTER ({sql.number("stars")} IS NULL) AS stars_filled,
           count(*) FILTER ({sql.number("reviews")} IS NULL) AS reviews_filled,
           count(*) FILTER (coalesce({sql.number("list_price")}, 0) = 0) AS list_price_filled,
           count(*) FILTER ({sql.normalise_whitespace("r.category_name")} <> r.category_name) AS category_tidied,
           count(*) FILTER ({sql.strip("title")} <> title) AS title_tidied
    FROM (SELECT *, row_id = min(row_id) OVER (PARTITION BY asin) AS kept FROM raw_products) r
    GROUP BY 1"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate products and the conflicting values that deduplication would hide."""
    return audits.duplicate_conflicts(read_table(spark, data_dir, "raw_products"))


DUPLICATE_CONFLICTS_SQL = f"""
    SELECT asin, count(*) AS row_count, min(row_id) AS first_row_id,
           count(DISTINCT [title, img_url, product_url, stars, reviews, price, list_price,
                           category_name, is_best_seller, bought_in_last_month]) AS version_count,
           count(DISTINCT nullif({sql.normalise_whitespace("category_name")}, '')) AS category_count,
           min({sql.number("price")}) AS min_price, max({sql.number("price")}) AS max_price
    FROM raw_products WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) > 1"""
