"""Queries that apply ``product_updates`` to the catalogue and its reports, and track changes."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.ml.drift import weekly_feature_drift
from shelfwise.operators import updates
from shelfwise.plans.live_totals import CategoryReport
from shelfwise.plans.stored_catalog import StoredCatalog
from shelfwise.queries import sql
from shelfwise.sources.scratch import new_scratch_path
from shelfwise.sources.tables import read_table


def _stored_catalog(spark: SparkSession, data_dir: str) -> StoredCatalog:
    products_df = read_table(spark, data_dir, "products")
    return StoredCatalog.create(products_df, new_scratch_path(spark, "catalog"))


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest update into a stored catalogue and return the result."""
    catalog = _stored_catalog(spark, data_dir)
    catalog.merge(read_table(spark, data_dir, "product_updates"))
    return catalog.read()


UPSERT_CATALOG_SQL = f"""
    WITH newest AS {sql.LATEST_UPDATES}
    SELECT *, NULL::TIMESTAMP AS scraped_at, 'unchanged' AS change_kind
    FROM products ANTI JOIN newest USING (asin)
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, received_at),
           if(asin IN (SELECT asin FROM products), 'updated', 'inserted') AS change_kind
    FROM newest"""


def append_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new product's first received row to a stored catalogue; return those rows."""
    catalog = _stored_catalog(spark, data_dir)
    return catalog.append_new(read_table(spark, data_dir, "product_updates"))


APPEND_NEW_PRODUCTS_SQL = """
    SELECT * EXCLUDE (update_id, scraped_at, received_at), update_id
    FROM product_updates ANTI JOIN products USING (asin) WHERE asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY received_at, update_id) = 1"""


def refresh_category_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates to the stored category report and return its new totals and deltas."""
    products_df = read_table(spark, data_dir, "products")
    report = CategoryReport.create(
        products_df, new_scratch_path(spark, "category-report")
    )
    report.apply(read_table(spark, data_dir, "product_updates"))
    return report.read()


REFRESH_CATEGORY_REPORTS_SQL = f"""
    SELECT category_name, count(*) FILTER (is_current) AS product_count,
           count(*) FILTER (is_current AND is_best_seller = 1) AS bestseller_count,
           avg(stars) FILTER (is_current) AS avg_rating,
           (sum(bought_in_last_month) FILTER (is_current))::BIGINT AS total_units,
           sum(if(is_current, 1, -1))::BIGINT AS product_change,
           sum(if(is_current, 1, -1) * coalesce(bought_in_last_month, 0))::BIGINT AS unit_change
    FROM (SELECT *, true AS is_current FROM ({UPSERT_CATALOG_SQL})
          UNION ALL BY NAME SELECT *, false AS is_current FROM products)
    GROUP BY 1"""


def bestseller_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week best-seller trend for each category."""
    return updates.compute_weekly_bestseller_trend(
        read_table(spark, data_dir, "product_updates")
    )


BESTSELLER_TREND_WEEKLY_SQL = """
    WITH kept AS (
        SELECT *, date_trunc('week', scraped_at)::DATE AS week_start FROM product_updates
        WHERE asin IS NOT NULL AND scraped_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY asin, week_start ORDER BY scraped_at DESC, update_id DESC) = 1),
    weekly AS (
        SELECT week_start, category_name, count(*) AS product_count,
               count(*) FILTER (is_best_seller = 1) AS bestseller_count
        FROM kept GROUP BY 1, 2)
    SELECT w.*, w.bestseller_count / w.product_count AS bestseller_share,
           w.bestseller_count - earlier.bestseller_count AS bestseller_change
    FROM weekly w LEFT JOIN weekly earlier ON earlier.week_start = w.week_start - 7
        AND earlier.category_name IS NOT DISTINCT FROM w.category_name"""


def feature_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of each model feature against the catalogue baseline."""
    products_df = read_table(spark, data_dir, "products")
    return weekly_feature_drift(
        products_df, read_table(spark, data_dir, "product_updates")
    )


FEATURE_DRIFT_WEEKLY_SQL = f"""
    WITH listings AS (
        SELECT *, date_trunc('week', scraped_at)::DATE AS week_start FROM product_updates
        WHERE asin IS NOT NULL AND scraped_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY asin, week_start ORDER BY scraped_at DESC, update_id DESC) = 1
        UNION ALL BY NAME FROM products WHERE is_best_seller IS NOT NULL),
    cells AS (
        FROM (SELECT week_start, {sql.FEATURES} FROM listings)
        UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (week_start))))),
    counted AS (
        SELECT weeks.week_start, feature, x,
               count(x) FILTER (cells.week_start IS NULL) AS base, count(x) - base AS own,
               count(cells.week_start) - own AS missing
        FROM (SELECT DISTINCT week_start FROM listings WHERE week_start IS NOT NULL) weeks
        JOIN cells ON coalesce(cells.week_start = weeks.week_start, true) GROUP BY 1, 2, 3),
    gaps AS (
        SELECT *, abs(sum(base) OVER up_to / nullif(sum(base) OVER whole, 0)
                      - sum(own) OVER up_to / nullif(sum(own) OVER whole, 0)) AS gap
        FROM counted WINDOW whole AS (PARTITION BY week_start, feature),
                            up_to AS (PARTITION BY week_start, feature ORDER BY x))
    SELECT week_start, feature, sum(base)::BIGINT AS baseline_count, sum(own)::BIGINT AS week_count,
           sum(missing)::BIGINT AS week_null_count, max(gap) AS distance
    FROM gaps GROUP BY 1, 2"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price changes between consecutive scrapes."""
    return updates.price_changes(read_table(spark, data_dir, "product_updates"))


PRICE_CHANGES_SQL = """
    SELECT update_id, asin, scraped_at,
           lag(price) OVER (PARTITION BY asin ORDER BY scraped_at, update_id) AS old_price,
           price AS new_price, (price - old_price) / old_price * 100 AS change_percent
    FROM (SELECT DISTINCT * FROM product_updates)
    WHERE asin IS NOT NULL AND scraped_at IS NOT NULL AND price > 0
    QUALIFY price <> old_price"""
