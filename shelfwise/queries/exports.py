"""Queries that load, audit and aggregate ``export_lines`` and export the catalogue as CSV."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import audits
from shelfwise.operators.demand import compute_demand_from_lines, reconcile_demand
from shelfwise.operators.parsing import parse_export_lines
from shelfwise.plans.demand import publish_demand
from shelfwise.plans.exports import export_products, load_export
from shelfwise.plans.reports import explore_catalog, publish_stored_feature_report
from shelfwise.queries import sql
from shelfwise.sources.scratch import new_scratch_path
from shelfwise.sources.tables import read_table

TYPED_LINES_SQL = f"""
    SELECT line_id, f[1] AS asin, f[2] AS title, {sql.number("f[3]")} AS stars,
           {sql.number("f[4]")} AS reviews, {sql.number("f[5]")} AS price,
           {sql.number("f[6]")} AS list_price, f[7] AS category_name,
           {sql.parse_integer("f[8]", "INT")} <> 0 AS is_best_seller,
           {sql.number("f[9]")} AS bought_in_last_month, {sql.number("f[10]")} AS discount_percent,
           {sql.number("f[11]")} AS popularity_score, {sql.number("f[12]")} AS price_diff,
           len(f) <> 12 AS malformed
    FROM (SELECT *, {sql.split_csv_fields("line_text", trim=True)} AS f FROM export_lines)
    WHERE NOT {sql.is_blank("line_text")} AND f[1] IS DISTINCT FROM 'asin'"""

LINE_DEMAND_SQL = f"""
    WITH sales AS (
        SELECT {sql.strip("f[7]")} AS category_name, {sql.parse_truncated_number("f[9]")} AS units
        FROM (SELECT {sql.split_csv_fields("line")} AS f
              FROM (SELECT {sql.strip("line_text")} AS line FROM export_lines)
              WHERE NOT starts_with(line, 'asin')))
    SELECT category_name, TRY_CAST(sum(units) AS BIGINT) AS total_units, count(*) AS line_count
    FROM sales
    WHERE category_name <> '' AND NOT contains(category_name, chr(9)) AND units IS NOT NULL
    GROUP BY 1"""


def load_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines with safe casts and save them as the table ``loaded_export``."""
    parsed = parse_export_lines(read_table(spark, data_dir, "export_lines"))
    return load_export(parsed, new_scratch_path(spark, "loaded"), "loaded_export")


LOAD_EXPORT_JOB_SQL = f"SELECT * EXCLUDE (line_id) FROM ({TYPED_LINES_SQL})"


def category_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per category from raw export lines and write the result as sorted TSV."""
    totals = compute_demand_from_lines(read_table(spark, data_dir, "export_lines"))
    return publish_demand(totals, new_scratch_path(spark, "demand"))


CATEGORY_DEMAND_JOB_SQL = f"""
    SELECT category_name, total_units, category_name || chr(9) || total_units AS tsv_line
    FROM ({LINE_DEMAND_SQL})"""


def catalog_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish exploratory reports and previews for an export and return the summary counts."""
    parsed = parse_export_lines(read_table(spark, data_dir, "export_lines"))
    return explore_catalog(parsed, new_scratch_path(spark, "exploration"))["counts"]


CATALOG_EXPLORATION_JOB_SQL = sql.selection_counts(f"({TYPED_LINES_SQL})")


def stored_feature_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an export's stored popularity and price gap, and mismatches with recomputed values."""
    load_export_job(spark, data_dir)
    return publish_stored_feature_report(
        spark, "loaded_export", new_scratch_path(spark, "features")
    )


def _mismatch_count_sql(stored: str, recomputed: str) -> str:
    return f"""count(*) FILTER (({stored} IS NULL) <> ({recomputed} IS NULL)
        OR abs({stored} - {recomputed}) > 1e-6 * greatest(1, abs({recomputed})))"""


STORED_FEATURE_REPORT_JOB_SQL = f"""
    WITH recomputed AS (
        SELECT *, coalesce(nullif(list_price, 0), price) AS listed,
               {sql.finite_or_null("listed - price")} AS gap, {sql.finite_or_null("reviews * stars")} AS popularity,
               {sql.finite_or_null("(listed - price) / nullif(listed, 0) * 100")} AS discount
        FROM ({TYPED_LINES_SQL}))
    SELECT category_name, count(*) AS product_count, avg(popularity_score) AS avg_popularity,
           avg(price_diff) AS avg_price_diff, avg(popularity) AS recomputed_avg_popularity,
           avg(gap) AS recomputed_avg_price_diff,
           {_mismatch_count_sql("discount_percent", "discount")} AS discount_mismatches,
           {_mismatch_count_sql("popularity_score", "popularity")} AS popularity_mismatches,
           {_mismatch_count_sql("price_diff", "gap")} AS price_diff_mismatches
    FROM recomputed GROUP BY 1 ORDER BY avg_popularity DESC NULLS LAST"""


def demand_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile demand totals from the raw lines with those from the loaded table."""
    return reconcile_demand(read_table(spark, data_dir, "export_lines"))


DEMAND_RECONCILIATION_SQL = f"""
    SELECT coalesce(l.category_name, t.category_name) AS category_name,
           l.total_units AS line_units, table_units,
           round(coalesce(table_units, 0) - coalesce(l.total_units, 0), 3) AS difference,
           CASE WHEN table_rows IS NULL THEN 'line_only' WHEN line_count IS NULL THEN 'table_only'
                WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS status
    FROM ({LINE_DEMAND_SQL}) l FULL JOIN (
        SELECT category_name, sum(bought_in_last_month) AS table_units, count(*) AS table_rows
        FROM ({TYPED_LINES_SQL}) GROUP BY 1) t ON l.category_name = t.category_name"""


def export_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed lines per file, and titles whose quotes break naive CSV parsers."""
    return audits.export_line_audit(read_table(spark, data_dir, "export_lines"))


EXPORT_LINE_AUDIT_SQL = f"""
    WITH lines AS (
        SELECT file_name, {sql.split_csv_fields("line_text")} AS f, {sql.is_blank("line_text")} AS is_blank,
               f[1] IS NOT DISTINCT FROM 'asin' AS is_header,
               if(is_blank OR is_header, NULL, len(f)) AS width
        FROM export_lines)
    SELECT file_name, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_lines,
           count(*) FILTER (is_header) AS header_lines, count(*) FILTER (width < 12) AS short_lines,
           count(*) FILTER (width > 12) AS long_lines, count(*) FILTER (width = 12) AS sound_lines,
           count(*) FILTER (width = 12 AND contains(f[2], '"')) AS quote_title_lines
    FROM lines GROUP BY 1"""


def export_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that safe casting converts to null, by numeric column and reason."""
    return audits.export_number_audit(read_table(spark, data_dir, "export_lines"))


EXPORT_NUMBER_AUDIT_SQL = f"""
    WITH sound AS (
        FROM (SELECT {sql.split_csv_fields("line_text")} AS f FROM export_lines)
        WHERE len(f) = 12 AND f[1] IS DISTINCT FROM 'asin'),
    cells AS (
        SELECT column_name, if(f IS NULL, NULL, lower(coalesce({sql.strip("f[i]")}, ''))) AS cell,
               {sql.number("f[i]")} AS value
        FROM (VALUES ('stars', 3), ('reviews', 4), ('price', 5), ('list_price', 6),
                     ('bought_in_last_month', 9), ('discount_percent', 10),
                     ('popularity_score', 11), ('price_diff', 12)) numbers(column_name, i)
        LEFT JOIN sound ON true)
    SELECT column_name, count(value) AS valid_count,
           count(*) FILTER (cell IN ('', 'null', 'none')) AS missing_count,
           count(*) FILTER (regexp_full_match(cell, 'nan|[+-]?inf(inity)?')) AS non_finite_count,
           count(cell) - valid_count - missing_count - non_finite_count AS unreadable_count,
           min(value) AS min_value, max(value) AS max_value
    FROM cells GROUP BY 1"""


def multiline_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that a standard CSV parser treats as part of a multiline record."""
    return audits.multiline_records(read_table(spark, data_dir, "export_lines"))


def export_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as standard CSV files and read it back in a lossless round trip."""
    return export_products(
        read_table(spark, data_dir, "products"), new_scratch_path(spark, "export")
    )


EXPORT_PRODUCTS_CSV_SQL = """
    SELECT * REPLACE (nullif(asin, '') AS asin, nullif(title, '') AS title,
                      nullif(category_name, '') AS category_name)
    FROM products"""
