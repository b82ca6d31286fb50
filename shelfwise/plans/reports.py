"""Jobs for the five standard reports and exploratory analysis of a newly loaded export."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.operators import categories, prices, selections, words
from shelfwise.operators.cleaning import derive_features
from shelfwise.plans.publishing import (
    draft_files,
    log_rows,
    publish_with_files,
    write_tables,
)
from shelfwise.session import run_concurrently
from shelfwise.sources.files import with_header_names, write_csv
from shelfwise.sources.outputs import Output
from shelfwise.sources.schemas import PRODUCTS_SCHEMA
from shelfwise.sources.scratch import checkpoint, staged
from shelfwise.sources.tables import register_table

log = logging.getLogger(__name__)

REPORTS = ("ratings", "prices", "bestsellers", "demand", "popularity")
DASHBOARD_REPORTS = ("ratings", "prices", "bestsellers", "demand")


def publish_reports(
    spark: SparkSession, table_name: str, output_path: str
) -> dict[str, DataFrame]:
    """Publish the standard reports for the products in ``table_name``; a rerun replaces them all.

    Each report is written as Parquet and registered as the table ``<table_name>_<report>``.
    Dashboard reports are also written as CSV under ``<output_path>/latest/dashboard``. The four
    category reports share one aggregation; the price bands need a second, single-column scan.
    """
    products = spark.table(table_name)
    metric_cols = [
        "avg_rating",
        "bestseller_count",
        "total_units",
        "avg_popularity",
        "avg_price_diff",
    ]
    aggregates = [
        categories.compute_category_metrics(products).select(
            "category_name", "product_count", *metric_cols
        ),
        prices.price_distribution(products),
    ]
    metrics, price_bands = run_concurrently(
        spark, [partial(checkpoint, df) for df in aggregates]
    )
    reports = {
        "ratings": categories.build_ratings_report(metrics),
        "prices": price_bands,
        "bestsellers": categories.build_bestsellers_report(metrics),
        "demand": categories.build_demand_report(metrics),
        "popularity": categories.build_popularity_report(metrics),
    }
    dashboard_reports = {
        f"dashboard/{name}": reports[name] for name in DASHBOARD_REPORTS
    }
    with publish_with_files(spark, output_path) as draft:
        published = write_tables(draft, reports, as_csv=dashboard_reports)
    for name, report in published.items():
        register_table(spark, f"{table_name}_{name}", draft.path(name), report.schema)
    return published


def publish_stored_feature_report(
    spark: SparkSession, table_name: str, output_path: str
) -> DataFrame:
    """Validate the derived columns of the export loaded as ``table_name``, by category.

    Returns the report and publishes it as CSV in ``<output_path>/latest/stored_features``.
    """
    report = checkpoint(categories.build_stored_feature_report(spark.table(table_name)))
    with publish_with_files(spark, output_path) as draft:
        write_csv(report, draft_files(draft, "stored_features"))
    return report


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot reports into one long-format table; each report's first column is its group key."""
    unpivoted_dfs = []
    for name, report in reports.items():
        group_col, *metric_cols = report.columns
        wide_df = report.select(
            lit(name).alias("report"),
            col(group_col).alias("group_name"),
            *[col(metric_col).cast("double") for metric_col in metric_cols],
        )
        unpivoted_dfs.append(
            wide_df.unpivot(["report", "group_name"], None, "measure", "measure_value")
        )
    return reduce(DataFrame.unionByName, unpivoted_dfs)


def create_sql_view(products: DataFrame, view_name: str) -> None:
    """Register ``products`` as the temp view ``view_name``, using the cleaned CSV schema.

    Queries can use the file's names and values, such as ``categoryName`` and ``isBestSeller = 1``.
    """
    enriched_df = (
        products if "price_diff" in products.columns else derive_features(products)
    )
    view_df = enriched_df.withColumn(
        "is_best_seller", col("is_best_seller").cast("int")
    )
    with_header_names(view_df).createOrReplaceTempView(view_name)


def explore_catalog(source_df: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Publish exploratory reports for a catalogue: ``counts``, top-N rankings and previews.

    The rows are parsed once and staged, so each report reads only the columns it needs.
    """
    output = Output(source_df.sparkSession, output_path)
    with staged(
        source_df.select(*PRODUCTS_SCHEMA)
    ) as products, output.publish() as draft:
        published = write_tables(draft, _build_exploration_reports(products))
    for name, df in published.items():
        log_rows(log, name, df)
    return published


def _build_exploration_reports(products: DataFrame) -> dict[str, DataFrame]:
    required_cols = ["category_name", "total_reviews", *selections.SELECTION_COUNTS]
    metrics = checkpoint(selections.selection_measures(products).select(required_cols))
    preview = selections.first_products
    preview_words = words.title_words(preview(products.select("asin", "title")))
    return {
        "counts": selections.overall_counts(metrics),
        "commonest_words": words.commonest_words(products),
        "categories": metrics.select("category_name").orderBy("category_name"),
        "most_reviewed_categories": categories.most_reviewed_categories(metrics),
        "largest_categories": categories.largest_categories(metrics),
        "lowest_prices": prices.lowest_prices(products),
        "title_preview": preview(selections.title_price_list(products)),
        "word_preview": preview_words.orderBy("asin", "word_index").limit(10),
        "discount_preview": preview(selections.list_discounts(products)),
        "top_rated_preview": preview(selections.top_rated_products(products), 3),
        "tier_preview": preview(selections.price_tier_products(products)),
    }
