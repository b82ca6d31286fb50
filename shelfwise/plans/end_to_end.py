"""Resumable end-to-end pipeline from a raw scrape to reports and a model."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.numbers import null_to_zero
from shelfwise.ml.features import EmptyFeatureError
from shelfwise.operators.joins import join_null_safe
from shelfwise.plans.cleaning import clean_scrape, read_scrape
from shelfwise.plans.demand import publish_demand
from shelfwise.plans.exports import load_cleaned_csv
from shelfwise.plans.modelling import assess_forest
from shelfwise.plans.publishing import latest_files
from shelfwise.plans.reports import REPORTS, publish_reports
from shelfwise.session import run_concurrently
from shelfwise.sources.files import fingerprint
from shelfwise.sources.outputs import Output, Version
from shelfwise.sources.tables import register_table

log = logging.getLogger(__name__)


def run_end_to_end(
    spark: SparkSession,
    source: str,
    output: str,
    file_format: str = "csv",
    table: str = "catalog",
) -> DataFrame:
    """Clean a scrape, load it as ``table``, and publish the reports, demand file and model.

    Each stage publishes to ``<output>/<stage>`` and then records a digest of the source files.
    A rerun on the same files skips completed stages and runs the others from scratch; if the
    files have changed, all stages rerun. Without usable training data, the model stage publishes
    only a note that it was skipped. Returns one summary row per category, built from the
    published reports.
    """
    digest = fingerprint(spark, source)

    def run_stage(name: str, job: Callable[[str], object]) -> Version:
        target = Output(spark, f"{output}/{name}")
        progress = Output(spark, f"{output}/_progress/{name}")
        last_run = progress.latest()
        published = target.latest()
        if not (
            last_run
            and published
            and last_run.notes == _build_provenance(published, digest)
        ):
            job(target.root)
            with progress.publish(**_build_provenance(target.current(), digest)):
                log.info("Stage %s is published in %s", name, target.root)
        return target.current()

    cleaned = run_stage(
        "cleaned",
        lambda path: clean_scrape(read_scrape(spark, source, file_format), path),
    )
    csv_path = latest_files(cleaned.root, "cleaned_csv")
    row_count = cleaned.notes["products"]
    loaded = run_stage(
        "catalog", lambda path: load_cleaned_csv(spark, csv_path, row_count, path)
    )
    products = register_table(spark, table, loaded.path("products"))

    def run_report_stages() -> dict[str, DataFrame]:
        published = run_stage(
            "reports", lambda path: publish_reports(spark, table, path)
        )
        reports = {name: spark.read.parquet(published.path(name)) for name in REPORTS}
        run_stage(
            "demand", lambda path: publish_demand(reports["demand"].dropna(), path)
        )
        return reports

    def run_model_stage() -> Version:
        return run_stage("model", lambda path: _evaluate_model_or_skip(products, path))

    reports, _ = run_concurrently(spark, [run_report_stages, run_model_stage])
    return _build_category_summary(reports)


def _build_provenance(version: Version, digest: str) -> dict[str, object]:
    return {"source": digest, "result": version.folders}


def _evaluate_model_or_skip(products: DataFrame, output: str) -> None:
    try:
        assess_forest(products, output)
    except EmptyFeatureError as exc:
        with Output(products.sparkSession, output).publish(skipped=str(exc)):
            log.warning("Skipping the model. %s", exc)


def _build_category_summary(reports: dict[str, DataFrame]) -> DataFrame:
    summary = reports["popularity"]
    for name in ("ratings", "bestsellers", "demand"):
        summary = join_null_safe(summary, reports[name], ["category_name"], "left")
    return summary.select(
        "category_name",
        "product_count",
        null_to_zero("bestseller_count").alias("bestseller_count"),
        "avg_rating",
        "avg_popularity",
        "avg_price_diff",
        "total_units",
    )
