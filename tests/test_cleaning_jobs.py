"""Test the published outputs of the cleaning jobs. The malformed records are synthetic."""

import pytest
from shelfwise.plans import end_to_end
from shelfwise.plans.reports import DASHBOARD_REPORTS, REPORTS
from shelfwise.queries.scrapes import CATALOG_END_TO_END_JOB_SQL, CLEAN_PRODUCTS_JOB_SQL
from shelfwise.sources.outputs import Output
from shelfwise.sources.schemas import SCRAPE_HEADER
from shelfwise.sources.scratch import get_scratch_root
from shelfwise.sources.tables import table_path
from tests.helpers import (
    assert_matches_sql,
    read_csv_records,
    create_csv_folder,
    latest,
    list_part_files,
    get_published_path,
    settings,
    table,
    collect_tuples,
)

SCRAPE = (
    SCRAPE_HEADER,
    'P1," 3"" bolt,\nsteel ",i,u,5,10,15,20," Tools  &\tParts ",True,50',
    "P2,Mug,i,u,,N/A,8,0,Kitchen,no,1.9",
    "P1,Scraped again,i,u,2,1,1,1,Toys,False,0",
    "Error 503",
    "",
)
VALID_ROW = {
    "row_id": 1,
    "reviews": "1.5",
    "bought_in_last_month": "-3",
    "is_best_seller": "TRUE",
}
INVALID_ROW = {**VALID_ROW, "row_id": 2, "price": "$5", "reviews": " "}


def make_scrape_records(texts):
    return [
        {"record_id": n, "file_name": "a", "record_text": text}
        for n, text in enumerate(texts)
    ]


def test_interrupted_run_resumes_after_completed_stages(
    spark, odd_dir, output, monkeypatch
):
    def run_pipeline():
        source_path = table_path(odd_dir, "scrape_records")
        return end_to_end.run_end_to_end(
            spark, source_path, output, "parquet", "resumed"
        )

    def fail_during_publish(_spark, _table, output_path):
        with Output(spark, output_path).publish() as pending_version:
            spark.range(1).write.parquet(pending_version.path("ratings"))
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "publish_reports", fail_during_publish)
        run_pipeline()
    spark.sql("DROP TABLE resumed")
    for completed_step in ("clean_scrape", "load_cleaned_csv", "assess_forest"):
        monkeypatch.delattr(end_to_end, completed_step)

    summary_df = run_pipeline()
    assert_matches_sql(summary_df, CATALOG_END_TO_END_JOB_SQL, odd_dir)
    assert spark.table("resumed").count() == sum(
        row.product_count for row in summary_df.collect()
    )
    tables_by_stage = {
        "cleaned": ["quarantine"],
        "reports": REPORTS,
        "model": ["metrics", "importances"],
    }
    for stage, names in tables_by_stage.items():
        assert all(
            list_part_files(get_published_path(spark, f"{output}/{stage}", name))
            for name in names
        )
    dashboard_paths = [f"dashboard/{name}" for name in DASHBOARD_REPORTS]
    exports_by_stage = {
        "cleaned": ["cleaned_csv"],
        "demand": ["demand"],
        "reports": dashboard_paths,
    }
    for stage, names in exports_by_stage.items():
        assert all(list_part_files(latest(f"{output}/{stage}", name)) for name in names)


def test_unlabelled_scrapes_publish_reports_to_stable_path(spark, tmp_path, output):
    for category in ("Toys", "Tools"):
        scrape_dir = create_csv_folder(
            tmp_path, category, f"{SCRAPE_HEADER}\nP1,t,,,4,2,3,5,{category},,7\n"
        )
        summary_df = end_to_end.run_end_to_end(
            spark, scrape_dir, output, table="badgeless"
        )
        assert collect_tuples(summary_df) == [(category, 1, 0, 4, 8, 2, 7)]
        dashboard_path = latest(f"{output}/reports", "dashboard/demand")
        assert read_csv_records(dashboard_path, "category_name,total_units") == [
            [category, "7"]
        ]
    assert "No labelled" in Output(spark, f"{output}/model").current().notes["skipped"]
