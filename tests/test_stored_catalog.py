"""Test that catalog merges are idempotent and independent of update batching and order."""

import re
from datetime import datetime

import pytest

from shelfwise.operators.updates import get_latest_listings, filter_newer_listings
from shelfwise.plans.live_totals import CategoryReport
from shelfwise.plans.stored_catalog import StoredCatalog
from shelfwise.queries.updates import REFRESH_CATEGORY_REPORTS_SQL, UPSERT_CATALOG_SQL
from shelfwise.sources import bucketed
from shelfwise.sources.incremental import UpsertTable
from shelfwise.sources.outputs import Output
from shelfwise.sources.tables import read_table
from tests.helpers import (
    NO_AUTOMATIC_BROADCAST,
    assert_matches_sql,
    assert_same_rows,
    settings,
    table,
)
from tests.odd_tables import generate_edge_case_tables

PRODUCT_UPDATES = generate_edge_case_tables()["product_updates"]
BUCKETED_SCAN = "FileScan parquet spark_catalog"


@pytest.fixture
def products(spark, odd_dir):
    return read_table(spark, odd_dir, "products")


@pytest.fixture
def portions(spark):
    """Return update batches by scrape time: middle, newest, oldest (late data), then a full replay."""
    sorted_updates = sorted(
        PRODUCT_UPDATES, key=lambda update: update["scraped_at"] or datetime.min
    )
    batches = (
        sorted_updates[150:300],
        sorted_updates[300:],
        sorted_updates[:150],
        PRODUCT_UPDATES,
    )
    return [table(spark, "product_updates", batch) for batch in batches]


def get_downstream_operators(operator, plan):
    """Return the operator names on the path from ``operator`` to the root of a printed plan."""
    names, depth = [], len(plan)
    lines = re.findall(
        r"^([ :+-]*)(\w+)", plan[: plan.index(operator)] + operator, re.MULTILINE
    )
    for indent, name in reversed(lines):
        if len(indent) < depth:
            names, depth = [*names, name], len(indent)
    return names


def test_merge_handles_late_and_replayed_updates(products, portions, odd_dir, output):
    StoredCatalog.create(products, output)
    for updates_df in portions:
        catalog = StoredCatalog(products.sparkSession, output)
        catalog.merge(updates_df)

    assert_matches_sql(catalog.read(), UPSERT_CATALOG_SQL, odd_dir)
    invalid_ids = {
        row["update_id"]
        for row in PRODUCT_UPDATES
        if None in (row["asin"], row["scraped_at"])
    }
    assert sorted(row.update_id for row in catalog.quarantine().collect()) == sorted(
        invalid_ids
    )


def test_repeated_merge_publishes_no_new_version(spark, products, portions, output):
    catalog = StoredCatalog.create(products, output)
    for _ in range(2):
        catalog.merge(portions[-1])
    versions = [
        Output(spark, f"{output}/{name}").current() for name in ("table", "quarantine")
    ]
    assert [version.number for version in versions] == [2, 1]


def test_bucketed_catalog_avoids_full_shuffle(
    spark, products, portions, odd_dir, output, monkeypatch, capsys
):
    monkeypatch.setattr(bucketed, "MAX_UNBUCKETED_ROWS", 100)
    catalog = StoredCatalog.create(products, output)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        catalog.merge(portions[0])
        stored_df = UpsertTable(spark, f"{output}/table", "asin").read()
        stored_df.explain()
        read_operators = get_downstream_operators(
            BUCKETED_SCAN, capsys.readouterr().out
        )
        assert "SortMergeJoin" in read_operators and "Exchange" not in read_operators

        # The second join filters stored rows to the updated products, so only those are shuffled.
        filter_newer_listings(get_latest_listings(portions[1]), stored_df).explain()
        merge_operators = get_downstream_operators(
            BUCKETED_SCAN, capsys.readouterr().out
        )
        assert (
            merge_operators[: merge_operators.index("Exchange")].count("SortMergeJoin")
            == 2
        )

        catalog.merge(portions[-1])
        assert_matches_sql(catalog.read(), UPSERT_CATALOG_SQL, odd_dir)
    assert not spark.catalog.listTables(pattern="shelfwise_*")


def test_interrupted_merge_leaves_catalog_unchanged(
    products, portions, odd_dir, output, monkeypatch
):
    catalog = StoredCatalog.create(products, output)
    original_rows = catalog.read().collect()
    original_commit = Output._commit

    def fail_on_table_commit(target, pending_version):
        if target.root.endswith("/table"):
            raise InterruptedError
        original_commit(target, pending_version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Output, "_commit", fail_on_table_commit)
        catalog.merge(portions[-1])
    assert_same_rows(catalog.read().collect(), original_rows)
    catalog.merge(portions[-1])
    assert_matches_sql(catalog.read(), UPSERT_CATALOG_SQL, odd_dir)


def test_append_new_is_insert_only_and_idempotent(products, portions, output):
    catalog = StoredCatalog.create(products, output)
    new_rows = catalog.append_new(portions[-1]).select(*products.columns).collect()
    assert new_rows
    assert catalog.append_new(portions[-1]).isEmpty()
    assert_same_rows(
        catalog.read().select(*products.columns).collect(),
        products.collect() + new_rows,
    )


def test_create_fails_if_catalog_exists(products, output):
    StoredCatalog.create(products, output)
    with pytest.raises(FileExistsError):
        StoredCatalog.create(products, output)


@pytest.mark.parametrize(
    "limit", [bucketed.MAX_UNBUCKETED_ROWS, 100], ids=["plain", "bucketed"]
)
def test_report_handles_late_and_replayed_updates(
    products, portions, odd_dir, output, monkeypatch, limit
):
    monkeypatch.setattr(bucketed, "MAX_UNBUCKETED_ROWS", limit)
    CategoryReport.create(products, output)
    for updates_df in portions:
        report = CategoryReport(products.sparkSession, output)
        report.apply(updates_df)
    assert_matches_sql(report.read(), REFRESH_CATEGORY_REPORTS_SQL, odd_dir)


def test_report_includes_only_initial_and_final_categories(spark, output):
    product = {
        "asin": "P1",
        "stars": 4.0,
        "bought_in_last_month": 50,
        "category_name": "First",
    }
    report = CategoryReport.create(table(spark, "products", [product]), output)
    for day, category in enumerate(["Passing", "Last"], 1):
        update = {
            "update_id": day,
            "scraped_at": datetime(2024, 3, day),
            "category_name": category,
        }
        report.apply(table(spark, "product_updates", [product | update]))
    expected = [("First", 0, 0, None, None, -1, -50), ("Last", 1, 0, 4.0, 50, 1, 50)]
    assert_same_rows(report.read().collect(), expected)
