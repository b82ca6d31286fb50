"""Test queries on small synthetic tables against hand-calculated results."""

from datetime import date, datetime

import pytest

from shelfwise.plans.reports import publish_stored_feature_report
from shelfwise.queries import discover_queries
from shelfwise.sources.schemas import EXPORT_HEADER, PRODUCTS_SCHEMA
from tests.helpers import (
    add_parquet_files,
    make_export_lines,
    assert_same_rows,
    read_csv_records,
    latest,
)

# asin, title, stars, reviews, price, list price, category, bestseller flag, units sold
CATALOGUE = [
    ("A", "Red red mug", 5.0, 100, 10.0, 20.0, "Home", 1, 30),
    ("B", "Blue mug", 4.0, 10, 10.0, 0.0, "Home", 0, 10),
    ("C", None, 3.0, None, 130.0, 130.0, "Home", 0, None),
    ("D", "Red", None, 1, None, 5.0, None, None, 60),
]
SCRAPED = [
    ("A", " Mug", "4", "7.9", "10", "0", "Home  Goods", "True", "1"),
    ("A", "Mug", "N/A", "", "12.5", "20", "Toys", "false", "inf"),
    ("B", "Cup", "1", "3", "$5", None, "Home Goods", "1", "x"),
]
EXPORT = [
    EXPORT_HEADER,
    'A,"3"" nail",4,10,5,10,Home,1,2.5,50,40,5',
    "B,t,2,none,8,0, Home,0,1.5,-inf,7,-8",
    "C,t,1e400,1,1,1,Toys,0,3,0,,0",
    "D,cut",
    "E,t,1,1,1,1,Toys,0,4,0,1.0000001,0,extra",
    " ",
]
# update id, asin, day of February 2024, price, bestseller flag
UPDATES = [
    (1, "A", 5, 10.0, 0),
    (2, "A", 11, 8.0, 1),
    (2, "A", 11, 8.0, 1),
    (3, "B", 6, 0.0, 1),
    (4, "A", 12, 8.0, 0),
    (5, "B", 13, 200.0, 1),
    (6, None, 13, 1.0, 1),
]

EXPECTED = {
    "cleaning_audit": [
        ("Home Goods", 2, 2, 0, 0, 0, 2, 1, 1),
        ("Toys", 1, 0, 1, 1, 1, 0, 0, 0),
    ],
    "duplicate_conflicts": [("A", 2, 0, 2, 2, 10.0, 12.5)],
    "fill_missing_values": [
        (0, 4.0, 7, 10.0, 10.0, False, False, True),
        (1, 2.5, 0, 12.5, 20.0, True, True, False),
        (2, 1.0, 3, None, None, False, False, True),
    ],
    "infer_column_types": [
        *[
            (name, 0, 0, 0, 0, 3, "string")
            for name in ("asin", "title", "category_name")
        ],
        *[(name, 3, 0, 0, 0, 0, "string") for name in ("img_url", "product_url")],
        ("stars", 0, 0, 2, 0, 1, "bigint"),
        ("reviews", 1, 0, 1, 1, 0, "double"),
        ("price", 0, 0, 1, 1, 1, "string"),
        ("list_price", 1, 0, 2, 0, 0, "bigint"),
        ("is_best_seller", 0, 2, 1, 0, 0, "boolean"),
        ("bought_in_last_month", 0, 0, 1, 0, 2, "string"),
    ],
    "export_line_audit": [("a.csv", 7, 1, 1, 1, 1, 3, 1)],
    "export_number_audit": [
        ("stars", 2, 0, 0, 1, 2.0, 4.0),
        ("reviews", 2, 1, 0, 0, 1.0, 10.0),
        ("price", 3, 0, 0, 0, 1.0, 8.0),
        ("list_price", 3, 0, 0, 0, 0.0, 10.0),
        ("bought_in_last_month", 3, 0, 0, 0, 1.5, 3.0),
        ("discount_percent", 2, 0, 1, 0, 0.0, 50.0),
        ("popularity_score", 2, 1, 0, 0, 7.0, 40.0),
        ("price_diff", 3, 0, 0, 0, -8.0, 5.0),
    ],
    "demand_reconciliation": [
        ("Home", 3, 4.0, 1.0, "differs"),
        ("Toys", 7, 7.0, 0.0, "equal"),
        (None, None, None, 0.0, "table_only"),
    ],
    "stored_feature_report_job": [
        ("Home", 2, 23.5, -1.5, 40.0, 2.5, 1, 1, 1),
        ("Toys", 2, 1.0000001, 0.0, 1.0, 0.0, 0, 0, 0),
        (None, 1, None, None, None, None, 0, 0, 0),
    ],
    "category_scorecard": [
        ("Home", 3, 1, 1, 1, 4.0, 50.0, 10.0, 110, 40, 0.4),
        (None, 1, 0, 0, 0, None, None, None, 1, 60, 0.6),
    ],
    "category_price_band_totals": [
        ("cell", "Home", "$10-25", 2, 1, 40),
        ("cell", "Home", "$100-250", 1, 0, None),
        ("cell", None, "$500+", 1, 0, 60),
        ("category", "Home", None, 3, 1, 40),
        ("category", None, None, 1, 0, 60),
        ("band", None, "$10-25", 2, 1, 40),
        ("band", None, "$100-250", 1, 0, None),
        ("band", None, "$500+", 1, 0, 60),
        ("all", None, None, 4, 1, 100),
    ],
    "price_position_in_category": [
        ("A", "Home", 10.0, 50.0, 0.2, 0, 0.0),
        ("B", "Home", 10.0, 50.0, 0.2, 0, 0.0),
        ("C", "Home", 130.0, 50.0, 2.6, 2, 2 / 3),
    ],
    "bestseller_title_words": [("red", 1, 1, 1.0, 3.0), ("mug", 2, 1, 0.5, 1.5)],
    "bestseller_vs_rest": [
        (1, 1, 1 / 3, 5.0, 100.0, 10.0, 30.0, 50.0),
        (0, 2, 2 / 3, 3.5, 10.0, 70.0, 10.0, 0.0),
    ],
    "bestseller_trend_weekly": [
        (date(2024, 2, 5), None, 2, 2, 1.0, None),
        (date(2024, 2, 12), None, 2, 1, 0.5, -1),
    ],
    "price_changes": [(2, "A", datetime(2024, 2, 11), 10.0, 8.0, -20.0)],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    raw_rows = [
        {"row_id": row_id, **dict(zip(PRODUCTS_SCHEMA, row))}
        for row_id, row in enumerate(SCRAPED)
    ]
    update_columns = ("update_id", "asin", "scraped_at", "price", "is_best_seller")
    updates = [
        (update_id, asin, datetime(2024, 2, day), *rest)
        for update_id, asin, day, *rest in UPDATES
    ]
    add_parquet_files(
        data_dir, "products", [dict(zip(PRODUCTS_SCHEMA, row)) for row in CATALOGUE]
    )
    add_parquet_files(data_dir, "raw_products", raw_rows)
    add_parquet_files(data_dir, "export_lines", make_export_lines(EXPORT))
    add_parquet_files(
        data_dir, "product_updates", [dict(zip(update_columns, row)) for row in updates]
    )
    return lambda name: discover_queries()[name](spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert_same_rows(run(name).collect(), EXPECTED[name])


def test_feature_correlations(run):
    correlations = {row[:2]: row[2:] for row in run("feature_correlations").collect()}
    assert len(correlations) == 21
    assert correlations["price", "stars"] == pytest.approx((3, -(3**0.5) / 2))
    assert correlations["is_best_seller", "price"] == pytest.approx((3, -0.5))
    assert correlations["reviews", "stars"] == pytest.approx((2, 1))
    assert correlations["price", "reviews"] == (2, None)


def test_weekly_feature_drift(run):
    rows = run("feature_drift_weekly").collect()
    drift_metrics = {(row.week_start.day, row.feature): row[2:] for row in rows}
    assert len(drift_metrics) == 10
    assert drift_metrics[5, "price"] == (3, 2, 0, 1)
    assert drift_metrics[12, "price"] == (3, 2, 0, 0.5)
    assert drift_metrics[12, "discount_percent"] == pytest.approx((3, 2, 0, 1 / 3))
    assert drift_metrics[12, "stars"] == (3, 0, 2, None)


def test_stored_feature_report_is_replaced_on_rerun(spark, run, output):
    export_df = run("load_export_job")
    for df, expected_categories in [
        (export_df, ["Home", "Toys", ""]),
        (export_df.filter("asin = 'C'"), ["Toys"]),
    ]:
        df.createOrReplaceTempView("checked_export")
        report_df = publish_stored_feature_report(spark, "checked_export", output)
        records = read_csv_records(
            latest(output, "stored_features"), ",".join(report_df.columns)
        )
        assert [record[0] for record in records] == expected_categories
