"""Test that extreme numeric values do not cause job failures. The values are synthetic."""

from datetime import datetime

import pytest

from shelfwise.operators.demand import demand_ranking
from shelfwise.plans.live_totals import CategoryReport
from shelfwise.queries import discover_queries
from shelfwise.sources.schemas import SCRAPE_COLUMNS
from tests.helpers import add_parquet_files, make_export_lines, table, collect_tuples

HUGE_NUMBER_TEXT = "1e2147483647"
SCRAPED_ROW = [
    "P1",
    "t",
    "i",
    "u",
    "4",
    HUGE_NUMBER_TEXT,
    "2",
    "3",
    "Toys",
    "1",
    HUGE_NUMBER_TEXT,
]
PURCHASES = {
    "fits": ["9e18", "9e18", "-9e18", HUGE_NUMBER_TEXT],
    "overflows": ["9e18", "9e18"],
}
EXPECTED_TOTALS = [("fits", 9 * 10**18), ("overflows", None)]


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("extreme")
    lines = [
        f"P,t,4,9e18,2,3,{name},1,{n},0,0,0"
        for name in PURCHASES
        for n in PURCHASES[name]
    ]
    record = {
        "record_id": 1,
        "file_name": "a.csv",
        "record_text": ",".join(SCRAPED_ROW),
    }
    units = [("fits", 9), ("fits", 9), ("fits", -9), ("overflows", 9), ("overflows", 9)]
    products = [
        {"category_name": name, "bought_in_last_month": n * 10**18} for name, n in units
    ]
    add_parquet_files(data_dir, "products", products)
    add_parquet_files(data_dir, "scrape_records", [record])
    add_parquet_files(
        data_dir,
        "raw_products",
        [{"row_id": 1, **dict(zip(SCRAPE_COLUMNS, SCRAPED_ROW))}],
    )
    return add_parquet_files(data_dir, "export_lines", make_export_lines(lines))


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("safe_cast_products", "reviews bought_in_last_month", [(None, None)]),
        ("fill_missing_values", "reviews reviews_filled", [(0, True)]),
        ("clean_products_job", "reviews bought_in_last_month", [(0, None)]),
        ("stream_clean_products", "reviews bought_in_last_month", [(0, None)]),
        ("catalog_end_to_end_job", "category_name total_units", [("Toys", None)]),
        ("category_demand_job", "category_name total_units", EXPECTED_TOTALS),
        ("stream_category_demand", "category_name total_units", EXPECTED_TOTALS),
        ("demand_reconciliation", "category_name line_units", EXPECTED_TOTALS),
        ("demand_by_category", "category_name total_units", EXPECTED_TOTALS),
        ("catalog_exploration_job", "product_count", [(6,)]),
    ],
)
def test_queries_handle_huge_exponents_and_totals(
    spark, extreme_dir, name, columns, expected
):
    result_df = discover_queries()[name](spark, extreme_dir)
    assert sorted(collect_tuples(result_df.select(*columns.split()))) == expected


def test_subtotal_is_null_on_overflow(spark, extreme_dir):
    totals_df = discover_queries()["category_price_band_totals"](spark, extreme_dir)
    subtotals_df = totals_df.filter("group_level IN ('category', 'all')")[
        "category_name", "total_units"
    ]
    assert dict(collect_tuples(subtotals_df)) == dict([*EXPECTED_TOTALS, (None, None)])


def make_products_with_sales(*quintillions):
    units = [n * 10**18 for n in quintillions]
    return [
        {"asin": f"P{n}", "bought_in_last_month": units_sold}
        for n, units_sold in enumerate(units)
    ]


def test_running_share_stays_correct_when_running_units_overflow(spark):
    ranked_df = demand_ranking(
        table(spark, "products", make_products_with_sales(2, 9, 9))
    )
    actual = sorted(
        collect_tuples(ranked_df["place", "asin", "running_units", "running_share"])
    )
    assert actual == [
        (1, "P1", 9 * 10**18, 0.45),
        (2, "P2", None, 0.9),
        (3, "P0", None, 1.0),
    ]


def test_incremental_refresh_restores_exact_total_after_overflow(spark, output):
    report = CategoryReport.create(
        table(spark, "products", make_products_with_sales(9, 9)), output
    )
    assert collect_tuples(report.read()["total_units", "unit_change"]) == [(None, 0)]

    update = {"update_id": 1, "scraped_at": datetime(2024, 3, 1), "asin": "P0"}
    report.apply(
        table(spark, "product_updates", [update | {"bought_in_last_month": 1}])
    )
    expected = [(9 * 10**18 + 1, 1 - 9 * 10**18)]
    assert collect_tuples(report.read()["total_units", "unit_change"]) == expected
