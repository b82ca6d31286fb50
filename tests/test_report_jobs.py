"""Tests for report and exploration job outputs and SQL queries over the product catalog."""

import pytest

from shelfwise.operators.prices import count_products_by_price_point
from shelfwise.plans.reports import create_sql_view, explore_catalog, publish_reports
from shelfwise.queries import categories, discover_queries, prices, words
from shelfwise.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    read_csv_records,
    latest,
    list_part_files,
    read_published_rows,
    run_sql,
    get_reference_sql,
    table,
    collect_tuples,
)

SORTED_REPORTS = {
    "ratings": categories.avg_rating_by_category,
    "bestsellers": categories.bestsellers_by_category,
    "demand": categories.demand_by_category,
    "popularity": categories.popularity_vs_price_gap,
}


def assert_descending_with_nulls_last(values):
    non_null_values = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert values == non_null_values + [None] * (len(values) - len(non_null_values))


@pytest.mark.parametrize("query", SORTED_REPORTS.values())
def test_category_report_is_sorted_descending(spark, odd_dir, query):
    assert_descending_with_nulls_last(
        [row[1] for row in query(spark, odd_dir).collect()]
    )


def test_reports_publish_sorted_tables_and_dashboards_and_refresh_on_rerun(
    spark, odd_dir, output
):
    read_table(spark, odd_dir, "products").createOrReplaceTempView("shop")
    publish_reports(spark, "shop", output)
    for name, query in SORTED_REPORTS.items():
        assert_same_rows(
            spark.table(f"shop_{name}").collect(),
            run_sql(get_reference_sql(query), odd_dir),
        )
        assert_descending_with_nulls_last(
            [row[1] for row in read_published_rows(spark, output, name)]
        )
    bands = read_csv_records(
        latest(output, "dashboard/prices"), "price_segment,product_count"
    )
    assert {band: int(count) for band, count in bands} == dict(
        collect_tuples(spark.table("shop_prices"))
    )
    assert list_part_files(latest(output, "dashboard/demand"))

    table(spark, "products", [{"asin": "P1", "stars": 4.0}]).createOrReplaceTempView(
        "shop"
    )
    publish_reports(spark, "shop", output)
    assert collect_tuples(spark.table("shop_ratings")) == [(None, 4.0)]
    assert collect_tuples(spark.table("shop_bestsellers")) == []


def test_explore_catalog_publishes_all_outputs(spark, odd_dir, output):
    explore_catalog(read_table(spark, odd_dir, "products"), output)
    statements = {
        "commonest_words": words.TOP_TITLE_WORDS_SQL,
        "most_reviewed_categories": categories.TOP_CATEGORIES_BY_REVIEWS_SQL,
        "largest_categories": categories.TOP_CATEGORIES_BY_PRODUCTS_SQL,
        "lowest_prices": prices.CATEGORY_PRICE_LISTS_SQL,
    }
    for name, statement in statements.items():
        assert_same_rows(
            read_published_rows(spark, output, name), run_sql(statement, odd_dir)
        )
    ordered_sql = f"SELECT category_name FROM ({categories.DISTINCT_CATEGORIES_SQL}) ORDER BY place"
    assert read_published_rows(spark, output, "categories") == run_sql(
        ordered_sql, odd_dir
    )
    for name, row_count in {
        "title": 5,
        "discount": 5,
        "top_rated": 3,
        "tier": 5,
    }.items():
        assert len(read_published_rows(spark, output, f"{name}_preview")) == row_count


def test_sql_view_exposes_csv_header_names_and_derived_columns(spark):
    base_product = {
        "category_name": "Mugs",
        "stars": 4.0,
        "reviews": 3,
        "price": 6.0,
        "list_price": 8.0,
    }
    rows = [
        {"asin": f"P{flag}", "is_best_seller": flag, **base_product} for flag in (0, 1)
    ]
    create_sql_view(table(spark, "products", rows), "listings")
    result_df = spark.sql(
        """SELECT asin, categoryName, listPrice, popularity_score, discount_percent
           FROM listings WHERE isBestSeller = 1"""
    )
    assert collect_tuples(result_df) == [("P1", "Mugs", 8, 12, 25)]


def test_price_points_are_configurable(spark):
    products_df = table(
        spark, "products", [{"price": price} for price in (-1.0, 5.0, 5.0, 7.0, None)]
    )
    assert collect_tuples(count_products_by_price_point(products_df, [6, 5, 5])) == [
        (5, 2, 3),
        (6, 0, 3),
    ]
    with pytest.raises(ValueError, match="at least one price point"):
        count_products_by_price_point(products_df, [])


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("premium_products", "{} products are premium"),
        ("top_rated_products", "{} products are top rated"),
        ("bestseller_products", "{} products are best sellers"),
        ("well_rated_under_50", "{} products are well rated"),
        ("price_tier_products", "luxury products, {} together"),
        ("title_words", "hold {} words"),
    ],
)
def test_query_logs_row_count(spark, odd_dir, caplog, name, message):
    with caplog.at_level("INFO", "shelfwise"):
        result_df = discover_queries()[name](spark, odd_dir)
    assert message.format(result_df.count()) in caplog.text
