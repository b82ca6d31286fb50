"""Tests for the physical plan properties that let queries scale to very large tables."""

import re

import pytest

from shelfwise.queries import discover_queries


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain_query(name, mode="simple"):
        discover_queries()[name](spark, odd_dir).explain(mode)
        return capsys.readouterr().out

    return explain_query


def get_plan_before_first_shuffle(plan):
    return plan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("premium_products", "GreaterThan(price,100.0)"),
        ("top_rated_products", "GreaterThanOrEqual(reviews,100)"),
        ("bestseller_products", "EqualTo(is_best_seller,1)"),
        ("bestsellers_by_category", "EqualTo(is_best_seller,1)"),
        ("well_rated_under_50", "LessThan(price,50.0)"),
        ("price_tier_products", "Or(LessThan(price,20.0),GreaterThan(price,200.0))"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    (filters,) = re.findall(r"PushedFilters: .*", plan_of(name, "formatted"))
    assert pushed in filters


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("avg_rating_by_category", {"stars", "category_name"}),
        ("demand_by_category", {"bought_in_last_month", "category_name"}),
        ("top_categories_by_products", {"category_name"}),
        ("price_distribution", {"price"}),
        ("top_title_words", {"title"}),
        ("export_number_audit", {"line_text"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(plan_of, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name, "formatted"))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "name",
    [
        "parse_scrape_records",
        "safe_cast_products",
        "normalize_product_text",
        "derive_product_features",
        "list_discounts",
        "title_words",
        "train_test_split",
        "scaled_feature_vectors",
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    ("name", "reducing_step"),
    [
        ("dedup_products_keep_first", "partial_min_by"),
        ("duplicate_conflicts", "partial_count"),
        ("bestseller_trend_weekly", "partial_max_by"),
        ("top_words_per_category", "partial_count"),
        ("top_reviewed_per_category", "WindowGroupLimit"),
        ("approx_price_quantiles", "partial_percentile_approx"),
    ],
)
def test_skewed_keys_are_reduced_before_first_shuffle(plan_of, name, reducing_step):
    assert reducing_step in get_plan_before_first_shuffle(plan_of(name))


@pytest.mark.parametrize(
    "name", ["top_reviewed_products", "top_title_words", "top_categories_by_reviews"]
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert not re.search("rangepartitioning|SinglePartition", plan)


@pytest.mark.parametrize("name", ["parse_scrape_records", "export_number_audit"])
def test_records_are_split_only_once(plan_of, name):
    assert plan_of(name, "formatted").count("regexp_extract_all(concat(") == 1


@pytest.mark.parametrize(
    "name", ["approx_feature_medians", "approx_frequent_title_words"]
)
def test_sketches_preserve_scan_parallelism_and_merge_in_two_stages(plan_of, name):
    plan = plan_of(name)
    assert "Coalesce" not in plan
    assert plan.count("Exchange") == 2
    assert "partial_" in get_plan_before_first_shuffle(plan)
