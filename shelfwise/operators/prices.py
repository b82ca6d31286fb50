"""Price distributions: bands, price points, price lists and positions within a category."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    grouping_id,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from shelfwise.functions import products as rules
from shelfwise.functions.numbers import round_to_cents, whole_sum, sum_as_decimal
from shelfwise.operators.joins import join_lookup
from shelfwise.operators.ordering import (
    get_top_n_per_group,
    with_row_number,
    with_running_totals,
)

# Default price points: common retail prices in dollars.
PRICE_POINTS = (9.99, 24.99, 49.99, 99.99, 199.99, 499.99)


def price_distribution(products: DataFrame) -> DataFrame:
    """Count the products in each non-empty price band."""
    by_band = products.groupBy(rules.price_segment().alias("price_segment"))
    return by_band.agg(count("*").alias("product_count"))


def compute_price_band_totals(products: DataFrame) -> DataFrame:
    """Aggregate products, best sellers and units by category and price band, with all subtotals.

    The cube runs on pre-aggregated rows to avoid processing each product four times.
    """
    aggregated = products.groupBy(
        "category_name", rules.price_segment().alias("price_segment")
    ).agg(
        count("*").alias("product_count"),
        count_if(rules.is_bestseller()).alias("bestseller_count"),
        sum_as_decimal("bought_in_last_month").alias("total_units"),
    )
    group_level = get(
        lit(["cell", "category", "band", "all"]), grouping_id().cast("int")
    )
    totals = aggregated.cube("category_name", "price_segment").agg(
        group_level.alias("group_level"),
        *[F.sum(name).alias(name) for name in ("product_count", "bestseller_count")],
        whole_sum("total_units").alias("total_units"),
    )
    return totals.select("group_level", *aggregated.columns)


def count_products_by_price_point(
    products: DataFrame, price_points: Iterable[float] = PRICE_POINTS
) -> DataFrame:
    """Count products priced exactly at, and at or below, each of a short list of price points."""
    counts = [
        struct(
            lit(point).alias("price_point"),
            count_if(col("price") == point).alias("at_count"),
            count_if(col("price") <= point).alias("up_to_count"),
        )
        for point in sorted({float(point) for point in price_points})
    ]
    if not counts:
        raise ValueError("Name at least one price point")
    return products.agg(array(*counts).alias("counts")).select(inline("counts"))


def lowest_prices(products: DataFrame, n: int = 5) -> DataFrame:
    """Return each named category's ``n`` lowest prices, rounded to cents, with ``has_more``."""
    price_counts = (
        _select_listed_prices(products).groupBy("category_name", "price").count()
    )
    repeated_prices = array_repeat(
        round_to_cents(col("price")), least("count", lit(n)).cast("int")
    )
    lowest_prices = (
        get_top_n_per_group(price_counts, ["category_name"], ["price"], n)
        .groupBy("category_name")
        .agg(array_sort(flatten(collect_list(repeated_prices))).alias("prices"))
    )
    category_counts = price_counts.groupBy("category_name").agg(
        F.sum("count").alias("price_count")
    )
    return category_counts.join(lowest_prices, "category_name").select(
        "category_name",
        "price_count",
        F.slice("prices", 1, n).alias("lowest_prices"),
        (col("price_count") > n).alias("has_more"),
    )


def get_full_price_lists(products: DataFrame) -> DataFrame:
    """Return all prices per named category, rounded to cents, with ascending rank in ``place``.

    Uses rows rather than one array per category, since a large category would not fit in one task.
    """
    ranked = with_row_number(
        _select_listed_prices(products), ["category_name"], ["price", "asin"]
    )
    price = round_to_cents(col("price")).alias("price")
    return ranked.select("category_name", "place", "asin", price)


def compute_price_positions(products: DataFrame) -> DataFrame:
    """Compare each priced product with its category's mean and count cheaper products in it.

    Only the distinct prices in each category are ranked; the ranks are then joined to products.
    """
    priced = products.filter(col("price").isNotNull()).select(
        "asin", "category_name", "price"
    )
    running_totals = with_running_totals(
        priced.groupBy("category_name", "price").count(),
        ["category_name"],
        ["price"],
        products="count",
        dollars=col("price") * col("count"),
    )
    price_ranks = running_totals.select(
        "category_name",
        "price",
        "count",
        "products_before",
        "products_total",
        "dollars_total",
    )
    avg_price = col("dollars_total") / col("products_total")
    return join_lookup(
        priced, price_ranks, ["category_name", "price"], weight="count"
    ).select(
        *priced.columns,
        avg_price.alias("category_avg_price"),
        try_divide("price", avg_price).alias("price_ratio"),
        col("products_before").alias("cheaper_count"),
        (col("products_before") / col("products_total")).alias("cheaper_share"),
    )


def _select_listed_prices(products: DataFrame) -> DataFrame:
    listed = products.filter((col("category_name") != "") & col("price").isNotNull())
    return listed.select("category_name", "asin", "price")
