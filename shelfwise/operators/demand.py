"""Demand (units sold): aggregation from export lines, reconciliation and product ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfwise.functions.csv_fields import field_text, split_fields
from shelfwise.functions.numbers import (
    null_to_zero,
    to_whole_number,
    whole_sum,
    widen_to_decimal,
)
from shelfwise.functions.text import strip
from shelfwise.operators.joins import join_null_safe
from shelfwise.operators.ordering import with_running_totals
from shelfwise.operators.parsing import (
    EXPORT_POSITIONS,
    parse_export_lines,
    with_computed_once,
)
from shelfwise.sources.schemas import HEADER_PREFIX


def compute_demand_from_lines(lines: DataFrame) -> DataFrame:
    """Aggregate ``total_units`` and ``line_count`` per category from raw export lines.

    A line is included if it has a category and a parseable purchase count, even if other fields
    are malformed. Each count is truncated before summing. Categories containing a tab are skipped
    because they cannot be written as TSV. A total that overflows 64 bits is null. Supports
    streaming DataFrames.
    """
    stripped = with_computed_once(lines, line=strip("line_text"))
    records = stripped.filter(~col("line").startswith(HEADER_PREFIX))
    raw_fields = records.select(split_fields("line").alias("fields")).select(
        field_text("fields", EXPORT_POSITIONS["category_name"]).alias("category"),
        field_text("fields", EXPORT_POSITIONS["bought_in_last_month"]).alias(
            "purchases"
        ),
    )
    sales = with_computed_once(
        raw_fields, category_name=strip("category"), units=to_whole_number("purchases")
    )
    category = col("category_name")
    valid_sales = sales.filter(
        (category != "") & ~category.contains("\t") & col("units").isNotNull()
    )
    return valid_sales.groupBy(category).agg(
        whole_sum("units").alias("total_units"), count("*").alias("line_count")
    )


def reconcile_demand(lines: DataFrame) -> DataFrame:
    """Compare demand from raw lines with the loaded table, which trims and rounds differently."""
    line_demand = compute_demand_from_lines(lines).select(
        "category_name", "line_count", col("total_units").alias("line_units")
    )
    table_demand = (
        parse_export_lines(lines)
        .groupBy("category_name")
        .agg(
            F.sum("bought_in_last_month").alias("table_units"),
            lit(True).alias("in_table"),
        )
    )
    difference = F.round(null_to_zero("table_units") - null_to_zero("line_units"), 3)
    status = (
        when(col("in_table").isNull(), "line_only")
        .when(col("line_count").isNull(), "table_only")
        .when(difference == 0, "equal")
        .otherwise("differs")
    )
    return join_null_safe(line_demand, table_demand, ["category_name"], "full").select(
        "category_name",
        "line_units",
        "table_units",
        difference.alias("difference"),
        status.alias("status"),
    )


def demand_ranking(products: DataFrame) -> DataFrame:
    """Rank products with sales by descending units sold, with their cumulative share of units.

    ``running_units`` is null once it overflows 64 bits; the share is still computed.
    """
    units = col("bought_in_last_month")
    sales = products.filter(units > 0).select("asin", units)
    ranked = with_running_totals(
        sales,
        [],
        [units.desc(), "asin"],
        products=lit(1),
        units=widen_to_decimal(units),
    )
    running_units = col("units_before") + units
    return ranked.select(
        *sales.columns,
        (col("products_before") + 1).alias("place"),
        running_units.try_cast("bigint").alias("running_units"),
        (running_units.cast("double") / col("units_total")).alias("running_share"),
    )
