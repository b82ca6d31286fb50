"""Skew-resistant ranking, running totals and lag.

A standard window sends each group to a single task, which fails when one category or product
holds a third of the table. These operators range-partition rows evenly by sort order, so a large
group spans many partitions. Windows run within each partition, and cross-partition state is
broadcast as a summary of at most two rows per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from shelfwise.functions.numbers import null_to_zero
from shelfwise.operators.joins import join_null_safe
from shelfwise.sources.scratch import checkpoint

_PARTITION_ID_COLUMN = "_slice"
_GLOBAL_GROUP_COLUMN = "_whole_table"


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``; each task emits at most ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their rank within the group in ``place``."""
    # Up to this threshold Spark applies the limit before the shuffle, so no task gets a full group.
    threshold_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n <= int(df.sparkSession.conf.get(threshold_key)):
        row_number = F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*order_by)
        )
        ranked = df.withColumn("place", row_number)
    else:
        ranked = with_row_number(df, group_by, order_by)
    return ranked.filter(col("place") <= n).withColumn(
        "place", col("place").cast("int")
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group."""
    counted = with_running_totals(df, group_by, order_by, _rows=lit(1))
    return counted.select(*df.columns, (col("_rows_before") + 1).alias("place"))


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column | str,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each named measure.

    The first sums the measure over the group's preceding rows, the second over the whole group.
    An empty ``group_by`` means the whole table. ``order_by`` must be unique within each group.
    """
    group_by = group_by or [_GLOBAL_GROUP_COLUMN]
    partitioned, num_partitions = _range_partition(df, group_by, order_by)

    partition_window = Window.partitionBy(_PARTITION_ID_COLUMN, *group_by)
    preceding_window = _preceding_rows_window(
        [_PARTITION_ID_COLUMN, *group_by], order_by
    )
    totals = {}
    for name, measure in measures.items():
        totals[f"{name}_before"] = null_to_zero(F.sum(measure).over(preceding_window))
        totals[f"{name}_total"] = F.sum(measure).over(partition_window)

    repartitioned = partitioned.repartitionById(num_partitions, _PARTITION_ID_COLUMN)
    if num_partitions > 1:
        offsets = broadcast(_compute_partition_offsets(partitioned, group_by, measures))
        repartitioned = join_null_safe(
            repartitioned, offsets, [_PARTITION_ID_COLUMN, *group_by], "left"
        )
        for name in measures:
            totals[f"{name}_before"] += null_to_zero(f"{name}_before")
            totals[f"{name}_total"] = coalesce(f"{name}_total", totals[f"{name}_total"])
    return repartitioned.select(
        *df.columns, *[total.alias(name) for name, total in totals.items()]
    )


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col``, or null for a group's first row.

    ``order_by`` is ascending and must be unique within each group.
    """
    partitioned, num_partitions = _range_partition(df, group_by, order_by)

    last_row = max_by(
        struct(*group_by, col(value_col).alias(output_col)),
        struct(*group_by, *order_by),
    )
    last_rows = partitioned.groupBy(_GLOBAL_GROUP_COLUMN, _PARTITION_ID_COLUMN).agg(
        last_row.alias("last_row")
    )
    next_partition_id = lead(_PARTITION_ID_COLUMN).over(
        Window.partitionBy(_GLOBAL_GROUP_COLUMN).orderBy(_PARTITION_ID_COLUMN)
    )
    boundary_values = last_rows.select(
        next_partition_id.alias(_PARTITION_ID_COLUMN), "last_row.*"
    )

    partition_window = Window.partitionBy(_PARTITION_ID_COLUMN, *group_by).orderBy(
        *order_by
    )
    is_first_row = F.row_number().over(partition_window) == 1
    lag_value = when(is_first_row, col(output_col)).otherwise(
        lag(value_col).over(partition_window)
    )
    repartitioned = partitioned.repartitionById(num_partitions, _PARTITION_ID_COLUMN)
    joined = join_null_safe(
        repartitioned,
        broadcast(boundary_values),
        [_PARTITION_ID_COLUMN, *group_by],
        "left",
    )
    return joined.select(*df.columns, lag_value.alias(output_col))


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``lower_median`` and ``upper_median`` per group.

    The two can differ for an even count. Groups with only null values are omitted.
    """
    cumulative = _compute_cumulative_counts(df, group_by, value_col)
    count_below = col("values_before")
    total = col("values_total")
    count_above = total - count_below - col("count")
    median_rows = cumulative.filter(
        (2 * count_below <= total) & (2 * count_above <= total)
    )
    return median_rows.groupBy(*group_by).agg(
        F.min(value_col).alias("lower_median"), F.max(value_col).alias("upper_median")
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute exact ``quantiles`` per group.

    Each quantile is the smallest value whose cumulative share reaches the given probability.
    Groups with only null values are omitted.
    """
    cumulative_share = (col("values_before") + col("count")) / col("values_total")
    cdf = _compute_cumulative_counts(df, group_by, value_col).withColumn(
        "reached", cumulative_share
    )
    quantiles = [
        F.min(when(col("reached") >= p, col(value_col))) for p in probabilities
    ]
    return cdf.groupBy(*group_by).agg(array(*quantiles).alias("quantiles"))


def _compute_cumulative_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute cumulative value counts per group, shuffling and sorting only distinct values."""
    counts = df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    return with_running_totals(counts, group_by, [value_col], values="count")


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return range-partitioned rows with their partition ID, and the size-based partition count.

    Range boundaries come from a sample, so the result is checkpointed: every later step, and
    every retry after a lost executor, must see the same partitions.
    """
    partitioned = df.withColumn(_GLOBAL_GROUP_COLUMN, lit(True)).repartitionByRange(
        *group_by, *order_by
    )
    checkpointed = checkpoint(
        partitioned.withColumn(_PARTITION_ID_COLUMN, spark_partition_id())
    )
    return checkpointed, max(checkpointed.rdd.getNumPartitions(), 1)


def _preceding_rows_window(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_partition_offsets(
    partitioned: DataFrame,
    group_by: Sequence[str],
    measures: Mapping[str, Column | str],
) -> DataFrame:
    """Compute sums over preceding partitions and overall totals for groups that span partitions.

    Only a partition's first and last group can span partitions, which bounds the result size.
    """
    partition_sums = partitioned.groupBy(_PARTITION_ID_COLUMN, *group_by).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    group_window = Window.partitionBy(*group_by)
    preceding_window = _preceding_rows_window(group_by, [_PARTITION_ID_COLUMN])
    return partition_sums.select(
        _PARTITION_ID_COLUMN,
        *group_by,
        count("*").over(group_window).alias("_slices"),
        *[
            F.sum(name).over(preceding_window).alias(f"{name}_before")
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    ).filter(col("_slices") > 1)
