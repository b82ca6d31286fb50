"""Test ranks, running totals and medians across partitions against plain Python references."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from shelfwise.operators import ordering
from tests.helpers import assert_same_rows, create_df, settings, collect_tuples

SCHEMA = "team string, id int, amount int"


@pytest.fixture(params=[0, 1, 5, 600], ids="{} rows".format)
def rows(request):
    """Generate unsorted rows with a hot key (about a third), a null key and many small groups."""
    rng = random.Random(request.param)
    teams = ["hot"] * 25 + [None] * 10 + [f"t{number}" for number in range(40)]
    ids = rng.sample(range(10_000), request.param)
    return [(rng.choice(teams), n, rng.choice([None, -3, 0, 1, 1, 8])) for n in ids]


def group_by_team(rows):
    rows_by_team = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        rows_by_team[row[0]].append(row)
    return rows_by_team


def test_running_totals_per_group(spark, rows):
    expected = []
    for group_rows in group_by_team(rows).values():
        non_null_amounts = [amount for *_, amount in group_rows if amount is not None]
        preceding_total = 0
        for row in group_rows:
            expected.append(
                (
                    *row,
                    preceding_total,
                    sum(non_null_amounts) if non_null_amounts else None,
                )
            )
            preceding_total += row[2] or 0
    result_df = ordering.with_running_totals(
        create_df(spark, SCHEMA, rows), ["team"], ["id"], n="amount"
    )
    assert_same_rows(result_df.collect(), expected)


def test_global_row_number_descending(spark, rows):
    sorted_rows = sorted(rows, key=lambda row: -row[1])
    result_df = ordering.with_row_number(
        create_df(spark, SCHEMA, rows), [], [desc("id")]
    )
    assert_same_rows(
        result_df.collect(),
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )


def test_lag_crosses_partitions_but_not_groups(spark, rows):
    expected = [
        (*row, group_rows[index - 1][2] if index else None)
        for group_rows in group_by_team(rows).values()
        for index, row in enumerate(group_rows)
    ]
    result_df = ordering.with_lag(
        create_df(spark, SCHEMA, rows), ["team"], ["id"], "amount", "last"
    )
    assert_same_rows(result_df.collect(), expected)


def test_exact_medians_per_group(spark, rows):
    expected = [
        (
            team,
            statistics.median_low(non_null_amounts),
            statistics.median_high(non_null_amounts),
        )
        for team, group_rows in group_by_team(rows).items()
        if (
            non_null_amounts := [
                amount for *_, amount in group_rows if amount is not None
            ]
        )
    ]
    result_df = ordering.compute_exact_medians(
        create_df(spark, SCHEMA, rows), ["team"], "amount"
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("largest_pushed_limit", ["1000", "2"])
def test_top_n_per_group(spark, rows, largest_pushed_limit):
    expected = [
        (*row, row_number)
        for group_rows in group_by_team(rows).values()
        for row_number, row in enumerate(group_rows[:3], 1)
    ]
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": largest_pushed_limit}
    ):
        result_df = ordering.get_top_n_per_group(
            create_df(spark, SCHEMA, rows), ["team"], ["id"], 3
        )
        assert_same_rows(result_df.collect(), expected)


def test_large_group_is_distributed_across_partitions(spark):
    single_group_df = spark.range(40_000).withColumn("team", lit("hot"))
    ranked_df = ordering.with_row_number(single_group_df, ["team"], ["id"])
    partition_sizes = Counter(
        partition_id
        for _, partition_id in collect_tuples(
            ranked_df.select("place", spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) < 40_000 / 5
