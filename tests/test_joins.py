"""Test null-safe joins and lookup joins on skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from shelfwise.operators.joins import BROADCAST_LIMIT_BYTES, join_lookup, join_null_safe
from tests.helpers import (
    NO_AUTOMATIC_BROADCAST,
    assert_same_rows,
    create_df,
    settings,
    collect_tuples,
)


def test_null_safe_full_join_matches_nulls_and_keeps_all_keys(spark):
    left_df = create_df(spark, "key string, a int", [(None, 1), ("left", 2), ("", 3)])
    right_df = create_df(spark, "key string, b int", [(None, 4), ("right", 5)])
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"], "full").collect(),
        [(None, 1, 4), ("left", 2, None), ("", 3, None), ("right", None, 5)],
    )


@pytest.mark.parametrize(
    "limit", [BROADCAST_LIMIT_BYTES, 0], ids=["small", "too large"]
)
def test_lookup_join_matches_all_rows_without_partition_skew(spark, limit):
    join_key = when(col("id") % 2 == 1, col("id").cast("string"))
    skewed_df = spark.range(0, 4000, numPartitions=8).withColumn("key", join_key)
    lookup_df = skewed_df.groupBy("key").agg(
        count("*").alias("rows"), F.max("id").alias("last")
    )
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], "rows", limit)
        actual = collect_tuples(joined_df.select("id", "last", spark_partition_id()))

    assert sorted(row[:2] for row in actual) == [
        (n, n if n % 2 else 3998) for n in range(4000)
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values()) <= 4000 / 8
    )
