"""Test that queries relying on intermediate data recover from the loss of all executors."""

import pytest

from shelfwise.queries import discover_queries
from tests.helpers import assert_matches_sql, get_reference_sql


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and drop cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    [
        "demand_ranking",
        "price_position_in_category",
        "price_changes",
        "encode_categories",
        "append_new_products",
    ],
)
def test_result_is_correct_after_executor_loss(spark, odd_dir, name):
    query = discover_queries()[name]
    result_df = query(spark, odd_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_matches_sql(result_df, get_reference_sql(query), odd_dir)
