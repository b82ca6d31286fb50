"""Test that job steps scan only the staged rows they need."""

import re

import pytest

from shelfwise.ml.features import labelled_examples
from shelfwise.sources.scratch import staged
from tests.helpers import assert_same_rows, create_df, table
from tests.learnable import generate_learnable_products


@pytest.fixture
def products(spark):
    return table(spark, "products", generate_learnable_products(2000))


@pytest.fixture
def counts(spark, monkeypatch):
    """Record the result of every ``DataFrame.count`` call."""
    df_class = type(spark.range(0))
    original_count = df_class.count
    recorded_counts = []

    def count_and_record(df):
        recorded_counts.append(original_count(df))
        return recorded_counts[-1]

    monkeypatch.setattr(df_class, "count", count_and_record)
    return recorded_counts


def test_partitioned_staging_preserves_rows_and_session_config(spark):
    rows = [(number, part) for number in (1, 1, None) for part in ("a", "b", "c", None)]
    original_conf = spark.conf.getAll
    with staged(
        create_df(spark, "number int, part string", rows).coalesce(1), ["part"]
    ) as staged_df:
        assert_same_rows(staged_df.collect(), rows)
        assert spark.conf.getAll == original_conf
