"""Tests for CSV directories, catalog tables and scratch storage. Malformed files are synthetic."""

from types import SimpleNamespace

import pytest
from hypothesis import strategies as st
from shelfwise.sources import scratch, tables
from tests.helpers import collect_tuples

COLUMN_TYPES = {"first": "string", "id": "int", "amount": "double", "last": "string"}
SCHEMA = "first string, id int, amount double, last string"

edge_case_strings = st.none() | st.text(
    ' \t\r\n,"\\#\x00\x85 \ufeffa\U0001f381', max_size=5
)
amounts = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@pytest.mark.parametrize("column", ["id", "renamed"])
def test_register_table_updates_location_and_preserves_data(spark, tmp_path, column):
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    spark.range(2).write.parquet(old_path)
    spark.range(3).toDF(column).write.parquet(new_path)
    assert tables.register_table(spark, "repointed", old_path).count() == 2
    tables.register_table(spark, "repointed", new_path)
    assert spark.sql(f"SELECT count({column}) FROM repointed").first()[0] == 3
    assert spark.read.parquet(old_path).count() == 2


def test_register_table_rejects_table_not_published_by_library(spark, output):
    spark.range(2).write.saveAsTable("not_ours")
    spark.range(3).write.parquet(output)
    with pytest.raises(ValueError, match="not published by this library"):
        tables.register_table(spark, "not_ours", output)
    assert spark.table("not_ours").count() == 2


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_session_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.new_scratch_path(session, "stage").startswith(
        "hdfs:///shared/stage-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_stub_session(master, {}))
