"""Test atomic publishing and incremental tables that write each batch to a new directory."""

import random
from collections import Counter
from pathlib import Path

import pytest

from shelfwise.sources import bucketed
from shelfwise.sources.incremental import AppendOnlyTable, UpsertTable, AdditiveTable
from shelfwise.sources.outputs import Output
from tests.helpers import (
    NO_AUTOMATIC_BROADCAST,
    assert_same_rows,
    create_df,
    settings,
    collect_tuples,
)

SCHEMA = "key string, amount bigint"


def publish_numbers(spark, output, row_count):
    with Output(spark, output).publish(rows=row_count) as version:
        spark.range(row_count).write.parquet(version.path("numbers"))
    return version


def generate_changes():
    """Generate a large initial batch, small batches that compact together, then more large ones."""
    rng = random.Random(3)
    keys = [None, "", *[f"k{number}" for number in range(120)]]
    key_batches = [
        keys[:100],
        keys[:2],
        keys[:1],
        keys[1:3],
        [],
        keys[50:],
        keys[:40],
        keys[:1],
    ]
    return [
        [(key, rng.randrange(-9, 99)) for key in batch_keys]
        for batch_keys in key_batches
    ]


def test_no_current_version_before_first_publish(spark, output):
    assert Output(spark, output).latest() is None
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        Output(spark, output).current()


def test_new_version_supersedes_old_version_without_deleting_it(spark, output):
    reader = Output(spark, output)
    old_version = publish_numbers(spark, output, 3)
    assert reader.current() == old_version
    new_version = publish_numbers(spark, output, 5)

    assert reader.current() == Output(spark, output).current() == new_version
    assert new_version.notes == {"rows": 5}
    assert spark.read.parquet(*new_version.paths("numbers")).count() == 5
    assert spark.read.parquet(old_version.path("numbers")).count() == 3


def test_interrupted_publish_is_not_committed(spark, output):
    old_version = publish_numbers(spark, output, 3)
    with pytest.raises(KeyboardInterrupt), Output(
        spark, output
    ).publish() as pending_version:
        spark.range(9).write.parquet(pending_version.path("numbers"))
        raise KeyboardInterrupt
    assert Output(spark, output).current() == old_version


def test_concurrent_publish_rejects_second_commit(spark, output):
    with pytest.raises(FileExistsError, match="Another writer"), Output(
        spark, output
    ).publish():
        committed_version = publish_numbers(spark, output, 3)
    assert Output(spark, output).current() == committed_version


def test_superseded_lists_only_replaced_directories(spark, output):
    old_version = publish_numbers(spark, output, 1)
    publish_numbers(spark, output, 2)
    (Path(output) / "v1-notes").mkdir()
    with Output(spark, output).publish() as pending_version:
        spark.range(1).write.parquet(pending_version.path("numbers"))
        assert Output(spark, output).superseded() == [
            f"{old_version.root}/{old_version.folders[0]}"
        ]


def test_upsert_table_keeps_latest_value_per_key(spark, output):
    table = UpsertTable(spark, output, "key", max_folders=3)
    expected = {}
    base_dirs = []
    for batch in generate_changes():
        version = table.add(create_df(spark, SCHEMA, batch))
        expected.update(batch)
        base_dirs.append(version.folders[0])
        assert len(version.folders) <= 3
        assert_same_rows(table.read().collect(), expected.items())
    assert len(set(base_dirs[:5])) == 1, "small changes must not rewrite the table"
    assert base_dirs[-1] != base_dirs[0]


def test_upsert_table_is_bucketed_above_row_threshold(spark, output, monkeypatch):
    monkeypatch.setattr(bucketed, "MAX_UNBUCKETED_ROWS", 110)
    table = UpsertTable(spark, output, "key", max_folders=3)
    expected = {}
    buckets = []
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        for batch in generate_changes() + generate_changes()[1:5]:
            buckets.append(
                table.add(create_df(spark, SCHEMA, batch)).notes.get("buckets")
            )
            expected.update(batch)
            assert_same_rows(table.read().collect(), expected.items())
    assert buckets[0] is None
    assert all(buckets[-5:])


def test_additive_table_sums_values_per_key(spark, output):
    table = AdditiveTable(spark, output, ["key"], max_folders=3)
    expected = Counter()
    for batch in generate_changes():
        table.add(create_df(spark, SCHEMA, batch))
        expected.update(dict(batch))
        assert_same_rows(table.read().collect(), expected.items())


def test_append_only_table_keeps_all_rows(spark, output):
    table = AppendOnlyTable(spark, output, max_folders=3)
    for batch in generate_changes():
        table.add(create_df(spark, SCHEMA, batch))
    assert Counter(collect_tuples(table.read())) == Counter(
        row for batch_rows in generate_changes() for row in batch_rows
    )
