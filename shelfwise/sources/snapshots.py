"""Small snapshot tables, fully rewritten as one plain Parquet directory on every update."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from shelfwise.sources.outputs import Output, Version

_DATASET_NAME = "snapshot"


class Snapshot(ABC):
    """A table with one row per ``group`` key, including null. Keys must be unique in an update."""

    def __init__(self, spark: SparkSession, root: str, group: Sequence[str]):
        self.output = Output(spark, root)
        self._spark = spark
        self._group = group

    def read(self) -> DataFrame:
        """Read the latest published snapshot."""
        return self._spark.read.parquet(self.output.current().path(_DATASET_NAME))

    def add(self, df: DataFrame, **notes: Any) -> Version:
        """Merge ``df`` into the table and publish a new full snapshot."""
        merged_df = self._merge(self.read(), df) if self.output.latest() else df
        with self.output.publish(**notes) as draft:
            merged_df.write.parquet(draft.path(_DATASET_NAME))
        return draft

    @abstractmethod
    def _merge(self, current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the result of merging ``updates_df`` into ``current_df``."""


class UpsertSnapshot(Snapshot):
    """A snapshot that upserts incoming rows by key."""

    def _merge(self, current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        old_df = current_df.withColumn("_new", lit(False))
        new_df = updates_df.withColumn("_new", lit(True))
        latest_values = [
            max_by(name, "_new").alias(name)
            for name in current_df.drop(*self._group).columns
        ]
        return (
            old_df.unionByName(new_df)
            .groupBy(*self._group)
            .agg(*latest_values)
            .select(*current_df.columns)
        )


class AdditiveSnapshot(Snapshot):
    """A snapshot that merges incoming rows by summing the non-key columns per key."""

    def _merge(self, current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in current_df.drop(*self._group).columns
        ]
        return (
            current_df.unionByName(updates_df)
            .groupBy(*self._group)
            .agg(*sums)
            .select(*current_df.columns)
        )
