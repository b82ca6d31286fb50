"""Merge-on-read tables that support incremental writes without a full rewrite.

Each batch is published as a new Parquet delta folder, so write cost depends only on batch size.
Reads merge the folders by unioning them, keeping the latest row per key, or summing per group.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from shelfwise.sources.bucketed import choose_num_buckets, read_bucketed, write_bucketed
from shelfwise.sources.outputs import Output, Version
from shelfwise.sources.schemas import to_ddl

# To keep reads cheap, deltas are compacted into one folder at MAX_FOLDERS. The base (first) folder
# is usually by far the largest, so it is included only if deltas reach COMPACTION_RATIO of its rows.
MAX_FOLDERS = 16
COMPACTION_RATIO = 0.1

_DATASET_NAME = "rows"
_VERSION_COLUMN = "_version"


class AppendOnlyTable:
    """A versioned table that retains every appended row."""

    def __init__(self, spark: SparkSession, root: str, max_folders: int = MAX_FOLDERS):
        self.output = Output(spark, root)
        self._spark = spark
        self._max_folders = max_folders

    def read(self) -> DataFrame:
        """Read the latest published version of the table."""
        version = self.output.current()
        folders = version.paths(_DATASET_NAME)
        read_fn = self._scan if len(folders) == 1 else self._combine
        return read_fn(version, folders).drop(_VERSION_COLUMN)

    def add(self, rows: DataFrame, **notes: Any) -> Version:
        """Atomically publish ``rows`` as a single batch.

        The ``notes`` metadata persists in the manifest until a later batch overwrites it.
        """
        with self.adding(rows, **notes) as staged:
            return staged

    @contextmanager
    def adding(self, rows: DataFrame, **notes: Any) -> Iterator[Version]:
        """Like ``add``, but yield the staged version so extra writes are published with it."""
        previous = self.output.latest() or Version(self.output.root, 0, [])
        notes = {
            **previous.notes,
            **notes,
            "schema": to_ddl({**dict(rows.dtypes), _VERSION_COLUMN: "int"}),
        }
        num_retained = self._folders_to_keep(previous)
        folders_to_compact = previous.paths(_DATASET_NAME)[num_retained:]
        if folders_to_compact and num_retained == 0:
            notes |= self._layout(self._scan(previous, folders_to_compact))
        with self.output.publish(keep=num_retained, **notes) as staged:
            version_number = lit(staged.number)
            if folders_to_compact:
                self._write(
                    rows.withColumn(_VERSION_COLUMN, version_number), staged, "incoming"
                )
                rows = self._combine(
                    previous, [*folders_to_compact, staged.path("incoming")]
                )
            self._write(
                rows.withColumn(_VERSION_COLUMN, version_number), staged, _DATASET_NAME
            )
            yield staged

    def _combine(self, version: Version, folders: Sequence[str]) -> DataFrame:
        """Merge two or more folders, ordered oldest first."""
        return self._scan(version, folders)

    def _layout(self, rows: DataFrame) -> dict[str, Any]:
        """Return storage layout metadata for a base folder about the size of ``rows``."""
        return {}

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(version.notes["schema"]).parquet(*folders)

    def _write(self, rows: DataFrame, staged: Version, dataset_name: str) -> None:
        rows.write.parquet(staged.path(dataset_name))

    def _folders_to_keep(self, version: Version) -> int:
        folders = version.paths(_DATASET_NAME)
        if len(folders) < self._max_folders:
            return len(folders)
        base_row_count = self._scan(version, folders[:1]).count()
        delta_row_count = self._scan(version, folders[1:]).count()
        return 1 if delta_row_count < COMPACTION_RATIO * base_row_count else 0


class UpsertTable(AppendOnlyTable):
    """A table that upserts by ``key``, including null. Keys must be unique within a batch.

    A large base folder is bucketed by the key, so joins on that key shuffle only the deltas.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, max_folders: int = MAX_FOLDERS
    ):
        super().__init__(spark, root, max_folders)
        self._key = key

    def creating(self, rows: DataFrame) -> AbstractContextManager[Version]:
        """Like ``adding``, for a new table. Materialise or cache ``rows``, as it is counted first."""
        self.output.require_empty()
        return self.adding(rows, **self._layout(rows))

    def _layout(self, rows: DataFrame) -> dict[str, Any]:
        return {"buckets": choose_num_buckets(rows)}

    def _combine(self, version: Version, folders: Sequence[str]) -> DataFrame:
        """Return the latest row per key. Only deltas are aggregated; the base is anti-joined."""
        base_folder, *delta_folders = folders
        delta_df = self._scan(version, delta_folders)
        unchanged_df = self._without(
            version, base_folder, delta_df.select(col(self._key).alias("_changed"))
        )
        if len(delta_folders) > 1:
            value_columns = delta_df.drop(self._key).columns
            latest_exprs = [
                max_by(name, _VERSION_COLUMN).alias(name) for name in value_columns
            ]
            delta_df = delta_df.groupBy(self._key).agg(*latest_exprs)
        return unchanged_df.unionByName(delta_df)

    def _without(self, version: Version, folder: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows in ``folder`` whose key is not in ``keys_df["_changed"]``."""
        key = col(self._key)
        changed_key = col("_changed")
        df = self._scan(version, [folder])
        num_buckets = version.notes.get("buckets")
        if not num_buckets or folder != version.paths(_DATASET_NAME)[0]:
            return df.join(keys_df, key.eqNullSafe(changed_key), "left_anti")
        # A null-safe join cannot use bucketing, so handle the single null-key row separately.
        bucketed_df = read_bucketed(
            self._spark, folder, version.notes["schema"], self._key, num_buckets
        )
        non_null_key_df = bucketed_df.filter(key.isNotNull()).join(
            keys_df, key == changed_key, "left_anti"
        )
        null_changes_df = keys_df.filter(changed_key.isNull())
        null_key_df = df.filter(key.isNull()).join(
            null_changes_df, key.eqNullSafe(changed_key), "left_anti"
        )
        return non_null_key_df.unionByName(null_key_df)

    def _write(self, rows: DataFrame, staged: Version, dataset_name: str) -> None:
        is_base_folder = len(staged.folders) == 1 and dataset_name == _DATASET_NAME
        if is_base_folder and (num_buckets := staged.notes.get("buckets")):
            write_bucketed(rows, staged.path(dataset_name), self._key, num_buckets)
        else:
            super()._write(rows, staged, dataset_name)


class AdditiveTable(AppendOnlyTable):
    """A table that sums its value columns by ``group``. Groups must be unique within a batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        group: Sequence[str],
        max_folders: int = MAX_FOLDERS,
    ):
        super().__init__(spark, root, max_folders)
        self._group = group

    def _combine(self, version: Version, folders: Sequence[str]) -> DataFrame:
        subtotals_df = self._scan(version, folders).drop(_VERSION_COLUMN)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in subtotals_df.columns
            if name not in self._group
        ]
        return (
            subtotals_df.groupBy(*self._group)
            .agg(*sum_exprs)
            .select(*subtotals_df.columns)
        )
