"""Intermediate tables staged in the cluster's shared storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.hadoop import get_file_system, hadoop_path
from shelfwise.sources.scratch import new_scratch_path

_WRITE_SETTINGS = {
    # Clean up shuffle files when the write finishes instead of waiting for JVM garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held off-heap, and tasks process much smaller blocks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Limit the rows buffered per scan, since each row holds a full text or all of its shingles.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a temporary table that is deleted when the application exits."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "result")
    table = _write(df, path)
    get_file_system(spark, path).deleteOnExit(hadoop_path(spark, path))
    return table


class Workspace:
    """Context manager for temporary tables that are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folders: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a new temporary table in this workspace."""
        path = new_scratch_path(self._spark, "work")
        table = _write(df, path)
        self._own_folders.append(path)
        return table

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for path in self._own_folders:
            get_file_system(self._spark, path).delete(
                hadoop_path(self._spark, path), True
            )


def _write(df: DataFrame, path: str) -> DataFrame:
    with _use_write_settings(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _use_write_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    for name, value in _WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
