"""Intermediate results in shared scratch storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import default_settings
from shelfwise.sources.hadoop import get_file_system, hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A task sorts the rows of a partitioned write, unless it needs fewer open files than this.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shelfwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory, preserving their partitioning."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in the scratch directory for the duration of the block.

    Prefer this to ``checkpoint`` for large DataFrames that later steps join or read only a few
    columns of: the planner then knows the actual size when deciding whether to broadcast. The
    write fails if the path exists, so cleanup only ever deletes the directory created here.

    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_path(spark, "stage")
    staged_df = write_parquet(rows, staging_path, partition_by)
    try:
        yield staged_df
    finally:
        get_file_system(spark, staging_path).delete(
            hadoop_path(spark, staging_path), True
        )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new directory and read them back, with partition columns last."""
    if partition_by:
        with default_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            rows.write.partitionBy(*partition_by).parquet(path)
    else:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
