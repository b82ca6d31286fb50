"""Read and write bucketed Parquet folders, which avoid a shuffle when joined on the bucket key.

Spark reads bucketing metadata only from its catalog. Folders are temporarily registered as
external tables, so no persistent metastore is required.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import parallelism

# Above this size, a table's deltas soon become too large to broadcast, so bucketing is worthwhile.
MAX_UNBUCKETED_ROWS = 50_000_000
ROWS_PER_BUCKET = 2_000_000


def choose_num_buckets(rows: DataFrame) -> int | None:
    """Return a bucket count for ``rows``, or None if the data is too small to need bucketing."""
    spark, row_count = rows.sparkSession, rows.count()
    if row_count <= MAX_UNBUCKETED_ROWS:
        return None
    # Spark still shuffles a table with fewer buckets than the other join side has partitions.
    target_buckets = max(math.ceil(row_count / ROWS_PER_BUCKET), parallelism(spark))
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def write_bucketed(rows: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Write ``rows`` to a new folder, bucketed by ``key`` with one file per bucket."""
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key)
    with _temporary_table(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=folder)


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read a folder written by ``write_bucketed``; ``key`` and ``buckets`` must match the write."""
    table_ddl = f"({schema}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION :folder",
            args={"folder": folder},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"shelfwise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
