"""Helpers for Parquet input tables, session catalog tables and small literal DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from shelfwise.sources.schemas import TABLE_SCHEMAS, to_ddl

MAX_BYTES_PER_BATCH = 64 * 2**30

# By default Spark silently skips an incoming file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"

_TABLE_OWNER_MARKER = "Published by shelfwise"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the five input tables with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read one of the input tables as a file stream."""
    # The file source accepts a directory or a glob but not a single file, hence the braces.
    return stream_files(
        spark, table_path(data_dir, f"{{{name}}}"), name, max_bytes_per_batch
    )


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files with the schema of ``table``, reading any backlog in bounded batches."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of literals, e.g. model weights, without starting Python workers."""
    row_array = array(*[struct(*map(lit, row)) for row in rows])
    typed_array = row_array.cast(f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType | None = None
) -> DataFrame:
    """Point the catalog table ``name`` at a Parquet directory, creating the table if needed.

    The table is external, so changing its location touches no data, and it stays available unless
    its schema changes. A table not created by this library is left as is and raises ValueError.
    """
    schema = schema or spark.read.parquet(path).schema
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).description != _TABLE_OWNER_MARKER:
            raise ValueError(
                f"{name} already exists and was not published by this library"
            )
        if spark.table(name).schema.simpleString() == schema.simpleString():
            set_location_sql = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder"
            spark.sql(set_location_sql, args={"name": name, "folder": path})
            return spark.table(name)
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    return spark.catalog.createTable(name, path, "parquet", schema, _TABLE_OWNER_MARKER)
