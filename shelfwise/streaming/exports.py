"""Streaming jobs that process export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.operators.demand import compute_demand_from_lines
from shelfwise.operators.parsing import EXPORT_NUMBERS, parse_export_lines
from shelfwise.sources.schemas import EXPORT_COLUMNS, TABLE_SCHEMAS, to_ddl
from shelfwise.sources.snapshots import UpsertSnapshot
from shelfwise.streaming.base import StreamingJob, TableJob

_STORED_LINES_SCHEMA = {
    **TABLE_SCHEMAS["export_lines"],
    **{
        name: "double" if name in EXPORT_NUMBERS else "string"
        for name in EXPORT_COLUMNS
    },
    "is_best_seller": "boolean",
    "verdict": "string",
}


class ExportLoader(StreamingJob):
    """Appends valid lines to a typed table and quarantines malformed ones.

    Both outputs are partitions of one file sink, so each line is parsed once and a batch commits
    to both atomically. The job is stateless and needs no shuffle.
    """

    def read(self) -> DataFrame:
        return self._partition("accepted").select("line_id", *EXPORT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the lines that do not have exactly twelve fields, with their ID and file name."""
        return self._partition("quarantined").select(*TABLE_SCHEMAS["export_lines"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        is_malformed = col("malformed")
        validated_df = parse_export_lines(stream).withColumns(
            {
                "line_text": when(is_malformed, col("line_text")),
                "verdict": when(is_malformed, "quarantined").otherwise("accepted"),
            }
        )
        writer = validated_df.select(*_STORED_LINES_SCHEMA).writeStream.format(
            "parquet"
        )
        return writer.partitionBy("verdict").option("path", f"{self.root}/table")

    def _partition(self, verdict: str) -> DataFrame:
        lines_df = self.spark.read.schema(to_ddl(_STORED_LINES_SCHEMA)).parquet(
            f"{self.root}/table"
        )
        return lines_df.filter(col("verdict") == verdict)


class CategoryDemand(TableJob):
    """Maintains ``total_units`` and ``line_count`` per category with a streaming aggregation."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, UpsertSnapshot(spark, f"{root}/table", ["category_name"])
        )

    def _on_stream(self, stream: DataFrame) -> DataFrame:
        return compute_demand_from_lines(stream)
