"""Base classes for streaming jobs, providing checkpointing and exactly-once publishing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwise.session import default_settings
from shelfwise.sources.incremental import AppendOnlyTable
from shelfwise.sources.snapshots import Snapshot

# Per-product or per-update state outgrows the heap. RocksDB keeps it on local disk, and each batch
# writes only its changelog to the checkpoint.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that maintains a table under ``root``, on storage shared by all executors.

    The checkpoint is also stored under ``root``, so a job restarted with the same root resumes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed batch. Safe to call while the stream runs."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start with a trigger ``interval`` such as '1 minute'; by default, run until caught up."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(self.spark, _LARGE_STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.start(stream).awaitTermination()
        return self.read()


class TableJob(StreamingJob):
    """A job that publishes every batch exactly once, as a single commit to ``table``."""

    def __init__(
        self, spark: SparkSession, root: str, table: AppendOnlyTable | Snapshot
    ):
        super().__init__(spark, root)
        self._table = table

    def read(self) -> DataFrame:
        return self._table.read()

    def _on_stream(self, stream: DataFrame) -> DataFrame:
        """Apply transformations that may be stateful; aggregations emit only the changed rows."""
        return stream

    def _on_batch(self, batch_df: DataFrame) -> DataFrame:
        """Apply stateless transformations to a single micro-batch."""
        return batch_df

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._on_stream(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._publish)
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._table.output.latest()
        last_published_id = version.notes["batch_id"] if version else -1
        if batch_id == last_published_id + 1:
            self._table.add(self._on_batch(batch_df), batch_id=batch_id)
        elif batch_id == last_published_id:
            # Spark stopped between publishing and committing its checkpoint. Run the replayed
            # batch against the noop sink, because state is only saved when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The table under {self.root} ends at batch {last_published_id}, "
                f"but its checkpoint continues with batch {batch_id}"
            )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a non-null integer ``key``, emitting each key in the first batch that has it.

    The state holds only the keys. Each task drops duplicates before the shuffle, so a frequently
    redelivered row does not cause skew. There is no watermark, since a redelivery may arrive at
    any time.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
