"""Helpers for running NumPy code over DataFrame rows in size-bounded Arrow blocks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfwise.llm.memory import release_free_memory
from shelfwise.sources.shipping import ship_library

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 2**19

type Batches = Iterator[pa.RecordBatch]


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def balanced_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges totalling about ``target_size``; only a range's last item can overshoot."""
    if len(sizes):
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        split_points = np.flatnonzero(np.diff(offsets // target_size)) + 1
        yield from pairwise([0, *split_points.tolist(), len(sizes)])


def iter_blocks(
    batches: Batches, column: str = "text", target_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches into slices holding about ``target_bytes`` of ``column`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in balanced_ranges(sizes, target_bytes):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library to the executors first."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_free_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray]],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each block of rows; it must return a dict of column names to arrays."""

    def process_blocks(batches: Batches) -> Batches:
        for block in iter_blocks(batches, column):
            yield pa.record_batch(func(block))

    return map_batches(df, process_blocks, schema)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans two batches.

    Yields each batch with its group offsets. The caller is responsible for bounding group size.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        changes = [np.diff(rows[key].to_numpy()) != 0 for key in keys]
        offsets = np.append(0, np.flatnonzero(np.any(changes, axis=0)) + 1)
        pending = rows.slice(offsets[-1])
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
    if pending is not None:
        yield pending, np.array([0, len(pending)])
