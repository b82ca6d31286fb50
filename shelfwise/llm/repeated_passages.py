"""Exact byte-level substring deduplication across the corpus.

A global suffix array would be many times the size of the corpus. However, suffixes can share a long
prefix only if their windows share an anchor, so the array can be partitioned by anchor:

1. Count anchors. Windows whose anchor occurs once are unique, which resolves most windows.
2. Split the text covered by the remaining windows into segments and shuffle them by anchor.
3. In each task, sort the segments' suffixes and find the windows in singleton buckets.

Every step emits the *unique* windows; the repeated windows are the complement. A unique window
belongs to one document, so even a passage shared by a third of the corpus is aggregated within each
task and never joined back to its documents. Hashes are used only for partitioning; duplicates are
confirmed by comparing bytes.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, array, col, collect_list, flatten

from shelfwise.llm.anchors import MAX_RUN_WINDOWS, find_anchor_runs
from shelfwise.llm.arrays import (
    to_binary_array,
    spans_to_binary_array,
    flatten_binary,
    segment_sums,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    span_indices,
    flatten_lists,
)
from shelfwise.llm.blocks import (
    BLOCK_BYTES,
    Batches,
    balanced_ranges,
    select_id_and_text,
    iter_blocks,
    map_batches,
    map_blocks,
    rebatch_by_group,
)
from shelfwise.llm.lookups import ROW_KEY, join_lookup, row_key, salted_join
from shelfwise.llm.staging import Workspace, materialise
from shelfwise.llm.suffix_buckets import bucket_pointers
from shelfwise.llm.words import Spans

_INITIAL_NGRAM_BYTES = 40
_SUFFIX_BATCH_SIZE = 2**15

# A run of windows is packed into one integer: its start offset, then this many bits for its count.
_COUNT_BITS = 16

_ROW_KEY_SCHEMA = "id_key long, text_key long"
_SEGMENTS_SCHEMA = (
    f"{_ROW_KEY_SCHEMA}, anchor long, start long, copies long, content binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    documents: DataFrame, window: int = 200, max_group_size: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never cross document boundaries. Each output row has ``doc_id``, ``n_bytes``, the
    maximal ``removed`` byte ranges (``start``, exclusive ``end``) and the ``kept`` bytes, which may
    contain partial UTF-8 characters.

    An anchor with more than ``max_group_size`` distinct segments is split using longer n-grams, up
    to the window size. This limits skew without dropping any data.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Every row is a
    separate document regardless of its id, which may be null, so duplicate rows count as repeats
    of each other. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < window <= MAX_RUN_WINDOWS // 2:
        raise ValueError(f"The window must have 1 to {MAX_RUN_WINDOWS // 2} bytes")
    texts = select_id_and_text(documents).select("*", *row_key())
    gram = min(_INITIAL_NGRAM_BYTES, window)
    with Workspace(documents.sparkSession) as workspace:
        unique_anchor_runs = workspace.store(
            _find_unique_anchor_runs(texts, window, gram)
        )
        segment_fn = partial(_segment_unresolved_text, window=window, gram=gram)
        segments = map_batches(
            salted_join(texts, unique_anchor_runs, ROW_KEY),
            segment_fn,
            _SEGMENTS_SCHEMA,
        )
        balanced_segments = _split_skewed_groups(
            workspace, segments, window, gram, max_group_size
        )
        by_anchor = balanced_segments.repartition("anchor").sortWithinPartitions(
            "anchor"
        )
        runs = map_batches(
            by_anchor,
            partial(_find_unique_runs, window=window),
            f"{_ROW_KEY_SCHEMA}, run long",
        )
        combined_runs = unique_anchor_runs.unionByName(
            runs.select(*ROW_KEY, array("run").alias("runs"))
        )
        unique_runs = materialise(
            combined_runs.groupBy(*ROW_KEY).agg(
                flatten(collect_list("runs")).alias("runs")
            )
        )
    texts_with_runs = salted_join(texts, unique_runs, ROW_KEY)
    return map_blocks(
        texts_with_runs, partial(_remove_repeated_bytes, window=window), _RESULT_SCHEMA
    )


def _find_unique_anchor_runs(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs only once in the corpus."""

    def find_runs(block: pa.RecordBatch) -> dict:
        data, bounds = flatten_binary(block["text"])
        runs = find_anchor_runs(data, bounds, window, gram)
        columns = _run_columns(block, bounds, runs.starts, runs.counts)
        return columns | {"anchor": runs.anchors, "occurrences": runs.occurrences}

    runs = map_blocks(
        texts, find_runs, f"{_ROW_KEY_SCHEMA}, run long, anchor long, occurrences long"
    )
    run_aggs = [any_value(name).alias(name) for name in (*ROW_KEY, "run")]
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"), *run_aggs
    )
    unique_runs = anchor_counts.filter(col("occurrences") == 1).select(*ROW_KEY, "run")
    # Each task has about one run per document, so map-side aggregation would not help.
    return (
        unique_runs.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(collect_list("run").alias("runs"))
    )


def _split_skewed_groups(
    workspace: Workspace,
    segments: DataFrame,
    window: int,
    gram: int,
    max_group_size: int,
) -> DataFrame:
    """Deduplicate segments and re-split those with skewed anchors using longer n-grams."""
    location_aggs = [any_value(name).alias(name) for name in (*ROW_KEY, "start")]
    total_copies = F.sum("copies").alias("copies")
    parts = []
    while True:
        deduplicated = workspace.store(
            segments.groupBy("anchor", "content").agg(total_copies, *location_aggs)
        )
        group_sizes = deduplicated.groupBy("anchor").count()
        skewed_anchors = workspace.store(
            group_sizes.filter(col("count") > max_group_size).select("anchor")
        )
        if gram == window or skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, parts, deduplicated)
        parts.append(join_lookup(deduplicated, skewed_anchors, ["anchor"], "left_anti"))
        gram = window - (window - gram) // 4
        segment_fn = partial(_split_into_segments, window=window, gram=gram)
        segments = map_batches(
            join_lookup(deduplicated, skewed_anchors, ["anchor"], "left_semi"),
            segment_fn,
            _SEGMENTS_SCHEMA,
        )


def _segment_unresolved_text(batches: Batches, window: int, gram: int) -> Batches:
    for block in iter_blocks(batches):
        data, bounds = flatten_binary(block["text"])
        row_indices, starts, ends = _byte_ranges_between_runs(
            bounds, block["runs"], window
        )
        unresolved_spans = {name: block[name].take(row_indices) for name in ROW_KEY} | {
            "start": starts - bounds[row_indices],
            "copies": np.ones_like(starts),
            "content": spans_to_binary_array(data, starts, ends - starts),
        }
        yield from _split_into_segments(
            iter([pa.record_batch(unresolved_spans)]), window, gram
        )


def _split_into_segments(stretches: Batches, window: int, gram: int) -> Batches:
    """Split text spans into overlapping segments, one per distinct run of windows."""
    for block in iter_blocks(stretches, "content"):
        data, bounds = flatten_binary(block["content"])
        runs = find_anchor_runs(data, bounds, window, gram)
        lengths = runs.counts + window - 1
        for lo, hi in balanced_ranges(lengths, BLOCK_BYTES):
            starts = runs.starts[lo:hi]
            row_indices = np.searchsorted(bounds, starts, "right") - 1
            segments = {name: block[name].take(row_indices) for name in ROW_KEY} | {
                "anchor": runs.anchors[lo:hi],
                "start": block["start"].to_numpy()[row_indices]
                + starts
                - bounds[row_indices],
                "copies": block["copies"].take(row_indices),
                "content": spans_to_binary_array(data, starts, lengths[lo:hi]),
            }
            yield _merge_duplicate_segments(pa.record_batch(segments))


def _merge_duplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate segments by content and sum their ``copies``.

    The source row matters only for segments that occur once. With long n-grams, periodic text
    produces nearly one segment per byte, but only a few distinct ones.
    """
    codes = segments["content"].dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(codes, return_index=True)
    copies = np.bincount(codes, segments["copies"].to_numpy()).astype(np.int64)
    columns = {
        name: segments[name].take(first_indices) for name in segments.column_names
    }
    return pa.record_batch(columns | {"copies": copies})


def _find_unique_runs(batches: Batches, window: int) -> Batches:
    """Sort suffixes in batches of anchors and yield the runs of windows in singleton buckets."""
    for batch, group_offsets in rebatch_by_group(batches, ["anchor"]):
        group_bytes = np.diff(flatten_binary(batch["content"])[1][group_offsets])
        for lo, hi in balanced_ranges(group_bytes, _SUFFIX_BATCH_SIZE):
            segments = batch.slice(
                group_offsets[lo], group_offsets[hi] - group_offsets[lo]
            )
            data, bounds = flatten_binary(segments["content"])
            window_counts = np.diff(bounds) - window + 1
            window_starts = span_indices(bounds[:-1], window_counts)
            buckets = bucket_pointers(data, window)[window_starts]
            bucket_sizes = np.bincount(
                buckets, np.repeat(segments["copies"].to_numpy(), window_counts)
            )
            is_unique = np.zeros(len(data), bool)
            is_unique[window_starts] = bucket_sizes[buckets] == 1
            runs = Spans.runs(data, bounds, is_unique)
            columns = _run_columns(segments, bounds, runs.starts, runs.lengths)
            columns["run"] += segments["start"].to_numpy()[runs.owners] << _COUNT_BITS
            yield pa.record_batch(columns)


def _remove_repeated_bytes(block: pa.RecordBatch, window: int) -> dict:
    data, bounds = flatten_binary(block["text"])
    row_indices, starts, ends = _byte_ranges_between_runs(bounds, block["runs"], window)
    is_range_start = is_run_start(row_indices) | (starts > np.roll(ends, 1))
    row_indices = row_indices[is_range_start]
    starts = starts[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]

    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    is_kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    offsets = np.searchsorted(row_indices, np.arange(len(bounds)))
    kept_sizes = np.diff(bounds) - segment_sums(ends - starts, offsets)
    removed_ranges = [starts - bounds[row_indices], ends - bounds[row_indices]]
    return {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(bounds),
        "removed": to_list_array(
            pa.StructArray.from_arrays(removed_ranges, ["start", "end"]), offsets
        ),
        "kept": to_binary_array(data[is_kept], lengths_to_offsets(kept_sizes)),
    }


def _run_columns(
    batch: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> dict:
    """Return the row key of each run of windows and its packed row-relative offset and count."""
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    packed_runs = (starts - bounds[row_indices]) << _COUNT_BITS | counts
    return {name: batch[name].take(row_indices) for name in ROW_KEY} | {
        "run": packed_runs
    }


def _byte_ranges_between_runs(
    bounds: np.ndarray, runs: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each byte range covered by windows between runs."""
    packed_runs, offsets = flatten_lists(runs)
    run_starts = bounds[offsets_to_parent_indices(offsets)] + (
        packed_runs >> _COUNT_BITS
    )
    run_ends = run_starts + (packed_runs & (2**_COUNT_BITS - 1))
    window_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    starts = np.sort(np.concatenate([bounds[:-1], run_ends]))
    ends = np.sort(np.concatenate([run_starts, window_ends]))
    starts, ends = starts[starts < ends], ends[starts < ends]
    return np.searchsorted(bounds, starts, "right") - 1, starts, ends + window - 1
