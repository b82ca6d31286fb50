"""Exact Jaccard similarity edges within candidate clusters of any size.

Sets are compared in *tiles* of bounded size, and each tile emits only enough edges to preserve its
connected components. Nearly every cluster fits in one tile. Oversized clusters are reduced in two
steps, without losing connectivity:

1. Prefix filtering: two similar sets must share one of their rarest shingles. This splits clusters
   that are connected only by a common passage.
2. Pivot pruning: sets similar to the most representative set (the *pivot*) form the *core*. They
   are already connected and need no pairwise comparison, which handles large groups of
   near-duplicates.

Sets that still need comparing are split into chunks, and pairs of chunks form the remaining tiles.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfwise.llm.arrays import is_run_start, offsets_to_parent_indices, flatten_lists
from shelfwise.llm.blocks import Batches, map_batches, rebatch_by_group
from shelfwise.llm.components import components_by_key, min_reachable_nodes
from shelfwise.llm.lookups import join_lookup
from shelfwise.llm.staging import Workspace

# A set with more shingles than this counts as more than one set towards a chunk's capacity.
_SHINGLES_PER_SET = 1024

# Shingles in more sets than this are counted by matrix multiplication, the rest pair by pair.
_MAX_RARE_SETS = 16
_COLUMN_BATCH_SIZE = 2048


def find_verified_edges(
    workspace: Workspace, sets: DataFrame, threshold: Fraction, sets_per_chunk: int
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all similar pairs.

    Each row of ``sets`` has a ``cluster``, a ``node`` and its distinct ``shingles``.
    """
    size = F.size("shingles").cast("long")
    load = greatest(size / _SHINGLES_PER_SET, lit(1.0)) / sets_per_chunk
    member_columns = {
        "member": monotonically_increasing_id(),
        "size": size,
        "load": load,
    }
    members = workspace.store(sets.withColumns(member_columns))

    aggregations = [F.sum("load").alias("cluster_load"), avg("size").alias("mean_size")]
    clusters = members.groupBy("cluster").agg(*aggregations)
    oversized_clusters = workspace.store(
        clusters.filter(col("cluster_load") > 1).drop("cluster_load")
    )
    single_tile_members = join_lookup(
        members, oversized_clusters, ["cluster"], "left_anti"
    )
    edges = _find_tile_edges(
        single_tile_members.withColumn("tile", col("cluster")), threshold
    )
    if oversized_clusters.isEmpty():
        return edges

    members_to_split = join_lookup(members, oversized_clusters, ["cluster"], "inner")
    with_pivots = _with_pivots(
        workspace,
        _split_by_rare_shingles(workspace, members_to_split, threshold),
        threshold,
    )
    pivot_edges = with_pivots.filter("in_core").selectExpr(
        "pivot AS left", "node AS right"
    )
    return edges.unionByName(pivot_edges).unionByName(
        _find_tile_edges(_assign_tiles(workspace, with_pivots), threshold)
    )


def pairwise_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the pairwise set intersection sizes as a strictly upper triangular matrix."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    set_ids = offsets_to_parent_indices(offsets)[order]
    columns = np.cumsum(is_run_start(shingles[order]))
    frequencies = np.bincount(columns)[columns]
    intersection_sizes = np.zeros((num_sets, num_sets), np.int32)

    is_rare = (frequencies > 1) & (frequencies <= _MAX_RARE_SETS)
    rare_set_ids = set_ids[is_rare]
    rare_columns = columns[is_rare]
    for lag in range(1, min(num_sets, _MAX_RARE_SETS)):
        pair_starts = np.flatnonzero(rare_columns[lag:] == rare_columns[:-lag])
        flat_indices = (
            rare_set_ids[pair_starts] * num_sets + rare_set_ids[pair_starts + lag]
        )
        np.add.at(intersection_sizes.ravel(), flat_indices, np.int32(1))

    is_common = frequencies > _MAX_RARE_SETS
    set_ids = set_ids[is_common]
    columns = np.cumsum(is_run_start(columns[is_common])) - 1
    batch_starts = np.flatnonzero(is_run_start(columns // _COLUMN_BATCH_SIZE))
    for start, end in pairwise([*batch_starts, len(columns)]):
        incidence = np.zeros(
            (num_sets, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += np.triu(incidence @ incidence.T, 1).astype(np.int32)
    return intersection_sizes


def _is_similar[T: (Column, np.ndarray)](
    intersection_size: T, size_sum: T, threshold: Fraction
) -> T:
    return (
        intersection_size * threshold.denominator
        >= (size_sum - intersection_size) * threshold.numerator
    )


def _find_tile_edges(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    def verify_tiles(batches: Batches) -> Batches:
        for batch, tile_offsets in rebatch_by_group(batches, ["tile"]):
            shingles, offsets = flatten_lists(batch["shingles"])
            roots = np.arange(len(batch))
            for start, end in pairwise(tile_offsets):
                bounds = offsets[start : end + 1]
                intersection_sizes = pairwise_intersection_sizes(
                    shingles[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
                roots[start:end] = start + _find_component_roots(
                    intersection_sizes, np.diff(bounds), threshold
                )
            yield pa.record_batch(
                {"left": batch["node"].take(roots), "right": batch["node"]}
            )

    partitioned = tiles.select("tile", "node", "shingles").repartition("tile")
    return map_batches(
        partitioned.sortWithinPartitions("tile"), verify_tiles, "left long, right long"
    )


def _find_component_roots(
    intersection_sizes: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the smallest index in each set's connected component, processing rows in batches."""
    roots = np.arange(len(sizes))
    for rows in np.array_split(roots, -(-len(sizes) // 128)):
        similar = _is_similar(
            intersection_sizes[rows].astype(np.int64),
            sizes[rows, None] + sizes,
            threshold,
        )
        left, right = np.nonzero(similar & (roots[rows, None] != roots))
        roots = min_reachable_nodes(len(sizes), roots[rows[left]], roots[right])[roots]
    return roots


def _split_by_rare_shingles(
    workspace: Workspace, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split clusters by prefix filtering, keeping only the members that may have an edge.

    Adds ``typical``, a score of how representative each member is.
    """
    exploded = members.select("*", explode("shingles").alias("shingle"))
    key = xxhash64("cluster", "shingle").alias("key")
    keys = exploded.select("member", "size", "mean_size", key)
    shared_keys = workspace.store(keys.groupBy("key").count().filter(col("count") > 1))
    by_member = join_lookup(keys, shared_keys, ["key"], "inner").groupBy(
        "member", "size", "mean_size"
    )
    ranked = by_member.agg(
        sort_array(collect_list(struct("count", "key")))["key"].alias("keys"),
        (F.sum("count") / (col("size") + col("mean_size"))).alias("typical"),
    )
    # A similar set shares at least this many shingles, so one of them must be in the prefix.
    min_overlap = ceil(col("size") * threshold.numerator / threshold.denominator).cast(
        "int"
    )
    prefix = F.slice("keys", 1, greatest(F.size("keys") - min_overlap + 1, lit(0)))
    prefixes = workspace.store(ranked.select("member", "typical", prefix.alias("keys")))

    prefix_keys = prefixes.select(
        col("member").alias("node"), explode("keys").alias("key")
    )
    subclusters = components_by_key(workspace, prefix_keys).toDF("member", "cluster")
    assignments = workspace.store(
        join_lookup(prefixes.drop("keys"), subclusters, ["member"], "inner")
    )
    return workspace.store(
        join_lookup(
            members.drop("cluster", "mean_size"), assignments, ["member"], "inner"
        )
    )


def _with_pivots(
    workspace: Workspace, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add ``pivot`` (the cluster's most representative node) and ``in_core`` (similar to the pivot)."""
    candidate = struct(
        col("node").alias("pivot"), col("shingles").alias("pivot_shingles")
    )
    pivots = members.groupBy("cluster").agg(max_by(candidate, "typical").alias("best"))
    joined = join_lookup(
        members,
        workspace.store(pivots.select("cluster", "best.*")),
        ["cluster"],
        "inner",
    )
    intersection_size = F.size(array_intersect("shingles", "pivot_shingles")).cast(
        "long"
    )
    in_core = _is_similar(
        intersection_size, col("size") + F.size("pivot_shingles"), threshold
    )
    return workspace.store(joined.withColumn("in_core", in_core).drop("pivot_shingles"))


def _assign_tiles(workspace: Workspace, members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` (chunk pair) of its chunk, except core-core pairs."""

    def count_chunks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, least("load", lit(1.0))).otherwise(0)))

    in_core = col("in_core")
    outer_chunks = col("outer_chunks")
    core_chunks = col("core_chunks")
    chunk_counts = members.groupBy("cluster").agg(
        count_chunks(~in_core).alias("outer_chunks"),
        count_chunks(in_core).alias("core_chunks"),
    )
    with_counts = join_lookup(
        members,
        workspace.store(chunk_counts.filter(outer_chunks > 0)),
        ["cluster"],
        "inner",
    )
    member_hash = xxhash64("member")
    chunk = when(in_core, outer_chunks + pmod(member_hash, core_chunks)).otherwise(
        pmod(member_hash, outer_chunks)
    )
    other_chunk_ids = sequence(
        lit(0), when(in_core, outer_chunks).otherwise(outer_chunks + core_chunks) - 1
    )
    chunk_pairs = with_counts.withColumn("chunk", chunk).withColumn(
        "other", explode(other_chunk_ids)
    )
    tile = xxhash64("cluster", least("chunk", "other"), greatest("chunk", "other"))
    # A tile compares all of its sets, so a self-pair is needed only in single-chunk clusters.
    is_required = (col("chunk") != col("other")) | (outer_chunks + core_chunks == 1)
    return chunk_pairs.filter(is_required).withColumn("tile", tile)
