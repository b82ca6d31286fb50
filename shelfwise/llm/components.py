"""Connected components of a graph with 64-bit integer node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfwise.llm.blocks import Batches, map_batches
from shelfwise.llm.lookups import join_lookup
from shelfwise.llm.staging import Workspace

EDGES_PER_TASK = 1_000_000


def connected_components(
    workspace: Workspace, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges (``left``, ``right``) with its ``component``'s minimum id.

    The graph is contracted iteratively: each node is relabelled with the lowest-hash node among
    itself and its neighbours, which shrinks even a long chain by a constant factor. Every step
    uses map-side aggregation and salted joins, so high-degree nodes do not cause skew. Once at
    most ``edges_per_task`` edges remain, the rest is solved in memory.
    """
    edges = workspace.store(_deduplicate_edges(edges))
    mappings = []
    while edges.count() > edges_per_task:
        mapping = workspace.store(_propagate_labels(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("left", "right"):
            relabelled = join_lookup(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint], "inner"
            )
            edges = workspace.store(
                relabelled.withColumn(endpoint, col("name")).drop("name").distinct()
            )
        edges = workspace.store(_deduplicate_edges(edges))

    labels = workspace.store(
        map_batches(
            edges.repartition(1), _find_local_components, "node long, component long"
        )
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, labels.withColumnRenamed("node", "name"), ["name"]
        )
        label = coalesce("component", "name").alias("component")
        labels = workspace.store(joined.select("node", label))
    min_nodes = workspace.store(
        labels.groupBy("component").agg(F.min("node").alias("least"))
    )
    labels_with_min = join_lookup(labels, min_nodes, ["component"], "inner")
    return workspace.store(
        labels_with_min.select("node", col("least").alias("component"))
    )


def components_by_key(workspace: Workspace, node_keys: DataFrame) -> DataFrame:
    """Find the components formed by connecting each ``node`` to those that share a ``key`` with it.

    Each node is linked only to the minimum node of each of its keys, avoiding all-pairs edges.
    """
    bounds = node_keys.groupBy("key").agg(
        F.min("node").alias("left"), F.max("node").alias("last")
    )
    min_nodes = workspace.store(bounds.filter(col("left") < col("last")).drop("last"))
    star_edges = join_lookup(node_keys, min_nodes, ["key"], "inner")
    return connected_components(
        workspace, star_edges.select("left", col("node").alias("right"))
    )


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id reachable from each of the nodes ``0 .. num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    ]
    return edges.filter(col("left") != col("right")).select(*endpoints).distinct()


def _propagate_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(node, lit(seed))

    left_has_min_hash = hash_node("left") < hash_node("right")
    min_hash_node = when(left_has_min_hash, col("left")).otherwise(col("right"))
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), min_hash_node.alias("name")
    )
    return candidates.groupBy("node").agg(
        min_by("name", hash_node("name")).alias("name")
    )


def _find_local_components(batches: Batches) -> Batches:
    endpoints = [np.stack([batch["left"], batch["right"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = min_reachable_nodes(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
