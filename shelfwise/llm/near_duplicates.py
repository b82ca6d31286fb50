"""Near-duplicate detection and deduplication, keeping one document per duplicate group.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no
further work. Nodes that share a band of their circulant MinHash signatures form candidate clusters.
Only the candidates' full shingle sets are shuffled, to verify their exact Jaccard similarity.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    min_by,
    struct,
)

from shelfwise.llm.arrays import to_list_array, lengths_to_offsets
from shelfwise.llm.blocks import select_id_and_text, map_blocks
from shelfwise.llm.components import components_by_key, connected_components
from shelfwise.llm.jaccard import find_verified_edges
from shelfwise.llm.lookups import join_lookup
from shelfwise.llm.minhash import CirculantMinHash
from shelfwise.llm.staging import Workspace, materialise
from shelfwise.llm.words import shingle_sets

DEFAULT_MINHASH = CirculantMinHash()


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    minhash: CirculantMinHash = DEFAULT_MINHASH,
    chunk_sets: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of distinct
    shingles of ``shingle_words`` words, or a single shingle if it has fewer words. An edge connects
    sets whose Jaccard similarity is at least ``similarity``. ``component_id`` is the smallest id in
    the connected component, and the document with that id is marked ``kept``. There are no false
    positives; an edge is missed with ``minhash.miss_probability``, by default 3 in a million at 0.8
    and 7 in a billion at 0.85. Each task compares about ``2 * chunk_sets`` sets at a time.

    Null, empty and blank texts have no shingles or edges, and long texts are not truncated. Rows
    that share an id are versions of one document: each has its own ``n_shingles``, and all of them
    contribute edges. Rows with a null id have no edges and a null component, and are kept. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = select_id_and_text(documents)
    with Workspace(documents.sparkSession) as workspace:
        signatures = workspace.store(_compute_signatures(texts, shingle_words, minhash))
        eligible = signatures.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        representative_cols = [
            F.min("doc_id").alias("node"),
            any_value("bands").alias("bands"),
        ]
        copy_count = count("*").alias("copies")
        nodes = workspace.store(
            eligible.groupBy("digest").agg(*representative_cols, copy_count)
        )

        clusters = components_by_key(
            workspace, nodes.select("node", explode("bands").alias("key"))
        )
        candidates = join_lookup(
            texts, clusters.toDF("doc_id", "cluster"), ["doc_id"], "inner"
        )
        near_edges = find_verified_edges(
            workspace,
            _compute_shingle_sets(candidates, shingle_words),
            threshold,
            chunk_sets,
        )

        duplicated = nodes.filter(col("copies") > 1).select(
            "digest", col("node").alias("left")
        )
        exact_edges = join_lookup(eligible, duplicated, ["digest"], "inner").selectExpr(
            "left", "doc_id AS right"
        )
        components = connected_components(
            workspace, near_edges.unionByName(exact_edges)
        )

        shingle_counts = signatures.select("doc_id", "n_shingles")
        joined = join_lookup(
            shingle_counts, components.toDF("doc_id", "component_id"), ["doc_id"]
        )
        groups = materialise(
            joined.withColumn("component_id", coalesce("component_id", "doc_id"))
        )
    return groups.withColumn("kept", col("component_id").eqNullSafe(col("doc_id")))


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate documents using the ``kept`` flag in ``groups``, preserving all columns.

    If several rows share a kept id, only the one whose text sorts first (nulls last) is retained.
    All rows with a null id are retained.
    """
    id_counts = (
        groups.filter(col("doc_id").isNotNull()).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialise(
        id_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    keyed = documents.select(col("doc_id").cast("long"), struct("*").alias("document"))
    deduplicated = join_lookup(keyed, duplicate_ids, ["doc_id"], "left_anti")
    if not (multi_version_ids := duplicate_ids.filter("kept")).isEmpty():
        versions = join_lookup(keyed, multi_version_ids, ["doc_id"], "left_semi")
        sort_key = struct(col("document.text").isNull(), "document.text")
        first_versions = versions.groupBy("doc_id").agg(
            min_by("document", sort_key).alias("document")
        )
        deduplicated = deduplicated.unionByName(first_versions)
    return deduplicated.select("document.*")


def _compute_signatures(
    texts: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], shingle_words)
        keys = minhash.band_keys(sets).ravel()
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.array([len(shingle_set) for shingle_set in sets]),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
            ),
            "bands": to_list_array(keys, np.arange(0, len(keys) + 1, minhash.bands)),
        }

    return map_blocks(
        texts,
        hash_batch,
        "doc_id long, n_shingles long, digest binary, bands array<long>",
    )


def _compute_shingle_sets(candidates: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], shingle_words)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        shingles = to_list_array(np.concatenate(sets).view(np.int64), offsets)
        return {
            "cluster": batch["cluster"],
            "node": batch["doc_id"],
            "shingles": shingles,
        }

    return map_blocks(
        candidates, shingle_batch, "cluster long, node long, shingles array<long>"
    )
