"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from shelfwise.llm import queries
from shelfwise.llm.arrays import lengths_to_offsets
from shelfwise.llm.components import connected_components
from shelfwise.llm.jaccard import pairwise_intersection_sizes
from shelfwise.llm.lookups import salted_join
from shelfwise.llm.minhash import CirculantMinHash
from shelfwise.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfwise.llm.staging import Workspace
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
    generate_words,
)


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_component_min_ids(edges):
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows, width, threshold_pct):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None and shingle_set
    ]
    min_ids = find_component_min_ids(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    )
    return [
        (i, len(shingle_set), min_ids.get(i, i), min_ids.get(i, i) == i)
        for i, shingle_set in shingle_sets
    ]


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(0)
    pools = rng.integers(0, 2**64, (200, 100), np.uint64)
    estimates = [
        np.mean(minhash.signature(p[:90]) == minhash.signature(p[10:])) for p in pools
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.2 * np.sqrt(0.8 * 0.2 / 160)
    assert minhash.miss_probability(0.85) < 1e-8


def test_intersection_sizes_count_rare_and_common_shingles():
    rng = random.Random(0)
    sets = [{n for n in range(5000) if rng.random() < n / 5000} for _ in range(40)]
    sizes = pairwise_intersection_sizes(
        np.concatenate([list(s) for s in sets]), lengths_to_offsets([*map(len, sets)])
    )
    assert np.array_equal(sizes, np.triu([[len(a & b) for b in sets] for a in sets], 1))


def test_handles_edge_case_rows(odd_documents):
    groups_df = find_near_duplicate_groups(odd_documents, 3, 0.85)
    assert_same_rows(
        groups_df.collect(), brute_force_near_duplicates(make_edge_case_rows(), 3, 85)
    )

    deduplicated_df = drop_near_duplicates(odd_documents, groups_df)
    assert deduplicated_df.columns == odd_documents.columns
    versions = sorted(row for row in make_edge_case_rows() if row[0] == 301)
    dropped_rows = {(6, "two words"), (302, generate_prose(0)), versions[1]}
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        set(make_edge_case_rows()) - dropped_rows,
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in [("a", 102), ("a", 87), ("b", 102), ("b", 86)]
    ]
    assert Fraction(len(shingles(texts[1], 3)), len(shingles(texts[0], 3))) == Fraction(
        85, 100
    )
    groups_df = find_near_duplicate_groups(create_documents_df(spark, texts), 3, 0.85)
    assert [row.component_id for row in sorted(groups_df.collect())] == [0, 0, 2, 3]


def test_clusters_larger_than_chunk_size_match_brute_force(spark):
    chain_words = generate_words("chain", 400)
    passage = generate_prose("passage", 150)
    texts = [
        replace_random_words(generate_prose("base", 200), n, 1 + n % 7)
        for n in range(70)
    ]
    texts += [
        replace_random_words(generate_prose("no original", 120), n, 2 - (n % 9 == 0))
        for n in range(70, 130)
    ]
    texts += [" ".join(chain_words[i : i + 150]) for i in range(0, 250, 10)]
    texts += [f"{passage} {generate_prose(n, 5 + n % 30)}" for n in range(60)]
    texts += texts[::5]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))

    expected = brute_force_near_duplicates(rows, 3, 85)
    assert 40 < sum(is_kept for *_, is_kept in expected) < 150
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), 3, 0.85, chunk_sets=6
    )
    assert_same_rows(groups_df.collect(), expected)


def test_handles_empty_input(no_documents):
    groups_df = find_near_duplicate_groups(no_documents)
    assert (
        collect_tuples(groups_df)
        == collect_tuples(drop_near_duplicates(no_documents, groups_df))
        == []
    )


def test_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    result_df = queries.near_duplicate_components(spark, data_dir)
    assert_same_rows(result_df.collect(), brute_force_near_duplicates(rows, 3, 85))


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(300)), *[(-1, leaf) for leaf in range(1000, 1200)]]
    edges += [tuple(rng.sample(range(2000, 2500), 2)) for _ in range(200)]
    with Workspace(spark) as workspace:
        edges_df = create_df(spark, "left bigint, right bigint", edges * 2)
        assert dict(
            collect_tuples(connected_components(workspace, edges_df, 250))
        ) == find_component_min_ids(edges)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_skewed_key(spark, how):
    join_key = (
        when(col("id") % 3 == 0, 0).when(col("id") > 9, col("id") % 50).alias("key")
    )
    skewed_df = spark.range(600, numPartitions=6).select(join_key)
    lookup_df = create_df(
        spark, "key bigint, name string", [(n, str(n)) for n in range(0, 80, 2)]
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, rows_per_salt=40)
    results = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in results], skewed_df.join(lookup_df, "key", how).collect()
    )
    assert len({row.task for row in results if row.key == 0}) != 1
