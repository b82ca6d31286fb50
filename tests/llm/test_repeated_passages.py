"""Tests for repeated passage removal against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import queries
from shelfwise.llm.anchors import MAX_RUN_WINDOWS, find_anchor_runs
from shelfwise.llm.repeated_passages import (
    _split_into_segments,
    remove_repeated_passages,
)
from shelfwise.llm.suffix_buckets import bucket_pointers
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
)


def brute_force_repeated_passages(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield doc_id, len(text), tuple(
            match.span() for match in re.finditer(b"x+", mask)
        ), kept_bytes


def assert_matches_brute_force(result_df, rows, window):
    actual = [
        (*row[:2], tuple(row.removed), bytes(row.kept)) for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_repeated_passages(rows, window))


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([0, 97, 255]), max_size=120).map(bytes), st.integers(1, 40)
)
def test_buckets_follow_suffix_array_order(data, depth):
    data *= 2
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)
    windows = {(data[i : i + depth], pointers[i]) for i in range(len(data) - depth + 1)}
    assert len(windows) == len(dict(windows))
    assert np.all(np.diff([pointer for _, pointer in sorted(windows)]) > 0)


def test_anchor_runs_cover_each_window_once_with_bounded_count_on_periodic_text():
    data = np.frombuffer(
        b"a" * 100_000 + b"short" + generate_prose(1, 9000).encode(), np.uint8
    )
    runs = find_anchor_runs(data, np.array([0, 100_000, 100_005, len(data)]), 200, 40)
    covered_offsets = [
        i for start, count in zip(*runs[:2]) for i in range(start, start + count)
    ]
    assert covered_offsets == [*range(100_000 - 199), *range(100_005, len(data) - 199)]
    assert runs.counts.max() <= MAX_RUN_WINDOWS
    assert len(runs.starts) < len(data) / 100


def test_handles_edge_case_rows(odd_documents):
    assert_matches_brute_force(
        remove_repeated_passages(odd_documents), make_edge_case_rows(), 200
    )


def test_window_is_exact_and_respects_document_boundaries(spark):
    long, short, split = (
        generate_prose(seed, 90).encode("ascii", "ignore").decode() for seed in "abc"
    )
    texts = [
        f"<{long[:200]}>",
        f"[{long[:200]}]",
        f"<{short[:199]}>",
        f"[{short[:199]}]",
    ]
    texts += [split[:150], split[150:300], split[:300]]
    single_partition_df = (
        create_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    result_df = remove_repeated_passages(single_partition_df)
    assert [row.kept.decode() for row in sorted(result_df.collect())] == [
        "<>",
        "[]",
        *texts[2:],
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_splitting_skewed_anchors_preserves_matches(spark):
    passage = generate_prose("passage", 60)
    line = generate_prose("line", 12)
    texts = [
        f"{generate_prose(n, 30)} {(passage, line)[n % 2]} {generate_prose(-n - 1, 30)}"
        for n in range(120)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *[
                    replace_random_words(generate_prose("base", 200), n, 2)
                    for n in range(60)
                ],
            ]
        )
    )
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, rows), 200, 8), rows, 200
    )


def test_periodic_text_splits_into_few_segments_preserving_window_counts():
    texts = [f"<{n}{'and so on, ' * 60}{n}>".encode() for n in range(100)]
    int_columns = dict.fromkeys(["id_key", "text_key", "start"], range(len(texts)))
    batch = pa.record_batch(
        int_columns | {"copies": [3] * len(texts), "content": texts}
    )
    segments = pa.Table.from_batches(
        _split_into_segments(iter([batch]), 200, 198)
    ).to_pylist()
    assert len(segments) < 10 * len(texts)

    def count_windows(contents):
        return Counter(
            content[i : i + 200]
            for content in contents
            for i in range(len(content) - 199)
        )

    segment_contents = [
        segment["content"] for segment in segments for _ in range(segment["copies"])
    ]
    assert count_windows(segment_contents) == count_windows(texts * 3)


def test_high_frequency_periodic_passage_is_removed_exactly(spark):
    texts = [
        generate_prose(n, 20)
        + " and so on," * (15 + n % 30)
        + generate_prose(-n - 1, 20)
        for n in range(90)
    ]
    rows = list(enumerate([*texts, f"<{'only here, ' * 20}>"]))
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, rows), 200, 4), rows, 200
    )


@pytest.mark.parametrize("window", [1, 9, 64])
def test_small_alphabet_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("abé", k=rng.randrange(1, window + 2))) for _ in range(12)
    ]
    rows = [(n, "".join(rng.choices(fragments, k=rng.randrange(9)))) for n in range(60)]
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, rows), window), rows, window
    )


def test_handles_empty_input(no_documents):
    assert collect_tuples(remove_repeated_passages(no_documents)) == []


def test_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeated_passages(rows, 200)
    ]
    assert sorted(
        collect_tuples(queries.repeated_passage_removal(spark, data_dir))
    ) == sorted(expected)
