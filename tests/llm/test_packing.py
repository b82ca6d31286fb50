"""Tests for document chunking and sequence packing."""

import math
import random
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import queries
from shelfwise.llm.bins import best_fit_decreasing, refine_packing
from shelfwise.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from shelfwise.llm.vocabulary import Vocabulary
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import make_edge_case_rows
from tests.llm.test_tokens import BYTE_BPE, reference_token_ids


def compute_bin_totals(bins, sizes):
    return sorted((sum(sizes[item] for item in items) for items in bins), reverse=True)


def assert_contiguous_sequences(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_best_fit_chooses_the_fullest_bin_with_room():
    assert best_fit_decreasing([7, 4, 4, 2], 10) == [[0], [1, 2, 3]]


@pytest.mark.parametrize(
    ("sizes", "bins", "expected"),
    [
        ([6, 3], [[0], [1]], [9]),
        ([6, 3, 4, 4], [[0, 1], [2, 3]], [10, 7]),
        ([4, 4, 3, 3, 3, 3], [[0, 1], [2, 3, 4], [5]], [10, 10]),
        ([5, 4, 3, 3], [[0, 1], [2, 3]], [10, 5]),
    ],
    ids=["move", "one for one", "emptied by exchanges", "two for one"],
)
def test_refinement_fills_fuller_bins(sizes, bins, expected):
    assert compute_bin_totals(refine_packing(bins, sizes, 10), sizes) == expected


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=40), st.booleans())
def test_refinement_preserves_items_and_never_worsens_packing(sizes, from_best_fit):
    before = (
        best_fit_decreasing(sizes, 30)
        if from_best_fit
        else [[item] for item in range(len(sizes))]
    )
    after = refine_packing(before, sizes, 30)
    assert sorted(chain(*after)) == list(range(len(sizes)))
    assert all(0 < total <= 30 for total in compute_bin_totals(after, sizes))
    assert len(after) <= len(before)
    assert sum(np.square(compute_bin_totals(after, sizes))) >= sum(
        np.square(compute_bin_totals(before, sizes))
    )


def test_refinement_eliminates_most_excess_best_fit_bins():
    sizes = random.Random(1).choices(range(150, 450), k=3000)
    lower_bound = math.ceil(sum(sizes) / 1024)
    initial_bins = best_fit_decreasing(sizes, 1024)
    assert (
        len(refine_packing(initial_bins, sizes, 1024)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_every_token_of_every_row_is_packed_once(odd_documents):
    capacity, expected = 128, []
    for doc_id, text in make_edge_case_rows():
        token_ids = np.array([*reference_token_ids(BYTE_BPE, text), 2], "<u4")
        chunks = np.split(
            token_ids,
            range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        )
        starts = accumulate(map(len, chunks), initial=0)
        for index, (start, chunk) in enumerate(zip(starts, chunks)):
            expected.append((doc_id, index, start, len(chunk), chunk.tobytes()))

    pieces_df = chunk_documents(odd_documents, Vocabulary.load(BYTE_BPE), 2, capacity)
    packed_df = pack_pieces(pieces_df, capacity)
    pieces = packed_df.collect()
    assert Counter((*piece[:4], bytes(piece.token_ids)) for piece in pieces) == Counter(
        expected
    )
    lower_bound = math.ceil(sum(piece.length for piece in pieces) / capacity)
    assert assert_contiguous_sequences(pieces, capacity) <= lower_bound + 2

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.token_ids[4 * piece.offset :][: 4 * piece.length]
            == piece.token_ids
        )
        assert (piece.offset, piece.doc_id) in zip(sequence.offsets, sequence.doc_ids)


def test_small_groups_pack_efficiently_and_independently_of_partitioning(spark):
    lengths = random.Random(2).choices(range(1, 70), k=2000) + [100] * 1000
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = create_df(spark, "doc_id bigint, piece int, length bigint", rows)
    baseline, repartitioned = (
        pack_pieces(pieces_df.repartition(n), 100, group_size=500).collect()
        for n in (1, 5)
    )
    assert sorted(baseline) == sorted(repartitioned)
    assert (
        assert_contiguous_sequences(baseline, 100) <= math.ceil(sum(lengths) / 100) + 6
    )


def test_empty_input_produces_no_sequences(no_documents):
    assert (
        collect_tuples(
            pack_pieces(
                chunk_documents(no_documents, Vocabulary.load(BYTE_BPE), 2, 8), 8
            )
        )
        == []
    )


def test_sample_corpus_is_packed_with_minimal_padding(spark, data_dir):
    pieces = queries.packed_sequences(spark, data_dir).collect()
    assert (
        assert_contiguous_sequences(pieces, 1024)
        < 1.01 * sum(piece.length for piece in pieces) / 1024
    )
    assert all(piece.length == 1024 for piece in pieces if piece.piece > 0)
