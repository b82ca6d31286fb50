"""Feature extraction for the quality classifier: hashed words, text statistics and metadata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, log2, pmod, rint, signum, xxhash64
from pyspark.sql.types import NumericType

from shelfwise.llm.arrays import (
    flatten_binary,
    segment_sums,
    is_run_start,
    flatten_lists,
)
from shelfwise.llm.factorisation import SparseRows
from shelfwise.llm.text_statistics import basic_counts
from shelfwise.llm.words import (
    Spans,
    is_any_of,
    is_between,
    is_letter,
    split_lines,
    split_on_whitespace,
)

_WORD_SLOTS = 2**16
_METADATA_SLOTS = 2**12
_NUM_STATISTICS = 14
_NUM_BINS = 12

# Feature vector layout: words, metadata, intercept, statistics, one-hot binned statistics.
_INTERCEPT_SLOT = _WORD_SLOTS + _METADATA_SLOTS
_FIRST_BIN_SLOT = _INTERCEPT_SLOT + 1 + _NUM_STATISTICS
NUM_SLOTS = _FIRST_BIN_SLOT + _NUM_STATISTICS * _NUM_BINS


def metadata_slots(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value, including null, to a feature slot. Numbers are bucketed by log2."""
    slots_per_column = _METADATA_SLOTS // max(len(columns), 1)
    slots = []
    for i, name in enumerate(columns):
        value = documents[name]
        if isinstance(documents.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(1 + F.abs(value.cast("double"))))
        slots.append(
            _WORD_SLOTS + i * slots_per_column + pmod(xxhash64(value), slots_per_column)
        )
    return array(*slots).cast("array<long>")


def extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Return a sparse feature vector for each text, with L2-normalised word features."""
    words = split_on_whitespace(texts)
    keys = np.sort(
        words.owners * _WORD_SLOTS + (words.hashes % _WORD_SLOTS).view(np.int64)
    )
    run_starts = np.flatnonzero(is_run_start(keys))
    row_indices, word_slots = np.divmod(keys[run_starts], _WORD_SLOTS)
    term_freqs = np.diff(run_starts, append=len(keys)) / words.counts[row_indices]
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))

    statistics = _structural_features(texts, words, term_freqs, offsets)
    bins = np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    bin_slots = _FIRST_BIN_SLOT + _NUM_BINS * np.arange(_NUM_STATISTICS) + bins
    fixed_slots = np.tile(np.arange(_INTERCEPT_SLOT, _FIRST_BIN_SLOT), (len(texts), 1))
    meta_slots = flatten_lists(metadata)[0].reshape(len(texts), -1)
    non_word_slots = np.hstack([fixed_slots, bin_slots, meta_slots])
    non_word_values = np.ones(non_word_slots.shape)
    non_word_values[:, 1 : _NUM_STATISTICS + 1] = statistics

    insert_positions = np.repeat(offsets[1:], non_word_slots.shape[1])
    return SparseRows(
        np.insert(word_slots, insert_positions, non_word_slots.ravel()).astype(
            np.int32
        ),
        np.insert(
            np.sqrt(term_freqs), insert_positions, non_word_values.ravel()
        ).astype(np.float32),
        offsets + non_word_slots.shape[1] * np.arange(len(offsets)),
    )


def _structural_features(
    texts: pa.Array, words: Spans, term_freqs: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute text statistics in [0, 1]. Square roots spread out ratios that are usually small."""
    data, bounds = flatten_binary(texts)
    lines = split_lines(texts)
    counts = basic_counts(texts, words, lines)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    n_bytes = np.maximum(np.diff(bounds), 1)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, bounds) / n_bytes

    statistics = [
        np.log2(1 + words.counts) / _NUM_BINS,
        np.log2(1 + words.counts / n_lines) / _NUM_BINS,
        counts["word_chars"] / n_words / _NUM_BINS,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        np.diff(offsets) / n_words,
        np.sqrt(segment_sums(term_freqs**2, offsets, np.float64)),
        segment_sums(words.lengths <= 3, words.offsets) / n_words,
        byte_fraction(is_letter(data) | (data >= 0x80)),
        np.sqrt(counts["n_symbols"] / n_bytes),
        np.sqrt(byte_fraction(is_between(data, "A", "Z"))),
        np.sqrt(byte_fraction(is_between(data, "0", "9"))),
        np.sqrt(byte_fraction(is_any_of(data, ".,"))),
        np.sqrt(byte_fraction(is_any_of(data, "!?"))),
    ]
    return np.minimum(np.column_stack(statistics), 1)
