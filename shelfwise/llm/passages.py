"""Overlapping text passages over a fixed vocabulary, and sparse term-frequency matrix products.

Each text is split into *strips* of ``STRIDE_WORDS`` words. A *passage* is a sliding window of two
consecutive strips of one text, so any span up to a strip long falls within some passage. A term's
frequency in a passage is the number of those two strips that contain it. This stops repeated words
from dominating and allows each product to be computed once per strip.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    span_indices,
)
from shelfwise.llm.words import split_alphanumeric_words

STRIDE_WORDS = 16
UNKNOWN_TERM_ID = -1

_PASSAGE_BATCH_SIZE = 4096


def build_vocabulary(texts: pa.Array) -> np.ndarray:
    """Return the sorted, distinct word hashes of the texts, ignoring case and punctuation."""
    return np.unique(split_alphanumeric_words(pc.utf8_lower(texts)).hashes)


@dataclass(frozen=True)
class Passages:
    """A batch of passages, with the text index, starting word offset and strips of each."""

    texts: np.ndarray
    starts: np.ndarray
    first_strips: np.ndarray
    second_strips: np.ndarray
    strip_terms: np.ndarray
    strip_offsets: np.ndarray

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the term-frequency matrix by a matrix with one row per term."""
        strip_sums = _sum_rows(term_matrix, self.strip_terms, self.strip_offsets)
        return strip_sums[self.first_strips] + strip_sums[self.second_strips]

    def transposed_times(
        self, passage_matrix: np.ndarray, term_count: int
    ) -> np.ndarray:
        """Multiply the transposed term-frequency matrix by a matrix with one row per passage."""
        strip_sums = np.zeros(
            (len(self.strip_offsets) - 1, passage_matrix.shape[1]), passage_matrix.dtype
        )
        strip_sums[self.second_strips] = passage_matrix
        strip_sums[self.first_strips] += passage_matrix
        term_strip_keys = np.sort(
            self.strip_terms << 32 | offsets_to_parent_indices(self.strip_offsets)
        )
        offsets = lengths_to_offsets(
            np.bincount(self.strip_terms, minlength=term_count)
        )
        return _sum_rows(strip_sums, term_strip_keys & (2**32 - 1), offsets)

    def term_totals(self, term_count: int) -> np.ndarray:
        """Return each term's frequency summed over the passages."""
        strip_sizes = np.diff(self.strip_offsets)
        passage_counts = np.bincount(
            np.append(self.first_strips, self.second_strips), minlength=len(strip_sizes)
        )
        return np.bincount(
            self.strip_terms, np.repeat(passage_counts, strip_sizes), term_count
        )


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as term ids, with ``UNKNOWN_TERM_ID`` for out-of-vocabulary words."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> Self:
        """Encode the texts by looking up each word in ``vocabulary``."""
        words = split_alphanumeric_words(pc.utf8_lower(texts))
        terms = pc.index_in(pa.array(words.hashes), pa.array(vocabulary)).fill_null(
            UNKNOWN_TERM_ID
        )
        return cls(terms.to_numpy(), words.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.terms[self.offsets[text] : self.offsets[text + 1]]

    def passages(self) -> Iterator[Passages]:
        """Yield all passages in bounded batches. A text with a single strip forms one passage."""
        strip_counts = -(-np.diff(self.offsets) // STRIDE_WORDS)
        text_indices = offsets_to_parent_indices(lengths_to_offsets(strip_counts))
        starts = STRIDE_WORDS * span_indices(np.zeros_like(strip_counts), strip_counts)
        bounds = np.append(self.offsets[text_indices] + starts, len(self.terms))
        has_next = np.roll(starts, -1) > 0
        leading_strips = np.flatnonzero(has_next | (starts == 0))

        for batch_start in range(0, len(leading_strips), _PASSAGE_BATCH_SIZE):
            batch = leading_strips[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
            batch_bounds = bounds[batch[0] : batch[-1] + 3]
            terms = self.terms[batch_bounds[0] : batch_bounds[-1]]
            keys = np.sort(
                (offsets_to_parent_indices(batch_bounds) << 32 | terms)[
                    terms != UNKNOWN_TERM_ID
                ]
            )
            keys = keys[is_run_start(keys)]
            # Append an empty strip as padding for passages that have no second strip.
            offsets = np.searchsorted(keys, np.arange(len(batch_bounds) + 1) << 32)
            first_strips = batch - batch[0]
            second_strips = np.where(
                has_next[batch], first_strips + 1, len(batch_bounds) - 1
            )
            yield Passages(
                text_indices[batch],
                starts[batch],
                first_strips,
                second_strips,
                keys & (2**32 - 1),
                offsets,
            )


def _sum_rows(
    matrix: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each segment of a ragged array of row indices."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    starts = offsets[order]
    sums = np.zeros((len(lengths), matrix.shape[1]), matrix.dtype)
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for position, count in enumerate(active_counts.tolist()):
        sums[:count] += matrix.take(row_indices[starts[:count] + position], axis=0)
    return sums[np.argsort(order)]
