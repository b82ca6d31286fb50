"""Extract and hash words, shingles and lines directly from the UTF-8 bytes of a block of texts."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary,
    hash_segments,
    hash_spans,
    mix64,
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    span_indices,
)

# UTF-8 prefixes of Latin-1 symbols, General Punctuation and CJK punctuation.
_TWO_BYTE_PUNCTUATION_PREFIX = 0xC2
_THREE_BYTE_PUNCTUATION_PREFIXES = (0xE280, 0xE281, 0xE380)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in ``data``; the spans of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def runs(cls, data: np.ndarray, bounds: np.ndarray, mask: np.ndarray) -> Self:
        """Build spans from maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        continues_run = np.zeros(len(data) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[bounds] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        ends = np.flatnonzero(mask > continues_run[1:]) + 1
        return cls(data, starts, ends - starts, np.searchsorted(starts, bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        return hash_spans(self.data, self.starts, self.lengths)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return offsets_to_parent_indices(self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def offsets_in(self, lines: "Spans") -> np.ndarray:
        """Return offsets that group these spans by line; ``lines`` must be from the same texts."""
        return np.append(np.searchsorted(self.starts, lines.starts), len(self.starts))


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII whitespace."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters."""
    return is_between(data | 0x20, "a", "z")


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of bytes that match any of a small set of ASCII characters."""
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == ord(character)
    return mask


def split_on_whitespace(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace, without normalisation."""
    data, bounds = flatten_binary(texts)
    return Spans.runs(data, bounds, ~is_space(data))


def split_alphanumeric_words(texts: pa.Array) -> Spans:
    """Split texts into runs of letters and digits in any script, excluding punctuation."""
    data, bounds = flatten_binary(texts)
    word_mask = is_letter(data) | is_between(data, "0", "9") | (data >= 0x80)
    word_mask[
        np.flatnonzero(data == _TWO_BYTE_PUNCTUATION_PREFIX)[:, None] + np.arange(2)
    ] = False
    multibyte = np.flatnonzero(data[:-2] >= 0xE0)
    punct_starts = multibyte[
        np.isin(
            data[multibyte].astype(int) << 8 | data[multibyte + 1],
            _THREE_BYTE_PUNCTUATION_PREFIXES,
        )
    ]
    word_mask[punct_starts[:, None] + np.arange(3)] = False
    return Spans.runs(data, bounds, word_mask)


def split_lines(texts: pa.Array) -> Spans:
    """Split texts on line feeds, dropping empty lines."""
    data, bounds = flatten_binary(texts)
    return Spans.runs(data, bounds, data != ord("\n"))


def hash_word_ngrams(words: Spans, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word's index and a hash for each word n-gram within a single text."""
    count = max(len(words.starts) - ngram_size + 1, 0)
    hashes = words.hashes[:count]
    for shift in range(1, ngram_size):
        hashes = hashes * GOLDEN_RATIO_64 + words.hashes[shift : shift + count]
    start_indices = np.flatnonzero(
        words.owners[:count] == words.owners[ngram_size - 1 :]
    )
    return start_indices, mix64(hashes[start_indices])


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``ngram_size`` words yields one shingle of all its words; a text with no
    words yields none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    _, shingles = hash_word_ngrams(words, ngram_size)
    offsets = lengths_to_offsets(np.maximum(words.counts - ngram_size + 1, 0))
    shingles_by_text = [np.sort(hashes) for hashes in np.split(shingles, offsets[1:-1])]

    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < ngram_size))
    counts = words.counts[short_indices]
    word_hashes = words.hashes[span_indices(words.offsets[short_indices], counts)]
    for i, shingle in zip(
        short_indices, hash_segments(word_hashes, lengths_to_offsets(counts))[:, None]
    ):
        shingles_by_text[i] = shingle
    return [hashes[is_run_start(hashes)] for hashes in shingles_by_text]
