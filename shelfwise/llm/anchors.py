"""Anchors (minimisers) used to route identical substrings to the same task.

A *window* is a fixed-length substring starting at any byte of a text. Its *anchor* is the minimum
hash of the byte n-grams it contains. Identical windows have the same anchor, and adjacent windows
usually do too, so a single anchor represents a whole run of windows.
"""

from typing import NamedTuple

import numpy as np

from shelfwise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    is_run_start,
    sliding_byte_view,
    span_indices,
)

MAX_RUN_WINDOWS = 2**12

_WINDOW_BATCH_SIZE = 2**15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> AnchorRuns:
    """Group the windows within each text into same-anchor runs of at most ``MAX_RUN_WINDOWS``.

    ``occurrences`` counts the distinct leftmost anchor positions across a run's windows; it
    exceeds one only in periodic text.
    """
    first_invalid = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    valid = np.ones(len(data), bool)
    valid[span_indices(first_invalid, offsets[1:] - first_invalid)] = False
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = breaks[first_invalid] = True

    parts = [np.zeros((4, 0), np.int64)]
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _ngram_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1], gram
        )
        min_indices = _sliding_argmin(hashes, window - gram + 1)
        batch_breaks = breaks[batch_start : batch_start + len(min_indices)]
        changes = np.flatnonzero(is_run_start(min_indices) | batch_breaks)
        anchors = hashes[min_indices[changes]].view(np.int64)
        is_start = (
            is_run_start(anchors)
            | batch_breaks[changes]
            | is_run_start(2 * changes // MAX_RUN_WINDOWS)
        )
        starts = changes[is_start]
        counts = np.diff(starts, append=len(min_indices))
        occurrences = np.diff(np.flatnonzero(is_start), append=len(changes))
        runs = np.stack([batch_start + starts, counts, anchors[is_start], occurrences])
        parts.append(runs[:, valid[batch_start + starts]])
    return AnchorRuns(*np.ascontiguousarray(np.concatenate(parts, axis=1)))


def _ngram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash every n-gram of ``gram`` bytes by repeatedly doubling the hashed span."""
    span = min(gram, 8)
    hashes = mix64(
        sliding_byte_view(data, "<u8")[: len(data) - span + 1] << (8 * (8 - span))
    )
    while span < gram:
        step = min(span, gram - span)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        hashes ^= hashes >> 29
        span += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing the high 32 bits."""
    low_mask = np.uint64(2**32 - 1)
    minima = hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & low_mask).view(np.int64)
