"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from shelfwise.llm.arrays import is_run_start, sliding_byte_view

_GRAM_BYTES = 8


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the 1-based start position of each suffix's bucket in the suffix array.

    Two suffixes of at least ``depth`` bytes share a bucket if and only if their first ``depth``
    bytes match. Suffixes are initially bucketed by their leading q-gram. Each pass sorts the
    non-singleton buckets by the pointer at a later offset and updates the pointers in place.
    Sorting by the refined pointers doubles the sorted prefix length without rereading the data.
    """
    sorted_depth = min(depth, _GRAM_BYTES)
    keys = sliding_byte_view(data, ">u8")[:-1] >> (8 * (_GRAM_BYTES - sorted_depth))
    suffixes = np.arange(len(data))
    positions = suffixes + 1
    pointers = np.zeros(len(data) + depth, np.int64)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = is_run_start(keys[order])
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start)
        if sorted_depth == depth:
            break
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        suffixes = suffixes[is_tied]
        positions = positions[is_tied]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * (len(data) + 1) + pointers[suffixes + offset]
        sorted_depth += offset
    return pointers[: len(data)]
