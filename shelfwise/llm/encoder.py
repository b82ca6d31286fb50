"""Fast document tokenisation, using a per-word cache to avoid repeated tokenizer calls."""

import numpy as np
import pyarrow as pa

from shelfwise.llm.arrays import (
    GOLDEN_RATIO_64,
    spans_to_binary_array,
    mix64,
    lengths_to_offsets,
    sliding_byte_view,
    span_indices,
)
from shelfwise.llm.blocks import BLOCK_BYTES, balanced_ranges
from shelfwise.llm.memory import resident
from shelfwise.llm.vocabulary import Tokenizer, Vocabulary, tokenizer_for

# A cache key is a word's zero-padded bytes, with its length in the last byte. Words that do not
# fit always miss the cache.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES, k=-1, dtype=np.uint8) * 0xFF).view("<u8")

_SLOTS_PER_WORD = 4
_IDS_PER_WORD = 6


class CachingEncoder:
    """Produces the same ids as the tokenizer, caching up to ``capacity`` words before resetting."""

    def __init__(self, tokenizer: Tokenizer, capacity: int = 2**21):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._id_type = np.min_scalar_type(tokenizer.size - 1)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        words = self._tokenizer.split(texts)
        ids, counts = [], []
        for start, end in balanced_ranges(
            words.lengths + 1, min(BLOCK_BYTES, self._capacity)
        ):
            entries = self._entries(
                words.data, words.starts[start:end], words.lengths[start:end]
            )
            token_starts = self._offsets[entries]
            counts.append(self._offsets[entries + 1] - token_starts)
            ids.append(self._ids[span_indices(token_starts, counts[-1])])
        offsets = lengths_to_offsets(np.concatenate(counts))[words.offsets]
        terminated_ids = np.insert(
            np.concatenate(ids, dtype=np.uint32), offsets[1:], end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        """Reset the cache so that every slot points to entry 0, the empty word."""
        self._slots = np.zeros(_SLOTS_PER_WORD * self._capacity, np.int32)
        self._keys = np.zeros((self._capacity + 1, _KEY_BYTES // 8), np.uint64)
        self._offsets = np.zeros(self._capacity + 2, np.int64)
        self._ids = np.zeros(_IDS_PER_WORD * self._capacity, self._id_type)
        self._count = 1

    def _entries(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the cache entry index of each word, inserting new entries for cache misses."""
        is_full = self._count + len(starts) > len(self._keys)
        if is_full or self._offsets[self._count] >= _IDS_PER_WORD * self._capacity:
            self._forget()

        data = data[starts[0] : starts[-1] + lengths[-1]]
        starts = starts - starts[0]
        keys = (
            sliding_byte_view(data, f"V{_KEY_BYTES}")[starts]
            .view("<u8")
            .reshape(len(starts), -1)
        )
        keys &= _KEY_MASKS.take(lengths, axis=0, mode="clip")
        keys[:, 2] |= np.minimum(lengths, _KEY_BYTES).astype(np.uint64) << 56
        hashes = mix64(mix64(keys[:, 0]) + keys[:, 1] * GOLDEN_RATIO_64 + keys[:, 2])
        slots = (hashes % len(self._slots)).view(np.int64)

        entries = self._slots[slots].astype(np.int64)
        key_diff = self._keys.take(entries, axis=0) ^ keys
        is_mismatch = (key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2]) != 0
        misses = np.flatnonzero(is_mismatch | (lengths >= _KEY_BYTES))

        words = spans_to_binary_array(
            data, starts[misses], lengths[misses]
        ).dictionary_encode()
        entries[misses] = new_entries = self._count + words.indices.to_numpy()
        self._slots[slots[misses]] = new_entries
        self._keys[new_entries] = keys[misses]
        self._append(
            *self._tokenizer.encode(words.dictionary.cast(pa.string()).to_pylist())
        )
        return entries

    def _append(self, ids: np.ndarray, counts: np.ndarray) -> None:
        offset = self._offsets[self._count]
        if offset + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, offset + len(ids))
        self._ids[offset : offset + len(ids)] = ids
        self._offsets[self._count : self._count + len(counts) + 1] = (
            offset + lengths_to_offsets(counts)
        )
        self._count += len(counts)


def get_encoder(vocabulary: Vocabulary) -> CachingEncoder:
    """Return the vocabulary's encoder, which is reused across tasks in the same process."""
    return resident(CachingEncoder, tokenizer_for(vocabulary))
