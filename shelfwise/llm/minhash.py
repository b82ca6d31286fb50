"""Circulant MinHash (Li and Li, 2022), which computes a full signature from two permutations."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfwise.llm.arrays import hash_segments, salt_hashes
from shelfwise.llm.memory import resident

_UNIVERSE_SIZE = 2**22
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures with ``bands * rows`` coordinates.

    The first permutation maps a set to random positions in the universe. Coordinate ``k`` is the
    minimum over those positions of the second permutation, circularly shifted by ``k``. An
    element's values for all coordinates are therefore one contiguous slice of a single table.
    """

    bands: int = 32
    rows: int = 5
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a set of 64-bit hashes."""
        permutation, hash_windows = resident(
            _build_permutations, self.seed, self.bands * self.rows
        )
        positions = permutation[(shingles % _UNIVERSE_SIZE).view(np.int64)]
        min_hashes = np.full(self.bands * self.rows, _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            hashes = hash_windows[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH keys per set, hashing each signature band with its band index."""
        signatures = np.concatenate(
            [self.signature(shingles) for shingles in sets]
        ).astype(np.uint64)
        keys = hash_segments(signatures, np.arange(0, len(signatures) + 1, self.rows))
        return salt_hashes(keys.reshape(-1, self.bands), np.arange(self.bands)).view(
            np.int64
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no band."""
        return (1 - similarity**self.rows) ** self.bands


def _build_permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    permutation, ranks = (
        rng.permutation(np.arange(_UNIVERSE_SIZE, dtype="u4")) for _ in range(2)
    )
    return permutation, sliding_window_view(
        np.append(ranks, ranks[: coordinates - 1]), coordinates
    )
