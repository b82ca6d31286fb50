"""A second-order factorisation machine (Rendle, 2010) for sparse rows and labels in [0, 1]."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from shelfwise.llm.arrays import (
    segment_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    span_indices,
)

_BATCH_ROWS = 64
_LEARNING_RATE = 0.05
_L2_PENALTY = 0.003
_INIT_SCALE = 0.02


class SparseRows(NamedTuple):
    """Sparse rows in CSR format.

    Row ``i`` stores its distinct feature indices (``slots``) and their ``values`` at
    ``offsets[i]:offsets[i + 1]``.
    """

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        counts = self.offsets[indices + 1] - self.offsets[indices]
        entries = span_indices(self.offsets[indices], counts)
        return SparseRows(
            self.slots[entries], self.values[entries], lengths_to_offsets(counts)
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one row of ``parameters`` per feature: a linear weight, then latent factors.

    The interaction weight of two features is the dot product of their factors. The sum over all
    pairs equals (square of the sum - sum of squares) / 2, so scoring a row takes time linear in its
    number of entries.
    """

    parameters: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rank: int, seed: int) -> Self:
        """Initialise a model with zero weights and small random factors."""
        parameters = np.random.default_rng(seed).normal(
            0, _INIT_SCALE, (num_features, rank + 1)
        )
        parameters[:, 0] = 0
        return cls(parameters.astype(np.float32))

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def trained(
        self, rows: SparseRows, labels: np.ndarray, steps: int, seed: int
    ) -> Self:
        """Return a copy trained for ``steps`` AdaGrad steps on random batches, with logistic loss."""
        model = type(self)(self.parameters.copy())
        squared_grad_sums = np.ones_like(self.parameters)
        rng = np.random.default_rng(seed)
        for _ in range(steps):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            feature_ids, gradient = model.gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            gradient += _L2_PENALTY * _BATCH_ROWS * model.parameters[feature_ids]
            squared_grad_sums[feature_ids] += gradient**2
            model.parameters[feature_ids] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[feature_ids])
            )
        return model

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature ids and the summed logistic loss gradient for their parameters."""
        probabilities, terms, sums = self._forward(rows)
        row_indices = offsets_to_parent_indices(rows.offsets)
        entry_grads = sums[row_indices] - terms
        entry_grads[:, 0] = 1
        entry_grads *= ((probabilities - labels)[row_indices] * rows.values)[:, None]
        feature_ids, inverse = np.unique(rows.slots, return_inverse=True)
        return feature_ids, np.column_stack(
            [np.bincount(inverse, column) for column in entry_grads.T]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.slots, axis=0)
        terms *= rows.values[:, None]
        sums = segment_sums(terms, rows.offsets, terms.dtype)
        squared_norms = np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        interactions = (sums[:, 1:] ** 2).sum(axis=1) - segment_sums(
            squared_norms, rows.offsets, np.float64
        )
        logits = sums[:, 0] + interactions / 2
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
