"""Detection of text spans that quote or paraphrase a benchmark item."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

type Terms = tuple[int, ...]


@dataclass(frozen=True)
class LeakRules:
    """Inclusive thresholds for flagging a text span as a leak of a benchmark item.

    - ``quotation``: it contains ``quoted_words`` consecutive item words, or all of a shorter item.
    - ``paraphrase``: it contains ``paraphrase_share`` of the item's words in the same order.
    - ``answer``: it contains ``answer_share`` of them in order, plus the answer verbatim.

    The last two apply only to items with at least ``min_words`` words. The shared words must also
    make up ``min_weight_share`` of the item's weight, so stop words alone cannot trigger a match.
    """

    quoted_words: int = 13
    paraphrase_share: float = 0.7
    answer_share: float = 0.5
    min_weight_share: float = 0.4
    min_words: int = 8


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item encoded as term ids, with ``weights`` for the whole vocabulary."""

    terms: Terms
    answer: Terms
    weights: np.ndarray
    rules: LeakRules

    def judge(self, span: Terms) -> tuple[str, float] | None:
        """Return the leak kind and the share of item words matched in order, or None if no leak."""
        match_length = lcs_length(self._places, len(self.terms), span)
        share = match_length / len(self.terms)
        quoted_words = min(self.rules.quoted_words, len(self.terms))
        if match_length >= quoted_words and self._quotations & _ngrams(
            span, quoted_words
        ):
            return "quotation", share
        if len(self.terms) < self.rules.min_words:
            return None
        if share >= self.rules.paraphrase_share:
            kind = "paraphrase"
        elif share >= self.rules.answer_share and self.answer in _ngrams(
            span, len(self.answer)
        ):
            kind = "answer"
        else:
            return None
        weights = self.weights[list(self.terms)]
        weight_share = weights[np.isin(self.terms, span)].sum() / weights.sum()
        return (kind, share) if weight_share >= self.rules.min_weight_share else None

    @cached_property
    def _places(self) -> dict[int, int]:
        return build_position_masks(self.terms)

    @cached_property
    def _quotations(self) -> set[Terms]:
        return _ngrams(self.terms, min(self.rules.quoted_words, len(self.terms)))


def build_position_masks(terms: Sequence[int]) -> dict[int, int]:
    """Map each term to a bitmask of the positions where it occurs."""
    masks = defaultdict(int)
    for position, term in enumerate(terms):
        masks[term] |= 1 << position
    return dict(masks)


def lcs_length(masks: dict[int, int], length: int, other: Sequence[int]) -> int:
    """Return the longest common subsequence length of ``other`` and the terms encoded in ``masks``.

    Bit-parallel: one integer holds a whole column of the dynamic programming table (Hyyrö, 2004).
    """
    column = full_mask = (1 << length) - 1
    for mask in filter(None, map(masks.get, other)):
        matches = column & mask
        column = (column + matches) | (column - matches)
    return length - (column & full_mask).bit_count()


def _ngrams(terms: Terms, length: int) -> set[Terms]:
    return set(zip(*(terms[offset:] for offset in range(length))))
