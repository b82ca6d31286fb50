"""Text quality metrics, vectorised over a block of texts."""

import numpy as np
import pyarrow as pa

from shelfwise.llm.arrays import flatten_binary, segment_sums, is_run_start, salt_hashes
from shelfwise.llm.words import Spans, is_any_of, is_space, hash_word_ngrams

# Characters that are rare in prose and common in markup, tables and spam.
SYMBOLS = "#*$%&|<>"

_REPEAT_WORDS = 3


def basic_counts(texts: pa.Array, words: Spans, lines: Spans) -> dict[str, np.ndarray]:
    """Compute the following counts for each text, given its word and line spans:

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols``: characters in ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the same text;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    data, bounds = flatten_binary(texts)
    is_char_start = data & 0xC0 != 0x80
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(is_char_start & ~is_space(data), bounds),
        "n_symbols": segment_sums(is_any_of(data, SYMBOLS), bounds),
        "n_dup_lines": _count_duplicate_lines(words, lines),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: Spans, lines: Spans) -> np.ndarray:
    non_blank_indices = np.flatnonzero(np.diff(words.offsets_in(lines)))
    row_indices = lines.owners[non_blank_indices]
    keys = salt_hashes(lines.hashes[non_blank_indices], row_indices)
    order = np.argsort(keys)
    return np.bincount(
        row_indices[order][~is_run_start(keys[order])], minlength=len(words.counts)
    )


def _count_repeated_words(words: Spans) -> np.ndarray:
    ngram_starts, hashes = hash_word_ngrams(words, _REPEAT_WORDS)
    keys = salt_hashes(hashes, words.owners[ngram_starts])
    order = np.argsort(keys)
    equals_previous = ~is_run_start(keys[order])
    repeated_starts = ngram_starts[
        order[equals_previous | np.roll(equals_previous, -1)]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return segment_sums(is_repeated, words.offsets)
