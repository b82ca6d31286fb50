"""A common interface for third-party tokenizers, with support for splitting text safely.

A split is *safe* if encoding both sides separately gives the same ids as encoding the whole text.
No supported tokenizer merges a visible character with the whitespace after it, so texts are split
at those boundaries.
"""

import os
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from shelfwise.llm.arrays import spans_to_binary_array, flatten_binary, is_run_start
from shelfwise.llm.words import Spans, is_any_of, is_letter, is_space

# UTF-8 prefixes covering all non-ASCII whitespace and SentencePiece's space symbol.
_TWO_BYTE_SPACE_PREFIX = 0xC2
_THREE_BYTE_SPACE_PREFIXES = (0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE296, 0xE380)

_SPACE_SYMBOL = "▁"
_PROBE_TEXT = (
    " One of the  best, isn't it.\n\nIn the U.S., 12 345.\r\n\tÉté   x ... (y) \n "
)
_STRINGS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialised with each task sent to the executors."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> Self:
        """Read a ``.json`` or ``.model`` file from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        if path.suffix not in _TOKENIZERS_BY_EXTENSION:
            raise ValueError(
                f"{file_name} is neither a tokenizers nor a SentencePiece file"
            )
        return cls(path.suffix, path.read_bytes())


class Tokenizer(ABC):
    """Base class for encoding text without BOS/EOS tokens, padding or truncation."""

    size: int
    _bytes_dropped_at_cut = 0

    @abstractmethod
    def encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each string independently; return the concatenated ids and per-string counts."""

    def count(self, strings: list[str]) -> np.ndarray:
        """Return the token count of each string."""
        return self.encode(strings)[1]

    def split(self, texts: pa.Array, spacing: int = 1) -> Spans:
        """Split texts at safe boundaries about ``spacing`` bytes apart, into one or more spans each.

        Texts are left unsplit if the usual split points prove unsafe for this tokenizer.
        """
        return self._split(texts, spacing, self._cuts_are_safe)

    @abstractmethod
    def _cut_places(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets before which this tokenizer type allows a split."""

    @abstractmethod
    def _unusual_tokens(self) -> list[str]:
        """Return the vocabulary tokens that might span a split point."""

    @cached_property
    def _cuts_are_safe(self) -> bool:
        probe = " ".join([_PROBE_TEXT, *self._unusual_tokens(), _PROBE_TEXT])
        chunks = decode_spans(self._split(pa.array([probe]), 1, True))
        return np.array_equal(self.encode(chunks)[0], self.encode([probe])[0])

    def _split(self, texts: pa.Array, spacing: int, allow_splits: bool) -> Spans:
        data, bounds = flatten_binary(texts)
        splits = self._cut_places(data) if allow_splits else np.zeros(0, np.int64)
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(splits, bounds))
        )
        bytes_left = bounds[text_indices + 1] - splits - self._bytes_dropped_at_cut
        is_valid = (
            (splits - bounds[text_indices] >= spacing)
            & (bytes_left > 0)
            & is_run_start(splits // spacing)
        )
        splits = splits[is_valid]

        split_offsets = np.searchsorted(splits, bounds)
        starts = np.insert(
            splits + self._bytes_dropped_at_cut, split_offsets[:-1], bounds[:-1]
        )
        ends = np.insert(splits, split_offsets[1:], bounds[1:])
        return Spans(
            data, starts, ends - starts, split_offsets + np.arange(len(bounds))
        )


class _JsonTokenizer(Tokenizer):
    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = max(self._library.get_vocab().values()) + 1

    def encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], [np.zeros(0, np.int64)]
        for batch in batched(strings, _STRINGS_PER_CALL):
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return np.array(ids, np.uint32), np.concatenate(counts)

    def _cut_places(self, data: np.ndarray) -> np.ndarray:
        before_space = is_space(data[1:]) & (data[:-1] > ord(" "))
        before_punct = is_any_of(data[1:], ".,") & is_letter(data[:-1])
        return _exclude_after_multibyte_space(
            data, np.flatnonzero(before_space | before_punct) + 1
        )

    def _unusual_tokens(self) -> list[str]:
        return [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]


class _SentencePieceTokenizer(Tokenizer):
    # SentencePiece prepends a space to every string, replacing the one dropped at the split point.
    _bytes_dropped_at_cut = 1

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._library.vocab_size()

    def encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._library.encode(strings, num_threads=1)
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), int
        )

    def count(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(map(len, self._library.encode(strings, num_threads=1)), int)

    def _cut_places(self, data: np.ndarray) -> np.ndarray:
        before_space = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
        return _exclude_after_multibyte_space(data, np.flatnonzero(before_space) + 1)

    def _unusual_tokens(self) -> list[str]:
        pieces = self._library.id_to_piece(list(range(self.size)))
        decoded = (piece.replace(_SPACE_SYMBOL, " ") for piece in pieces)
        return [piece for piece in decoded if " " in piece.lstrip(" ")]


_TOKENIZERS_BY_EXTENSION = {".json": _JsonTokenizer, ".model": _SentencePieceTokenizer}


@lru_cache(maxsize=4)
def tokenizer_for(vocabulary: Vocabulary) -> Tokenizer:
    """Return the tokenizer for ``vocabulary``, cached per process."""
    return _TOKENIZERS_BY_EXTENSION[vocabulary.suffix](vocabulary.content)


def decode_spans(spans: Spans) -> list[str]:
    """Decode each span as a UTF-8 string."""
    return (
        spans_to_binary_array(spans.data, spans.starts, spans.lengths)
        .cast(pa.string())
        .to_pylist()
    )


def _exclude_after_multibyte_space(data: np.ndarray, splits: np.ndarray) -> np.ndarray:
    multibyte = np.flatnonzero(data[splits - 1] >= 0x80)
    second_last = data[splits[multibyte] - 2]
    third_last = data[splits[multibyte] - 3].astype(int)
    after_space = (second_last == _TWO_BYTE_SPACE_PREFIX) | np.isin(
        third_last << 8 | second_last, _THREE_BYTE_SPACE_PREFIXES
    )
    return np.delete(splits, multibyte[after_space])
