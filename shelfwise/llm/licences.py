"""Detect licences in documents by looking up digests of their canonical text.

Normalisation first removes differences that do not change a licence: case, punctuation, comment
markers, line wrapping, list numbering, copyright lines, the holder's name and spelling variants.
The result must match a known template in full, so a licence with an added or missing clause is not
mistaken for the original, and neither is a sentence that merely mentions one.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
)

from shelfwise.llm.arrays import spans_to_binary_array, flatten_binary
from shelfwise.llm.blocks import select_id_and_text, map_blocks
from shelfwise.llm.licence_texts import KNOWN_LICENCES, LICENCE_CATEGORIES, Licence
from shelfwise.llm.lookups import ROW_KEY, join_lookup, row_key
from shelfwise.llm.staging import Workspace, materialise
from shelfwise.llm.words import Spans, split_alphanumeric_words, split_lines

# Maps spelling variants found in licence texts to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "whilst": "while",
}

# The phrases that come before and after the copyright holder's name in a licence.
HOLDER_CONTEXTS = (
    ("neither the name of", "nor the names of"),
    ("software is provided by", "as is"),
    ("in no event shall", "be liable"),
)

# Regex replacements for lower-cased text. Each preserves newlines so that line numbers stay valid.
_LINE_MARGIN_PATTERN = r"[^a-z0-9\n]*?"
_COPYRIGHT_PATTERN = (
    r"(?:copyright *(?:\(c\)|©|[0-9]{4}|[\[<{])|(?:\(c\)|©) *(?:[0-9]{4}|copyright)).*"
)
_SEPARATOR_PATTERN = r"[^a-z0-9]+"
_HOLDER_NAME_PATTERN = r"[^\n]{0,60}?(\n?)[^\n]{0,60}?"
_NORMALISATION_RULES = (
    (
        rf"(?m)^{_LINE_MARGIN_PATTERN}{_COPYRIGHT_PATTERN}(?:((?:\n{_LINE_MARGIN_PATTERN})+)all rights reserved{_LINE_MARGIN_PATTERN}$)?",
        r"\1",
    ),
    *[
        (
            rf"({before} ){_HOLDER_NAME_PATTERN}( {after})\b".replace(
                " ", _SEPARATOR_PATTERN
            ),
            r"\1holder\2\3",
        )
        for before, after in HOLDER_CONTEXTS
    ],
    (rf"(?m)^{_LINE_MARGIN_PATTERN}(?:[0-9]{{1,2}}[.)]|[a-z]\)) +([a-z])", r"\1"),
    (r"(copyright[^a-z0-9]+)owner", r"\1holder"),
    (r"(sub|non)(licen[cs]|commercial|infringement)", r"\1 \2"),
    ("&", " and "),
)

_CANDIDATES_SCHEMA = (
    "id_key long, text_key long, first_line long, last_line long, digest string"
)


def scan_licences(
    documents: DataFrame, known: Sequence[Licence] = KNOWN_LICENCES
) -> DataFrame:
    """Return each row's ``doc_id``, ``licences`` (SPDX ids), strictest ``terms`` and ``matches``.

    A match has an ``spdx_id``, a 1-based ``first_line`` and ``last_line``, and the SHA-256
    ``digest`` of its canonical text. It covers the whole document or any span of whole lines, such
    as a header or footer. Only spans whose word count and first and last words occur in known
    templates are hashed; this prefilter has no false negatives. The digests are then joined to
    those of the ``known`` licences.

    Documents with no match, including those with null or empty text, get empty lists and null
    ``terms``. Long texts are not truncated. If two licences share a template, the later one in
    ``known`` takes precedence. Null ids and duplicate rows are processed normally, other columns
    are ignored, and an empty table returns no rows.
    """
    spark = documents.sparkSession
    digests, prefilter = _build_licence_index(tuple(known))
    texts = select_id_and_text(documents).select("*", *row_key())
    with Workspace(spark) as workspace:
        candidates = workspace.store(
            map_blocks(texts, prefilter.candidates, _CANDIDATES_SCHEMA)
        )
        licence_lookup = workspace.store(spark.createDataFrame(digests))
        matched = join_lookup(candidates, licence_lookup, ["digest"], "inner")
        match = struct("first_line", "last_line", "spdx_id", "digest")
        by_document = matched.groupBy(*ROW_KEY).agg(
            sort_array(collect_set(match)).alias("matches"),
            F.max("terms").alias("terms"),
        )
        document_matches = materialise(by_document)
    matches = coalesce("matches", array())
    return join_lookup(texts.drop("text"), document_matches, ROW_KEY).select(
        "doc_id",
        sort_array(array_distinct(matches["spdx_id"])).alias("licences"),
        get(lit(list(LICENCE_CATEGORIES)), col("terms").cast("int")).alias("terms"),
        matches.alias("matches"),
    )


@dataclass(frozen=True)
class _LicencePrefilter:
    """A prefilter on the first-word hashes, last-word hashes and word counts of known templates."""

    opening: np.ndarray
    closing: np.ndarray
    lengths: np.ndarray

    def candidates(self, block: pa.RecordBatch) -> dict:
        """Return the row key, line range and digest of each whole-line span passing the prefilter."""
        texts = _normalise_texts(block["text"])
        words = split_alphanumeric_words(texts)
        line_offsets = np.unique(words.offsets_in(split_lines(texts)))
        start_candidates = line_offsets[:-1][
            np.isin(words.hashes[line_offsets[:-1]], self.opening)
        ]
        end_candidates = (
            line_offsets[1:][np.isin(words.hashes[line_offsets[1:] - 1], self.closing)]
            - 1
        )
        rows, columns = np.nonzero(
            np.isin(end_candidates[:, None] + 1 - self.lengths, start_candidates)
        )
        first_indices = end_candidates[rows] + 1 - self.lengths[columns]
        last_indices = end_candidates[rows]
        in_same_text = words.owners[first_indices] == words.owners[last_indices]
        first_indices = first_indices[in_same_text]
        last_indices = last_indices[in_same_text]

        text_indices = words.owners[first_indices]
        newlines = np.flatnonzero(words.data == ord("\n"))
        preceding_lines = np.searchsorted(
            newlines, flatten_binary(texts)[1][text_indices]
        )
        return {name: block[name].take(text_indices) for name in ROW_KEY} | {
            "first_line": np.searchsorted(newlines, words.starts[first_indices])
            - preceding_lines
            + 1,
            "last_line": np.searchsorted(newlines, words.starts[last_indices])
            - preceding_lines
            + 1,
            "digest": _digest_word_ranges(words, first_indices, last_indices),
        }


@lru_cache(maxsize=1)
def _build_licence_index(
    known: tuple[Licence, ...],
) -> tuple[pa.Table, _LicencePrefilter]:
    """Build the digest-to-licence lookup table and the prefilter for all known templates."""
    entries = [
        (licence, template) for licence in known for template in licence.wordings()
    ]
    words = split_alphanumeric_words(
        _normalise_texts(pa.array([template for _, template in entries], pa.string()))
    )
    canonical_words = _canonicalise_words(words, slice(None))
    offsets = words.offsets.tolist()
    licence_by_template = {
        tuple(canonical_words[start:end]): licence
        for (licence, _), start, end in zip(entries, offsets, offsets[1:])
        if start < end
    }
    digests = {
        "digest": pa.array(map(_digest, licence_by_template), pa.string()),
        "spdx_id": pa.array(
            [licence.spdx_id for licence in licence_by_template.values()], pa.string()
        ),
        "terms": pa.array(
            [
                LICENCE_CATEGORIES.index(licence.terms)
                for licence in licence_by_template.values()
            ],
            pa.int32(),
        ),
    }

    def hash_words_at(position: int) -> np.ndarray:
        boundary_words = {template[position] for template in licence_by_template}
        variants = [
            variant
            for variant, word in EQUIVALENT_WORDS.items()
            if word in boundary_words
        ]
        return split_alphanumeric_words(
            pa.array([*boundary_words, *variants], pa.string())
        ).hashes

    lengths = np.unique(np.fromiter(map(len, licence_by_template), int))
    return pa.table(digests), _LicencePrefilter(
        hash_words_at(0), hash_words_at(-1), lengths
    )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALISATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


def _digest_word_ranges(
    words: Spans, first_indices: np.ndarray, last_indices: np.ndarray
) -> pa.Array:
    """Return the digest of each word range, canonicalising byte-identical ranges only once."""
    starts = words.starts[first_indices]
    ends = words.starts[last_indices] + words.lengths[last_indices]
    content = memoryview(words.data)
    raw_hashes = [
        xxhash.xxh3_128_digest(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    _, unique_indices, inverse = np.unique(
        raw_hashes, return_index=True, return_inverse=True
    )
    digests = [
        _digest(
            _canonicalise_words(words, slice(first_indices[i], last_indices[i] + 1))
        )
        for i in unique_indices
    ]
    return pa.array(digests, pa.string()).take(inverse)


def _canonicalise_words(words: Spans, word_range: slice) -> list[str]:
    raw_words = spans_to_binary_array(
        words.data, words.starts[word_range], words.lengths[word_range]
    )
    return [
        EQUIVALENT_WORDS.get(word, word)
        for word in raw_words.view(pa.string()).to_pylist()
    ]


def _digest(words: Sequence[str]) -> str:
    return hashlib.sha256(" ".join(words).encode()).hexdigest()
