"""Rule-based quality filtering: remove per-host boilerplate and flag low-content documents.

Menus, footers and cookie notices look like prose within a single page, so they are detected by
their document frequency within a host.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, xxhash64

from shelfwise.llm.arrays import (
    to_binary_array,
    flatten_binary,
    hash_segments,
    segment_sums,
    to_list_array,
    lengths_to_offsets,
    salt_hashes,
    span_indices,
)
from shelfwise.llm.blocks import map_blocks, text_or_empty
from shelfwise.llm.lookups import join_lookup, fits_broadcast
from shelfwise.llm.staging import Workspace, materialise
from shelfwise.llm.text_statistics import basic_counts
from shelfwise.llm.words import (
    split_alphanumeric_words,
    is_between,
    split_lines,
    split_on_whitespace,
)

_PAGE_KEY = ("host", "text_key")
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_lines_removed long, n_words_removed long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A value equal to a threshold passes.

    A line is boilerplate if it appears in more than ``max_line_documents`` of a host's documents,
    regardless of the host's size. A document fails the basic rules if it has fewer than
    ``min_words`` words or more than ``max_repeat_percent`` of them are in repeated phrases. It is
    flagged as ``depleted`` if more than ``max_removed_percent`` of its words were boilerplate.
    """

    max_line_documents: int = 5
    min_words: int = 50
    max_repeat_percent: float = 50
    max_removed_percent: float = 50


DEFAULT_RULES = QualityRules()


def apply_quality_rules(
    documents: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Remove boilerplate and return each row's ``doc_id``, ``text``, counts and ``kept`` flag.

    The counts are the ``basic_counts`` of the original text, ``n_lines_removed`` and
    ``n_words_removed``. A document is kept unless it is ``base_failed`` or ``depleted``. Line
    matching ignores case, punctuation, whitespace and digit values. Lines with no letter or digit
    are never removed.

    Identical texts from the same host count as one document, so duplicates do not inflate line
    frequencies and all get the same result. Null hosts are treated as a single host. Null or empty
    texts have no words and fail the basic rules; long texts are not truncated. Ids do not affect
    the result and may be null, other columns are ignored, and empty input returns no rows.
    """
    pages = documents.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        xxhash64(host).alias("host"),
        xxhash64(text_or_empty()).alias("text_key"),
    )
    cleaned_pages = _remove_boilerplate(pages, rules)

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    failure_flags = {
        "base_failed": (n_words < rules.min_words) | is_repetitive,
        "depleted": 100 * col("n_words_removed") > rules.max_removed_percent * n_words,
    }
    passes_rules = ~col("base_failed") & ~col("depleted")
    return cleaned_pages.withColumns(failure_flags).withColumn("kept", passes_rules)


def _remove_boilerplate(pages: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the pages with boilerplate removed, along with their counts.

    The set of boilerplate lines grows with the corpus. If small enough, it is broadcast to avoid
    shuffling the text. Otherwise each page is joined with a list of its own boilerplate lines.
    """
    spark = pages.sparkSession
    with Workspace(spark) as workspace:
        hashed_pages = map_blocks(
            pages, _distinct_lines, "host long, text_key long, lines array<long>"
        )
        distinct_pages = workspace.store(hashed_pages.dropDuplicates(list(_PAGE_KEY)))
        boilerplate = workspace.store(_find_frequent_lines(distinct_pages, rules))
        if fits_broadcast(boilerplate):
            broadcast_keys = spark.sparkContext.broadcast(
                np.sort(boilerplate.toArrow()["line"])
            )
            return map_blocks(
                pages,
                lambda block: _strip_boilerplate_lines(block, broadcast_keys.value),
                _RESULT_SCHEMA,
            )

        lines = distinct_pages.select(*_PAGE_KEY, explode("lines").alias("line"))
        matched_lines = join_lookup(lines, boilerplate, ["line"], "left_semi")
        page_boilerplate = materialise(
            matched_lines.groupBy(*_PAGE_KEY).agg(
                collect_list("line").alias("boilerplate")
            )
        )

    def strip_joined_block(block: pa.RecordBatch) -> dict:
        return _strip_boilerplate_lines(block, np.sort(block["boilerplate"].flatten()))

    return map_blocks(
        join_lookup(pages, page_boilerplate, _PAGE_KEY),
        strip_joined_block,
        _RESULT_SCHEMA,
    )


def _find_frequent_lines(pages: DataFrame, rules: QualityRules) -> DataFrame:
    """Return line hashes found in more than ``max_line_documents`` of a host's distinct pages."""
    line_counts = (
        pages.select("host", explode("lines").alias("line"))
        .groupBy("host", "line")
        .count()
    )
    return line_counts.filter(col("count") > rules.max_line_documents).select("line")


def _line_keys(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-empty line's row index and a hash of its host and normalised words.

    Lines with no words hash to 0.
    """
    data, bounds = flatten_binary(pc.utf8_lower(block["text"]))
    normalised = to_binary_array(
        np.where(is_between(data, "0", "9"), np.uint8(ord("0")), data), bounds
    )
    words = split_alphanumeric_words(normalised)
    lines = split_lines(normalised)
    hashes = hash_segments(words.hashes, words.offsets_in(lines))
    keys = salt_hashes(hashes, block["host"].to_numpy()[lines.owners]).view(np.int64)
    return lines.owners, np.where(hashes != 0, keys, 0)


def _distinct_lines(block: pa.RecordBatch) -> dict:
    row_indices, keys = _line_keys(block)
    first_indices = np.sort(
        np.unique(salt_hashes(keys.view(np.uint64), row_indices), return_index=True)[1]
    )
    first_indices = first_indices[keys[first_indices] != 0]
    offsets = np.searchsorted(row_indices[first_indices], np.arange(len(block) + 1))
    return {name: block[name] for name in _PAGE_KEY} | {
        "lines": to_list_array(keys[first_indices], offsets)
    }


def _strip_boilerplate_lines(
    block: pa.RecordBatch, boilerplate_keys: np.ndarray
) -> dict:
    """Remove lines matching ``boilerplate_keys``, which must be sorted, and compute the counts."""
    texts = block["text"]
    data, bounds = flatten_binary(texts)
    words = split_on_whitespace(texts)
    lines = split_lines(texts)
    row_indices, keys = _line_keys(block)
    is_boilerplate = np.searchsorted(boilerplate_keys, keys, "right") > np.searchsorted(
        boilerplate_keys, keys
    )

    lengths_with_newline = np.minimum(
        lines.lengths + 1, bounds[row_indices + 1] - lines.starts
    )
    cleaned_data = np.delete(
        data,
        span_indices(
            lines.starts[is_boilerplate], lengths_with_newline[is_boilerplate]
        ),
    )
    cleaned_sizes = np.diff(bounds) - segment_sums(
        lengths_with_newline * is_boilerplate, lines.offsets
    )
    return {
        "doc_id": block["doc_id"],
        "text": to_binary_array(cleaned_data, lengths_to_offsets(cleaned_sizes)).view(
            pa.string()
        ),
        **basic_counts(texts, words, lines),
        "n_lines_removed": segment_sums(is_boilerplate, lines.offsets),
        "n_words_removed": segment_sums(
            np.diff(words.offsets_in(lines)) * is_boilerplate, lines.offsets
        ),
    }
