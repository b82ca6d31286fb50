"""Column expressions for text spans that run in roughly linear time in the text length.

A span is a struct with a ``start`` and an exclusive ``end``, both 0-based code point offsets.
Spark's string functions locate a position by scanning from the start of the text, which is
quadratic for long texts with many spans, so they are never called per span on the full text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

CONTEXT_CHARS = 48

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inside a lambda Spark would recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan by recursive doubling. 0 must be the identity of ``combine``."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(numbers: Column) -> Column:
        last_step = floor(log2(greatest(size(numbers), lit(1))))
        return aggregate(sequence(lit(0), last_step), numbers, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of ``pattern`` as spans.

    Each span includes its ``value`` and up to ``CONTEXT_CHARS`` characters of context ``before``
    and ``after`` it, never extending past the adjacent matches. The pattern must not match the
    empty string.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(value: Column, i: Column, end: Column) -> Column:
            before = concat_ws("", get(values, i - 1), get(gaps, i))
            after = concat_ws("", get(gaps, i + 1), get(values, i + 1))
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(after, 1, CONTEXT_CHARS).alias("after"),
            )

        end_deltas = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return let(
            prefix_scan(end_deltas, lambda x, y: x + y),
            lambda ends: transform(
                values, lambda value, i: build_span(value, i, get(ends, i))
            ),
        )

    def spans_or_empty(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), spans_or_empty)


def transform_with_prior_max_end(
    spans: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``func(span, index, prior_max_end)`` to each span in an array sorted by start.

    ``prior_max_end`` is the maximum end of the preceding spans, or 0 for the first span.
    """

    def transform_spans(max_ends: Column) -> Column:
        return transform(
            spans, lambda span, i: func(span, i, coalesce(get(max_ends, i - 1), lit(0)))
        )

    return let(prefix_scan(spans["end"], greatest), transform_spans)


def replace_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted spans with ``label(span)``. Overlapping spans share one label."""

    def apply_replacements(utf32_bytes: Column) -> Column:
        # UTF-32 allows constant-time indexing. Prepend a BOM so a leading U+FEFF is not dropped.
        def decode_slice(start: Column, n_bytes: Column) -> Column:
            byte_slice = substring(utf32_bytes, 4 * start + 1, n_bytes)
            return decode(concat(lit(_UTF32_BOM), byte_slice), "UTF-32")

        def concat_gap_and_label(
            span: Column, _: Column, prior_max_end: Column
        ) -> Column:
            gap = decode_slice(prior_max_end, 4 * (span["start"] - prior_max_end))
            return when(span["start"] >= prior_max_end, concat(gap, label(span)))

        tail = decode_slice(
            coalesce(array_max(spans["end"]), lit(0)), length(utf32_bytes)
        )
        return concat(
            array_join(transform_with_prior_max_end(spans, concat_gap_and_label), ""),
            tail,
        )

    return let(encode(text, "UTF-32"), apply_replacements)
