"""Column expressions for parsing numbers and flags from dirty text, and overflow-safe arithmetic.

None of these raise under ANSI mode. Spark's casts are too lenient to use alone: they accept
``inf``, ``nan``, ``1.5d`` and hexadecimal floats, and a single NaN propagates through any mean.
Invalid text is set to null before casting to avoid constructing an exception for each bad value.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, rlike, signum, when

from shelfwise.functions.text import as_column, extract_full_match, matches_ignore_case

INTEGER = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

LARGEST_EXACT_INTEGER = float(2**53 - 1)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(value.between(-sys.float_info.max, sys.float_info.max), value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_number(text: Column | str) -> Column:
    """Parse decimal text as a double; null if invalid or not finite."""
    return finite(_extract_decimal_text(text).try_cast("double"))


def is_number(text: Column | str) -> Column:
    """Check whether ``to_number`` can parse the text. Never returns null."""
    value = _extract_decimal_text(text).try_cast("double")
    return (F.abs(value) <= sys.float_info.max).eqNullSafe(True)


def to_whole_number(text: Column | str) -> Column:
    """Parse decimal text as a bigint, truncating toward zero; null if invalid or out of range."""
    decimal_text = _extract_decimal_text(text)
    value = decimal_text.try_cast("double")
    is_exact = value.between(-LARGEST_EXACT_INTEGER, LARGEST_EXACT_INTEGER)
    # Even try_cast to decimal raises on a huge exponent, so check the magnitude first.
    large_value = when(
        F.abs(value) <= 2.0**63,
        decimal_text.try_cast("decimal(38,18)").try_cast("bigint"),
    )
    return when(is_exact, value.try_cast("bigint")).otherwise(large_value)


def widen_to_decimal(value: Column | str) -> Column:
    """Cast an integer to decimal so that sums and differences cannot overflow."""
    return as_column(value).cast("decimal(38,0)")


def sum_as_decimal(value: Column | str) -> Column:
    """Return the exact sum of an integer column as a decimal."""
    return F.sum(widen_to_decimal(value))


def whole_sum(value: Column | str) -> Column:
    """Return the exact sum of an integer column as a bigint; null on overflow."""
    return sum_as_decimal(value).try_cast("bigint")


def to_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``data_type``; null if invalid or out of range."""
    return extract_full_match(text, INTEGER).try_cast(data_type)


def to_flag(text: Column | str) -> Column:
    """Parse a scraped flag as 1 (``true`` or ``1``) or 0 (``false`` or ``0``); otherwise null."""
    return when(matches_ignore_case(text, "false|0"), 0).when(
        matches_ignore_case(text, "true|1"), 1
    )


def to_boolean(text: Column | str) -> Column:
    """Parse an exported 32-bit integer flag as a boolean: false if zero, null if invalid."""
    return to_integer(text, "int") != 0


def round_to_cents(amount: Column) -> Column:
    """Round a double's exact value to the nearest cent, ties to even. Never returns negative zero.

    ``round`` and ``bround`` use the shortest decimal representation, so they round 2.675, which is
    stored as 2.67499..., up to 2.68. Scaling by 100 can likewise produce a false tie.
    Dekker's exact product (1971) recovers the scaling's rounding error, whose sign breaks the tie.
    """
    cents = amount * 100
    scaled = amount * float(2**27 + 1)
    high = scaled - (scaled - amount)
    error = (high * 100 - cents) + (amount - high) * 100
    is_tie = F.abs(cents - rint(cents)) == 0.5
    rounded = rint(when(is_tie, cents + signum(error) / 2).otherwise(cents)) / 100
    return when(F.abs(cents) <= LARGEST_EXACT_INTEGER, rounded + 0.0).otherwise(amount)


def _extract_decimal_text(text: Column | str) -> Column:
    """Return stripped decimal text, or null if invalid. Plain numbers skip the costly extraction."""
    is_plain_number = rlike(text, lit(r"\A-?[0-9]++\.?[0-9]*+\z"))
    return when(is_plain_number, as_column(text)).otherwise(
        extract_full_match(text, DECIMAL_PATTERN)
    )
