"""Column expressions for whitespace handling and word tokenisation.

Whitespace always means Unicode's White_Space property. Spark's ``trim`` and Java's ``\\s`` both
miss the no-break and ideographic spaces found in scraped titles.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substring,
    trim,
    when,
)

WHITESPACE = r"\p{IsWhite_Space}"
# Match printable ASCII first to skip the Unicode lookup for most characters.
NON_WHITESPACE = r"[!-~\P{IsWhite_Space}]"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; blank text becomes an empty string."""
    # Fast path: most strings start and end with printable ASCII and can skip the regex.
    starts_ascii, ends_ascii = (
        substring(text, pos, 1).between("!", "~") for pos in (1, -1)
    )
    stripped = regexp_extract(text, f"(?s){NON_WHITESPACE}(?:.*{NON_WHITESPACE})?", 0)
    return when(starts_ascii & ends_ascii, as_column(text)).otherwise(stripped)


def collapse_spaces(text: Column | str) -> Column:
    """Strip the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, f"{WHITESPACE}+", " "))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return ~coalesce(rlike(text, lit(NON_WHITESPACE)), lit(False))


def matches_ignore_case(text: Column | str, pattern: str) -> Column:
    """Check whether the stripped text fully matches ``pattern``, ignoring ASCII case."""
    return rlike(text, _full_match_regex(f"(?i:{pattern})"))


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the stripped text if it fully matches ``pattern``, otherwise null."""
    return get(regexp_extract_all(text, _full_match_regex(pattern)), 0)


def split_words(text: Column | str) -> Column:
    """Lowercase the text and split it on whitespace, preserving word order and punctuation."""
    return regexp_extract_all(lower(text), lit(f"{NON_WHITESPACE}+"), 0)


def count_words(text: Column | str) -> Column:
    """Count the words in the text; 0 if it is null."""
    return coalesce(regexp_count(text, lit(f"{NON_WHITESPACE}+")), lit(0))


def _full_match_regex(pattern: str) -> Column:
    """Build an anchored regex capturing ``pattern`` as group 1, allowing surrounding whitespace."""
    return lit(rf"\A{WHITESPACE}*+({pattern}){WHITESPACE}*+\z")
