"""Column expressions for parsing a CSV record stored in a string column.

``from_csv`` does not report how many fields a record has or which were quoted, and both are
needed to validate and trim the record.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    contains,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# A comma, then either a quoted field up to its closing quote (and beyond, if trailing text follows)
# or an unquoted field. There is no backtracking, and the possessive group avoids JVM stack overflow.
_FIELD_PATTERN = ',("[^"]*(?:""[^"]*)*+(?:"[^,]+)?|[^,]*)'

# Zero or more complete fields with their commas, then a quoted field with no closing quote.
_UNCLOSED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_RECORD_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD_PATTERN}\z'
)

# Zero or more well-formed fields with their commas, then a quoted field with trailing text.
_TEXT_AFTER_QUOTE_PATTERN = rf'\A(?:(?:{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,]*+),)*+{_UNCLOSED_FIELD_PATTERN}"[^,]'


def ends_inside_quotes(record: Column) -> Column:
    """Check whether the record ends in an unclosed quoted field that continues on the next line."""
    return record.contains('"') & record.rlike(_UNCLOSED_RECORD_PATTERN)


def has_text_after_quotes(record: Column) -> Column:
    """Check whether a field's closing quote is followed by a character other than a comma."""
    return record.contains('"') & record.rlike(_TEXT_AFTER_QUOTE_PATTERN)


def split_fields(record: Column | str) -> Column:
    """Split a record into raw fields for ``field_text``; quoted fields keep their opening quote.

    An unclosed quote extends to the end of the record. Text after a closing quote is kept in the
    field, along with that quote. Backslashes are not treated as escape characters.
    """
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_PATTERN)
    )
    return when(contains(record, lit('"')), quote_aware_fields).otherwise(
        split(record, ",")
    )


def field_text(fields: Column | str, index: Column | int, trim: bool = False) -> Column:
    """Return the unquoted text at zero-based ``index`` of ``split_fields``; null if missing.

    With ``trim``, strip leading and trailing spaces and tabs. Quoted fields are never trimmed.
    """
    raw_field = get(fields, index)
    unquoted = replace(substr(raw_field, lit(2)), lit('""'), lit('"'))
    plain = btrim(raw_field, lit(" \t")) if trim else raw_field
    return when(raw_field.startswith('"'), unquoted).otherwise(plain)


def field_text_or_null(
    fields: Column | str, index: Column | int, trim: bool = False
) -> Column:
    """Like ``field_text``, but also return null for an empty field."""
    return nullif(field_text(fields, index, trim), lit(""))
