"""Regex rules for detecting PII and other candidate identifiers.

The patterns use possessive quantifiers anchored to the start of a character run. They find the same
matches as their greedy equivalents, but in linear time and without deep recursion.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfwise.llm.spans import let, matches

MIN_IDENTIFIER_CHARS = 6

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# Match digit groups, as in phone and account numbers, or a word containing a digit, @ or _.
_DIGIT_GROUP_PATTERN = r"(?:\([0-9]++\)|[0-9]++)"
_NUMERIC_ID_PATTERN = rf"\+?{_DIGIT_GROUP_PATTERN}(?:[ .-]?{_DIGIT_GROUP_PATTERN}){{0,7}}+(?![\p{{L}}_@]|[.+/-][\p{{L}}0-9])"
_ALPHANUMERIC_ID_PATTERN = (
    r"(?=[\p{L}.+/-]*+[0-9@_])@?[\p{L}0-9_]++(?:[.@+/-][\p{L}0-9_]++)*+"
)
_IDENTIFIER_PATTERN = (
    rf"(?<![\p{{L}}0-9_@.+/-])(?:{_NUMERIC_ID_PATTERN}|{_ALPHANUMERIC_ID_PATTERN})"
)

# Labels that mark the value after their colon or equals sign as sensitive.
_SENSITIVE_LABELS = (
    "api[ _-]?key",
    "iban",
    "passport",
    "password",
    "secret",
    "ssn",
    "token",
)
_SENSITIVE_LABEL_PATTERN = (
    rf"""(?i)(?<!\p{{L}})(?:{"|".join(_SENSITIVE_LABELS)})["']?\s*[:=]\s*["']?\z"""
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), has_valid_length_and_checksum)


class _Rule(NamedTuple):
    cue: str
    pattern: str
    is_valid: Callable[[Column], Column]


# A rule's pattern is skipped for texts that lack its trigger character (``cue``).
_RULES = {
    "email": _Rule("@", _EMAIL_PATTERN, lambda _: lit(True)),
    "ip": _Rule("[0-9]", _IP_PATTERN, _is_valid_ipv4),
    "card": _Rule("[0-9]", _CARD_PATTERN, _is_valid_card_number),
    "phone": _Rule(
        r"\+",
        _PHONE_PATTERN,
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
PII_KINDS = tuple(_RULES)


def extract_trigger_chars(text: Column) -> Column:
    """Extract the digits, @, + and _ from the text; every PII or identifier match needs one."""
    return array_join(regexp_extract_all(text, lit("[0-9@+_]++"), 0), "")


def rule_spans(text: Column, trigger_chars: Column) -> Column:
    """Return valid rule matches as spans with a ``kind``, sorted by start, then ``PII_KINDS`` order.

    Each rule runs independently, so spans of different kinds may overlap. Matches that fail
    validation are dropped, and their substrings are not retried.
    """

    def apply_rule(order: int, kind: str) -> Column:
        rule = _RULES[kind]
        valid_matches = F.filter(
            matches(text, rule.pattern), lambda span: rule.is_valid(span["value"])
        )
        sortable_spans = transform(
            valid_matches,
            lambda span: struct(
                span["start"].alias("start"),
                lit(order).alias("order"),
                label_span(span, lit(kind)).alias("span"),
            ),
        )
        return when(trigger_chars.rlike(rule.cue), sortable_spans).otherwise(array())

    all_spans = concat(
        *[apply_rule(order, kind) for order, kind in enumerate(PII_KINDS)]
    )
    return sort_array(all_spans)["span"]


def find_identifier_candidates(text: Column, trigger_chars: Column) -> Column:
    """Return the matches that look like identifiers, whether or not they are PII."""
    all_matches = matches(text, _IDENTIFIER_PATTERN)
    candidates = F.filter(
        all_matches, lambda span: length(span["value"]) >= MIN_IDENTIFIER_CHARS
    )
    return when(trigger_chars != "", candidates).otherwise(array())


def has_sensitive_label(before: Column) -> Column:
    """Return whether the text before a candidate labels it as a secret or an identity number."""
    return before.rlike(_SENSITIVE_LABEL_PATTERN)


def label_span(span: Column, kind: Column) -> Column:
    """Build a PII span struct with ``start``, ``end`` and ``kind``."""
    return struct(
        span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind")
    )
