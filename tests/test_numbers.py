"""Test parsing numbers and flags from dirty strings, and rounding to cents."""

import math

from hypothesis import given
from hypothesis import strategies as st

from shelfwise.functions import numbers
from tests.helpers import apply

INVALID_NUMBER_TEXTS = (
    *(
        None,
        "",
        " ",
        "inf",
        "-inf",
        "+inf",
        "Infinity",
        "nan",
        "null",
        "none",
        "N/A",
        "1e400",
    ),
    *(
        "1.5d",
        "1f",
        "0x10",
        "0x1p3",
        "1,299.00",
        "$5",
        "1_000",
        "1 2",
        ".",
        "-",
        "e3",
        "1e",
    ),
    *("١٢", "\x001", "1\u200b"),
)


def assert_parses(spark, parser, cases):
    assert dict(zip(cases, apply(spark, parser, cases))) == cases


def reference_parse_number(text):
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def test_parses_only_finite_decimal_strings(spark):
    valid_cases = {
        "12": 12,
        "+3": 3,
        "20.": 20,
        ".5": 0.5,
        "1e3": 1000,
        "\xa0-1.25E2\n": -125,
    }
    cases = valid_cases | dict.fromkeys(INVALID_NUMBER_TEXTS)
    assert_parses(spark, numbers.to_number, cases)
    assert_parses(
        spark, numbers.is_number, {text: text in valid_cases for text in cases}
    )


@given(st.lists(st.text("0019+-.eE nifa", max_size=7), min_size=200))
def test_number_parsing_matches_python(spark, texts):
    assert apply(spark, numbers.to_number, texts) == [
        reference_parse_number(text) for text in texts
    ]


def test_long_invalid_number_is_rejected_quickly(spark):
    assert apply(spark, numbers.to_number, ["1" * 500_000 + "x"]) == [None]


@given(
    st.lists(
        st.tuples(st.integers(-99, 99), st.integers(0, 40), st.booleans()), min_size=99
    )
)
def test_integer_parsing_handles_extreme_exponents(spark, components):
    texts = [
        f"{mantissa}e{'-' * negative_exp}{2**bits - 1}"
        for mantissa, bits, negative_exp in components
    ]
    expected = [
        int(float(text)) if abs(float(text)) < 2**63 else None for text in texts
    ]
    assert apply(spark, numbers.to_whole_number, [*texts, "1e2147483647"]) == [
        *expected,
        None,
    ]


def test_integer_parsing_truncates_toward_zero_with_64_bit_precision(spark):
    cases = {
        "7.9": 7,
        "-7.9": -7,
        "1e3": 1000,
        "1e-400": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e19": None,
        "1e99999999999": None,
    }
    assert_parses(
        spark, numbers.to_whole_number, cases | dict.fromkeys(INVALID_NUMBER_TEXTS)
    )


def test_parses_scraped_flags(spark):
    valid_cases = {"True": 1, " tRUE ": 1, "1": 1, "FALSE": 0, "0": 0}
    assert_parses(
        spark,
        numbers.to_flag,
        valid_cases | dict.fromkeys([None, "", "yes", "1.0", "2"]),
    )


def test_parses_exported_flags(spark):
    valid_cases = {"0": False, "-0": False, "1": True, "+2": True, "-2147483648": True}
    invalid_cases = dict.fromkeys([None, "", "True", "1.0", "2147483648"])
    assert_parses(spark, numbers.to_boolean, valid_cases | invalid_cases)


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 1.7e308]
    assert apply(spark, numbers.finite, values, "double") == [None] * 4 + [1.7e308]


def test_half_cent_rounding_matches_python(spark):
    amounts = [(cents + 0.5) / 100 for cents in range(-5000, 5000)] + [2.675, 0.125]
    rounded = apply(spark, numbers.round_to_cents, amounts, "double")
    assert rounded == [round(amount, 2) for amount in amounts]
    assert rounded[-2:] == [2.67, 0.12]


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=200))
def test_rounding_matches_python_for_any_finite_amount(spark, amounts):
    rounded = apply(spark, numbers.round_to_cents, amounts, "double")
    assert rounded == [round(amount, 2) for amount in amounts]


def test_rounding_normalizes_negative_zero(spark):
    zeros = apply(spark, numbers.round_to_cents, [-0.0, -0.004], "double")
    assert list(map(repr, zeros)) == ["0.0", "0.0"]
