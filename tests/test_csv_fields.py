"""Test splitting a column of CSV records into fields. The malformed records are synthetic."""

import csv

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size, transform

from shelfwise.functions.csv_fields import field_text_or_null, field_text, split_fields
from tests.helpers import apply
from tests.odd_tables import as_csv

EDGE_CASE_CHARS = 'ab ,"\\\t\U0001f381'


def split(spark, records, trim=False):
    def parse_fields(record):
        fields = split_fields(record)
        return transform(fields, lambda _, index: field_text(fields, index, trim))

    return apply(spark, parse_fields, records)


@given(
    st.lists(
        st.lists(st.text(EDGE_CASE_CHARS + "\r\n", max_size=6), min_size=1), min_size=40
    )
)
def test_csv_fields_round_trip(spark, rows):
    assert split(spark, map(as_csv, rows)) == rows


@given(st.lists(st.text(EDGE_CASE_CHARS, min_size=1, max_size=14), min_size=100))
def test_field_count_matches_python_csv_reader(spark, records):
    counts = apply(spark, lambda record: size(split_fields(record)), records)
    assert counts == [len(next(csv.reader([record]))) for record in records]


@pytest.mark.parametrize(
    ("record", "fields"),
    [
        ('a,"3"" long, 1"" wide",b', ["a", '3" long, 1" wide', "b"]),
        ('a,"never closed,b', ["a", "never closed,b"]),
        ('a,5" nail,""', ["a", '5" nail', ""]),
        ('"ends in \\",b', ["ends in \\", "b"]),
        ('"closed, early"stray,b', ['closed, early"stray', "b"]),
        (",,", ["", "", ""]),
    ],
)
def test_handles_quoting_edge_cases(spark, record, fields):
    assert split(spark, [record]) == [fields]


def test_trim_preserves_quoted_fields_and_non_breaking_spaces(spark):
    assert split(spark, [' \ta ," b ",\xa0c'], trim=True) == [["a", " b ", "\xa0c"]]


def test_empty_and_missing_fields_are_null(spark):
    second_fields = apply(
        spark,
        lambda text: field_text_or_null(split_fields(text), 1),
        ["a,", 'a,""', "a", None],
    )
    assert second_fields == [None] * 4


def test_field_with_many_quotes_does_not_overflow_stack(spark):
    fields = ["id", 'x"' * 200_000, "end"]
    assert split(spark, [as_csv(fields)]) == [fields]
