"""Test record parsing against Python's CSV reader. Malformed inputs are synthetic."""

import csv
import io
import random

import pytest
from shelfwise.queries.exports import multiline_export_records
from tests.helpers import (
    add_parquet_files,
    make_export_lines,
    assert_same_rows,
    settings,
    table,
    collect_tuples,
)
from tests.odd_tables import generate_edge_case_tables


def reference_parse_lines(lines):
    """Parse records with ``csv.reader`` and yield each line in the ``multiline_records`` schema."""
    for file_name in {line["file_name"] for line in lines}:
        file_lines = [line for line in lines if line["file_name"] == file_name]
        ids, texts = zip(
            *sorted((line["line_id"], line["line_text"] or "") for line in file_lines)
        )
        csv_lines = [text.replace("\r", " ") + "\n" for text in texts]
        reader, start = csv.reader(csv_lines), 0
        for fields in reader:
            end = reader.line_num
            record = (
                file_name,
                start + 1,
                end - start,
                len(fields),
                is_malformed(csv_lines[start:end]),
            )
            yield from ((*record, i + 1, ids[i], texts[i]) for i in range(start, end))
            start = end


def is_malformed(record_lines):
    try:
        list(csv.reader(record_lines, strict=True))
    except csv.Error as error:
        return len(record_lines) > 1 or "end of data" in str(error)
    return False


def reference_multiline_records(lines):
    return [line for line in reference_parse_lines(lines) if line[2] > 1 or line[4]]


def test_multiline_export_records_match_csv_reader(spark, tmp_path, empty_dir):
    lines = make_export_lines(
        line["line_text"] for line in generate_edge_case_tables()["export_lines"]
    )
    result_df = multiline_export_records(
        spark, add_parquet_files(tmp_path, "export_lines", lines, files=3)
    )
    assert reference_multiline_records(lines)
    assert_same_rows(result_df.collect(), reference_multiline_records(lines))
    assert collect_tuples(multiline_export_records(spark, empty_dir)) == []
