"""Helpers to build test tables and compare results, ignoring row order and floating-point error."""

import csv
import math
import sys
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.sources.outputs import Output
from shelfwise.sources.schemas import TABLE_SCHEMAS
from shelfwise.sources.tables import table_path

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "20000"}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema such as ``"name string, size int"``."""
    column_types = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(
        _to_arrow_table(column_types, [dict(zip(column_types, row)) for row in rows]),
        schema,
    )


def table(spark, name, rows):
    """Create one of the input tables from dicts; omitted columns are null."""
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[name].items()
    )
    return spark.createDataFrame(_to_arrow_table(TABLE_SCHEMAS[name], rows), schema)


def add_parquet_files(data_dir, name, rows, files=1):
    """Append dict rows to a table in ``data_dir``, split round-robin across new Parquet files."""
    table_dir = Path(table_path(data_dir, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    for file_index in range(files):
        # Keep the file hidden until it is complete, since a stream may be watching the directory.
        hidden_path = table_dir / f".{uuid.uuid4()}.parquet"
        pq.write_table(
            _to_arrow_table(TABLE_SCHEMAS[name], rows[file_index::files]), hidden_path
        )
        hidden_path.rename(table_dir / hidden_path.name.removeprefix("."))
    return str(data_dir)


def make_export_lines(texts):
    """Build ``export_lines`` rows with line IDs starting at 0."""
    return [
        {"line_id": n, "file_name": "a.csv", "line_text": text}
        for n, text in enumerate(texts)
    ]


def apply(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, f"position int, value {data_type}", enumerate(values))
    # The shuffle prevents constant folding, so Spark's generated code is exercised.
    results_df = df.repartition(1).select("position", function(df.value))
    return [result for _, result in sorted(results_df.collect())]


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def get_published_path(spark, output, name):
    """Return the local path of a dataset in the current version."""
    return Path(Output(spark, str(output)).current().path(name).removeprefix("file:"))


def latest(output, name):
    """Return the stable path of a job's latest CSV or text files."""
    return Path(output, "latest", name)


def create_csv_folder(parent, name, *contents):
    """Create a directory with one CSV file for each string in ``contents``."""
    directory = parent / name
    directory.mkdir()
    for file_index, content in enumerate(contents):
        (directory / f"{file_index}.csv").write_bytes(content.encode())
    return str(directory)


def list_part_files(directory):
    return sorted(Path(directory).glob("part-*"))


def read_published_rows(spark, output, name):
    """Read a published Parquet dataset as an external tool would: file by file, in name order."""
    parts = map(pq.read_table, list_part_files(get_published_path(spark, output, name)))
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


def read_csv_records(directory, header):
    """Read CSV part files with Python's parser, asserting that each starts with ``header``."""
    records = []
    for path in list_part_files(directory):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header_row, *data_rows = csv.reader(csv_file)
        assert header_row == header.split(",")
        records += data_rows
    return records


@contextmanager
def settings(spark, values):
    """Override session settings for the duration of the block."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _equal(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_reference_sql(query):
    """Return the reference SQL defined in a query's module, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(statement, data_dir):
    """Run a statement in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).fetchall()


def assert_matches_sql(result_df, statement, data_dir):
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ]
    assert columns == [
        column[:2] for column in run_sql(f"DESCRIBE {statement}", data_dir)
    ]
    assert_same_rows(result_df.collect(), run_sql(statement, data_dir))


def _to_arrow_table(column_types, rows):
    assert all(row.keys() <= column_types.keys() for row in rows)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def _order(value):
    if isinstance(value, (tuple, list)):
        exact_keys = [
            (0.5,) if isinstance(item, float) else _order(item) for item in value
        ]
        return (
            2,
            exact_keys,
            [float(f"{item:.6g}") for item in value if isinstance(item, float)],
        )
    return (0,) if value is None else (1, str(value))


def _equal(got, wanted):
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_equal, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
