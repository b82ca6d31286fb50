"""Test the jobs that read and write CSV exports. The malformed lines are synthetic."""

import gzip
from itertools import permutations

import pytest
from shelfwise.plans import exports
from shelfwise.queries.exports import CATEGORY_DEMAND_JOB_SQL, LOAD_EXPORT_JOB_SQL
from shelfwise.sources.outputs import Output
from shelfwise.sources.schemas import EXPORT_HEADER, PRODUCTS_SCHEMA
from tests.helpers import (
    SMALL_SPLITS,
    add_parquet_files,
    make_export_lines,
    assert_matches_sql,
    read_csv_records,
    create_csv_folder,
    latest,
    settings,
    table,
    collect_tuples,
)
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture
def export(tmp_path):
    """Write the same edge-case lines as CSV and Parquet, and return both directories."""
    lines = [
        row["line_text"] or "" for row in generate_edge_case_tables()["export_lines"]
    ]
    lines = [part for line in lines for part in line.split("\r")]
    data_dir = add_parquet_files(tmp_path, "export_lines", make_export_lines(lines))
    contents = ["\n".join([EXPORT_HEADER, *lines[start::2]]) for start in range(2)]
    return create_csv_folder(tmp_path, "export", *contents), data_dir


def test_csv_load_matches_reference_across_input_splits(spark, export, output):
    csv_dir, data_dir = export
    with settings(spark, SMALL_SPLITS):
        loaded_df = exports.load_export(
            exports.read_export_files(spark, csv_dir), output, "from_files"
        )
    assert_matches_sql(loaded_df, LOAD_EXPORT_JOB_SQL, data_dir)
    counts = {
        "loaded": loaded_df.count(),
        "malformed": loaded_df.filter("malformed").count(),
    }
    assert Output(spark, output).current().notes == counts


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    csv_dir = create_csv_folder(
        tmp_path,
        "export",
        'asin,title,price,isBestSeller,isStaffPick\nP1,"3"", long",-inf,0,1\nP2,cut\n',
        "\ufeffasin,price\r\nP3,2.5\r\n",
    )
    (tmp_path / "export" / "packed.csv.gz").write_bytes(
        gzip.compress(b"asin,title\nP4,zipped\n")
    )
    parsed_df = exports.read_export_files(spark, csv_dir).drop(
        "line_id", "file_name", "line_text"
    )
    assert parsed_df.columns[:5] == [
        "asin",
        "title",
        "price",
        "is_best_seller",
        "is_staff_pick",
    ]
    assert collect_tuples(parsed_df.orderBy("asin")) == [
        ("P1", '3", long', None, False, True, False),
        ("P2", "cut", None, None, None, True),
        ("P3", None, 2.5, None, None, False),
        ("P4", "zipped", None, None, None, False),
    ]


def test_handles_many_distinct_headers(spark, tmp_path):
    cells = zip(["listPrice", "price", "price_diff", "reviews", "stars"], "01234")
    contents = [
        "asin,{}\nP,{}".format(*map(",".join, zip(*order)))
        for order in permutations(cells)
    ]
    csv_dir = create_csv_folder(tmp_path, "export", *contents)
    parsed_df = exports.read_export_files(spark, csv_dir, expected=["title"])
    counts_df = parsed_df.groupBy(
        "title", "list_price", "price", "price_diff", "reviews", "stars"
    ).count()
    assert collect_tuples(counts_df) == [(None, 0, 1, 2, 3, 4, 120)]


def test_rerun_replaces_target_table(spark, tmp_path, output):
    for name, content in [
        ("old", "asin,price\nP1,1\nP2,2"),
        ("new", "asin,price\nP3,3"),
    ]:
        parsed_df = exports.read_export_files(
            spark, create_csv_folder(tmp_path, name, content)
        )
        exports.load_export(parsed_df, output, "replaced")
        assert spark.table("replaced").count() == content.count("\n")
    assert collect_tuples(spark.sql("SELECT asin, price FROM replaced")) == [("P3", 3)]


def test_exported_text_round_trips_through_external_csv_reader(spark, output):
    products = generate_edge_case_tables()["products"]
    exports.export_products(table(spark, "products", products), output)
    records = read_csv_records(
        latest(output, "products_csv"), ",".join(PRODUCTS_SCHEMA)
    )
    assert {len(record) for record in records} == {len(PRODUCTS_SCHEMA)}
    expected = [[product["asin"], product.get("title") or ""] for product in products]
    assert sorted(record[:2] for record in records) == sorted(expected)
