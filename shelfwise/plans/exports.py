"""Jobs that load catalogue CSV exports into a table and write new exports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from shelfwise.functions.csv_fields import field_text, split_fields
from shelfwise.operators.joins import join_lookup
from shelfwise.operators.parsing import parse_export_lines
from shelfwise.plans.publishing import (
    check_row_count,
    draft_files,
    latest_files,
    publish_with_files,
)
from shelfwise.sources.files import read_csv, read_first_lines, read_lines, write_csv
from shelfwise.sources.outputs import Output
from shelfwise.sources.schemas import (
    CLEANED_PRODUCTS_SCHEMA,
    EXPORT_COLUMNS,
    EXPORT_HEADER,
    HEADER_PREFIX,
    PRODUCTS_SCHEMA,
    TABLE_SCHEMAS,
    WORD_BOUNDARY_PATTERN,
)
from shelfwise.sources.scratch import checkpoint, write_parquet
from shelfwise.sources.tables import register_table

log = logging.getLogger(__name__)

_LINE_COLUMNS = tuple(TABLE_SCHEMAS["export_lines"])


def read_export_files(
    spark: SparkSession, path: str, expected: Sequence[str] = ()
) -> DataFrame:
    """Parse a folder of CSV exports using each file's own header, and merge their schemas.

    All fields are read as strings and then cast. The result has the ``expected`` columns plus
    any others found in the files; columns missing from a file are null. Files without a header
    use the standard layout. Only the column names are collected to the driver.
    """
    is_header = field_text(split_fields("line_text"), 0, trim=True) == HEADER_PREFIX
    header = split_fields(when(is_header, col("line_text")).otherwise(EXPORT_HEADER))
    trimmed = transform(header, lambda field: btrim(field, lit('" \t')))
    column_names = transform(
        trimmed, lambda field: lower(regexp_replace(field, WORD_BOUNDARY_PATTERN, "_"))
    )
    first_lines = read_first_lines(spark, path)
    file_headers = checkpoint(
        first_lines.select("file_name", "file_size", column_names.alias("names"))
    )

    header_fields = file_headers.select(
        size("names").alias("width"), posexplode("names").alias("at", "name")
    )
    widest_file_order = F.min(struct(-col("width"), "at")).alias("order")
    column_rows = (
        header_fields.filter(col("name") != "")
        .groupBy("name")
        .agg(widest_file_order)
        .collect()
    )
    ordered_names = [
        row.name for row in sorted(column_rows, key=lambda row: (row.order, row.name))
    ]
    columns = list(dict.fromkeys([*expected, *(ordered_names or EXPORT_COLUMNS)]))

    field_indices = [
        (array_position("names", name) - 1).cast("int") for name in columns
    ]
    layout = struct(array(*field_indices).alias("places"), size("names").alias("width"))
    layouts = file_headers.select("file_name", "file_size", layout.alias("layout"))
    lines = join_lookup(read_lines(spark, path), layouts, ["file_name"], "file_size")
    positions = {name: get("layout.places", i) for i, name in enumerate(columns)}
    return parse_export_lines(lines, positions, col("layout.width")).drop("layout")


def load_export_folder(
    spark: SparkSession,
    path: str,
    output: str,
    table: str,
    expected: Sequence[str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Run ``load_export`` on CSV files whose headers may differ, keeping ``file_name`` per row."""
    parsed = read_export_files(spark, path, expected)
    return load_export(parsed, output, table, dropped=("line_id", "line_text"))


def load_export(
    parsed: DataFrame, output: str, table: str, dropped: Sequence[str] = _LINE_COLUMNS
) -> DataFrame:
    """Store parsed export lines, including malformed ones, as the catalog table ``table``.

    ``parsed`` comes from ``parse_export_lines`` or ``read_export_files``. The loaded and
    malformed line counts are logged and recorded in the manifest. A rerun replaces the table.
    """
    spark = parsed.sparkSession
    with Output(spark, output).publish() as draft:
        products = write_parquet(parsed.drop(*dropped), draft.path("products"))
        counts = products.agg(
            count("*").alias("loaded"), count_if("malformed").alias("malformed")
        )
        draft.notes.update(counts.first().asDict())
    log.info(
        "Loaded %(loaded)d lines, of which %(malformed)d are malformed", draft.notes
    )
    return register_table(spark, table, draft.path("products"), products.schema)


def load_cleaned_csv(
    spark: SparkSession, path: str, expected_rows: int, output: str
) -> None:
    """Publish the cleaning job's CSV output as ``products``, failing on a row count mismatch.

    These files are known to be well-formed, so multiline titles are allowed.
    """
    with Output(spark, output).publish() as draft:
        products = write_parquet(
            read_csv(spark, path, CLEANED_PRODUCTS_SCHEMA), draft.path("products")
        )
        check_row_count(expected_rows, products.count(), path)


def export_products(products: DataFrame, output: str) -> DataFrame:
    """Publish the catalogue as CSV in ``<output>/latest/products_csv`` and read it back."""
    spark = products.sparkSession
    row_count = products.count()
    with publish_with_files(spark, output, products=row_count) as draft:
        csv_path = draft_files(draft, "products_csv")
        write_csv(products.select(*PRODUCTS_SCHEMA), csv_path)
        check_row_count(
            row_count, read_csv(spark, csv_path, PRODUCTS_SCHEMA).count(), csv_path
        )
    log.info("Exported %d products to %s", row_count, output)
    return read_csv(spark, latest_files(output, "products_csv"), PRODUCTS_SCHEMA)
