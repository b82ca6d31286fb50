"""Publish demand as TSV, with one ``category<TAB>total`` line per category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, substring_index

from shelfwise.plans.publishing import draft_files, latest_files, publish_with_files


def publish_demand(totals: DataFrame, output: str) -> DataFrame:
    """Publish ``total_units`` per category as sorted TSV in ``<output>/latest/demand``.

    Rows are globally sorted across part files in file name order, and the result is read back
    from all of them. A null total is written as an empty field.
    """
    spark = totals.sparkSession
    total_str = coalesce(col("total_units").cast("string"), lit(""))
    lines = totals.orderBy("category_name").select(
        concat_ws("\t", "category_name", total_str)
    )
    with publish_with_files(spark, output) as draft:
        lines.write.text(draft_files(draft, "demand"), lineSep="\n")
    return spark.read.text(latest_files(output, "demand"), lineSep="\n").select(
        substring_index("value", "\t", 1).alias("category_name"),
        substring_index("value", "\t", -1).try_cast("bigint").alias("total_units"),
        col("value").alias("tsv_line"),
    )
