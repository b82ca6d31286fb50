"""Run the catalogue jobs from the command line. Paths may be on any Hadoop file system."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwise.ml.features import EmptyFeatureError
from shelfwise.operators.demand import compute_demand_from_lines
from shelfwise.plans import modelling
from shelfwise.plans.cleaning import (
    StrictTypeError,
    check_types,
    clean_scrape,
    clean_scrape_folder,
    read_scrape,
)
from shelfwise.plans.demand import publish_demand
from shelfwise.plans.end_to_end import run_end_to_end
from shelfwise.plans.exports import (
    export_products,
    load_export_folder,
    read_export_files,
)
from shelfwise.plans.publishing import RowCountError
from shelfwise.plans.reports import (
    create_sql_view,
    explore_catalog,
    publish_reports,
    publish_stored_feature_report,
)
from shelfwise.plans.stored_catalog import StoredCatalog
from shelfwise.queries import discover_queries
from shelfwise.session import build_session
from shelfwise.sources.files import read_lines
from shelfwise.sources.schemas import EXPORT_COLUMNS
from shelfwise.sources.tables import stream_files
from shelfwise.streaming.exports import CategoryDemand, ExportLoader
from shelfwise.streaming.products import CleanedCatalog, TitleWordCounts
from shelfwise.streaming.updates import (
    DailyCategoryStats,
    PriceDistribution,
    UpdateScorer,
)

# Maps each streaming job to its class and the table that defines its Parquet input schema.
STREAMS = {
    "load-export": (ExportLoader, "export_lines"),
    "demand": (CategoryDemand, "export_lines"),
    "clean": (CleanedCatalog, "raw_products"),
    "words": (TitleWordCounts, "products"),
    "price-bands": (PriceDistribution, "product_updates"),
    "daily-stats": (DailyCategoryStats, "product_updates"),
    "scores": (UpdateScorer, "product_updates"),
}

_ARGUMENTS = {
    "scrape": {"help": "the scraper's CSV files"},
    "export": {"help": "CSV files of a cleaned catalogue"},
    "catalog": {
        "help": "a catalogue: the name of a table, or a Parquet location with a slash"
    },
    "output": {"help": "where to publish; a rerun publishes a new version there"},
    "--format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "how the scrape is kept",
    },
    "--table": {"default": "catalog", "help": "the name to query the result by"},
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Build cleaned files, a table, reports and a model from a scrape; resumes if interrupted."""
    run_end_to_end(spark, args.scrape, args.output, args.format, args.table).show()


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Cast, impute, normalise and deduplicate a scrape, and write it as Parquet and CSV."""
    if args.format == "csv":
        clean_scrape_folder(spark, args.scrape, args.output)
    else:
        clean_scrape(read_scrape(spark, args.scrape, args.format), args.output)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Split a scrape into accepted and rejected rows using strict type validation."""
    records = read_scrape(spark, args.scrape, args.format)
    check_types(
        records.withColumnRenamed("record_id", "row_id"), args.output, args.strict
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load an export into a typed table; invalid numbers become null."""
    load_export_folder(spark, args.export, args.output, args.table)


def _recompute(spark: SparkSession, args: Namespace) -> None:
    """Report mismatches between an export's derived columns and recomputed values per category."""
    read_export_files(spark, args.export, EXPORT_COLUMNS).createOrReplaceTempView(
        "checked_export"
    )
    publish_stored_feature_report(spark, "checked_export", args.output).show()


def _demand(spark: SparkSession, args: Namespace) -> None:
    """Sum an export's purchases per category and write them as sorted tab-separated text."""
    publish_demand(
        compute_demand_from_lines(read_lines(spark, args.export)), args.output
    )


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Profile an export: counts, words, categories, tiers and previews."""
    explore_catalog(read_export_files(spark, args.export, EXPORT_COLUMNS), args.output)


def _assess(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the best-seller random forest on an 80/20 train/test split of an export."""
    modelling.assess_forest(
        read_export_files(spark, args.export, EXPORT_COLUMNS), args.output
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the five standard reports and the dashboard tables."""
    _read_catalog(spark, args.catalog).createOrReplaceTempView(args.table)
    publish_reports(spark, args.table, args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write a catalogue as standard CSV files."""
    export_products(_read_catalog(spark, args.catalog), args.output)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the best-seller random forest on all labelled products and save it."""
    modelling.train_and_publish_random_forest(
        _read_catalog(spark, args.catalog), args.output
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score unlabelled products with a saved random forest model."""
    products = _read_catalog(spark, args.catalog)
    model = modelling.load_model(spark, args.model)
    modelling.score_unlabelled(products, model, args.output, f"{args.table}_scores")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge scraped updates into a stored catalogue, creating it if it does not exist."""
    catalog = StoredCatalog(spark, args.output)
    if not catalog.exists():
        catalog = StoredCatalog.create(_read_catalog(spark, args.catalog), args.output)
    catalog.merge(spark.read.parquet(args.updates))
    _write_or_show(catalog.read(), args.save)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table from a stream of Parquet files; resumes from the last checkpoint."""
    job_class, table = STREAMS[args.job]
    job = job_class(spark, args.output)
    if isinstance(job, UpdateScorer) and args.train_on:
        job.train_once(_read_catalog(spark, args.train_on))
    job.start(stream_files(spark, args.arrivals, table), args.every).awaitTermination()
    _write_or_show(job.read(), args.save)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against a catalogue, using the CSV header's column names."""
    create_sql_view(_read_catalog(spark, args.catalog), args.table)
    _write_or_show(spark.sql(args.statement), args.save)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a directory of the standard Parquet tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.save)


def _read_catalog(spark: SparkSession, table_or_path: str) -> DataFrame:
    return (
        spark.read.parquet(table_or_path)
        if "/" in table_or_path
        else spark.table(table_or_path)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def build_parser() -> ArgumentParser:
    """Build the argument parser, which stores the selected subcommand's handler in ``action``."""
    parser = ArgumentParser(prog="shelfwise", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master URL, unless spark-submit names one"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.")

    def add_command(name: str, action: Callable, *arguments: str) -> ArgumentParser:
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
        return command

    add_command("run", _run, "scrape", "output", "--format", "--table")
    add_command("clean", _clean, "scrape", "output", "--format")
    check = add_command("check", _check, "scrape", "output", "--format")
    check.add_argument("--strict", action="store_true", help="fail on any violation")
    add_command("load", _load, "export", "output", "--table")
    add_command("recompute", _recompute, "export", "output")
    add_command("demand", _demand, "export", "output")
    add_command("explore", _explore, "export", "output")
    add_command("assess", _assess, "export", "output")
    add_command("report", _report, "catalog", "output", "--table")
    add_command("export", _export, "catalog", "output")
    add_command("train", _train, "catalog", "output")
    score = add_command("score", _score, "catalog", "output", "--table")
    score.add_argument("--model", required=True, help="where 'train' published")
    merge = add_command("merge", _merge, "catalog", "output", "--save")
    merge.add_argument(
        "--updates", required=True, help="Parquet files of later scrapes"
    )

    stream = add_command("stream", _stream, "--save")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("arrivals", help="the folder in which the files arrive")
    stream.add_argument(
        "output", help="where the table and the stream's progress are kept"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; by default, stop once caught up"
    )
    stream.add_argument(
        "--train-on", help="the catalogue that 'scores' learns from at its start"
    )

    sql = add_command("sql", _sql, "catalog", "--table", "--save")
    sql.add_argument("statement")
    query = add_command("query", _query, "--save")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'list'"
    )
    query.add_argument(
        "data_dir", help="the folder that holds products.parquet and the others"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On a data error, print a message and exit with status 1."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (
        EmptyFeatureError,
        FileNotFoundError,
        RowCountError,
        StrictTypeError,
    ) as error:
        raise SystemExit(f"shelfwise {args.command}: {error}") from error
