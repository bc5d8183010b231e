"""Load, check and analyse a product catalog."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shelfmark import plans
from shelfmark.dump.normalize import Link
from shelfmark.jobs import (
    dashboard,
    history,
    load_csv,
    load_dump,
    merge,
    publish,
    repair,
    stage_csv,
    withdraw,
)
from shelfmark.reports import integrity, products
from shelfmark.schemas import TABLES
from shelfmark.session import build_session
from shelfmark.sources.csv_files import read_report_csv, write_staging_csv
from shelfmark.sources.tables import SCHEMAS, read_catalog
from shelfmark.sources.warehouse import Warehouse
from shelfmark.streaming.feeds import read_dump_feed
from shelfmark.streaming.products import ingest_dumps

# A command handler returns True on success.
Command = Callable[[SparkSession, argparse.Namespace], bool]

_PATH_ARG_HELP = {
    "input": "a dump file, or a folder of them",
    "staging": "the folder of the staging CSV files",
    "staged": "Parquet files of staged products",
    "warehouse": "the folder of the catalog tables",
    "output-dir": "the folder for the reports or pages; created if missing",
    "data-dir": "a warehouse, or a folder with one <table>.parquet per table",
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    try:
        return 0 if args.run(build_session(args.master), args) else 1
    except (load_dump.LoadValidationError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replace the catalog tables with the content of a dump."""
    return _print_row_counts(
        load_dump.load_catalog(
            spark, args.input, args.warehouse, _build_load_options(args)
        )
    )


def _load_strict(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load each dump file atomically; fail if any file is rejected."""
    warehouse = load_dump.load_files_strictly(spark, args.input, args.warehouse)
    load_dump.summarize_strict_load(warehouse).orderBy("loaded", "file_no").show(
        _MAX_DISPLAY_ROWS
    )
    return warehouse["files"].filter("NOT loaded").isEmpty()


def _stage(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Split a dump into the six staging CSV datasets."""
    stage_csv.stage_dump(spark, args.input, args.staging)
    return True


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replace the catalog tables with the content of staging CSV files."""
    warehouse = load_csv.load_staging_csv(spark, args.staging, args.warehouse)
    warehouse["load_summary"].show(truncate=False)
    return True


def _reset(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replace the catalog tables with empty ones."""
    return _print_row_counts(load_csv.reset_tables(spark, args.warehouse))


def _merge(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge new rows from a dump into the catalog tables."""
    return _print_row_counts(
        merge.merge_dump(Warehouse(spark, args.warehouse), args.input)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest dump files as they arrive in a folder, resuming from the last run."""
    feed = read_dump_feed(spark, args.input)
    warehouse = Warehouse(spark, args.warehouse)
    ingest_dumps(feed, warehouse, args.every, args.max_files).awaitTermination()
    return _print_row_counts(warehouse)


def _compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compact tables that consist of multiple appends. Stop any running stream first."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.transaction() as transaction:
        for name in warehouse:
            if len(warehouse.folders(name)) > 1:
                transaction.compact(name)
    return _print_row_counts(warehouse)


def _repair(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy the catalog, fixing cycles, missing ancestors, orphans and duplicate reviews."""
    target = Warehouse(spark, args.warehouse)
    changes = repair.repair_catalog(read_catalog(spark, args.data_dir), target)
    changes.groupBy("table_name", "action").count().orderBy(
        "table_name", "action"
    ).show()
    return True


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write a copy of the catalog without one product group, and archive the removed rows."""
    target = Warehouse(spark, args.warehouse)
    withdraw.withdraw_group(read_catalog(spark, args.data_dir), args.group, target)
    withdraw.summarize_withdrawal(target).show()
    return True


def _history(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Add staged products to the listing history, which is initialized from the catalog."""
    warehouse = Warehouse(spark, args.warehouse)
    history.initialize_history(warehouse, read_catalog(spark, args.data_dir)["product"])
    staged = spark.read.schema(SCHEMAS["staged_product"]).parquet(args.staged)
    history.update_history(warehouse, staged)
    print(f"{history.read_history(warehouse).count()} versions")
    return True


def _publish(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the catalog as self-contained JSON pages, and print the output path."""
    print(publish.publish_pages(read_catalog(spark, args.data_dir), args.output_dir))
    return True


def _export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write the catalog tables as staging CSV."""
    write_staging_csv(read_catalog(spark, args.data_dir), args.staging)
    return True


def _audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check the catalog's key, foreign key and length constraints; fail on any violation."""
    rules = integrity.audit_catalog(read_catalog(spark, args.data_dir)).collect()
    for rule in rules:
        print(
            f"{rule.table_name}({rule.column_names}) {rule.rule}: {rule.violations} violations"
        )
    return not any(rule.violations for rule in rules)


def _report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Save the dashboard's reports as CSV; fail if any report fails."""
    reports = {
        **dashboard.DASHBOARD_REPORTS,
        **{file.stem: file.read_text("utf-8") for file in args.sql},
    }
    if args.product_asin is not None:
        reports["product_by_asin"] = lambda tables: products.product_by_asin(
            args.product_asin, *(tables[name] for name in products.STATS_TABLES)
        )
    tables = read_catalog(spark, args.data_dir)
    statuses = dashboard.run_reports(spark, tables, args.output_dir, reports)
    return _print_reports(spark, statuses, args.output_dir)


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a dump, then save the dashboard's reports."""
    paths = (args.input, args.warehouse, args.output_dir)
    statuses = dashboard.load_dump_and_run_reports(
        spark, *paths, _build_load_options(args)
    )
    return _print_reports(spark, statuses, args.output_dir)


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a named query, and show its first rows or save the full result."""
    result = plans.discover_queries()[args.name](spark, args.data_dir)
    if args.save is None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    else:
        result.write.parquet(args.save)
    return True


def _build_load_options(args: argparse.Namespace) -> load_dump.LoadOptions:
    return load_dump.LoadOptions(
        args.max_products, args.similar, args.link, args.on_error
    )


def _print_row_counts(tables: dashboard.Tables) -> bool:
    for name in (*(table.name for table in TABLES), "dump_quarantine"):
        if name in tables:
            print(f"{name}: {tables[name].count()} rows")
    return True


def _print_reports(
    spark: SparkSession, statuses: Sequence[dashboard.ReportStatus], output_dir: str
) -> bool:
    for report, row_count, error in statuses:
        if error is None:
            print(f"{report}: {row_count} rows")
            read_report_csv(spark, report, output_dir).show(
                _MAX_DISPLAY_ROWS, truncate=60
            )
        else:
            print(f"{report} failed: {error}", file=sys.stderr)
    return all(status.error is None for status in statuses)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    _add_load_options(add_command("run", _run, "input", "warehouse", "output-dir"))
    _add_load_options(add_command("load", _load, "input", "warehouse"))
    add_command("load-strict", _load_strict, "input", "warehouse")
    add_command("stage", _stage, "input", "staging")
    add_command("load-csv", _load_csv, "staging", "warehouse")
    add_command("reset", _reset, "warehouse")
    add_command("merge", _merge, "input", "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("export", _export, "data-dir", "staging")
    add_command("audit", _audit, "data-dir")
    add_command("repair", _repair, "data-dir", "warehouse")
    add_command("history", _history, "data-dir", "staged", "warehouse")
    add_command("publish", _publish, "data-dir", "output-dir")

    withdraw_parser = add_command("withdraw", _withdraw, "data-dir", "warehouse")
    withdraw_parser.add_argument(
        "--group", required=True, help="the product group, spelt exactly"
    )

    ingest_parser = add_command("ingest", _ingest, "input", "warehouse")
    ingest_parser.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    ingest_parser.add_argument(
        "--max-files", type=int, help="the most files to load at once"
    )

    report_parser = add_command("report", _report, "data-dir", "output-dir")
    report_parser.add_argument(
        "--product-asin", help="also save this product's details"
    )
    report_parser.add_argument(
        "--sql", type=Path, nargs="*", default=[], help="more reports, as SQL files"
    )

    query_parser = add_command("query", _query, "data-dir")
    queries = plans.discover_queries()
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("--save", help="a new folder for the result as Parquet")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {queries[name].__doc__}" for name in sorted(queries)
    )
    return parser


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    defaults = load_dump.LoadOptions()
    parser.add_argument(
        "--max-products", type=int, help="load only the first records, as a trial"
    )
    for name, literal_type, help_text in (
        (
            "similar",
            load_dump.SimilarLinkMode,
            "keep links to any product, or to those seen so far",
        ),
        ("link", Link, "what a category's father column holds"),
        ("on_error", load_dump.OnError, "set bad rows aside, or load nothing"),
    ):
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag,
            choices=get_args(literal_type),
            default=getattr(defaults, name),
            help=help_text,
        )
