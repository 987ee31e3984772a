"""CLI commands for orders and their CSV exports."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tallymill.cli.options import (
    CATALOG_OPTIONS,
    TRIGGER_OPTIONS,
    OUTPUT_OR_PREVIEW_OPTIONS,
    CHECKPOINT_OPTIONS,
    CommandGroup,
    database_from_args,
    option,
    stream_run_from_args,
    write_or_show,
)
from tallymill.jobs import sales as jobs
from tallymill.operators.csv_lines import infer_field_types
from tallymill.sources.order_files import export_orders
from tallymill.sources.text_files import read_numbered_lines
from tallymill.streaming import sales as streams

commands = CommandGroup()

_EXPORTS = option("exports", "folder of CSV order exports")
_ORDERS = option("orders", "Parquet table of typed orders")


@commands.taking(
    _EXPORTS,
    option("results", "folder for the three report folders"),
    option(
        "--infer-types", "take columns and types from the files", action="store_true"
    ),
)
def sales_report(spark: SparkSession, args: Namespace) -> None:
    """Write profit by category, mean profit by country and the five best-selling products."""
    jobs.write_reports(spark, args.exports, args.results, args.infer_types)


@commands.taking(
    _EXPORTS,
    option("totals", "folder of the stored totals"),
    option(
        "--start-over-from",
        "Parquet table of orders whose totals replace the stored ones",
    ),
)
def sales_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new exports into the stored profit totals."""
    totals = jobs.IncrementalProfitTotals(spark, args.totals)
    if args.start_over_from:
        totals.reset(spark.read.parquet(args.start_over_from))
    print(f"Merged {totals.merge(args.exports)} new files.")
    totals.read().show()


@commands.taking(
    _EXPORTS, option("output", "folder for the typed orders and the quarantine")
)
def sales_load(spark: SparkSession, args: Namespace) -> None:
    """Load the exports as typed orders and quarantine malformed lines."""
    load_result = jobs.load_order_lines(
        read_numbered_lines(spark, args.exports), args.output
    )
    load_result.rejected.groupBy("status").count().show()


@commands.taking(_EXPORTS, *OUTPUT_OR_PREVIEW_OPTIONS)
def sales_infer_types(spark: SparkSession, args: Namespace) -> None:
    """Infer the column types of each export to detect schema drift."""
    field_types = infer_field_types(read_numbered_lines(spark, args.exports))
    write_or_show(field_types.orderBy("file_id", "field_no"), args)


@commands.taking(_ORDERS, option("output", "folder for the CSV files"))
def sales_export(spark: SparkSession, args: Namespace) -> None:
    """Export orders as CSV files that can be loaded back without loss."""
    export_orders(spark.read.parquet(args.orders), args.output)


@commands.taking(_ORDERS, *CATALOG_OPTIONS)
def sales_store(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the orders table in the warehouse."""
    jobs.write_orders(spark.read.parquet(args.orders), database_from_args(spark, args))


@commands.taking(
    _EXPORTS,
    option("report", "folder of the published report"),
    *CHECKPOINT_OPTIONS,
    *TRIGGER_OPTIONS,
)
def sales_watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a directory for new exports and keep profit per category up to date."""
    streams.start_category_profit(
        spark, args.exports, args.report, stream_run_from_args(args)
    ).awaitTermination()
