"""Batch jobs for orders: sales reports, incremental totals, validation and warehouse loads."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, when, year

from tallymill.operators import sales
from tallymill.operators.csv_lines import (
    ACCEPTED,
    aggregate_export_lines,
    validate_order_lines,
)
from tallymill.scaling import run_concurrently
from tallymill.session import truncate_lineage
from tallymill.settings import (
    CODEGEN_LIMIT_SETTINGS,
    CONCURRENT_WRITER_SETTINGS,
    default_settings,
)
from tallymill.sources.catalog import Database, Table
from tallymill.sources.csv_files import read_written_csv, write_csv
from tallymill.sources.filesystem import escape_glob
from tallymill.sources.listings import list_files
from tallymill.sources.literals import create_literal_df
from tallymill.sources.order_files import (
    ORDER_SCHEMA,
    read_inferred_orders,
    read_order_lines,
)
from tallymill.sources.result_tables import SnapshotTable

PREVIEW_ROWS = 20
FILES_PER_BATCH = 10_000


def write_reports(
    spark: SparkSession, input_path: str, output_path: str, infer_types: bool = False
) -> dict[str, DataFrame]:
    """Build three CSV reports from CSV exports, write them under ``output_path`` and preview each.

    The exports are read once and aggregated by category, country and product. All three reports
    derive from that aggregate. Returns the reports as read back, keyed by directory name.
    """
    grain = ("category", "country", "product")
    if infer_types:
        totals = sales.roll_up(
            sales.line_totals(read_inferred_orders(spark, input_path)), *grain
        )
    else:
        totals = aggregate_export_lines(read_order_lines(spark, input_path), *grain)
    totals = truncate_lineage(totals)
    by_country = sales.avg_profit_by_country(totals)
    top_products = sales.top_products(totals).drop("place")
    reports = {
        "profit_by_category": sales.profit_by_category(totals),
        "avg_profit_by_country": by_country.withColumnRenamed("country", "Country"),
        "top_5_products": top_products.withColumnRenamed("product", "Product"),
    }
    write_tasks = [
        partial(write_csv, report, f"{output_path}/{name}")
        for name, report in reports.items()
    ]
    run_concurrently(spark, write_tasks)
    saved_reports = {}
    for name, report in reports.items():
        saved_reports[name] = read_written_csv(
            spark, f"{output_path}/{name}", report.schema
        )
        group_col, measure_col = report.columns
        print(f"{name}:")
        preview = saved_reports[name].orderBy(
            desc_nulls_last(measure_col), asc_nulls_last(group_col)
        )
        preview.show(PREVIEW_ROWS)
    return saved_reports


class IncrementalProfitTotals:
    """Profit totals by category and country, updated incrementally from new export files.

    Processed file paths are stored as rows in the same snapshot as the totals. Both are committed
    atomically, so an interruption cannot cause a file to be double-counted or skipped.
    """

    GROUPS = ("category", "country")

    def __init__(self, spark: SparkSession, path: str) -> None:
        measures_ddl = ", ".join(f"{name} bigint" for name in sales.MEASURES)
        schema = f"category string, country string, {measures_ddl}, merged_file string"
        self._spark = spark
        self._table = SnapshotTable(spark, path, schema)

    def reset(self, orders: DataFrame) -> None:
        """Rebuild the totals from ``orders`` and clear the list of processed files."""
        totals = sales.roll_up(sales.line_totals(orders), *self.GROUPS)
        self._table.replace(totals.withColumn("merged_file", lit(None).cast("string")))

    def merge(self, input_path: str, files_per_batch: int = FILES_PER_BATCH) -> int:
        """Merge the unprocessed files under ``input_path`` and return the number of files merged.

        Spark needs a scan's file paths on the driver, so files are merged in bounded batches until
        none remain. Each batch commits its own snapshot.
        """
        non_empty_files = list_files(self._spark, input_path).filter(
            col("size_bytes") > 0
        )
        candidate_files = non_empty_files.select(col("path").alias("merged_file"))
        merged_count = 0
        while True:
            snapshot = self._table.read()
            new_files = (
                candidate_files.join(snapshot, "merged_file", "left_anti")
                .limit(files_per_batch)
                .collect()
            )
            if new_files:
                self._table.replace(
                    self._with_files(snapshot, [path for (path,) in new_files])
                )
            merged_count += len(new_files)
            if len(new_files) < files_per_batch:
                return merged_count

    def _with_files(self, snapshot: DataFrame, paths: list[str]) -> DataFrame:
        is_total = col("merged_file").isNull()
        lines = read_order_lines(self._spark, [escape_glob(path) for path in paths])
        batch_totals = aggregate_export_lines(lines, *self.GROUPS)
        totals = sales.roll_up(
            snapshot.filter(is_total)[batch_totals.columns].union(batch_totals),
            *self.GROUPS,
        )
        new_files = create_literal_df(self._spark, zip(paths), "merged_file string")
        processed_files = (
            snapshot.filter(~is_total).select("merged_file").union(new_files)
        )
        return totals.unionByName(processed_files, allowMissingColumns=True)

    def read(self) -> DataFrame:
        """Return the order count, total profit and mean profit by category and country."""
        totals = (
            self._table.read().filter(col("merged_file").isNull()).drop("merged_file")
        )
        return sales.profit_summary(totals)


class LoadedOrders(NamedTuple):
    """Result of :func:`load_order_lines`. Both DataFrames include file_id, line_no and status."""

    accepted: DataFrame
    rejected: DataFrame


def load_order_lines(lines: DataFrame, path: str) -> LoadedOrders:
    """Write valid CSV lines as typed orders and quarantine invalid lines unchanged.

    The two outputs are the ``outcome=accepted`` and ``outcome=rejected`` partitions of ``path``,
    so each line is parsed once and a rerun overwrites both.
    """
    is_accepted = col("status") == ACCEPTED
    validated_lines = validate_order_lines(lines).withColumns(
        {
            "line": when(~is_accepted, col("line")),
            "outcome": when(is_accepted, "accepted").otherwise("rejected"),
        }
    )
    writer = validated_lines.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    with default_settings(
        lines.sparkSession, {**CODEGEN_LIMIT_SETTINGS, **CONCURRENT_WRITER_SETTINGS}
    ):
        writer.partitionBy("outcome").parquet(path)
    stored_lines = lines.sparkSession.read.schema(validated_lines.schema).parquet(path)
    return LoadedOrders(
        stored_lines.filter(col("outcome") == "accepted").drop("line", "outcome"),
        stored_lines.filter(col("outcome") == "rejected").select(
            "file_id", "line_no", "status", "line"
        ),
    )


def write_orders(orders: DataFrame, database: Database) -> Table:
    """Overwrite the warehouse orders table, which is partitioned by year."""
    table = database.table(
        "orders", f"{ORDER_SCHEMA}, date_year int", partitioned_by="date_year"
    )
    table.replace(orders.withColumn("date_year", year("order_date")))
    return table
