"""Streaming job for incoming order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.csv_lines import aggregate_export_lines
from tallymill.sources.order_files import stream_order_lines
from tallymill.sources.result_tables import SnapshotTable, RunningTotalsTable
from tallymill.streaming.runner import StreamRun
from tallymill.streaming.sinks import foreach_batch

_REPORT_SCHEMA = "category string, order_count bigint, total_profit bigint"


def category_profit_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table for :func:`start_category_profit`."""
    return SnapshotTable(spark, path, _REPORT_SCHEMA)


def start_category_profit(
    spark: SparkSession, input_dir: str, path: str, run: StreamRun
) -> StreamingQuery:
    """Read each export in a directory once, and publish the full category report after every batch.

    Validating each file's header requires its own aggregation, and a stream can maintain only one.
    Each batch is therefore aggregated separately, and the partial totals are accumulated in the
    checkpoint directory.
    """
    running_totals = RunningTotalsTable(
        spark, f"{run.checkpoint}/totals", _REPORT_SCHEMA, ("category",)
    )
    report = category_profit_table(spark, path)

    def publish_report(lines: DataFrame, batch_id: int) -> None:
        running_totals.add(aggregate_export_lines(lines, "category"), batch_id)
        report.replace(running_totals.read())

    return run.launch(
        stream_order_lines(spark, input_dir, run.batch_limit),
        foreach_batch(publish_report),
    )
