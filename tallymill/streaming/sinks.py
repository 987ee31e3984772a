"""Streaming sinks. All except the console sinks are exactly-once across restarts."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallymill.scaling import cached
from tallymill.sources.landing import FILE_LIMIT_OPTIONS, BOM_PARTITION
from tallymill.sources.partitioned import BatchLog
from tallymill.sources.result_tables import KeyedTable, SnapshotTable

Sink = Callable[[DataStreamWriter], DataStreamWriter]


def console(max_rows: int = 20) -> Sink:
    """Print each batch's row count and up to ``max_rows`` rows, without truncating values.

    Spark's built-in console sink collects the whole batch in one process, which does not scale to
    a large backlog.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only as the batch is consumed, so it must be fully evaluated.
        with cached(batch_df):
            print(f"Batch {batch_id}: {batch_df.count()} rows")
            batch_df.show(max_rows, truncate=False)
        sys.stdout.flush()

    return foreach_batch(show_batch)


def console_lines(column: str) -> Sink:
    """Print one text column of every row, fetching one partition at a time."""

    def print_lines(batch_df: DataFrame, _: int) -> None:
        for (line,) in batch_df.select(column).toLocalIterator():
            print(line)
        sys.stdout.flush()

    return foreach_batch(print_lines)


def parquet_folder(path: str, *partitioned_by: str) -> Sink:
    """Append Parquet files. Spark readers of ``path`` see only files from committed batches."""
    if partitioned_by:
        return lambda writer: parquet_folder(path)(writer).partitionBy(*partitioned_by)
    return lambda writer: writer.format("parquet").option("path", path)


def landing_folder(path: str) -> Sink:
    """Append values to a landing directory, with the same guarantee as :func:`parquet_folder`."""
    options = {**FILE_LIMIT_OPTIONS, "path": path}
    return (
        lambda writer: writer.format("text")
        .options(**options)
        .partitionBy(BOM_PARTITION)
    )


def foreach_batch(handler: Callable[[DataFrame, int], object]) -> Sink:
    """Pass each batch and its ID to ``handler``, which must be idempotent in case of a replay."""
    return lambda writer: writer.foreachBatch(handler)


def upsert_into(table: KeyedTable) -> Sink:
    """Upsert each batch into a table, keeping the latest values per key."""
    return foreach_batch(lambda batch_df, _: table.upsert(batch_df))


def overwrite_snapshot(table: SnapshotTable) -> Sink:
    """Replace the table's snapshot with each batch's complete result."""
    return foreach_batch(lambda batch_df, _: table.replace(batch_df))


def append_to(log: BatchLog) -> Sink:
    """Append every batch's output to a log, including values that later batches update."""
    return foreach_batch(log.append)
