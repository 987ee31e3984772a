"""Streaming jobs on the readings topic. Each starts its query and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.time import utc_date
from tallymill.operators import readings
from tallymill.operators.readings import THRESHOLD
from tallymill.operators.time_windows import Watermark
from tallymill.sources import filesystem
from tallymill.sources.landing import (
    FILE_LIMIT_OPTIONS,
    BOM_PARTITION,
    landing_values,
    read_landed_lines,
)
from tallymill.sources.partitioned import partition_overwrite_writer
from tallymill.sources.result_tables import KeyedTable
from tallymill.sources.topics import Topic
from tallymill.streaming import sinks
from tallymill.streaming.runner import StreamRun
from tallymill.streaming.sinks import Sink


def start_landing(
    spark: SparkSession, topic: Topic, landing_path: str, run: StreamRun
) -> StreamingQuery:
    """Write each raw record value exactly once as a line of text under ``landing_path``."""
    return run.consume(spark, topic, landing_values, sinks.landing_folder(landing_path))


def hourly_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_hourly_counts`."""
    schema = "hour_start timestamp, category string, count bigint"
    return KeyedTable(spark, path, schema, ("hour_start", "category"))


def start_hourly_counts(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    run: StreamRun,
    threshold: float = THRESHOLD,
) -> StreamingQuery:
    """Count readings above the threshold per category and hour, emitting updated counts."""

    def count_readings(records: DataFrame, watermark: Watermark) -> DataFrame:
        parsed = readings.parse_readings(records)
        return readings.hourly_counts(parsed, threshold, watermark=watermark)

    return run.consume_in_time(spark, topic, count_readings, sink)


def start_daily_increments(
    spark: SparkSession,
    topic: Topic,
    landing_path: str,
    output_path: str,
    run: StreamRun,
    threshold: float = THRESHOLD,
) -> StreamingQuery:
    """Write new records to the landing zone and refresh the counts for their arrival dates.

    Each run writes its lines to ``<landing_path>/run_date=<day>/run_no=<n>``, recomputes the
    affected dates from all their landed lines, and overwrites only those partitions in
    ``output_path``. Both writes are idempotent, and offsets are committed only after they finish.
    No line is lost or duplicated if a run is interrupted, retried, skipped for a day or executed
    twice in one day.
    """

    def land_and_count(lines: DataFrame, run_no: int) -> None:
        with_run_no = lines.withColumn("run_no", lit(run_no))
        writer = partition_overwrite_writer(
            with_run_no, "run_date", "run_no", BOM_PARTITION
        )
        writer.options(**FILE_LIMIT_OPTIONS).text(landing_path)
        run_dirs = filesystem.glob_paths(
            spark, landing_path, f"run_date=*/run_no={run_no}"
        )
        date_dirs = [
            filesystem.escape_glob(run_dir.rpartition("/")[0]) for run_dir in run_dirs
        ]
        if date_dirs:
            landed = readings.with_reading_fields(
                read_landed_lines(spark, landing_path, date_dirs)
            )
            counts = readings.category_counts(
                readings.above(landed, threshold), "run_date"
            )
            partition_overwrite_writer(counts, "run_date").parquet(output_path)

    filesystem.make_folder(spark, output_path)
    run_date = utc_date(col("appended_at")).alias("run_date")
    sink = sinks.foreach_batch(land_and_count)
    return run.consume(
        spark, topic, lambda records: landing_values(records, run_date), sink
    )


def read_daily_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the counts written so far by :func:`start_daily_increments`."""
    counts = spark.read.schema("category string, count bigint, run_date date").parquet(
        output_path
    )
    return counts.select("run_date", "category", "count")
