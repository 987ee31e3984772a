"""Batch jobs for readings: the daily pipeline, standalone file processing and the topic audit."""

from __future__ import annotations

import configparser
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, transform

from tallymill.errors import JobError
from tallymill.functions.csv import unquoted, split_raw_fields
from tallymill.operators import readings
from tallymill.operators.readings import READING_FIELDS, THRESHOLD
from tallymill.session import truncate_lineage
from tallymill.sources import filesystem
from tallymill.sources.csv_files import csv_lines, aggregate_csv_lines
from tallymill.sources.landing import read_landed_lines
from tallymill.sources.partitioned import partition_overwrite_writer
from tallymill.sources.topics import Topic, open_topic
from tallymill.streaming.readings import start_landing
from tallymill.streaming.runner import StreamRun

_log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)


@dataclass(frozen=True)
class DailyConfig:
    """Configuration shared by all stages of the daily pipeline."""

    topic: Topic
    landing: str
    output: str
    checkpoint: str
    threshold: float = THRESHOLD
    retry_delay: timedelta = RETRY_DELAY

    @classmethod
    def from_file(cls, path: str) -> DailyConfig:
        """Read the ``[daily]`` section of an INI file; ``conf/daily.ini`` lists its keys."""
        parser = configparser.ConfigParser(interpolation=None)
        try:
            with open(path, encoding="utf-8") as file:
                parser.read_file(file)
            section = parser["daily"]
            delay_seconds = section.getfloat(
                "retry_delay_seconds", RETRY_DELAY.total_seconds()
            )
            return cls(
                open_topic(section["topic"], section.get("broker")),
                section["landing"],
                section["output"],
                section["checkpoint"],
                section.getfloat("threshold", THRESHOLD),
                timedelta(seconds=delay_seconds),
            )
        except (OSError, KeyError, ValueError, configparser.Error) as error:
            raise JobError(
                f"The configuration {path} cannot be used: {error!r}"
            ) from error


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored category counts."""
    return spark.read.schema("category string, count bigint").parquet(path)


def _read_lines_above_threshold(spark: SparkSession, config: DailyConfig) -> DataFrame:
    landed_lines = readings.with_reading_fields(
        read_landed_lines(spark, config.landing)
    )
    return readings.above(landed_lines, config.threshold)


def check_input(spark: SparkSession, config: DailyConfig) -> None:
    """Raise ``JobError`` if the topic is empty."""
    if config.topic.read(spark).isEmpty():
        raise JobError(f"{config.topic} holds no records.")


def land(spark: SparkSession, config: DailyConfig) -> None:
    """Ingest new records into the landing zone, up to the current end of the topic."""
    run = StreamRun(config.checkpoint)
    start_landing(spark, config.topic, config.landing, run).awaitTermination()


def process(spark: SparkSession, config: DailyConfig) -> None:
    """Overwrite the output with the category counts of all landed lines above the threshold."""
    counts = readings.category_counts(_read_lines_above_threshold(spark, config))
    counts.write.mode("overwrite").parquet(config.output)


def check_output(spark: SparkSession, config: DailyConfig) -> None:
    """Validate that the output exists and reconciles with the landed lines above the threshold.

    The lines are recounted here. An accumulator updated during processing would double-count tasks
    recomputed after an executor loss and fail a valid run.
    """
    if not filesystem.exists(spark, config.output):
        raise JobError(f"The output {config.output} is missing.")
    actual_count = read_counts(spark, config.output).agg(F.sum("count")).first()[0] or 0
    expected_count = _read_lines_above_threshold(spark, config).count()
    if actual_count != expected_count:
        raise JobError(
            f"The output counts {actual_count} lines, but {expected_count} landed lines pass."
        )


Stage = Callable[[SparkSession, DailyConfig], None]

STAGES: dict[str, Stage] = {
    "check-input": check_input,
    "land": land,
    "process": process,
    "check-output": check_output,
}


def run_with_one_retry(stage: Stage, spark: SparkSession, config: DailyConfig) -> None:
    """Run a stage, retrying once on failure. All stages are idempotent."""
    try:
        stage(spark, config)
    except Exception:
        _log.exception(
            "Stage %s failed; retrying in %s.", stage.__name__, config.retry_delay
        )
        time.sleep(config.retry_delay.total_seconds())
        stage(spark, config)


def run_daily(spark: SparkSession, config: DailyConfig) -> DataFrame:
    """Run the input check, ingestion, processing and output check; return the category counts."""
    for stage in STAGES.values():
        run_with_one_retry(stage, spark, config)
    return read_counts(spark, config.output)


def _parse_header(lines: DataFrame) -> list[str]:
    """Parse and validate the header names. Empty input is treated as a day with no readings."""
    header = lines.select(transform(split_raw_fields(lower("line")), unquoted)).first()
    column_names = header[0] if header else list(READING_FIELDS)
    if not set(READING_FIELDS) <= set(column_names):
        raise JobError(
            f"The header {','.join(column_names)} does not name both category and value."
        )
    return column_names


def process_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    mode: str = "errorifexists",
    threshold: float = THRESHOLD,
    truncating: bool = False,
) -> DataFrame:
    """Count readings above the threshold by category, from CSV files with a header row.

    ``mode`` is the Spark save mode; the default fails if the output already exists. Returns the
    stored counts.
    """
    raw_lines = spark.read.text(input_path)
    column_names = _parse_header(
        csv_lines(raw_lines.filter(col("_metadata.file_block_start") == 0))
    )
    exceeds_threshold = (readings.numeric_value(truncating) > threshold).alias("passes")
    lines = readings.with_reading_fields(csv_lines(raw_lines), column_names)
    filtered_counts = aggregate_csv_lines(
        lines, column_names, ["category", exceeds_threshold]
    ).filter("passes")
    counts = filtered_counts.groupBy("category").agg(F.sum("line_count").alias("count"))
    counts.write.mode(mode).parquet(output_path)
    return read_counts(spark, output_path)


def audit(
    records: DataFrame, quarantine_path: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Quarantine the topic's invalid lines and return a daily audit report.

    The topic is read once. The quarantine is partitioned by date, and partitions for dates that
    have expired from the topic are preserved.
    """
    audit_counts = truncate_lineage(
        readings.aggregate_audit_counts(readings.parse_readings(records), threshold)
    )
    partition_overwrite_writer(readings.bad_lines(audit_counts), "run_date").parquet(
        quarantine_path
    )
    return readings.run_audit(audit_counts)
