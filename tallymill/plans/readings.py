"""The daily ETL job on ``reading_topic``, with queries for auditing and tuning it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import readings as jobs
from tallymill.operators import readings
from tallymill.plans import sql_parts as sql
from tallymill.session import new_work_path
from tallymill.sources.tables import open_archived_topic, read_table
from tallymill.streaming import readings as streams
from tallymill.streaming.backlog import process_backlog_to_table

PARSED_READINGS_SQL = rf"""
SELECT *, CASE
    WHEN regexp_full_match(written, '{sql.DECIMAL}') AND isfinite(try_cast(written AS DOUBLE))
    THEN try_cast(written AS DOUBLE) END AS number
FROM (
    SELECT appended_at, {sql.utc_date('appended_at')} AS run_date, {sql.csv_fields('line')} AS f,
           f[1] AS category, trim(f[2], ' ') AS written
    FROM (
        SELECT appended_at, unnest(string_split_regex(decode(record_value), '[\r\n]')) AS line
        FROM reading_topic
    ) WHERE trim(line, ' ') <> ''
)
"""


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_topic")


def daily_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, count values above 100 per category and validate the stored counts.

    Failed stages are retried immediately because waiting cannot help an archived topic recover.
    """
    work_dir = new_work_path(spark, "daily-run")
    config = jobs.DailyConfig(
        topic=open_archived_topic(data_dir, "reading_topic"),
        landing=f"{work_dir}/landing",
        output=f"{work_dir}/counts",
        checkpoint=f"{work_dir}/checkpoint",
        retry_delay=timedelta(0),
    )
    return jobs.run_daily(spark, config)


CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS count FROM ({PARSED_READINGS_SQL}) WHERE number > 100 GROUP BY category
"""


def etl_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily record and line counts, and quarantine invalid lines."""
    return jobs.audit(
        _read_records(spark, data_dir), new_work_path(spark, "bad-readings")
    )


ETL_RUN_AUDIT_SQL = f"""
WITH records AS (
    SELECT {sql.utc_date('appended_at')} AS run_date, count(*) AS record_count,
           count(*) - count(record_value) AS null_records
    FROM reading_topic GROUP BY ALL
)
SELECT run_date, record_count, null_records, count(appended_at) AS line_count,
       count(*) FILTER (number > 100) AS kept_lines, count(*) FILTER (number <= 100) AS low_lines,
       count(appended_at) - count(number) AS bad_lines,
       count(DISTINCT [category]) FILTER (number > 100) AS category_count
FROM records LEFT JOIN ({PARSED_READINGS_SQL}) USING (run_date) GROUP BY ALL
"""


def etl_hourly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the number of values above 100 per category and hour into a table."""
    topic = open_archived_topic(data_dir, "reading_topic")
    return process_backlog_to_table(
        spark, topic, streams.start_hourly_counts, streams.hourly_counts_table
    )


HOURLY_CATEGORY_COUNTS_SQL = f"""
SELECT {sql.window_start('appended_at', 60)} AS hour_start, category, count(*) AS count
FROM ({PARSED_READINGS_SQL}) WHERE number > 100 GROUP BY ALL
"""


def etl_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate value quantiles per category to help tune the threshold."""
    return readings.value_quantiles(
        readings.parse_readings(_read_records(spark, data_dir))
    )
