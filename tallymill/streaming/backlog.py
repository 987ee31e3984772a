"""One-off stream runs over a backlog, using a fresh checkpoint and work directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.session import new_work_path
from tallymill.settings import SMALL_SPLIT_SETTINGS, default_settings
from tallymill.sources.result_tables import KeyedTable
from tallymill.sources.topics import Topic
from tallymill.streaming.runner import StreamRun
from tallymill.streaming.sinks import Sink, upsert_into


def new_backlog_run(spark: SparkSession, purpose: str) -> tuple[str, StreamRun]:
    """Return a new output path and a run that stops once all available data is processed."""
    work_dir = new_work_path(spark, purpose)
    return f"{work_dir}/output", StreamRun(f"{work_dir}/checkpoint")


def process_backlog_to_table(
    spark: SparkSession,
    topic: Topic,
    start_job: Callable[[SparkSession, Topic, Sink, StreamRun], StreamingQuery],
    table_factory: Callable[[SparkSession, str], KeyedTable],
) -> DataFrame:
    """Run a job over the topic's backlog, upsert into a new table and return the table's rows."""
    output_path, run = new_backlog_run(spark, table_factory.__name__)
    table = table_factory(spark, output_path)
    with default_settings(spark, SMALL_SPLIT_SETTINGS):
        start_job(spark, topic, upsert_into(table), run).awaitTermination()
    return table.read()
