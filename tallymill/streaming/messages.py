"""Streaming jobs on a topic of free-text messages. Each starts its query and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators import classifier, messages, words
from tallymill.operators.time_windows import Watermark
from tallymill.sources.models import load_model
from tallymill.sources.result_tables import KeyedTable
from tallymill.sources.topics import Topic
from tallymill.streaming.runner import StreamRun
from tallymill.streaming.sinks import Sink

ENRICHED_SCHEMA = "partition_no bigint, record_offset bigint, processed string"
CLASSIFIED_SCHEMA = (
    "partition_no bigint, record_offset bigint, message string, "
    "prediction double, probability double"
)


def start_enrichment(
    spark: SparkSession, topic: Topic, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Format each message as a line with its text and length. Stateless, with no shuffle."""
    return run.consume(
        spark,
        topic,
        lambda records: messages.enrich(messages.extract_messages(records)),
        sink,
    )


def traffic_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_traffic`."""
    schema = (
        "window_start timestamp, partition_no bigint, "
        "message_count bigint, total_length bigint, max_length int"
    )
    return KeyedTable(spark, path, schema, ("window_start", "partition_no"))


def start_traffic(
    spark: SparkSession, topic: Topic, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Aggregate message count and length per window and partition, emitting updated windows."""

    def aggregate_traffic(records: DataFrame, watermark: Watermark) -> DataFrame:
        return messages.traffic(messages.extract_messages(records), watermark=watermark)

    return run.consume_in_time(spark, topic, aggregate_traffic, sink)


def word_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_word_counts`."""
    return KeyedTable(spark, path, "word string, word_count bigint", ("word",))


def start_word_counts(
    spark: SparkSession, topic: Topic, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Maintain running word counts, emitting those updated by each batch."""

    def count_words(records: DataFrame) -> DataFrame:
        return words.word_counts(messages.extract_messages(records), "message")

    return run.consume(spark, topic, count_words, sink, "update")


def start_classification(
    spark: SparkSession, topic: Topic, model_path: str, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Score each message with a saved classifier, which is loaded once at startup."""
    model = load_model(spark, model_path)

    def classify(records: DataFrame) -> DataFrame:
        return classifier.predict(
            model, messages.extract_messages(records).drop("appended_at"), "message"
        )

    return run.consume(spark, topic, classify, sink)
