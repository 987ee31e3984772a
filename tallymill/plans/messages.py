"""Queries on ``message_topic``. Each stream runs until it has caught up with the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import messages
from tallymill.plans import sql_parts as sql
from tallymill.plans.classifier import train_and_save_classifier
from tallymill.sources.tables import open_archived_topic
from tallymill.sources.topics import Topic
from tallymill.streaming import messages as streams
from tallymill.streaming import sinks
from tallymill.streaming.backlog import process_backlog_to_table, new_backlog_run

# Match hex-encoded UTF-8: a run of ASCII, the longest valid prefix of a multibyte sequence,
# or any single byte.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCE_PATTERN = (
    f"(?:[0-7].)+|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:F0[9AB].|F48.|F[123]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}{{0,2}}|.."
)

MESSAGE_TEXTS_SQL = rf"""
SELECT *, length(regexp_replace(message, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) AS units
FROM (
    SELECT *, coalesce(list_aggregate(list_transform(
        regexp_extract_all(hex(record_value), '{_UTF8_SEQUENCE_PATTERN}'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))
    ), 'string_agg', ''), '') AS message
    FROM message_topic WHERE record_value IS NOT NULL
)
"""


def _open_message_topic(data_dir: str) -> Topic:
    return open_archived_topic(data_dir, "message_topic")


def message_enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the enrichment stream's output for all messages in the topic in one batch."""
    return messages.enrich(
        messages.extract_messages(_open_message_topic(data_dir).read(spark))
    )


ENRICHED_MESSAGES_SQL = f"""
SELECT partition_no, record_offset,
       'Processed: ' || message || ' (length: ' || units || ')' AS processed
FROM ({MESSAGE_TEXTS_SQL})
"""


def message_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream message counts and length statistics per partition and 5-minute window."""
    return process_backlog_to_table(
        spark,
        _open_message_topic(data_dir),
        streams.start_traffic,
        streams.traffic_table,
    )


MESSAGE_TRAFFIC_SQL = f"""
SELECT {sql.window_start('appended_at', 5)} AS window_start, partition_no,
       count(*) AS message_count, sum(units)::BIGINT AS total_length, max(units)::INT AS max_length
FROM ({MESSAGE_TEXTS_SQL}) GROUP BY ALL
"""


def message_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream running word counts over all messages."""
    topic = _open_message_topic(data_dir)
    return process_backlog_to_table(
        spark, topic, streams.start_word_counts, streams.word_count_table
    )


MESSAGE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest({sql.words('message')}) AS word FROM ({MESSAGE_TEXTS_SQL})) GROUP BY word
"""


def message_classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on ``labeled_texts``, then use it to classify the message stream."""
    output_path, run = new_backlog_run(spark, "message-classes")
    model_path = train_and_save_classifier(spark, data_dir)
    sink = sinks.parquet_folder(output_path)
    streams.start_classification(
        spark, _open_message_topic(data_dir), model_path, sink, run
    ).awaitTermination()
    return spark.read.schema(streams.CLASSIFIED_SCHEMA).parquet(output_path)
