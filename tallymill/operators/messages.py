"""Transformations for free-text topic messages. All support batch and streaming DataFrames."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from tallymill.functions.text import utf8_text, utf16_length
from tallymill.operators.time_windows import (
    Watermark,
    per_tumbling_window,
    trailing_watermark,
)
from tallymill.sources.topics import RECORD_ID_COLUMNS


def extract_messages(records: DataFrame) -> DataFrame:
    """Decode non-null record values into ``message``, keeping empty and duplicate messages."""
    value = col("record_value")
    non_null_records = records.filter(value.isNotNull())
    return non_null_records.select(
        *RECORD_ID_COLUMNS, "appended_at", utf8_text(value).alias("message")
    )


def enrich(messages: DataFrame) -> DataFrame:
    """Format each message as ``Processed: <message> (length: <UTF-16 code units>)``."""
    length = utf16_length(col("message")).cast("string")
    line = concat(lit("Processed: "), "message", lit(" (length: "), length, lit(")"))
    return messages.select(*RECORD_ID_COLUMNS, line.alias("processed"))


def traffic(
    messages: DataFrame,
    window_duration: timedelta = timedelta(minutes=5),
    lateness: timedelta = timedelta(minutes=1),
    watermark: Watermark = trailing_watermark,
) -> DataFrame:
    """Aggregate message counts and lengths per partition and tumbling arrival-time window."""
    code_units = utf16_length(col("message")).alias("units")
    message_lengths = messages.select("partition_no", "appended_at", code_units)
    measures = [
        count("*").alias("message_count"),
        F.sum("units").alias("total_length"),
        F.max("units").alias("max_length"),
    ]
    return per_tumbling_window(
        message_lengths,
        "appended_at",
        window_duration,
        "partition_no",
        measures,
        lateness,
        watermark,
    )
