"""Hold back the watermark while a backlog is processed in multiple micro-batches.

A backlog is not ordered by event time: one file or offset range may contain a whole partition. If
the watermark advanced after each batch, the rest of the backlog would be treated as late data. It
is therefore held until the backlog is processed, and the maximum event time seen is saved as a
*tick* (a heartbeat record). Ticks are a second stream input that only affects the watermark,
advancing it to where it would be had the backlog been processed in a single batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.time_windows import Watermark, trailing_watermark
from tallymill.sources import filesystem
from tallymill.sources.arriving_files import file_stream_reader

_MAX_DURATION = timedelta(days=106_000_000)
_POLL_SECONDS = 5
_RUNNING = "running"


class Clock:
    """Controls a stream's watermark using ticks stored in its checkpoint directory."""

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self._spark = spark
        self._state = f"{checkpoint}/clock/state"
        self._folder = f"{checkpoint}/clock/ticks"
        filesystem.make_folder(spark, self._folder)
        reader = file_stream_reader(spark, "value string", None)
        raw_ticks = reader.text(self._folder, pathGlobFilter="*.tick")
        self._ticks = raw_ticks.select(col("value").cast("timestamp").alias("tick"))

    def watermark(self, df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
        """Apply a watermark driven by both the input rows and the ticks."""
        ticks = self._ticks.withColumn(time_col, col("tick"))
        combined = df.unionByName(ticks, allowMissingColumns=True)
        # Reference the time column so Catalyst does not push the filter below the watermark.
        is_tick = col(time_col).eqNullSafe(col("tick"))
        return (
            trailing_watermark(combined, time_col, delay).filter(~is_tick).drop("tick")
        )

    def is_held(self) -> bool:
        """Return whether a previous run stopped before finishing its backlog."""
        was_held = filesystem.exists(self._spark, self._state)
        return (
            was_held and filesystem.read_text_file(self._spark, self._state) != _RUNNING
        )

    def hold_during(self, start_query: Callable[[Watermark], StreamingQuery]) -> None:
        """Run a streaming query to completion without advancing the watermark."""
        filesystem.overwrite_text_file(self._spark, self._state, "held")
        query = start_query(
            lambda df, time_col, _: self.watermark(df, time_col, _MAX_DURATION)
        )
        max_event_time, terminated = "", False
        while not terminated:
            try:
                terminated = query.awaitTermination(_POLL_SECONDS)
            finally:
                max_event_time = self._tick(query, max_event_time)
        filesystem.overwrite_text_file(self._spark, self._state, _RUNNING)

    def _tick(self, query: StreamingQuery, previous_max: str) -> str:
        """Save and return the max event time so far. A missed tick only adds watermark lag."""
        event_times = [
            progress.eventTime.get("max", "") for progress in query.recentProgress
        ]
        max_event_time = max([previous_max, *event_times], key=lambda ts: (len(ts), ts))
        if max_event_time != previous_max:
            filesystem.write_text_file_atomic(
                self._spark, f"{self._folder}/{uuid.uuid4().hex}.tick", max_event_time
            )
        return max_event_time
