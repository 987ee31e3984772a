"""Shared startup logic for streaming jobs: starting offsets, triggers and Spark settings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.time import to_interval_string
from tallymill.operators.time_windows import Watermark
from tallymill.session import is_single_machine
from tallymill.settings import (
    MICROS_TIMESTAMP_SETTINGS,
    CONCURRENT_WRITER_SETTINGS,
    default_settings,
    scoped_settings,
)
from tallymill.sources import filesystem
from tallymill.sources.topics import START_POLICIES, Topic
from tallymill.streaming.clock import Clock
from tallymill.streaming.sinks import Sink

_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"

# On a local disk the default checkpoint file manager forks several processes per rename, and
# Hadoop already writes a checksum alongside every file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# State grows with the number of users and windows, so it must not be limited by executor heap size.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Filter late data using the watermark from all previous batches. Spark's default lags by one more
# batch to support chained stateful operators, which none of these jobs use.
_EAGER_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}

# Merge sessions within each partition first, to avoid shuffling every purchase of a heavy user.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamRun:
    """Run configuration shared by all streaming jobs.

    ``checkpoint`` stores offsets, state and watermark between runs and must be on shared storage.
    ``start`` is ``earliest`` or ``latest`` and applies only to the first run. With ``follow``, the
    job runs until stopped, using ``pace`` as its trigger interval; otherwise it stops once it has
    caught up. ``batch_limit`` splits a backlog into batches of that many offsets or files.
    ``state_partitions`` is the number of state store partitions, which is fixed by the first run.
    """

    checkpoint: str
    start: str = "earliest"
    follow: bool = False
    pace: timedelta = timedelta(0)
    batch_limit: int | None = None
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if self.start not in START_POLICIES:
            raise ValueError(
                f"The start must be one of {START_POLICIES}, not {self.start!r}."
            )

    def consume(
        self,
        spark: SparkSession,
        topic: Topic,
        plan: Callable[[DataFrame], DataFrame],
        sink: Sink,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that reads from this run's offsets, applies ``plan`` and writes to a sink."""
        history = topic.history_to_skip(spark, self.checkpoint, self.start)
        if history is not None:
            self._start(plan(history), sink, mode, once=True).awaitTermination()
        return self.launch(
            plan(topic.stream(spark, self.start, self.batch_limit)), sink, mode
        )

    def consume_in_time(
        self,
        spark: SparkSession,
        topic: Topic,
        plan: Callable[[DataFrame, Watermark], DataFrame],
        sink: Sink,
        mode: str = "update",
    ) -> StreamingQuery:
        """Like :meth:`consume`, for a watermarked plan, without treating a backlog as late data.

        With a ``batch_limit``, this blocks until the backlog is processed. It runs in bounded,
        separately committed batches while the watermark is held, so the limit does not affect
        the results.
        """
        clock = Clock(spark, self.checkpoint)

        def start_query(run: StreamRun, watermark: Watermark) -> StreamingQuery:
            return run.consume(
                spark, topic, lambda records: plan(records, watermark), sink, mode
            )

        if self.batch_limit or clock.is_held():
            clock.hold_during(partial(start_query, replace(self, follow=False)))
        return start_query(replace(self, batch_limit=None), clock.watermark)

    def launch(self, df: DataFrame, sink: Sink, mode: str = "append") -> StreamingQuery:
        """Start writing a streaming DataFrame to a sink, and return without blocking."""
        if self.follow:
            return self._start(
                df, sink, mode, processingTime=to_interval_string(self.pace)
            )
        return self._start(df, sink, mode, availableNow=True)

    def _start(
        self, df: DataFrame, sink: Sink, mode: str, **trigger: Any
    ) -> StreamingQuery:
        writer = df.writeStream.outputMode(mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", self.checkpoint)
        spark = df.sparkSession
        overrides = {
            **_EAGER_WATERMARK_SETTINGS,
            _SHUFFLE_PARTITIONS: str(self._partitions(spark)),
        }
        # A query copies the session's settings at startup, so they can be restored immediately.
        with scoped_settings(spark, overrides), default_settings(
            spark, self._defaults(spark, mode)
        ):
            return sink(writer).start()

    def _partitions(self, spark: SparkSession) -> int:
        """Return the number of state partitions.

        Spark never coalesces state partitions, and each writes a file per batch. The default is
        therefore one per core on a single machine, with headroom for growth on a cluster.
        """
        cores = spark.sparkContext.defaultParallelism
        if is_single_machine(spark):
            return self.state_partitions or cores
        return self.state_partitions or max(
            2 * cores, int(spark.conf.get(_SHUFFLE_PARTITIONS))
        )

    def _defaults(self, spark: SparkSession, mode: str) -> dict[str, str]:
        settings = {
            **MICROS_TIMESTAMP_SETTINGS,
            **CONCURRENT_WRITER_SETTINGS,
            **_LOCAL_SESSION_MERGE_SETTINGS,
        }
        if not is_single_machine(spark):
            settings |= _ROCKSDB_STATE_SETTINGS
        elif filesystem.qualify_path(spark, self.checkpoint).startswith("file:"):
            settings |= _LOCAL_CHECKPOINT_SETTINGS
        # No-data batches emit closed windows in append mode. In other modes they would only
        # evict state, which the next batch with data does anyway.
        return {**settings, NO_DATA_BATCHES_SETTING: str(mode == "append")}
