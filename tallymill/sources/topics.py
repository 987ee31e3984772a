"""Topics backed by Kafka or by a directory of Parquet files.

Both return records with :data:`RECORD_SCHEMA`, so a job runs unchanged against a live broker or an
archive of its log.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallymill.sources import filesystem
from tallymill.sources.arriving_files import file_stream_reader
from tallymill.sources.literals import create_literal_df

RECORD_SCHEMA = (
    "partition_no bigint, record_offset bigint, appended_at timestamp, "
    "record_key string, record_value binary"
)
RECORD_ID_COLUMNS = ("partition_no", "record_offset")
START_POLICIES = ("earliest", "latest")
KAFKA_FORMAT = "kafka"

# A row group is read by one task, and records cost much more to decode than to read.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "20000"}


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(
        self, spark: SparkSession, start: str, batch_limit: int | None
    ) -> DataFrame:
        """Read the topic as a stream. ``start`` applies only if no offsets are checkpointed."""

    def history_to_skip(
        self, spark: SparkSession, checkpoint: str, start: str
    ) -> DataFrame | None:
        """Return an empty stream that advances a new consumer to ``start`` in one batch.

        Return None if the consumer is already there, or if :meth:`stream` can start there directly.
        """

    def publish(self, records: DataFrame) -> None:
        """Append rows of ``record_key`` and ``record_value``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector package."""

    broker: str
    name: str
    group: str | None = None

    def source_options(
        self,
        min_partitions: int,
        start: str = "earliest",
        batch_limit: int | None = None,
    ) -> dict[str, str]:
        """Build the Kafka source options. Offset ranges are split across ``min_partitions`` tasks,
        so a topic with few or skewed partitions is still read by the whole cluster."""
        options = {
            "kafka.bootstrap.servers": self.broker,
            "subscribe": self.name,
            "startingOffsets": start,
            "minPartitions": str(min_partitions),
        }
        if self.group:
            options["kafka.group.id"] = self.group
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return options

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.source_options(spark.sparkContext.defaultParallelism)
        return _as_records(spark.read.format(KAFKA_FORMAT).options(**options).load())

    def stream(
        self, spark: SparkSession, start: str, batch_limit: int | None
    ) -> DataFrame:
        options = self.source_options(
            spark.sparkContext.defaultParallelism, start, batch_limit
        )
        return _as_records(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    def history_to_skip(self, spark: SparkSession, checkpoint: str, start: str) -> None:
        return None

    def publish(self, records: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.broker, "topic": self.name}
        messages = records.select("record_key", "record_value").toDF("key", "value")
        messages.write.format(KAFKA_FORMAT).options(**options).mode("append").save()


def _as_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("appended_at"),
        col("key").cast("string").alias("record_key"),
        col("value").alias("record_value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet, either an append-only directory or a single archived file.

    A stream tracks progress by the files it has read, and its batch limit is a number of files.
    """

    path: str
    partitions: int = 4

    def read(self, spark: SparkSession) -> DataFrame:
        if not filesystem.exists(spark, self.path):
            return create_literal_df(spark, [], RECORD_SCHEMA)
        return spark.read.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self, spark: SparkSession, start: str, batch_limit: int | None
    ) -> DataFrame:
        reader = file_stream_reader(spark, RECORD_SCHEMA, batch_limit)
        return reader.parquet(self._watched_path(spark), recursiveFileLookup=True)

    def history_to_skip(
        self, spark: SparkSession, checkpoint: str, start: str
    ) -> DataFrame | None:
        """Return a stream that marks existing files as processed, or None if none need skipping.

        Its filter prunes every file, so none is opened. The start policy is saved with the
        checkpoint, so a restart cannot skip records that arrived between runs.
        """
        marker_path = f"{checkpoint}/first-start"
        if not filesystem.exists(spark, marker_path):
            has_history = start == "latest" and not self.read(spark).isEmpty()
            filesystem.write_text_file_atomic(
                spark, marker_path, "latest" if has_history else "earliest"
            )
        if filesystem.read_text_file(spark, marker_path) == "earliest":
            return None
        if filesystem.glob_paths(spark, checkpoint, "commits/[0-9]*"):
            return None
        return self.stream(spark, start, None).filter(col("_metadata.file_size") < 0)

    def publish(self, records: DataFrame) -> None:
        """Append records without a shuffle. Concurrent publishers are not supported.

        Offsets are increasing but not consecutive. The end offset is saved in a marker file. The
        topic is scanned for it only if that file is missing or incomplete, for example after an
        interrupted publish.
        """
        spark = records.sparkSession
        first_offset = self._end_offset(spark)
        log_records = records.select(
            pmod(xxhash64("record_key"), lit(self.partitions)).alias("partition_no"),
            (monotonically_increasing_id() + first_offset).alias("record_offset"),
            current_timestamp().alias("appended_at"),
            "record_key",
            col("record_value").cast("binary"),
        )
        segment_path = f"{self.path}/from-{first_offset}"
        filesystem.overwrite_text_file(spark, self._end_note, "")
        log_records.write.options(**SMALL_ROW_GROUP_OPTIONS).mode("append").parquet(
            segment_path
        )
        end_offset = (
            _next_offset(spark.read.schema(RECORD_SCHEMA).parquet(segment_path))
            or first_offset
        )
        filesystem.overwrite_text_file(spark, self._end_note, f"{end_offset}\n")

    @property
    def _end_note(self) -> str:
        return f"{self.path}/_end_offset"

    def _end_offset(self, spark: SparkSession) -> int:
        if not filesystem.exists(spark, self.path):
            return 0
        if filesystem.exists(spark, self._end_note):
            saved_offset = filesystem.read_text_file(spark, self._end_note)
            if saved_offset.endswith("\n"):
                return int(saved_offset)
        return _next_offset(self.read(spark))

    def _watched_path(self, spark: SparkSession) -> str:
        """Return the source path, as a glob for a file: Spark streams only directories or globs."""
        if filesystem.is_file(spark, self.path):
            parent_dir, _, file_name = filesystem.qualify_path(
                spark, self.path
            ).rpartition("/")
            return f"{parent_dir}/{{{file_name}}}"
        filesystem.make_folder(spark, self.path)
        return self.path


def _next_offset(records: DataFrame) -> int:
    return records.agg(F.max("record_offset") + 1).first()[0] or 0


def open_topic(name: str, broker: str | None = None, group: str | None = None) -> Topic:
    """Return a Kafka topic if ``broker`` is set, otherwise a Parquet topic at the path ``name``."""
    return KafkaTopic(broker, name, group) if broker else FolderTopic(name)
