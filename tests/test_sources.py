"""Tests for the topic, CSV and line-numbered text sources."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tallymill.settings import scoped_settings
from tallymill.sources.csv_files import read_inferred_csv
from tallymill.sources.literals import create_literal_df
from tallymill.sources.text_files import read_numbered_lines
from tallymill.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.building import EPOCH, write_text
from tests.comparing import assert_rows, group_by_key, collect_rows

KEY_VALUE_COLUMNS = ("record_key", "record_value")
KEY_VALUE_SCHEMA = "record_key string, record_value string"


@pytest.fixture
def with_connector(spark, monkeypatch):
    """Return a session with a fake connector that mimics the Kafka source schema.

    Reads yield one record whose value is the connector options as JSON. Writes use the
    topic name as the output file path.
    """

    class Connector(DataSource, DataSourceReader, DataSourceWriter):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            yield b"user1", json.dumps(dict(self.options)).encode(), 3, 2**40, EPOCH

        def write(self, rows):
            with open(self.options["topic"], "w", encoding="utf-8") as file:
                records = [row.asDict() for row in rows]
                json.dump([self.options["kafka.bootstrap.servers"], *records], file)
            return WriterCommitMessage()

    spark.dataSource.register(Connector)
    monkeypatch.setattr("tallymill.sources.topics.KAFKA_FORMAT", Connector.name())
    return spark


def test_open_topic_uses_kafka_only_when_broker_is_set():
    assert open_topic("orders", "host:9092", "team") == KafkaTopic(
        "host:9092", "orders", "team"
    )
    assert open_topic("/archive/orders") == FolderTopic("/archive/orders")


def test_kafka_stream_options():
    assert KafkaTopic("broker:9092", "orders", "team").source_options(
        64, "latest", 1000
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "orders",
        "kafka.group.id": "team",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }


def test_kafka_schema_matches_folder_topic_schema(with_connector, topic):
    records_df = KafkaTopic("broker:9092", "orders").read(with_connector)
    assert records_df.dtypes == topic.read(with_connector).dtypes
    stream_df = KafkaTopic("broker:9092", "orders").stream(
        with_connector, "latest", None
    )
    assert stream_df.isStreaming and stream_df.dtypes == records_df.dtypes
    ((partition, offset, _, key, options),) = collect_rows(records_df)
    assert (partition, offset, key) == (3, 2**40, "user1")
    assert json.loads(options)["subscribe"] == "orders"


def test_kafka_publish_writes_keys_and_values(with_connector, tmp_path):
    output_path = tmp_path / "sent.json"
    records_df = create_literal_df(
        with_connector, [("user1", "{}")], KEY_VALUE_SCHEMA
    ).coalesce(1)
    KafkaTopic("broker:9092", str(output_path)).publish(records_df)
    assert json.loads(output_path.read_text()) == [
        "broker:9092",
        {"key": "user1", "value": "{}"},
    ]


def test_folder_topic_partitions_by_key_with_increasing_offsets(spark, topic):
    for value in ("first", "second"):
        topic.publish(
            create_literal_df(
                spark, [(key, value) for key in [*"abcdef", None]], KEY_VALUE_SCHEMA
            )
        )
    records = topic.read(spark).orderBy("record_offset").collect()
    assert len({record.record_offset for record in records}) == 14
    assert [record.record_value for record in records] == [b"first"] * 7 + [
        b"second"
    ] * 7
    partitions_by_key = group_by_key(
        (record.record_key, record.partition_no) for record in records
    )
    assert all(first == second for first, second in partitions_by_key.values())


def test_publish_scans_topic_only_after_failed_write(spark, topic, monkeypatch):
    record_df = create_literal_df(spark, [("a", "sent")], KEY_VALUE_SCHEMA)
    topic.publish(record_df)
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "read")
        topic.publish(record_df.limit(0))
        topic.publish(record_df)
    with pytest.raises(Exception, match="broken pipe"):
        topic.publish(
            spark.range(1)
            .select(lit("a"), raise_error("broken pipe"))
            .toDF(*KEY_VALUE_COLUMNS)
        )
    topic.publish(record_df)
    assert_rows(topic.read(spark).select("record_offset"), zip(range(3)))


def test_csv_schema_inference(spark, tmp_path):
    input_dir = write_text(tmp_path / "a.csv", "Product,Profit", '"Pole 14"", red",590')
    inferred_df = read_inferred_csv(spark, input_dir)
    assert inferred_df.dtypes == [("Product", "string"), ("Profit", "int")]
    assert_rows(inferred_df, [('Pole 14", red', 590)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.txt": [str(n) * (n % 40) for n in range(300)],
        "short.txt": ["a", "a"],
    }
    for name, lines in files.items():
        write_text(tmp_path / name, *lines)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    expected = [
        (f"file:{tmp_path}/{name}", line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows(numbered_df, expected)
