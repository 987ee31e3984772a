"""Tests for the streaming jobs that process free-text messages."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tallymill.streaming import messages as streams
from tallymill.streaming import sinks
from tests.building import utc_time, append_records
from tests.comparing import assert_rows


def run_enrichment(spark, topic, run, output):
    streams.start_enrichment(
        spark, topic, sinks.parquet_folder(output), run
    ).awaitTermination()
    return (
        spark.read.schema(streams.ENRICHED_SCHEMA).parquet(output).drop("partition_no")
    )


def test_enriches_each_message_exactly_once_across_a_restart(spark, topic, run, output):
    append_records(topic, b"first message", None)
    run_enrichment(spark, topic, run, output)
    append_records(topic, b"", " 😀\n".encode())
    expected = [
        (0, "Processed: first message (length: 13)"),
        (2, "Processed:  (length: 0)"),
        (3, "Processed:  😀\n (length: 4)"),
    ]
    assert_rows(run_enrichment(spark, topic, run, output), expected)


@pytest.mark.parametrize("policy_on_restart", ["latest", "earliest"])
def test_start_policy_applies_to_the_first_run_only(
    spark, topic, run, output, policy_on_restart
):
    topic = replace(topic, path=f"{topic.path} of 100% odd näme")
    append_records(topic, b"before the first start")
    assert run_enrichment(spark, topic, replace(run, start="latest"), output).isEmpty()
    append_records(topic, b"meanwhile")
    result_df = run_enrichment(
        spark, topic, replace(run, start=policy_on_restart), output
    )
    assert_rows(result_df, [(1, "Processed: meanwhile (length: 9)")])


def test_rejects_unknown_start_policy(run):
    with pytest.raises(ValueError, match="earliest"):
        replace(run, start="yesterday")


def test_word_counts_survive_a_restart(spark, topic, run, output):
    table = streams.word_count_table(spark, output)
    for message in (b"Red fish, blue fish", b"FISH don't"):
        append_records(topic, message)
        streams.start_word_counts(
            spark, topic, sinks.upsert_into(table), run
        ).awaitTermination()
    assert_rows(table.read(), [("red", 1), ("fish", 3), ("blue", 1), ("dont", 1)])


def test_traffic_windows_aggregate_across_batches(spark, topic, run, output):
    table = streams.traffic_table(spark, output)
    for minute, message in ((1, b"ab"), (4, b"abcd"), (5, b"")):
        append_records(topic, message, appended_at=utc_time(minute))
        streams.start_traffic(
            spark, topic, sinks.upsert_into(table), run
        ).awaitTermination()
    assert_rows(table.read(), [(utc_time(0), 0, 2, 6, 4), (utc_time(5), 0, 1, 0, 0)])


def test_preexisting_files_are_not_read_or_listed_in_the_query_plan(
    spark, topic, run, output
):
    append_records(topic, b"before the first start")
    run_enrichment(spark, topic, replace(run, start="latest"), output)
    append_records(topic, b"later")
    preexisting_file, _ = sorted(Path(topic.path).glob("*.parquet"))
    preexisting_file.write_bytes(b"made up to be no Parquet")
    query = streams.start_enrichment(spark, topic, sinks.parquet_folder(output), run)
    query.awaitTermination()
    assert preexisting_file.name not in query._jsq.explainInternal(True)
    assert_rows(spark.read.parquet(output).select("record_offset"), [(1,)])
