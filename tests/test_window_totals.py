"""Tests for windowed aggregation across micro-batches: late data, output modes, restarts, repair."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.jobs.transactions import backfill_window_totals, repair_window_totals
from tallymill.operators import lateness
from tallymill.operators.purchase_totals import Windowing
from tallymill.operators.purchases import parse_timed_purchases
from tallymill.streaming import runner, sinks
from tallymill.streaming import transactions as streams
from tests.building import utc_time, append_records, encode_purchase
from tests.comparing import assert_rows

# Purchase event times, in minutes, for each daily batch. The watermarks for batches two to four
# are 1, 20 and 20, so the events at 3 and 19 are late in the third batch and the one at 20 is not.
BATCHES = ([1, 2], [0, 21], [3, 19, 20], [24, 40])


def totals(counts: dict[int, int], length: int = 5) -> list[tuple]:
    return [
        (utc_time(start), utc_time(start + length), "user1", n, float(n))
        for start, n in counts.items()
    ]


ON_TIME_TOTALS = totals({0: 3, 20: 3, 40: 1})
ALL_EVENT_TOTALS = totals({0: 4, 15: 1, 20: 3, 40: 1})


def publish_batch(topic, day):
    append_records(
        topic,
        *(encode_purchase(utc_time(minute)) for minute in BATCHES[day]),
        appended_at=utc_time(days=day),
    )


def run_daily(topic, start_query):
    for day in range(len(BATCHES)):
        publish_batch(topic, day)
        query = start_query()
        query.awaitTermination()
    return query


@pytest.fixture
def table(spark, output):
    return streams.window_totals_table(spark, output)


@pytest.mark.parametrize("as_on_cluster", [False, True])
def test_restarts_preserve_watermark_and_evict_expired_state(
    spark, topic, run, table, monkeypatch, as_on_cluster
):
    monkeypatch.setattr(runner, "is_single_machine", lambda _: not as_on_cluster)
    sink, run = sinks.upsert_into(table), replace(run, state_partitions=3)
    last_query = run_daily(
        topic, lambda: streams.start_window_totals(spark, topic, sink, run)
    )
    assert_rows(table.read(), ON_TIME_TOTALS)
    (state_metrics,) = last_query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numShufflePartitions) == (2, 3)
    assert ("rocksdbSstFileSize" in state_metrics.customMetrics) == as_on_cluster


def test_long_running_query_matches_restarted_query(spark, topic, run, table):
    follow_config = replace(run, follow=True)
    query = streams.start_window_totals(
        spark, topic, sinks.upsert_into(table), follow_config
    )
    try:
        for day in range(len(BATCHES)):
            publish_batch(topic, day)
            # The first call may return after a poll that started before the batch was published.
            query.processAllAvailable()
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(table.read(), ON_TIME_TOTALS)


def test_append_mode_emits_finalized_windows_once(spark, topic, run, output):
    sink = sinks.parquet_folder(output)
    run_daily(
        topic,
        lambda: streams.start_window_totals(spark, topic, sink, run, mode="append"),
    )
    assert_rows(spark.read.parquet(output), totals({0: 3, 20: 3}))


def test_complete_mode_includes_late_events(spark, topic, run, table):
    sink = sinks.overwrite_snapshot(table)
    run_daily(
        topic,
        lambda: streams.start_window_totals(spark, topic, sink, run, mode="complete"),
    )
    assert_rows(table.read(), ALL_EVENT_TOTALS)


def test_change_log_contains_only_updated_windows_per_batch(spark, topic, run, output):
    run_daily(topic, lambda: streams.start_window_change_log(spark, topic, output, run))
    changes = [{0: 2}, {0: 3, 20: 1}, {20: 2}, {20: 3, 40: 1}]
    expected = [
        (utc_time(days=day).date(), *row)
        for day in range(4)
        for row in totals(changes[day])
    ]
    assert_rows(streams.window_change_log(spark, output).read(), expected)


def test_batch_replay_after_crash_is_idempotent(spark, topic, run, table):
    def upsert_and_crash(batch_df, _):
        table.upsert(batch_df)
        raise RuntimeError("stopped before the batch was committed")

    publish_batch(topic, 0)
    failing_query = streams.start_window_totals(
        spark, topic, sinks.foreach_batch(upsert_and_crash), run
    )
    with pytest.raises(StreamingQueryException):
        failing_query.awaitTermination()
    publish_batch(topic, 1)
    streams.start_window_totals(
        spark, topic, sinks.upsert_into(table), run
    ).awaitTermination()
    assert_rows(table.read(), totals({0: 3, 20: 1}))


def test_audit_identifies_dropped_late_events_and_repair_corrects_totals(
    spark, topic, run, table
):
    sink = sinks.upsert_into(table)
    run_daily(topic, lambda: streams.start_window_totals(spark, topic, sink, run))
    purchases_df = parse_timed_purchases(topic.read(spark))
    assert_rows(lateness.on_time_totals(purchases_df, Windowing()), ON_TIME_TOTALS)
    late_df = lateness.late_purchases(purchases_df, Windowing()).select(
        "event_time", "watermark_time"
    )
    assert_rows(late_df, [(utc_time(3), utc_time(20)), (utc_time(19), utc_time(20))])

    for expected in ([(utc_time(0), 3, 4), (utc_time(15), 0, 1)], []):
        corrections_df = repair_window_totals(topic.read(spark), table)
        counts_df = corrections_df.select(
            "window_start", "streamed_count", "transaction_count"
        )
        assert_rows(counts_df, expected)
        assert_rows(table.read(), ALL_EVENT_TOTALS)


def test_repair_preserves_totals_when_source_records_have_expired(spark, topic, table):
    publish_batch(topic, 0)
    backfill_window_totals(topic.read(spark), table)
    assert repair_window_totals(
        topic.read(spark).filter("record_offset > 0"), table
    ).isEmpty()
    assert_rows(table.read(), totals({0: 2}))


def test_shorter_trigger_interval_marks_more_purchases_late(spark, topic):
    append_records(topic, encode_purchase(utc_time(30)), appended_at=utc_time(30))
    append_records(topic, encode_purchase(utc_time(1)), appended_at=utc_time(60))
    purchases_df = parse_timed_purchases(topic.read(spark))
    assert lateness.late_purchases(purchases_df, Windowing()).isEmpty()
    hourly_late_df = lateness.late_purchases(
        purchases_df, Windowing(), pace=timedelta(hours=1)
    )
    assert_rows(
        hourly_late_df.select("event_time", "watermark_time"),
        [(utc_time(1), utc_time(29))],
    )


def test_backfill_overwrites_table_using_given_window_duration(spark, topic, table):
    for day in range(len(BATCHES)):
        publish_batch(topic, day)
    backfill_window_totals(topic.read(spark), table)
    assert_rows(table.read(), ALL_EVENT_TOTALS)
    backfill_window_totals(
        topic.read(spark), table, Windowing(length=timedelta(minutes=30))
    )
    assert_rows(table.read(), totals({0: 8, 30: 1}, length=30))


def test_starting_a_stream_preserves_session_config(spark, topic, run):
    original_conf = spark.conf.getAll
    streams.start_window_totals(spark, topic, sinks.console(), run).awaitTermination()
    assert spark.conf.getAll == original_conf
