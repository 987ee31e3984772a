"""Test that an out-of-order backlog produces the same result in one micro-batch as in many."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.streaming import messages, readings, sinks, transactions
from tallymill.streaming.runner import StreamRun
from tests.building import utc_time, append_records, encode_purchase
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def backlog(topic):
    """Simulate two partitions with one file each. The file read last lags by nine days."""
    duplicate = encode_purchase(utc_time(1))
    append_records(
        topic,
        duplicate,
        encode_purchase(utc_time(days=9)),
        b"a,200",
        appended_at=utc_time(days=9),
    )
    append_records(
        topic,
        duplicate,
        encode_purchase(utc_time(2), user="user2"),
        b"a,200",
        appended_at=utc_time(2),
    )
    return topic


def make_upsert_runner(start_job, table_factory):
    def run_job(spark, topic, run, path):
        start_job(
            spark, topic, sinks.upsert_into(table_factory(spark, path)), run
        ).awaitTermination()
        return table_factory(spark, path).read()

    return run_job


def make_append_runner(start_job, sink_factory):
    def run_job(spark, topic, run, path):
        start_job(spark, topic, sink_factory(path), run).awaitTermination()
        return spark.read.parquet(path).drop("batch_no")

    return run_job


JOBS = {
    "windows": make_upsert_runner(
        transactions.start_window_totals, transactions.window_totals_table
    ),
    "sliding": make_upsert_runner(
        transactions.start_sliding_totals, transactions.sliding_totals_table
    ),
    "buyers": make_upsert_runner(
        transactions.start_active_users, transactions.active_users_table
    ),
    "traffic": make_upsert_runner(messages.start_traffic, messages.traffic_table),
    "readings": make_upsert_runner(
        readings.start_hourly_counts, readings.hourly_counts_table
    ),
    "resends": make_append_runner(transactions.start_resend_filter, str),
    "sessions": make_append_runner(transactions.start_sessions, sinks.parquet_folder),
}


@pytest.mark.parametrize("job", JOBS)
def test_batch_limit_does_not_change_results(spark, backlog, tmp_path, job):
    def run_with_limit(limit):
        run = StreamRun(
            f"{tmp_path}/position-{limit}", batch_limit=limit, state_partitions=1
        )
        return collect_rows(
            JOBS[job](spark, backlog, run, f"{tmp_path}/result-{limit}")
        )

    single_batch_rows = run_with_limit(None)
    assert len(single_batch_rows) >= 2
    assert_rows(run_with_limit(1), single_batch_rows)


@pytest.mark.parametrize("limit_on_restart", [1, None])
def test_watermark_is_held_across_a_crash_and_advances_after_the_backlog(
    spark, backlog, run, output, limit_on_restart
):
    table = transactions.window_totals_table(spark, output)
    run = replace(run, state_partitions=1)
    start_query = partial(transactions.start_window_totals, spark, backlog)
    append_records(backlog, encode_purchase(utc_time(3)))

    def upsert_then_fail(batch_df, batch_id):
        assert batch_id == 0, "stopped in the middle of the backlog"
        table.upsert(batch_df)

    with pytest.raises(StreamingQueryException, match="middle of the backlog"):
        start_query(sinks.foreach_batch(upsert_then_fail), replace(run, batch_limit=1))
    start_query(
        sinks.upsert_into(table), replace(run, batch_limit=limit_on_restart)
    ).awaitTermination()
    append_records(backlog, encode_purchase(utc_time(4), user="latecomer"))
    start_query(sinks.upsert_into(table), run).awaitTermination()
    counts_df = table.read().select("window_start", "user_id", "transaction_count")
    assert_rows(
        counts_df,
        [
            (utc_time(0), "user1", 3),
            (utc_time(0), "user2", 1),
            (utc_time(days=9), "user1", 1),
        ],
    )
