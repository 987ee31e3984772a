"""Tests for the daily readings pipeline, its stages and related jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallymill.errors import JobError
from tallymill.jobs import readings as jobs
from tallymill.plans import readings as plans
from tallymill.sources.landing import read_landed_lines
from tallymill.sources.topics import KafkaTopic
from tallymill.streaming import readings as streams
from tallymill.streaming import sinks
from tallymill.streaming.runner import StreamRun
from tests.building import utc_time, append_records, write_text, read_output_bytes
from tests.comparing import (
    assert_quantile,
    assert_rows,
    group_by_key,
    collect_rows,
    sql_rows,
)

DAY_1 = utc_time().date()
DAY_2 = utc_time(days=1).date()


@pytest.fixture
def config(tmp_path, topic, run, output):
    landing_dir = str(tmp_path / "landing")
    return jobs.DailyConfig(
        topic, landing_dir, output, run.checkpoint, retry_delay=timedelta(0)
    )


def test_daily_run_is_idempotent(spark, topic, config):
    append_records(topic, b"a,101", b"a,100", b"b,100.5")
    assert_rows(jobs.run_daily(spark, config), [("a", 1), ("b", 1)])
    assert_rows(jobs.run_daily(spark, config), [("a", 1), ("b", 1)])
    append_records(topic, b"a,101")
    assert_rows(jobs.run_daily(spark, config), [("a", 2), ("b", 1)])


def test_landing_preserves_raw_bytes(spark, topic, config):
    # The first value is deliberately invalid UTF-8.
    append_records(topic, b"caf\xe9,200", None, b"", b' "a" ,1\r')
    assert_rows(jobs.run_daily(spark, config), [("caf\ufffd", 1)])
    assert read_output_bytes(config.landing) == b'caf\xe9,200\n\n "a" ,1\r\n'


def test_readers_ignore_uncommitted_landing_files(spark, topic, config):
    append_records(topic, b"a,200")
    jobs.land(spark, config)
    write_text(Path(config.landing) / "part-left-by-a-lost-task.txt", "a,200")
    assert_rows(read_landed_lines(spark, config.landing), [("a,200",)])
    assert_rows(jobs.run_daily(spark, config), [("a", 1)])


def test_topic_with_only_null_values_produces_no_counts(spark, topic, config):
    append_records(topic, None)
    assert jobs.run_daily(spark, config).isEmpty()


def test_empty_topic_fails_before_writing(spark, config):
    with pytest.raises(JobError, match="holds no records"):
        jobs.run_daily(spark, config)
    assert not Path(config.landing).exists()


def test_output_check_detects_missing_and_incorrect_counts(spark, topic, config):
    append_records(topic, b"a,150", b"a,250")
    jobs.land(spark, config)
    with pytest.raises(JobError, match="is missing"):
        jobs.check_output(spark, config)
    jobs.process(spark, replace(config, threshold=200))
    with pytest.raises(JobError, match="counts 1 lines, but 2"):
        jobs.check_output(spark, config)


def test_failed_stage_is_retried_once_after_five_minutes(spark, topic, monkeypatch):
    config = jobs.DailyConfig(topic, "landing", "output", "checkpoint")
    events = []
    monkeypatch.setattr(jobs.time, "sleep", events.append)

    def fail(*_):
        events.append("attempt")
        raise JobError("the broker is down")

    with pytest.raises(JobError):
        jobs.run_with_one_retry(fail, spark, config)
    assert events == ["attempt", 300, "attempt"]


def test_example_config_is_complete():
    config = jobs.DailyConfig.from_file(
        str(Path(__file__).parents[1] / "conf/daily.ini")
    )
    assert config.topic == KafkaTopic("broker.example.org:9092", "readings")
    assert (config.threshold, config.retry_delay) == (100, timedelta(minutes=5))


def test_incomplete_config_reports_missing_key(tmp_path):
    write_text(tmp_path / "daily.ini", "[daily]", "topic = readings")
    with pytest.raises(JobError, match="landing"):
        jobs.DailyConfig.from_file(str(tmp_path / "daily.ini"))


def test_process_files_respects_header_truncation_and_write_mode(
    spark, tmp_path, output
):
    lines = [
        f"{value},a" for value in ("99", "100.5", "101", "+130", "1.5e2", "abc", "")
    ]
    input_path = write_text(tmp_path / "in/a.csv", "value,category", *lines)
    assert_rows(
        jobs.process_files(spark, input_path, output, truncating=True), [("a", 2)]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.process_files(spark, input_path, output)
    assert_rows(
        jobs.process_files(spark, input_path, output, mode="overwrite"), [("a", 4)]
    )


def test_process_files_rejects_mismatched_headers(spark, tmp_path, output):
    write_text(tmp_path / "in/a.csv", "category,value", "a,200")
    input_path = write_text(tmp_path / "in/b.csv", "value,category", "200,a")
    with pytest.raises(Exception, match="header does not conform"):
        jobs.process_files(spark, input_path, output)


def test_process_files_returns_no_counts_for_empty_input(spark, tmp_path, output):
    assert jobs.process_files(
        spark, write_text(tmp_path / "in/a.csv"), output
    ).isEmpty()


@pytest.fixture
def increment(spark, topic, run, config):
    def run_incremental_load():
        query = streams.start_daily_increments(
            spark, topic, config.landing, config.output, run
        )
        query.awaitTermination()
        return streams.read_daily_counts(spark, config.output)

    return run_incremental_load


def test_incremental_load_rewrites_only_affected_partitions(topic, output, increment):
    append_records(topic, b"a,200", appended_at=utc_time(1))
    increment()
    append_records(topic, b"a,200", appended_at=utc_time(1439))
    assert_rows(increment(), [(DAY_1, "a", 2)])
    first_partition = Path(output, f"run_date={DAY_1}")
    original_files = set(first_partition.iterdir())
    append_records(topic, b"a,200", b"b,1", appended_at=utc_time(days=1))
    assert_rows(increment(), [(DAY_1, "a", 2), (DAY_2, "a", 1)])
    assert set(first_partition.iterdir()) == original_files


def test_incremental_load_recovers_from_failure_after_landing(
    topic, increment, monkeypatch
):
    def fail(*_):
        raise RuntimeError("stopped between landing and counting")

    append_records(topic, b"a,200")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="between landing"
    ):
        patch.setattr(streams.readings, "category_counts", fail)
        increment()
    assert_rows(increment(), [(DAY_1, "a", 1)])


def test_all_jobs_parse_edge_case_lines_consistently(spark, tmp_path, topic, config):
    bom_line = "\ufeffm,200".encode()
    append_records(
        topic,
        bom_line,
        bom_line + b"\r\nm,200\r",
        b'g,"200" ',
        b'"b" ,200',
        b'q,"200',
        b"\t",
    )
    expected = [("\ufeffm", 2), ("m", 1), ('"b" ', 1), ("q", 1)]
    assert_rows(jobs.run_daily(spark, config), expected)
    assert jobs.audit(topic.read(spark), f"{tmp_path}/bad").first().kept_lines == 5

    landing_dir, daily_dir, hourly_dir = (
        f"{tmp_path}/{name}" for name in ("days", "counts", "hours")
    )
    daily_run = StreamRun(f"{landing_dir}-position")
    streams.start_daily_increments(
        spark, topic, landing_dir, daily_dir, daily_run
    ).awaitTermination()
    assert_rows(streams.read_daily_counts(spark, daily_dir).drop("run_date"), expected)
    table = streams.hourly_counts_table(spark, hourly_dir)
    hourly_run = StreamRun(f"{hourly_dir}-position")
    streams.start_hourly_counts(
        spark, topic, sinks.upsert_into(table), hourly_run
    ).awaitTermination()
    assert_rows(table.read().drop("hour_start"), expected)


def test_hourly_counts_resume_without_double_counting(spark, topic, run, output):
    table = streams.hourly_counts_table(spark, output)
    for minute in (1, 60, 59):
        append_records(topic, b"a,200", appended_at=utc_time(minute))
        streams.start_hourly_counts(
            spark, topic, sinks.upsert_into(table), run
        ).awaitTermination()
    assert_rows(table.read(), [(utc_time(0), "a", 2), (utc_time(60), "a", 1)])


def test_audit_quarantines_bad_lines_with_source_metadata(spark, topic, output):
    append_records(topic, None, b"a,200\na,n/a\na,n/a", b"a,5")
    assert_rows(jobs.audit(topic.read(spark), output), [(DAY_1, 3, 1, 4, 1, 1, 2, 1)])
    assert_rows(
        spark.read.parquet(output),
        [(0, 1, 1, "a,n/a", DAY_1), (0, 1, 2, "a,n/a", DAY_1)],
    )


@pytest.mark.parametrize(
    "data_dir", ["larger_dir", "odd_dir", "empty_dir"], indirect=True
)
def test_value_quantiles_are_within_rank_tolerance(spark, data_dir):
    numeric_sql = f"SELECT category, number FROM ({plans.PARSED_READINGS_SQL}) WHERE number IS NOT NULL"
    values_by_category = group_by_key(sql_rows(numeric_sql, data_dir))
    for category, count, high_count, *estimates in collect_rows(
        plans.etl_value_quantiles(spark, data_dir)
    ):
        values = values_by_category.pop(category)
        assert (count, high_count) == (
            len(values),
            sum(value > 100 for value in values),
        )
        for estimate, probability in zip(estimates, (0.1, 0.5, 0.9), strict=True):
            assert_quantile(estimate, values, probability, error=0.005)
    assert not values_by_category
