"""Tests for purchase encoding, decoding, validation and deduplication."""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallymill.errors import JobError
from tallymill.jobs.transactions import write_daily_user_totals
from tallymill.operators import purchases
from tallymill.operators.purchase_totals import Windowing
from tallymill.plans import transactions as plans
from tallymill.sources.catalog import create_empty_database
from tallymill.sources.literals import create_literal_df
from tallymill.sources.tables import SCHEMAS
from tallymill.sources.topics import RECORD_SCHEMA
from tallymill.streaming import sinks
from tallymill.streaming import transactions as streams
from tests.building import (
    EPOCH,
    utc_time,
    append_records,
    epoch_millis,
    encode_purchase,
    make_records,
)
from tests.comparing import (
    assert_quantile,
    assert_rows,
    group_by_key,
    collect_rows,
    sql_rows,
)

YEAR_3000_MILLIS = 32503680000000


def _round_to_cents(amount: float | None) -> float | None:
    if amount is None or not math.isfinite(amount):
        return None
    return float(Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_published_records_match_outbox(spark, data_dir):
    expected = [
        (
            user,
            user,
            product,
            _round_to_cents(amount),
            event_time and epoch_millis(event_time),
        )
        for _, user, product, amount, event_time in sql_rows(
            "FROM transaction_outbox", data_dir
        )
    ]
    published_df = plans.transaction_publish_job(spark, data_dir)
    assert_rows(published_df.drop("record_value"), expected)
    for _, value, *decoded in collect_rows(published_df):
        fields = zip(("user_id", "product_id", "amount", "timestamp"), decoded)
        assert json.loads(value) == {
            name: field for name, field in fields if field is not None
        }


def _decode_in_python(value: bytes) -> tuple:
    try:
        fields = json.loads(value.decode(), parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, None, None, None, None
    amount = fields.get("amount")
    millis = fields.get("timestamp")
    has_time = type(millis) is int and 0 <= millis < YEAR_3000_MILLIS
    has_amount = type(amount) in (int, float) and math.isfinite(amount)
    return (
        True,
        fields.get("user_id"),
        fields.get("product_id"),
        float(amount) if has_amount else None,
        EPOCH + timedelta(milliseconds=millis) if has_time else None,
    )


def test_decoding_corrupt_records_matches_python_reference(spark):
    # Generate corrupt records by deleting, inserting or replacing a few bytes in a valid one.
    valid_value = encode_purchase(utc_time(1), amount=12.5)
    rng = random.Random(3)
    values = []
    for _ in range(5000):
        start = rng.randrange(len(valid_value) + 1)
        inserted = bytes(rng.choices(b'{}[]",:\\ \n.e-0x', k=rng.randint(0, 2)))
        values.append(
            valid_value[:start] + inserted + valid_value[start + rng.randint(0, 3) :]
        )
    decoded_df = purchases.decode(
        create_literal_df(spark, make_records(values), RECORD_SCHEMA)
    )
    actual = collect_rows(
        decoded_df.select("record_value", "readable", *purchases.PURCHASE_COLUMNS)
    )
    assert actual == [(value, *_decode_in_python(value)) for value in values]


def test_decode_reads_ids_as_strings_and_nulls_only_invalid_fields(spark):
    value = (
        b'{"amount": "NaN", "user_id": 7, "product_id": true, "timestamp": 1741305660}'
    )
    decoded_df = purchases.decode(
        create_literal_df(spark, make_records([value]), RECORD_SCHEMA), "s"
    )
    assert collect_rows(decoded_df.select(*purchases.PURCHASE_COLUMNS)) == [
        ("7", "true", None, utc_time(1))
    ]


def test_every_record_is_accepted_or_quarantined_once(spark, topic, run, output):
    # The second record is deliberately invalid as both JSON and UTF-8.
    append_records(topic, encode_purchase(utc_time(1)), b"\xff{")
    streams.start_validation(spark, topic, output, run).awaitTermination()
    append_records(
        topic,
        encode_purchase(utc_time(1)),
        None,
        encode_purchase(utc_time(2), amount=None),
    )
    streams.start_validation(spark, topic, output, run).awaitTermination()

    purchase = ("user1", "tent", 1.0, utc_time(1))
    assert_rows(
        streams.read_accepted(spark, output), [(0, 0, *purchase), (0, 2, *purchase)]
    )
    assert_rows(
        streams.read_quarantine(spark, output).select("record_value", "reason"),
        [
            (b"\xff{", "unreadable"),
            (None, "no_value"),
            (encode_purchase(utc_time(2), amount=None), "no_amount"),
        ],
    )


@pytest.fixture
def filter_resends(spark, topic, run, output):
    """Append records at a given minute, run deduplication and return the state store row count."""

    def append_and_deduplicate(minute, *values):
        append_records(topic, *values, appended_at=utc_time(minute))
        query = streams.start_resend_filter(
            spark, topic, output, run, timedelta(hours=1)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    return append_and_deduplicate


def test_deduplicates_across_restarts_and_keeps_late_purchases(
    spark, output, filter_resends
):
    first = encode_purchase(utc_time(1))
    anonymous = encode_purchase(utc_time(2), user=None)
    late = encode_purchase(utc_time(3))
    assert filter_resends(2, first, first.replace(b"\n", b""), anonymous) == 2
    assert filter_resends(600, anonymous, first, encode_purchase(utc_time(600))) == 3
    assert filter_resends(601, late, late, encode_purchase(utc_time(600))) == 1
    deduplicated_df = (
        streams.distinct_purchases_log(spark, output)
        .read()
        .select("user_id", "event_time")
    )
    assert_rows(
        deduplicated_df,
        [
            ("user1", utc_time(1)),
            (None, utc_time(2)),
            ("user1", utc_time(3)),
            ("user1", utc_time(600)),
        ],
    )


def test_future_event_time_does_not_drop_or_duplicate_purchases(
    spark, output, filter_resends
):
    filter_resends(1, encode_purchase(utc_time(1)), encode_purchase(utc_time(days=30)))
    filter_resends(
        2,
        encode_purchase(utc_time(1)),
        encode_purchase(utc_time(2)),
        encode_purchase(utc_time(days=30)),
    )
    deduplicated_df = (
        streams.distinct_purchases_log(spark, output).read().select("event_time")
    )
    assert_rows(deduplicated_df, zip([utc_time(1), utc_time(2), utc_time(days=30)]))


def test_open_sessions_survive_a_restart_and_close_once(spark, topic, run, output):
    sink = sinks.parquet_folder(output)
    for minutes in ([0, 5], [10, 15.5], [21.5]):
        append_records(
            topic, *(encode_purchase(utc_time(minute), user=None) for minute in minutes)
        )
        streams.start_sessions(spark, topic, sink, run).awaitTermination()
    expected = [
        (None, utc_time(0), utc_time(15), 3, 3.0),
        (None, utc_time(15.5), utc_time(20.5), 1, 1.0),
    ]
    assert_rows(spark.read.parquet(output), expected)


def test_leaderboard_totals_persist_across_restart(spark, topic, run, output):
    append_records(
        topic, *(encode_purchase(utc_time(600), product=name) for name in "abcdef")
    )
    streams.start_leaderboard(spark, topic, output, run).awaitTermination()
    append_records(topic, encode_purchase(utc_time(0), product="f"))
    streams.start_leaderboard(spark, topic, output, run).awaitTermination()
    tied_rows = [(rank, name, 1, 1.0) for rank, name in enumerate("abcd", 2)]
    assert_rows(
        streams.leaderboard_table(spark, output).read(), [(1, "f", 2, 2.0), *tied_rows]
    )


def test_active_users_are_counted_once_across_restart(spark, topic, run, output):
    table = streams.active_users_table(spark, output)
    for users in (["ann", "bo"], ["bo", "cy", None]):
        append_records(topic, *(encode_purchase(utc_time(1), user) for user in users))
        streams.start_active_users(
            spark, topic, sinks.upsert_into(table), run
        ).awaitTermination()
    assert_rows(table.read(), [(utc_time(0), 5, 3)])


def test_late_purchase_updates_only_open_sliding_windows(spark, topic, run, output):
    table = streams.sliding_totals_table(spark, output)
    for minute in (10, 6):
        append_records(topic, encode_purchase(utc_time(minute)))
        streams.start_sliding_totals(
            spark, topic, sinks.upsert_into(table), run
        ).awaitTermination()
    expected = [(utc_time(start), 2 if start == 6 else 1) for start in range(5, 11)]
    assert_rows(table.read().select("window_start", "transaction_count"), expected)


def test_age_totals_accumulate_across_batches(spark, topic, run, output):
    loads = [(1, "Ann", 20, 1), (1, "Ann", 30, 2), (1, "Ann", 30, 2)]
    users_df = create_literal_df(spark, loads, SCHEMAS["user_loads"])
    for _ in range(2):
        append_records(
            topic,
            encode_purchase(utc_time(1)),
            encode_purchase(utc_time(60), user="user01"),
        )
        streams.start_age_totals(spark, topic, users_df, output, run).awaitTermination()
    expected = [(utc_time(0), "over_26", 2, 2.0), (utc_time(60), "unknown", 2, 2.0)]
    assert_rows(streams.age_totals_table(spark, output).read(), expected)


def test_daily_totals_overwrite_only_computed_dates(spark):
    database = create_empty_database(spark, "purchases")

    def write_totals(*values, first_day=None):
        records_df = create_literal_df(spark, make_records(values), RECORD_SCHEMA)
        table = write_daily_user_totals(records_df, database, first_day=first_day)
        return table.read().select("event_date", "transaction_count", "active_windows")

    write_totals(encode_purchase(utc_time(1)), encode_purchase(utc_time(1, days=1)))
    totals_df = write_totals(
        *(encode_purchase(utc_time(minutes, days=1)) for minutes in (1, 2, 1439))
    )
    assert_rows(totals_df, [(date(2025, 3, 7), 1, 1), (date(2025, 3, 8), 3, 2)])
    totals_df = write_totals(
        encode_purchase(utc_time(1, days=1)),
        encode_purchase(utc_time(1, days=2)),
        first_day=date(2025, 3, 9),
    )
    assert_rows(totals_df.select("transaction_count"), [(1,), (3,), (1,)])


def test_daily_totals_reject_windows_spanning_midnight(spark, topic):
    windowing = Windowing(length=timedelta(minutes=7))
    with pytest.raises(JobError, match="whole days"):
        write_daily_user_totals(
            topic.read(spark), create_empty_database(spark, "purchases"), windowing
        )


@pytest.mark.parametrize(
    "data_dir", ["larger_dir", "odd_dir", "empty_dir"], indirect=True
)
def test_active_user_estimates_are_within_tolerance(spark, data_dir):
    hourly_sql = f"SELECT date_trunc('hour', event_time), user_id FROM ({plans.TIMED_PURCHASES_SQL})"
    users_by_hour = group_by_key(sql_rows(hourly_sql, data_dir))
    for hour, count, estimate in collect_rows(
        plans.transaction_active_users_estimate(spark, data_dir)
    ):
        users = users_by_hour.pop(hour)
        assert count == len(users)
        assert estimate == pytest.approx(len(set(users) - {None}), rel=0.05, abs=2)
    assert not users_by_hour


@pytest.mark.parametrize(
    "data_dir", ["larger_dir", "odd_dir", "empty_dir"], indirect=True
)
def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    timestamps = sql_rows(
        f"SELECT appended_at, event_ms FROM ({plans.TIMED_PURCHASES_SQL})", data_dir
    )
    delays_by_day = group_by_key(
        (arrival.date(), epoch_millis(arrival) - event_ms)
        for arrival, event_ms in timestamps
    )
    for day, count, slow_count, *estimates in collect_rows(
        plans.transaction_delay_quantiles(spark, data_dir)
    ):
        delays = delays_by_day.pop(day)
        assert (count, slow_count) == (
            len(delays),
            sum(delay > 60_000 for delay in delays),
        )
        for estimate, probability in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_quantile(estimate, delays, probability, error=0.001)
    assert not delays_by_day
