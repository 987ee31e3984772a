"""Test built-in queries against small hand-computed results covering ties, nulls and boundaries."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tallymill.plans import (
    classifier,
    sales,
    storage,
    topics,
    transactions,
    users,
    words,
)
from tests.building import utc_time, encode_purchase, make_records, write_tables
from tests.comparing import assert_rows
from tests.odd_rows import INT_MAX, make_order


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_top_products_break_ties_by_name_with_nulls_last(answer):
    quantities = {"b": 5, "a": 5, None: 5, "Z": 5, "returned": -1, "unknown": None}
    orders = [
        make_order(product=name, order_quantity=quantity)
        for name, quantity in quantities.items()
    ]
    orders += [make_order(country=None, order_quantity=None, profit=None)]
    assert_rows(
        answer(sales.retail_top_products_by_country, retail_orders=orders),
        [
            ("Norland", 1, "Z", 5, 100),
            ("Norland", 2, "a", 5, 100),
            ("Norland", 3, "b", 5, 100),
            ("Norland", 4, None, 5, 100),
            ("Norland", 5, "returned", -1, 100),
            (None, 1, "Canoe", None, None),
        ],
    )


def test_drilldown_distinguishes_null_keys_from_subtotals(answer):
    orders = [
        make_order(profit=INT_MAX),
        make_order(sub_category=None, profit=INT_MAX, order_quantity=None),
    ]
    assert_rows(
        answer(sales.retail_profit_drilldown, retail_orders=orders),
        [
            (0, None, None, None, 2, 2, 2 * INT_MAX),
            (1, "Boats", None, None, 2, 2, 2 * INT_MAX),
            (2, "Boats", "Canoes", None, 1, 2, INT_MAX),
            (2, "Boats", None, None, 1, None, INT_MAX),
            (3, "Boats", "Canoes", "Canoe", 1, 2, INT_MAX),
            (3, "Boats", None, "Canoe", 1, None, INT_MAX),
        ],
    )


def test_null_input_skips_rule_even_if_another_field_is_invalid(answer):
    orders = [
        make_order(),
        make_order(cost=None),
        make_order(unit_cost=INT_MAX, order_month="february"),
    ]
    orders += [make_order(order_day=1, order_year=None, profit=99)]
    expected = [("cost", 2, 1, 1), ("profit", 2, 1, 1), ("calendar", 2, 1, 1)]
    assert_rows(answer(sales.retail_order_checks, retail_orders=orders), expected)


def test_inferred_types_widen_at_their_boundaries(answer):
    lines = [
        "a,b,c,d,e",
        "2147483647,2147483648,1,1,",
        "  ",
        '"-1",,9223372036854775808,NaN,,x',
    ]
    csv_rows = [(7, line_no, line) for line_no, line in enumerate(lines, 1)]
    assert_rows(
        answer(sales.retail_csv_infer_types, retail_csv_lines=csv_rows),
        [
            (7, 1, "a", "int", 2),
            (7, 2, "b", "bigint", 1),
            (7, 3, "c", "double", 2),
            (7, 4, "d", "string", 2),
            (7, 5, "e", "string", 0),
        ],
    )


def test_monthly_summary_uses_order_date_and_averages_ignore_nulls(answer):
    orders = [
        make_order(profit=1),
        make_order(profit=2),
        make_order(profit=None),
        make_order(order_date=None),
    ]
    orders += [make_order(order_date=date(2024, 3, 1), profit=None)]
    assert_rows(
        answer(sales.retail_warehouse_monthly, retail_orders=orders),
        [
            (date(2024, 2, 1), "Boats", 3, 3, 1.5),
            (date(2024, 3, 1), "Boats", 1, None, None),
            (None, "Boats", 1, 100, 100.0),
        ],
    )


TEXT_LINES = [
    (1, 1, "Pear apple, the THE the"),
    (1, 2, ""),
    (2, 1, "apple 42 pe-ar é fig"),
]


def test_top_words_break_ties_alphabetically_and_skip_stop_words(answer):
    expected = [(1, "apple", 2, 2), (2, "pear", 2, 2), (3, "fig", 1, 1)]
    assert_rows(answer(words.word_count_top, text_lines=TEXT_LINES), expected)


def test_counters_include_empty_lines_and_count_bytes(answer):
    bytes_written = len("apple\t2\nfig\t1\npear\t2\nthe\t3\n")
    assert_rows(
        answer(words.word_count_counters, text_lines=TEXT_LINES),
        [(3, 47, 8, 4, bytes_written)],
    )


LABELED_TEXTS = [
    (1, " The  cat, cat, ", 1.0, "train"),
    (2, "bat cat, ant", 1.0, "train"),
    (3, None, 0.0, "train"),
    (4, "", float("nan"), "train"),
    (5, "the", None, "new"),
]


def test_tokenizer_preserves_non_trailing_empty_tokens_and_punctuation(answer):
    assert_rows(
        answer(classifier.text_tokens, labeled_texts=LABELED_TEXTS),
        [
            (1, ["", "the", "", "cat,", "cat,"], ["", "", "cat,", "cat,"]),
            (2, ["bat", "cat,", "ant"], ["bat", "cat,", "ant"]),
            (3, None, None),
            (4, [""], [""]),
            (5, ["the"], []),
        ],
    )


def test_top_terms_report_term_and_document_frequency(answer):
    expected = [(1, 1, "cat,", 3, 2), (1, 2, "ant", 1, 1), (1, 3, "bat", 1, 1)]
    assert_rows(
        answer(classifier.text_top_terms_by_label, labeled_texts=LABELED_TEXTS),
        expected,
    )


def test_training_report_assigns_first_matching_status(answer):
    assert_rows(
        answer(classifier.text_training_set_report, labeled_texts=LABELED_TEXTS),
        [
            ("train", "class_1", 2, 0.5, 0),
            ("train", "no_text", 1, 0.25, 1),
            ("train", "bad_label", 1, 0.25, 1),
            ("new", "no_label", 1, 1.0, 1),
        ],
    )


def test_published_purchases_are_windowed_correctly_for_extreme_years(answer):
    starts = [datetime(1969, 12, 31, 23, 55), utc_time(5), datetime(3001, 1, 1)]
    duration = timedelta(minutes=5)
    epsilon = timedelta(microseconds=1)
    event_times = [*starts, *(start + duration - epsilon for start in starts), None]
    outbox = [
        (index, None, "tent", 0.125, event_time)
        for index, event_time in enumerate(event_times)
    ]
    expected = [(start, start + duration, None, 2, 0.26) for start in starts]
    totals_df = answer(
        transactions.transaction_publish_consume, transaction_outbox=outbox
    )
    assert_rows(totals_df, expected)


def test_hourly_top_products_break_ties_by_name_and_exclude_window_end(answer):
    values = [
        encode_purchase(utc_time(59.999), product=name)
        for name in [*"fedcbaf", None, None, None]
    ]
    records = make_records([*values, encode_purchase(utc_time(60), amount=None)])
    tied_rows = [
        (utc_time(0), rank, name, 1, 1.0) for rank, name in enumerate("abcd", 2)
    ]
    assert_rows(
        answer(transactions.transaction_top_products_hourly, transaction_topic=records),
        [(utc_time(0), 1, "f", 2, 2.0), *tied_rows, (utc_time(60), 1, "tent", 1, None)],
    )


def test_record_is_dropped_when_window_end_equals_watermark(answer):
    late_values = [
        encode_purchase(utc_time(59), amount=2.0),
        encode_purchase(utc_time(60), amount=4.0),
        encode_purchase(utc_time(65)),
    ]
    records = make_records([encode_purchase(utc_time(70))]) + make_records(
        late_values, utc_time(days=1), first=1
    )
    no_loss_rows = [(seconds, 4, 0, 0.0) for seconds in (3600, 21600, 86400, 172800)]
    losses_df = answer(
        transactions.transaction_watermark_losses, transaction_topic=records
    )
    assert_rows(losses_df, [(60, 2, 2, 6.0), (600, 3, 1, 2.0), *no_loss_rows])


def test_offset_ranges_count_records_across_gaps(answer):
    records = [
        (2, 5, utc_time(9), None, "é".encode()),
        (2, 2**40, utc_time(1), None, None),
    ]
    records += [(3, 0, utc_time(1), None, None)]
    assert_rows(
        answer(topics.topic_offset_ranges, message_topic=records),
        [
            ("message_topic", 2, 5, 2**40 + 1, 2, 1, 2, utc_time(9)),
            ("message_topic", 3, 0, 1, 1, 1, 0, utc_time(1)),
        ],
    )


def test_duplicate_report_distinguishes_exact_duplicates_from_conflicts_and_skips_null_ids(
    answer,
):
    loads = [(1, None, None, 1), (1, None, None, 3), (2, "", 5, 2), (2, None, 5, 2)]
    loads += [(3, "Once", 5, 1), (None, "Nobody", 5, 1), (None, "Nobody", 5, 1)]
    expected = [(1, 2, 1, 1, 3), (2, 2, 2, 2, 2)]
    assert_rows(answer(users.warehouse_users_repeats, user_loads=loads), expected)


STORAGE_ENTRIES = [
    (1, None, "jobs", True, 0, None, None, utc_time(1)),
    (2, 1, "a.parquet", True, 0, None, None, utc_time(2)),
    (3, 2, "_SUCCESS", False, 0, 3, None, utc_time(9)),
    (4, 2, "part", False, 10, 3, None, utc_time(4)),
    (5, 2, ".crc", False, 1, None, None, utc_time(5)),
    (6, 1, "b.parquet", True, 0, None, None, utc_time(6)),
    (7, 99, "c.parquet", True, 0, None, None, utc_time(7)),
    (8, 7, "_SUCCESS", False, 2, 1, None, utc_time(8)),
    (9, 4, "stray", False, 5, 1, None, utc_time(9)),
]
EXPECTED_STORAGE_RESULTS = {
    storage.storage_directory_summary: [
        (1, "jobs", 2, 0, 0, utc_time(6)),
        (2, "a.parquet", 0, 3, 11, utc_time(9)),
        (6, "b.parquet", 0, 0, 0, None),
        (7, "c.parquet", 0, 1, 2, utc_time(8)),
    ],
    storage.storage_output_check: [
        (2, "a.parquet", 1, 10, "ready"),
        (6, "b.parquet", 0, 0, "unfinished"),
        (7, "c.parquet", 0, 0, "empty"),
    ],
    storage.storage_recursive_listing: [
        (1, "/jobs", 1, True, 0),
        (2, "/jobs/a.parquet", 2, True, 0),
        (3, "/jobs/a.parquet/_SUCCESS", 3, False, 0),
        (4, "/jobs/a.parquet/part", 3, False, 10),
        (5, "/jobs/a.parquet/.crc", 3, False, 1),
        (6, "/jobs/b.parquet", 2, True, 0),
    ],
    storage.storage_directory_usage: [
        (1, 2, 3, 11, 31),
        (2, 0, 3, 11, 31),
        (6, 0, 0, 0, 0),
    ],
    storage.storage_unreachable_entries: [
        (7, 99, "c.parquet", True, 0, "missing_parent"),
        (8, 7, "_SUCCESS", False, 2, "cut_off"),
        (9, 4, "stray", False, 5, "parent_is_file"),
    ],
}


@pytest.mark.parametrize(
    "view", EXPECTED_STORAGE_RESULTS, ids=lambda view: view.__name__
)
def test_storage_views_on_small_directory_tree(answer, view):
    assert_rows(
        answer(view, fs_entries=STORAGE_ENTRIES), EXPECTED_STORAGE_RESULTS[view]
    )
