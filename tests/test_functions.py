"""Test column expressions against known values and against Python references on random input."""

from __future__ import annotations

import csv
import json
import random
import sys
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, transform

from tallymill.functions import parsing, scalars, text
from tallymill.functions.csv import unquoted, split_raw_fields
from tallymill.functions.json import is_one_json_object
from tallymill.functions.time import epoch_instant, utc_date
from tallymill.sources.literals import create_literal_df
from tests import by_hand
from tests.comparing import collect_rows


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, inputs, data_type="string"):
        df = create_literal_df(
            spark, [(value,) for value in inputs], f"value {data_type}"
        )
        return [
            result for (result,) in collect_rows(df.select(column_fn(col("value"))))
        ]

    return evaluate


def test_scalar_operations(apply):
    assert apply(scalars.greeting, ["Ян", "", None]) == [
        "Привет, Ян!",
        "Привет, !",
        None,
    ]
    assert apply(lambda n: scalars.add_as_long(n, lit(3)), [5, 2**31 - 1], "int") == [
        8,
        2**31 + 2,
    ]
    assert apply(scalars.incremented, [[1, 2, None]], "array<int>") == [[2, 3, None]]
    assert apply(scalars.parity, [0, -4, -3, None], "int") == [
        "even",
        "even",
        "odd",
        None,
    ]
    assert apply(scalars.parity_message, [7], "int") == ["7 - нечетное число"]
    assert apply(scalars.joined_words, [["a", "", None, "b"], []], "array<string>") == [
        "a  b",
        "",
    ]


@pytest.mark.parametrize(
    ("reader", "accepted", "refused"),
    [
        (
            parsing.plain_integer,
            {"+7": 7, "-2147483648": -(2**31), "000000000000007": 7},
            ["", " 7", "7\n", "7.0", "1e3", "2147483648", "٣", "-"],
        ),
        (
            parsing.decimal_number,
            {
                "100.5": 100.5,
                "1.5e2": 150.0,
                "+.5": 0.5,
                "7.": 7.0,
                "4100000000": 4.1e9,
            },
            ["", ".", "NaN", "Infinity", "140f", "1e999", "0x10", "1e", "1,5"],
        ),
        (
            parsing.whole_part,
            {"100.99": 100, "+130": 130, "-7.9": -7},
            ["1.5e2", "4100000000", "abc", ".5"],
        ),
        (
            parsing.iso_date,
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            [
                "2025-02-29",
                "2025-1-01",
                "2025",
                "2025-01-01T00",
                "14.01.2025",
                "0000-01-01",
            ],
        ),
    ],
)
def test_parsers_accept_only_their_expected_format(apply, reader, accepted, refused):
    assert apply(reader, [*accepted, *refused]) == [
        *accepted.values(),
        *[None] * len(refused),
    ]


def test_words_match_python_reference_on_random_texts(apply):
    texts = by_hand.random_texts(
        [*"abZ'-7 \t\n\v\f\r\x1c\x85\xa0öİΣ😀", "  "], 2000, 12
    )
    assert apply(text.words, texts) == [by_hand.words(value) for value in texts]


def test_words_match_unicode_lowercasing_for_every_character(apply):
    code_points = [cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp <= 0xDFFF]
    all_chars = " ".join(map(chr, code_points))
    assert apply(text.words, [all_chars]) == [by_hand.words(all_chars)]


def test_invalid_bytes_become_replacement_characters(apply):
    # Synthetic corrupt UTF-8: a random mix of ASCII, lead, continuation and invalid bytes.
    rng = random.Random(2)
    raw = [
        bytes(rng.choices(b"a\x80\x9f\xbf\xc2\xe0\xe2\xf0\xf4\xff", k=6))
        for _ in range(2000)
    ]
    assert apply(text.utf8_text, raw, "binary") == [
        value.decode(errors="replace") for value in raw
    ]


def test_length_counts_utf16_code_units(apply):
    assert apply(text.utf16_length, ["", "я", "😀", "\ufeffa", None]) == [
        0,
        1,
        2,
        2,
        None,
    ]


def test_extracts_non_blank_lines_from_random_texts(apply):
    texts = by_hand.random_texts("a \r\n", 1000, 8)
    expected = [
        [line for line in value.splitlines() if line.strip()] for value in texts
    ]
    assert apply(text.filled_lines, texts) == expected


def test_csv_fields_match_python_reader_on_random_lines(apply):
    terminated_fields = [
        "a,",
        " b ,",
        ",",
        '"",',
        '"c,d",',
        '"e""f",',
        '"""",',
        'g"h,',
        '"i\nj",',
    ]
    prefixes = by_hand.random_texts(terminated_fields, 300, 5)
    lines = [
        prefix + suffix
        for prefix in prefixes
        for suffix in ("z", '"open, ""to the end')
    ]
    lines.append('"' + 'long""' * 10_000 + '",z')
    fields = apply(lambda line: transform(split_raw_fields(line), unquoted), lines)
    assert fields == [next(csv.reader([line])) for line in lines]


def _parses_as_json_object(document: str) -> bool:
    try:
        return isinstance(json.loads(document, parse_constant=int), dict)
    except ValueError:
        return False


def test_json_syntax_check_on_random_documents(apply):
    fragments = [
        "{",
        "}",
        "[",
        "]",
        '"a"',
        ":",
        ",",
        "1",
        " ",
        "{}",
        '{"a":1}',
        "null",
        "\n",
    ]
    documents = by_hand.random_texts(fragments, 3000, 5)
    documents += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\n"}',
        '{"a": "\\q"}',
        "{}],[{}",
    ]
    documents += [
        '{"malformed": "a field like any other"}',
        '{"a": 1,}',
        "{} // remark",
    ]
    expected = [_parses_as_json_object(document) for document in documents]
    assert apply(is_one_json_object, [*documents, None]) == [*expected, False]


def test_utc_date_ignores_session_time_zone(apply):
    timestamps = [
        datetime(2025, 3, 7, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    assert apply(utc_date, timestamps, "timestamp") == [ts.date() for ts in timestamps]


def test_epoch_unit_is_not_inferred_from_the_value(apply):
    epoch_values = [1717650000000, 1717650000, -1, 2**63 - 1]
    june = datetime(2024, 6, 6, 5)
    january = datetime(1970, 1, 20, 21, 7, 30)
    assert apply(epoch_instant, epoch_values, "bigint") == [june, january, None, None]
    assert apply(lambda n: epoch_instant(n, "s"), epoch_values, "bigint") == [
        None,
        june,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="epoch unit"):
        epoch_instant(lit(1), "days")
