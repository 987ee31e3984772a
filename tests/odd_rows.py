"""Edge-case rows for every input table. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

from tallymill.sources.order_files import ORDER_COLUMNS, ORDER_HEADINGS
from tests.building import EPOCH, utc_time, encode_purchase, make_records

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
CSV_HEADER = ",".join(ORDER_HEADINGS)

_DEFAULT_ORDER = (
    *(date(2024, 2, 29), 29, "February", 2024, 30, "25 to 34", "F", "Norland", "Coast"),
    *("Boats", "Canoes", "Canoe", 2, 100, 150, 100, 200, 300),
)


def make_order(**overrides: object) -> tuple:
    """Build an order row from consistent defaults and the given column overrides."""
    return tuple({**dict(zip(ORDER_COLUMNS, _DEFAULT_ORDER)), **overrides}.values())


def make_order_line(**overrides: object) -> str:
    """Format a :func:`make_order` row as a CSV line, without quoting or escaping the overrides."""
    return ",".join(map(str, make_order(**overrides)))


def _make_file_rows(file_id: int, *lines: str, first: int = 1) -> list[tuple]:
    return [(file_id, line_no, line) for line_no, line in enumerate(lines, first)]


def _make_daily_records(*batches: list[bytes | None]) -> list[tuple]:
    """Build one batch of records per day at 23:00 UTC, with offsets that exceed 32 bits."""
    return [
        record
        for day, values in enumerate(batches)
        for record in make_records(
            values, utc_time(23 * 60, day), first=(day + 1) * 2**32
        )
    ]


TEXTS = [
    "",
    " ",
    "the",
    " A  b ",
    "Don't STOP, don't stop",
    "wörld 42 co-op no\N{NO-BREAK SPACE}break",
    "tab\tform\ffeed\vvertical",
    "İSTANBUL \N{KELVIN SIGN}elvin",
    "два слова 😀",
    "long " * 3000,
]

_TRANSACTIONS = _make_daily_records(
    [
        encode_purchase(utc_time(1)),
        encode_purchase(utc_time(1)),
        encode_purchase(utc_time(5), amount=None),
        encode_purchase(utc_time(5), user=None),
        encode_purchase(utc_time(5), user=""),
        encode_purchase(utc_time(7), user="user01"),
        encode_purchase(utc_time(8), user="user2", amount=-0.0),
        encode_purchase(utc_time(8), user="user2", amount=0.0),
        encode_purchase(utc_time(21), user="user3", product='a "quoted} name'),
        encode_purchase(EPOCH),
    ],
    [
        None,
        b"",
        b"null",
        b"[]",
        b"{}",
        b"heartbeat",
        encode_purchase(utc_time(3))[:-1],
        encode_purchase(utc_time(3)) + b" trailing",
        b"[" + encode_purchase(utc_time(3)) + b"]",
        b'{"user_id": "user1", "amount": 2, "timestamp": "1741305600000"}',
        b'{"user_id": "user1", "amount": 2, "timestamp": -1}',
        b'{"user_id": "user1", "amount": 2, "timestamp": 32503680000000}',
        b'{"user_id": "user1", "amount": 2, "timestamp": 99999999999999999999}',
    ],
    [
        encode_purchase(utc_time(2), amount=7.5),
        encode_purchase(utc_time(20) - timedelta(milliseconds=1)),
        encode_purchase(utc_time(20), user="user3"),
        encode_purchase(utc_time(6), user=None),
        b'{"timestamp": 1741305600, "amount": "9.5", "product_id": "tent", "user_id": "\\u0075"}',
        b'{"USER_ID": "user1", "extra": {"amount": 3}, "timestamp": 1741307000000}',
    ],
    [],
    [
        encode_purchase(utc_time(22), user="user3"),
        encode_purchase(utc_time(1)),
        encode_purchase(utc_time(0, days=4), amount=1e15),
    ],
)

_READINGS = _make_daily_records(
    [
        b"a,100",
        b"a,100.5",
        b"a,101",
        b"A,+130",
        b"a ,1.5e2",
        b"a, 140 ",
        b"a,4100000000",
        None,
    ],
    [
        b"a,NaN",
        b"a,140f",
        b"a,Infinity",
        b"a,1e999",
        b"a,0x70",
        b"a,",
        b"a",
        b"",
        b"  ",
        b"a,-200",
    ],
    [b'"b, c",200', b'"b ""c""","200"', b'"open,200', b",200", b'"",200', b"#a,200"],
    [None],
    ["a\uffffb,200".encode(), b"next,200"],
    [
        b"a,200\r",
        b"a,200\r\nb,.5e3\n\nb,300.",
        b"category,value",
        b"a,200" + b",x" * 30_000,
    ],
)

_MESSAGES = _make_daily_records(
    [b"before the first start"],
    [text.encode() for text in TEXTS],
    [
        None,
        b"two\nlines\r",
        b"cut \xf0\x9f\x98",
        b"\xff\xfe stray \x80 bytes",
        b"100%s",
    ],
    [b"ping", b"ping"],
)

# Kafka represents a missing timestamp as one millisecond before the Unix epoch.
_WITHOUT_TIMESTAMP = make_records([b"undated,200"], EPOCH - timedelta(milliseconds=1))

EDGE_CASE_TABLES = {
    "transaction_topic": _TRANSACTIONS,
    "reading_topic": _WITHOUT_TIMESTAMP + _READINGS,
    "message_topic": _WITHOUT_TIMESTAMP + _MESSAGES,
    "transaction_outbox": [
        (1, "user1", "tent", 1.005, utc_time(5) - timedelta(microseconds=1)),
        (2, "user1", "tent", 1.005, utc_time(5) - timedelta(microseconds=1)),
        (3, "user1", 'quote " slash \\ break \n 😀', -2.675, utc_time(5)),
        (4, None, None, None, utc_time(1)),
        (5, "user2", "", float("nan"), utc_time(1)),
        (6, "user2", "}", float("-inf"), utc_time(1)),
        (7, "user3", "tent", 1e12, None),
        (8, None, None, None, None),
    ],
    "retail_orders": [
        make_order(),
        make_order(),
        (None,) * len(ORDER_COLUMNS),
        make_order(category="boats", country=" Norland", product="canoe ", profit=None),
        make_order(category="", country="", product="", order_quantity=-3),
        make_order(category=None, product='Pole 14", "red"\\', order_month="february"),
        make_order(
            sub_category=None,
            product="two\r\nlines\r",
            state="\n",
            order_date=date(1969, 1, 1),
        ),
        make_order(
            product="Éclair", profit=INT_MAX, order_quantity=INT_MAX, unit_cost=INT_MAX
        ),
        make_order(product="😀", profit=INT_MAX, revenue=INT_MIN, cost=INT_MAX),
        make_order(product="\uffee", order_day=None, order_year=1999),
        make_order(product=None, state="x" * 10_000),
    ],
    "retail_csv_lines": [
        *_make_file_rows(
            1,
            CSV_HEADER,
            make_order_line(),
            make_order_line(),
            "",
            "   ",
            CSV_HEADER,
            "," * 17,
            make_order_line(
                product='"Pole 14"", red"', category='"Maps, Guides"', profit='"+7"'
            ),
            make_order_line(product='"unclosed'),
            make_order_line(revenue='"300'),
            make_order_line(revenue="300,"),
            make_order_line(revenue="300,surplus", country='""'),
            "2025-01-01,1,January",
        ),
        *_make_file_rows(
            2,
            CSV_HEADER,
            *(
                make_order_line(order_date=day)
                for day in ("2025-02-30", "2025-1-01", " 2025-01-01")
            ),
            *(
                make_order_line(profit=profit)
                for profit in (" 5", "5.0", "1e3", INT_MAX + 1, "٣")
            ),
            make_order_line(
                category="Only unreadable", country="Nowhere", profit="n/a"
            ),
            make_order_line(
                order_day="1.5", order_year=2**40, customer_age=2**70, state=""
            ),
        ),
        *_make_file_rows(3, CSV_HEADER),
        *_make_file_rows(
            4, make_order_line(product="From a file without header"), first=2
        ),
    ],
    "text_lines": [
        *_make_file_rows(1, *TEXTS),
        *_make_file_rows(2, "", "123"),
        *_make_file_rows(-3, "stop", "stop"),
    ],
    "documents": [(1, None), (2, "Stop\nhere"), (3, "Stop\nhere"), (4, "")],
    "labeled_texts": [
        *((i, text, float(i % 2), "train") for i, text in enumerate(TEXTS)),
        *((100 + i, text, 1.0, "test") for i, text in enumerate(TEXTS)),
        (200, None, 1.0, "train"),
        (201, "given up", -1.0, "train"),
        (202, "nobody labelled this", None, "train"),
        (203, None, 0.0, "test"),
        (204, "given up", -1.0, "test"),
        (205, "never seen before", None, "new"),
    ],
    "user_loads": [
        (1, "Ann", 26, 1),
        (1, "Ann", 26, 1),
        (1, "Ann", 27, 2),
        (2, "Bo", 999, 1),
        (2, None, None, 4),
        (3, "Zed", 30, 2),
        (3, "Émile", 30, 2),
        (3, None, 30, 2),
        (3, "Zoe", None, 2),
        (-4, " padded ", -1, 4),
        (None, "", 40, 1),
        (None, None, None, 7),
    ],
    "fs_entries": [
        (1, None, "data", True, 0, None, "root", utc_time(1)),
        (2, None, "data", False, 5, None, None, utc_time(2)),
        (3, 1, "ready.parquet", True, 0, None, "etl", utc_time(3)),
        (4, 3, "_SUCCESS", False, 0, 3, "etl", utc_time(4)),
        (5, 3, "part 0 é", False, 2**40, 3, "etl", utc_time(5)),
        (6, 1, "empty.parquet", True, 0, None, "etl", utc_time(6)),
        (7, 6, "_SUCCESS", False, 9, 1, "etl", utc_time(7)),
        (8, 6, ".part.crc", False, 9, 1, "etl", utc_time(8)),
        (9, 99, "orphan.parquet", True, 0, None, "etl", utc_time(9)),
        (10, 9, "_SUCCESS", True, 0, None, "etl", utc_time(10)),
        (11, 2, "under a file", True, 0, None, "etl", utc_time(11)),
        (12, 13, "cycle", True, 0, None, "etl", utc_time(12)),
        (13, 12, "CYCLE.PARQUET", True, 0, None, "etl", utc_time(13)),
        (14, 14, "own parent", True, 0, None, "etl", utc_time(14)),
        (15, 3, "sized/directory", True, 4096, 2, "etl", utc_time(15)),
    ],
    "value_inputs": [
        (1, "Ann", 5, 3, "plain", [1, 2, 3], ["two", "words"]),
        (2, "", INT_MAX, 1, "", [], []),
        (3, None, None, 1, None, None, None),
        (
            4,
            " 100%s ",
            INT_MIN,
            INT_MIN,
            "😀e\u0301 ",
            [INT_MAX, None],
            ["a", "", None, "b"],
        ),
        (5, "Ян", -3, None, "\n", [None], [None]),
    ],
}
