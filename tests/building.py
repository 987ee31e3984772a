"""Helpers for building small test inputs without Spark."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.tables import SCHEMAS
from tallymill.sources.topics import RECORD_SCHEMA, FolderTopic

START = datetime(2025, 3, 7)
EPOCH = datetime(1970, 1, 1)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def utc_time(minutes: float = 0, days: int = 0) -> datetime:
    """Return the UTC timestamp at the given offset from ``START`` (midnight)."""
    return START + timedelta(days=days, minutes=minutes)


def epoch_millis(timestamp: datetime) -> int:
    """Convert a UTC timestamp to epoch milliseconds, rounding down."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def encode_purchase(
    event_time: datetime,
    user: str | None = "user1",
    amount: float | None = 1.0,
    product: str = "tent",
) -> bytes:
    """Serialize a purchase as a JSON record value."""
    fields = {"user_id": user, "product_id": product, "amount": amount}
    return json.dumps(
        {**fields, "timestamp": epoch_millis(event_time)}, indent=0
    ).encode()


def write_rows(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file."""
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def make_records(
    values: Iterable[bytes | None], appended_at: datetime = START, first: int = 0
) -> list:
    """Build topic records for partition 0, with consecutive offsets starting at ``first``."""
    return [
        (0, offset, appended_at, None, value)
        for offset, value in enumerate(values, first)
    ]


def append_records(
    topic: FolderTopic, *values: bytes | None, appended_at: datetime = START
) -> None:
    """Atomically append records to a topic as a single file."""
    topic_dir = Path(topic.path)
    first_offset = sum(
        pq.read_metadata(path).num_rows for path in topic_dir.glob("*.parquet")
    )
    write_rows(
        topic_dir / ".draft",
        RECORD_SCHEMA,
        make_records(values, appended_at, first_offset),
    )
    (topic_dir / ".draft").rename(topic_dir / f"{first_offset:06d}.parquet")


def write_text(path: Path, *lines: str) -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path.parent)


def read_output_bytes(output_dir: str) -> bytes:
    """Concatenate the part files of a Spark output directory in name order."""
    return b"".join(
        path.read_bytes() for path in sorted(Path(output_dir).rglob("part-*"))
    )
