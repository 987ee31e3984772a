"""Tests for small-file compaction of the landing archive."""

from __future__ import annotations

import zlib
from pathlib import Path

import pytest

from tallymill.errors import JobError
from tallymill.jobs.compaction import archive_by_hour, compact, control_totals
from tallymill.sources import filesystem
from tests.building import utc_time, append_records, read_output_bytes
from tests.comparing import assert_rows

# Synthetic corrupt values: byte order marks, invalid UTF-8 and embedded line endings.
RAW_VALUES = [
    b"\xef\xbb\xbfa,1",
    b"caf\xe9\nb",
    b"",
    b"x\r",
    b"\xef\xbb\xbf\xff\nmore",
    b"x\r",
]
EXPECTED_LINES = sorted(b"\n".join(RAW_VALUES).split(b"\n"))
DAY = utc_time().date()
NEXT_DAY = utc_time(days=1).date()


@pytest.fixture
def landing(spark, topic, output):
    for hour, value in enumerate(RAW_VALUES):
        append_records(topic, value, None, appended_at=utc_time(60 * hour))
    append_records(topic, b"alone", appended_at=utc_time(days=1))
    archive_by_hour(topic.read(spark), output)
    return output


def data_files(landing_dir: str, landing_date=DAY) -> set[Path]:
    return set(Path(landing_dir, f"landing_date={landing_date}").rglob("part-*"))


def read_partition_lines(landing_dir: str) -> list[bytes]:
    return sorted(
        read_output_bytes(f"{landing_dir}/landing_date={DAY}").split(b"\n")[:-1]
    )


def test_preserves_bytes_and_skips_compacted_partitions(spark, landing):
    next_day_files = data_files(landing, NEXT_DAY)
    assert_rows(
        compact(spark, landing, target_bytes=16), [(DAY, 6, 2), (NEXT_DAY, 1, 1)]
    )
    assert (
        read_partition_lines(landing) == EXPECTED_LINES
        and data_files(landing, NEXT_DAY) == next_day_files
    )
    totals = (
        len(EXPECTED_LINES),
        sum(map(len, EXPECTED_LINES)) + len(EXPECTED_LINES),
        sum(map(zlib.crc32, EXPECTED_LINES)) % 2**32,
    )
    next_day_totals = (NEXT_DAY, 1, 6, zlib.crc32(b"alone"))
    assert_rows(control_totals(spark, landing), [(DAY, *totals), next_day_totals])

    compacted_files = data_files(landing)
    assert_rows(
        compact(spark, landing, target_bytes=16), [(DAY, 2, 2), (NEXT_DAY, 1, 1)]
    )
    assert data_files(landing) == compacted_files


def test_rerun_recovers_from_a_crash_between_renames(spark, landing, monkeypatch):
    original_move = filesystem.move

    def fail_after_backup(spark, source, target):
        assert "/old/" in target, "stopped between the renames"
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="between"):
        patch.setattr(filesystem, "move", fail_after_backup)
        compact(spark, landing)
    assert_rows(compact(spark, landing), [(DAY, 1, 1), (NEXT_DAY, 1, 1)])
    assert read_partition_lines(landing) == EXPECTED_LINES


def test_aborts_without_replacing_files_if_a_line_would_change(spark, landing):
    Path(landing, f"landing_date={DAY}", "part-cut-off.txt").write_bytes(
        b"no line feed"
    )
    original_files = data_files(landing)
    with pytest.raises(JobError, match="nothing was replaced"):
        compact(spark, landing)
    assert data_files(landing) == original_files
