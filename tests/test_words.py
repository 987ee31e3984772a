"""Tests for the word count jobs, vocabulary size estimate and heavy hitters."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from tallymill.errors import JobError
from tallymill.jobs.words import update_word_counts, count_words
from tallymill.operators.words import heavy_hitters
from tallymill.plans.words import word_heavy_hitters, word_vocabulary_estimate
from tallymill.settings import scoped_settings
from tallymill.sources.literals import create_literal_df
from tests import by_hand
from tests.building import write_text, read_output_bytes
from tests.comparing import assert_rows, group_by_key, collect_rows, sql_rows


def test_counts_are_written_as_sorted_tab_separated_lines(spark, tmp_path, output):
    write_text(tmp_path / "in/a.txt", "Red fish", "red, RED herring")
    count_words(spark, write_text(tmp_path / "in/b.txt", "Blue fish\r", "null"), output)
    assert (
        read_output_bytes(output) == b"blue\t1\nfish\t2\nherring\t1\nnull\t1\nred\t3\n"
    )


def test_output_is_globally_sorted_across_partitions(spark, tmp_path, output):
    lines = by_hand.random_texts("abcD' ", 500, 30)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        count_words(spark, write_text(tmp_path / "in/a.txt", *lines), output)
    expected_counts = sorted(Counter(by_hand.words(" ".join(lines))).items())
    assert len(list(Path(output).glob("part-*"))) > 1
    assert read_output_bytes(output).decode() == "".join(
        f"{word}\t{n}\n" for word, n in expected_counts
    )


def test_existing_output_raises_and_is_not_overwritten(spark, tmp_path):
    existing_dir = write_text(tmp_path / "a.txt", "words")
    with pytest.raises(JobError, match="already exists"):
        count_words(spark, existing_dir, existing_dir)
    assert (tmp_path / "a.txt").read_text() == "words\n"


def test_merge_leaves_previous_counts_unchanged(spark, tmp_path, output):
    previous_counts_dir = write_text(
        tmp_path / "earlier/part-0", "fish\t5000000000", "red\t1"
    )
    lines_df = create_literal_df(spark, [("Blue fish",), (None,)], "line string")
    merged_df = update_word_counts(lines_df, previous_counts_dir, output)
    large_count = 5_000_000_000
    assert_rows(
        merged_df,
        [
            ("blue", 0, 1, 1),
            ("fish", large_count, 1, large_count + 1),
            ("red", 1, 0, 1),
        ],
    )
    assert read_output_bytes(output) == b"blue\t1\nfish\t5000000001\nred\t1\n"
    assert read_output_bytes(previous_counts_dir) == b"fish\t5000000000\nred\t1\n"


@pytest.mark.parametrize(
    "data_dir", ["larger_dir", "odd_dir", "empty_dir"], indirect=True
)
def test_vocabulary_estimates_are_within_tolerance(spark, data_dir):
    lines_by_file = group_by_key(
        sql_rows("SELECT file_id, line FROM text_lines", data_dir)
    )
    words_by_file = {
        file_id: by_hand.words(" ".join(lines))
        for file_id, lines in lines_by_file.items()
    }
    words_by_file[None] = [
        word for file_words in words_by_file.values() for word in file_words
    ]
    estimates = collect_rows(word_vocabulary_estimate(spark, data_dir))
    assert Counter(row[0] for row in estimates) == Counter(words_by_file.keys())
    for file_id, total_words, estimate in estimates:
        assert total_words == len(words_by_file[file_id])
        assert estimate == pytest.approx(
            len(set(words_by_file[file_id])), rel=0.05, abs=2
        )


def assert_heavy_hitters(result_df, lines, one_in=1000):
    exact_counts = Counter(by_hand.words(" ".join(lines)))
    threshold = exact_counts.total() / one_in
    for word, estimate, total_words in collect_rows(result_df):
        assert total_words / one_in == threshold <= estimate
        assert 0 <= estimate - exact_counts.pop(word) <= threshold / 4
    assert all(count < threshold for count in exact_counts.values())


@pytest.mark.parametrize(
    "data_dir", ["larger_dir", "odd_dir", "empty_dir"], indirect=True
)
def test_heavy_hitters_are_complete_and_within_error_bounds(spark, data_dir):
    lines = [line for (line,) in sql_rows("SELECT line FROM text_lines", data_dir)]
    assert_heavy_hitters(word_heavy_hitters(spark, data_dir), lines)


def test_heavy_hitters_stay_within_error_bounds_when_sketches_exceed_capacity(spark):
    lines = by_hand.random_texts("abcdefgh  ", 3000, 200)
    lines_df = create_literal_df(spark, zip(lines), "line string").repartition(20)
    heavy_hitters_df = heavy_hitters(lines_df, one_in=100)
    empty_partition_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "50",
    }
    with scoped_settings(spark, empty_partition_settings):
        assert heavy_hitters_df.count() == len("abcdefgh")
    assert_heavy_hitters(heavy_hitters_df, lines, one_in=100)
