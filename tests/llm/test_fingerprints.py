"""Tests that diffs decoded from fingerprints match exact paragraph set differences."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallymill.llm.fingerprints import (
    compare_snapshots,
    compare_versions,
    fingerprint_documents,
    paragraph_digests,
)
from tallymill.llm.queries import read_documents
from tests.comparing import assert_rows
from tests.llm.corpus import documents, split_paragraphs, read_document_rows


def lines(numbers: range) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def one_line(numbers: range) -> str:
    return lines(numbers).replace("\n", " ")


PAIRS = [
    (None, ""),
    (None, "one"),
    ("one\ntwo", "two\r\n\n  one\none"),
    ("one\ntwo", "One\ntwo"),
    (lines(range(3000)), lines(range(2, 3003))),
    (lines(range(20_000)), lines(range(19_000, 21_000))),
    *((lines(range(size)), lines(range(size // 2, 2 * size))) for size in range(1, 60)),
    (one_line(range(200)), one_line(range(50, 250))),
    ("雨。風！雪？" * 40, "雨。風！霧？" * 40),
    ("x" * 506 + ". Same", "Same"),
    ("x" * 507 + ". Same", "Same"),
]


def test_decoding_recovers_exact_paragraph_diff(spark):
    pairs_df = spark.createDataFrame(PAIRS, "old string, new string")
    digest_cols = {
        f"{name}_digests": paragraph_digests(col(name)) for name in pairs_df.columns
    }
    for row in (
        compare_versions(pairs_df, "old", "new").withColumns(digest_cols).collect()
    ):
        old = split_paragraphs(row.old)
        new = split_paragraphs(row.new)
        diff = row.new_difference
        assert diff.removed == sorted(set(row.old_digests) - set(row.new_digests))
        assert diff.added == sorted(set(row.new_digests) - set(row.old_digests))
        assert (len(diff.removed), len(diff.added)) == (len(old - new), len(new - old))
        assert diff.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)


def test_only_large_diffs_retry_with_larger_tables(spark):
    pairs_df = spark.createDataFrame(PAIRS[4:6], "old string, new string")
    small, large = compare_versions(pairs_df, "old", "new").collect()
    assert small.new_difference.retries == 0 < large.new_difference.retries
    assert len(large.old_fingerprint) < 1100


def test_long_single_line_text_is_compared_by_sentence(spark):
    pair = one_line(range(100)), one_line(range(75)) + " Another end."
    pairs_df = spark.createDataFrame([pair], "old string, new string")
    assert (
        compare_versions(pairs_df, "old", "new").first().new_difference.likeness
        == 75 / 101
    )


def test_snapshots_are_compared_by_id(spark):
    old_df = documents(spark, ["a\nb", "a\nb\nc", None, lines(range(500)), "gone"])
    new_df = documents(spark, ["b\na", "a\nd", "new", lines(range(250))])
    diff_df = compare_snapshots(old_df, new_df)
    assert_rows(
        diff_df.selectExpr("doc_id", "size(removed)", "size(added)", "likeness"),
        [
            (0, 0, 0, 1.0),
            (1, 2, 1, 0.25),
            (2, 0, 1, 0.0),
            (3, 250, 0, 0.5),
            (4, 1, 0, 0.0),
        ],
    )


def test_snapshot_comparison_ignores_row_order(spark, corpus):
    docs_df = read_documents(spark, corpus)
    doc_ids = {doc_id for doc_id, _ in read_document_rows(corpus)}
    diff_df = compare_snapshots(docs_df, docs_df.repartition(3)).select(
        "doc_id", "likeness", "retries"
    )
    assert_rows(diff_df, [(doc_id, 1.0, 0) for doc_id in doc_ids])


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    schema = (
        "old string, new string, old_fingerprint int, new_difference int, table int"
    )
    result_df = compare_versions(
        spark.createDataFrame([("a", "a", 1, 2, 3)], schema), "old", "new"
    )
    (row,) = result_df.collect()
    assert len(row) == 6 and (row.table, row.new_difference.likeness) == (3, 1.0)


def test_fingerprints_map_one_to_one_to_paragraph_sets(spark, corpus):
    rows = fingerprint_documents(read_documents(spark, corpus)).collect()
    paragraph_sets = [split_paragraphs(text) for _, text in read_document_rows(corpus)]
    pairs = set(zip(paragraph_sets, (row.fingerprint for row in rows), strict=True))
    assert (
        len(pairs) == len(set(paragraph_sets)) == len({row.fingerprint for row in rows})
    )
    assert all(
        (fingerprint == "0") == (not paragraphs) for paragraphs, fingerprint in pairs
    )
