"""Tests for exact duplicate detection and the content-defined chunking it relies on."""

from __future__ import annotations

import pyarrow as pa

from tallymill.llm.exact_duplicates import (
    ChunkingConfig,
    build_chunk_store,
    exact_duplicate_groups,
    resolve_chunk_collisions,
)
from tallymill.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import documents, random_prose, words


def test_duplicate_groups_match_full_text_comparison(spark, corpus):
    assert_matches_sql(exact_duplicates(spark, corpus), EXACT_DUPLICATES_SQL, corpus)


def test_ignores_only_ascii_case_and_keeps_one_row_with_max_id(spark):
    rows = [
        (1, "Äb"),
        (2, "ÄB"),
        (3, "äb"),
        (4, "Äb "),
        (None, ""),
        (5, None),
        (5, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    assert_rows(
        exact_duplicate_groups(docs_df).drop("text_sha256"),
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (None, 5, 3, False),
            (5, 5, 3, False),
            (5, 5, 3, True),
        ],
    )


def test_chunk_hash_collisions_are_resolved_with_longer_hashes(spark):
    docs_df = documents(spark, sorted(set(words(400, 1))))
    short_hash_config = ChunkingConfig(name_bytes=1)
    assert resolve_chunk_collisions(docs_df, short_hash_config).name_bytes > 1
    assert (
        exact_duplicate_groups(docs_df, short_hash_config)
        .filter("group_size > 1")
        .isEmpty()
    )


def test_chunk_boundaries_depend_on_content_not_offset_or_batch():
    text = random_prose(20_000, 1).encode()
    (baseline,) = ChunkingConfig().cut(pa.array([text]))
    shifted, empty, batched, uniform = ChunkingConfig().cut(
        pa.array([b"x" + text, b"", text, b"a" * 40_000])
    )
    assert b"".join(baseline) == text.lower() and batched == baseline and empty == []
    assert len(set(shifted) - set(baseline)) <= 2 < len(baseline)
    assert all(256 <= len(chunk) <= 16384 for chunk in [*baseline[:-1], *uniform[:-1]])


def test_chunk_store_deduplicates_identical_documents(spark):
    text = random_prose(5_000, 2)
    chunk_rows = build_chunk_store(documents(spark, [text] * 50)).collect()
    assert sum(len(row.chunk) for row in chunk_rows) == len(text)
