"""Tests for the corpus pipeline: each stage on edge cases, and end to end on injected bad data."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tallymill.llm.queries import read_documents
from tests.building import write_rows
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, replace_words, random_prose


def dropped_ids(spark, odd_corpus: str, stage) -> Counter:
    docs_df = read_documents(spark, odd_corpus)
    result_df = stage(spark, docs_df, odd_corpus)
    before = Counter(collect_rows(docs_df))
    after = Counter(collect_rows(result_df))
    assert result_df.dtypes == docs_df.dtypes and not after - before
    return Counter(row[0] for row in (before - after).elements())


def test_quality_filter_drops_blank_and_junk_text_and_keeps_prose(spark, odd_corpus):
    dropped = dropped_ids(spark, odd_corpus, corpus_pipeline.filter_quality)
    assert {1, 2, 3, 14} <= set(dropped) and dropped[None] == 1
    assert not {-5, 6, 8, 9, 10, 15, 16} & set(dropped)


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.remove_exact_copies, [1, 4, 6, 6, 16, None, None]),
        (corpus_pipeline.remove_near_copies, [5, 6, 7, 8, 9, 16, None]),
    ],
)
def test_deduplication_keeps_one_unmodified_row_per_group(
    spark, odd_corpus, stage, expected
):
    assert dropped_ids(spark, odd_corpus, stage) == Counter(expected)


def test_tokenize_stage_encodes_every_row(spark, odd_corpus):
    result_df = corpus_pipeline.tokenize(
        spark, read_documents(spark, odd_corpus), odd_corpus
    )
    expected = [
        (row[0], sha256((row[1] or "").encode()).hexdigest()) for row in EDGE_CASE_ROWS
    ]
    assert_rows(
        result_df.filter("size(token_ids) = n_tokens")["doc_id", "decoded_sha256"],
        expected,
    )


def test_end_to_end_run_applies_every_stage(spark, tmp_path):
    clean_texts = [random_prose(300, seed) for seed in range(14)]
    # Inject an exact duplicate, a near duplicate and deliberately corrupted synthetic text.
    injected_texts = [
        clean_texts[0].lower(),
        replace_words(clean_texts[1], 2, 1),
        "click " * 300,
    ]
    rows = [
        (i, text, "xx", "ab"[i % 2])
        for i, text in enumerate(clean_texts + injected_texts)
    ]
    write_rows(tmp_path / "documents.parquet", SCHEMA, rows)
    copy_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    )
    assert not {0, 15, 16} & set(copy_counts)
    assert sorted(copy_counts[doc_id] for doc_id in range(2, 16, 2)) == [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    assert sorted(copy_counts[doc_id] for doc_id in range(1, 15, 2)) == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ]


def test_pipeline_handles_empty_input(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert result_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
    assert result_df.isEmpty()
