"""Test passage and byte-level deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import pyarrow as pa
import pytest

from tallymill.llm.batches import RaggedArray
from tallymill.llm.queries import (
    REPEATED_PASSAGE_REMOVAL_SQL,
    repeated_byte_removal,
    repeated_passage_removal,
)
from tallymill.llm.repeated_passages import remove_repeated_passages
from tallymill.llm.repeats import ShardingConfig
from tallymill.llm.suffix_index import LeveledSuffixIndex, remove_repeated_bytes
from tallymill.llm.winnowing import ByteUnits, Windows
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import documents, random_prose, read_document_rows

SPREADS = [ShardingConfig(), ShardingConfig(shard_pieces=40, crowded=3)]


def cut(units, starts, window_size: int) -> tuple:
    """Remove the given windows and return (input size, removed count, spans, remaining units)."""
    keep_mask = [True] * len(units)
    for start in starts:
        keep_mask[start : start + window_size] = [False] * window_size
    runs = [
        list(run)
        for is_kept, run in groupby(range(len(units)), keep_mask.__getitem__)
        if not is_kept
    ]
    spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
    return len(units), keep_mask.count(False), spans, list(compress(units, keep_mask))


def sliding_windows(units, window_size: int) -> list:
    return [
        units[start : start + window_size]
        for start in range(len(units) - window_size + 1)
    ]


def without_passages(rows: list[tuple], min_words: int) -> list[tuple]:
    tokenized = [(doc_id, tuple(text.encode().split())) for doc_id, text in rows]
    counts = Counter(
        window for _, words in tokenized for window in sliding_windows(words, min_words)
    )
    results = []
    for doc_id, words in tokenized:
        starts = [
            i
            for i, window in enumerate(sliding_windows(words, min_words))
            if counts[window] > 1
        ]
        *stats, remaining = cut(words, starts, min_words)
        results.append((doc_id, *stats, b" ".join(remaining).decode()))
    return results


def remove_previously_seen_bytes(
    ordered_rows: list[tuple], min_bytes: int
) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        content, starts = (text or "").encode(), []
        for start, window in enumerate(sliding_windows(content, min_bytes)):
            if window in seen:
                starts.append(start)
            seen.add(window)
        *stats, remaining = cut(content, starts, min_bytes)
        results[doc_id, text] = (doc_id, *stats, bytes(remaining))
    return [results[row] for row in ordered_rows]


def make_overlapping_texts(alphabet: list[str], seed: int) -> list[str]:
    """Generate small-alphabet texts with shared substrings, so matches of all lengths overlap."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(120):
        source = rng.choice(texts)
        start = rng.randrange(60)
        excerpt = source[start : start + rng.randrange(40)]
        texts.append(
            rng.choices(alphabet, k=rng.randrange(60))
            + excerpt
            + rng.choices(alphabet, k=9)
        )
    return ["".join(text) for text in texts]


def test_passage_removal_matches_sql(spark, corpus):
    result_df = repeated_passage_removal(spark, corpus)
    assert_matches_sql(result_df, REPEATED_PASSAGE_REMOVAL_SQL, corpus)


@pytest.mark.parametrize("spread", SPREADS)
def test_removes_overlapping_passages_with_and_without_hot_seeds(spark, spread):
    texts = make_overlapping_texts(["a ", "a\t\n", "A ", "é b "], 1)
    result_df = remove_repeated_passages(documents(spark, texts), 10, 3, spread)
    assert_rows(result_df, without_passages(list(enumerate(texts)), 10))


def test_removes_all_occurrences_of_repeated_passages_meeting_min_words(spark):
    docs_df = documents(spark, ["x a b c y", "a  b\nc", "p a b q", "m n o m n o"])
    result_df = remove_repeated_passages(docs_df, min_words=3, seed_words=2).select(
        "doc_id", "text"
    )
    assert_rows(result_df, [(0, "x y"), (1, ""), (2, "p a b q"), (3, "")])


def test_byte_removal_matches_python_reference(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    hashed_df = docs_df.selectExpr(
        "doc_id", "text", "xxhash64(doc_id IS NULL, coalesce(text, ''))"
    )
    tiebreakers = {
        (doc_id, text): row_hash for doc_id, text, row_hash in hashed_df.collect()
    }
    rows = sorted(
        read_document_rows(corpus),
        key=lambda row: (row[0] is None, row[0] or 0, tiebreakers[row]),
    )
    expected = [
        (doc_id, size, num_removed, len(spans), sha256(remaining).hexdigest())
        for doc_id, size, num_removed, spans, remaining in remove_previously_seen_bytes(
            rows, 100
        )
    ]
    assert_rows(repeated_byte_removal(spark, corpus), expected)


@pytest.mark.parametrize("spread", SPREADS)
@pytest.mark.parametrize("seed_bytes", [4, 9])
def test_removes_overlapping_byte_strings_with_and_without_hot_seeds(
    spark, spread, seed_bytes
):
    texts = make_overlapping_texts(["\x00", " ", "é"], 2)
    result_df = remove_repeated_bytes(documents(spark, texts), 14, seed_bytes, spread)
    assert_rows(result_df, remove_previously_seen_bytes(list(enumerate(texts)), 14))


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    docs_df = documents(spark, ["ab", "cd", "abcd", "xabcdy", "zzzzzz"])
    result_df = remove_repeated_bytes(docs_df, min_bytes=4, seed_bytes=2).select(
        "doc_id", "kept"
    )
    assert_rows(
        result_df, [(0, b"ab"), (1, b"cd"), (2, b"abcd"), (3, b"xy"), (4, b"z")]
    )


def test_full_texts_are_shuffled_once(spark, sample_dir):
    result_df = repeated_byte_removal(spark, sample_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan parquet") == 1


def test_index_levels_merge_in_powers_of_two_and_retain_all_batches():
    index = LeveledSuffixIndex(20)
    batches = [random_prose(30, seed).encode() for seed in range(11)]
    for batch in batches:
        _, offsets = index.add(RaggedArray.from_binary(pa.array([batch])))
        assert offsets.tolist() == list(range(len(batch) - 19))
    assert [level.batches for level in index.levels] == [8, 2, 1]
    row_indices, _ = index.add(RaggedArray.from_binary(pa.array([*batches, b"#" * 30])))
    assert row_indices.tolist() == [11]


def test_pieces_cover_each_window_once_regardless_of_batch_position():
    windows = Windows(ByteUnits, 100, 32)
    text = random_prose(15_000, 3).encode()
    standalone = windows.pieces(ByteUnits(pa.array([text])).codes)
    batched = windows.pieces(
        ByteUnits(pa.array([b"short", b"", text[:777], text, b"end"])).codes
    )
    assert (
        standalone.start.tolist() == [0, *standalone.stop[:-1]]
        and standalone.stop[-1] == len(text) - 99
    )
    assert batched.seed[batched.row == 3].tolist() == standalone.seed.tolist()
