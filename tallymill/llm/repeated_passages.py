"""Remove repeated passages using seed-and-extend matching.

Documents are joined on their winnowed anchors (:mod:`tallymill.llm.repeats`). From each shared
anchor, the match is extended word by word to the left and right. A window is a duplicate if another
occurrence matches far enough in both directions, and runs of such windows form the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.batches import RaggedArray, ragged_ranges
from tallymill.llm.hashing import split_words
from tallymill.llm.repeats import (
    CLEARED_SCHEMA,
    ShardingConfig,
    cleared_ranges,
    remove_repeats,
)
from tallymill.llm.winnowing import Windows, WordUnits, extract_byte_ranges


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int = 8,
    spread: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and the remaining ``text`` per row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a
    sequence of ``min_words`` words that also starts elsewhere, in the same document or another; no
    occurrence is kept. ``spans`` are the maximal removed ranges, as zero-based word offsets with an
    exclusive ``stop``. The remaining words are joined by single spaces. Null text becomes empty.
    Duplicate rows count as repeats of each other. ``seed_words`` and ``spread`` affect only
    performance.
    """
    windows = Windows(WordUnits, min_words, seed_words)

    def match_pieces(pieces_df: DataFrame) -> DataFrame:
        shards = pieces_df.groupBy("shard")
        return shards.applyInArrow(
            lambda shard: _unmatched_windows(shard, windows), CLEARED_SCHEMA
        )

    return remove_repeats(docs, windows, match_pieces, copies=2, spread=spread).select(
        "doc_id",
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        col("kept").cast("string").alias("text"),
    )


class _SeedExtension:
    """Common prefix lengths between seed occurrences, given each one's words in one direction.

    Sorting makes the longest common prefixes adjacent, so only neighbours need to be compared.
    """

    def __init__(self, words: np.ndarray) -> None:
        words = np.ascontiguousarray(words)
        self._order = np.argsort(
            words.view(f"S{words.shape[1] * words.itemsize}").ravel()
        )
        sorted_rows = words[self._order]
        self._reach = np.logical_and.accumulate(
            sorted_rows[1:] == sorted_rows[:-1], axis=1
        ).sum(axis=1)

    def matches(self, length: int) -> np.ndarray:
        """Return a group ID per occurrence, shared by those whose first ``length`` words match."""
        group_ids = np.zeros(len(self._order), np.int64)
        group_ids[self._order[1:]] = np.cumsum(self._reach < length)
        return group_ids


def _unmatched_windows(shard: pa.Table, windows: Windows) -> pa.Table:
    """Return the ranges of a shard's windows that match at no other occurrence of their seed."""
    pieces = shard.combine_chunks().to_batches()[0]
    contents = RaggedArray.from_binary(pieces["content"])
    lead = pieces["lead"].to_numpy()
    words = split_words(contents)
    word_ids = (
        extract_byte_ranges(contents, words.starts, words.ends)
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Build one row per occurrence, with all anchors aligned in the same column.
    anchor = windows.length - windows.seed_length
    word_counts = np.diff(words.offsets)
    aligned = np.full((len(lead), anchor + windows.length), -1, np.int32)
    columns = ragged_ranges(anchor - lead, word_counts)
    aligned[columns.owners(), columns.values] = word_ids
    left_ext = _SeedExtension(aligned[:, anchor - 1 :: -1])
    right_ext = _SeedExtension(aligned[:, anchor:])
    unmatched = np.zeros((len(lead), anchor + 1), bool)
    for n_left in range(anchor + 1):
        window_starts = lead - n_left
        valid_rows = np.flatnonzero(
            (window_starts >= 0) & (window_starts + windows.length <= word_counts)
        )
        match_keys = left_ext.matches(n_left) * len(lead) + right_ext.matches(
            windows.length - n_left
        )
        _, first_indices, counts = np.unique(
            match_keys[valid_rows], return_index=True, return_counts=True
        )
        unique_rows = valid_rows[first_indices[counts == 1]]
        unmatched[unique_rows, window_starts[unique_rows]] = True
    return pa.table(cleared_ranges(pieces, *np.nonzero(unmatched)))
