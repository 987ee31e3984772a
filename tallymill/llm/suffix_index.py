"""Deduplicate byte substrings using leveled suffix arrays, keeping first occurrences.

The index is sharded so that suffixes with the same first ``min_bytes`` bytes are co-located
(:mod:`tallymill.llm.repeats`). Each shard processes its text in corpus order, batch by batch. Each
batch's suffix array is scanned against the shard's existing levels for long matches, then added as
a new level. Levels of equal size merge like carries in a binary counter (the logarithmic method of
Bentley and Saxe, 1980), so each batch is compared with a logarithmic number of levels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.batches import (
    Columns,
    RaggedArray,
    map_arrow_partitions,
    ragged_ranges,
    run_start_mask,
)
from tallymill.llm.frames import IDENTITY_COLUMNS
from tallymill.llm.repeats import (
    CLEARED_SCHEMA,
    DuplicateLimiter,
    ShardingConfig,
    cleared_ranges,
    remove_repeats,
)
from tallymill.llm.winnowing import ByteUnits, Windows

_BATCHES_PER_SHARD = 6


class SuffixArrayLevel(NamedTuple):
    """A suffix array covering ``batches`` batches: text offsets, sorted by the suffix at each."""

    batches: int
    suffixes: np.ndarray


class LeveledSuffixIndex:
    """One shard's suffix arrays, sorted and deduplicated by their ``depth``-byte prefixes."""

    def __init__(self, depth: int) -> None:
        self._depth = depth
        self._text = np.empty(0, np.uint8)
        self.levels: list[SuffixArrayLevel] = []

    def add(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Index texts of at least ``depth`` bytes; return each new substring's text index and offset."""
        starts = len(self._text) + texts.offsets[:-1]
        self._text = np.concatenate([self._text, texts.values])
        positions = ragged_ranges(starts, texts.lengths - self._depth + 1).values
        # A stable sort puts the earliest occurrence of each substring first.
        suffixes = positions[np.argsort(self._strings(positions), kind="stable")]
        suffixes = suffixes[run_start_mask(self._strings(suffixes))]
        for level in self.levels:
            suffixes = self._absent_from(level.suffixes, suffixes)
        self._push(SuffixArrayLevel(1, suffixes))
        new_positions = np.sort(suffixes)
        text_indices = np.searchsorted(starts, new_positions, "right") - 1
        return text_indices, new_positions - starts[text_indices]

    def _strings(self, positions: np.ndarray) -> np.ndarray:
        count = len(self._text) - self._depth + 1
        return np.ndarray(count, f"S{self._depth}", self._text, strides=(1,))[positions]

    def _merged(self, older: np.ndarray, newer: np.ndarray) -> np.ndarray:
        """Merge two suffix arrays. NumPy's stable sort merges two sorted runs in linear time."""
        combined = np.concatenate([older, newer])
        return combined[np.argsort(self._strings(combined), kind="stable")]

    def _absent_from(self, level: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return suffixes unmatched in ``level``. Once merged, a duplicate directly follows its match."""
        merged = self._merged(level, suffixes)
        ranks = np.flatnonzero(merged > level.max(initial=-1))
        differs = self._strings(merged[ranks - 1]) != self._strings(suffixes)
        return suffixes[differs | (ranks == 0)]

    def _push(self, level: SuffixArrayLevel) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            merged = self._merged(self.levels.pop().suffixes, level.suffixes)
            level = SuffixArrayLevel(2 * level.batches, merged)
        self.levels.append(level)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    seed_bytes: int = 32,
    spread: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` and the ``kept`` bytes per row.

    A UTF-8 byte is removed if it is in a substring of ``min_bytes`` bytes that also starts earlier,
    either under a smaller ``doc_id`` or in the same text, so first occurrences are kept. ``spans``
    are the maximal removed ranges, as zero-based byte offsets with an exclusive ``stop``. ``kept``
    is binary because a removal may split a character. Null text is treated as empty. A null
    ``doc_id`` sorts last, different texts with the same ``doc_id`` are ordered by hash, and
    duplicate rows count as one document and all get the same result. ``seed_bytes`` and ``spread``
    affect only performance.
    """
    batch_size = max(1, spread.shard_pieces // _BATCHES_PER_SHARD)

    def find_first_occurrences(
        partition: Iterable[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for _, batches in groupby(
            _shard_batches(partition, batch_size), lambda rows: rows["shard"][0]
        ):
            index = LeveledSuffixIndex(min_bytes)
            limiter = DuplicateLimiter(1)
            for batch in batches:
                pieces = batch.filter(limiter.passes(batch["content"].to_pylist()))
                if pieces.num_rows:
                    yield cleared_ranges(
                        pieces, *index.add(RaggedArray.from_binary(pieces["content"]))
                    )

    def match_pieces(pieces_df: DataFrame) -> DataFrame:
        sorted_df = pieces_df.repartition("shard").sortWithinPartitions(
            "shard", *IDENTITY_COLUMNS, "start"
        )
        return map_arrow_partitions(
            sorted_df.drop("lead"), find_first_occurrences, CLEARED_SCHEMA
        )

    windows = Windows(ByteUnits, min_bytes, seed_bytes)
    result_df = remove_repeats(docs, windows, match_pieces, copies=1, spread=spread)
    return result_df.select(
        "doc_id", col("n_units").alias("n_bytes"), "n_removed", "spans", "kept"
    )


def _shard_batches(
    partition: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a sorted partition into single-shard batches of at most ``batch_size`` pieces."""
    for batch in partition:
        shard_starts = np.flatnonzero(
            run_start_mask(batch["shard"].to_numpy())
        ).tolist()
        for shard_start, shard_end in zip(
            shard_starts, [*shard_starts[1:], batch.num_rows]
        ):
            for start in range(shard_start, shard_end, batch_size):
                yield batch[start : min(start + batch_size, shard_end)]
