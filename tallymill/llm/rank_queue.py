"""Byte-pair merging using a bucket queue, indexed by merge rank with a hierarchical bitmap.

A batch's pre-tokens are stored in one linked list of symbols. Each mergeable adjacent pair is
queued in the bucket for its rank, and find-first-set on the bitmap locates the lowest bucket. All
its pairs merge in one vectorised step. Deletion is lazy, so no search is needed: stale pairs are
skipped when their bucket is popped. The cost is linear in the number of bytes, regardless of the
length of any single pre-token.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallymill.llm.batches import RaggedArray, run_start_mask

NO_RANK = -1

_WORD_BITS = 64


class RankQueue:
    """Bucket queue of positions by rank. Each upper-level bit flags a non-zero word one level down."""

    def __init__(self, size: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, skipping ``NO_RANK`` entries."""
        order = np.argsort(ranks)[np.count_nonzero(ranks == NO_RANK) :]
        ranks, positions = ranks[order], positions[order]
        run_starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest bucket and return its rank and its positions in ascending order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                return


PairRanks = Callable[[np.ndarray, np.ndarray], np.ndarray]


def merge_symbols(
    pre_tokens: RaggedArray, pair_ranks: PairRanks, rank_count: int
) -> RaggedArray:
    """Merge each row's tokens, lowest rank first and then leftmost, until no pair is mergeable.

    ``pair_ranks`` returns a pair's merged token ID, which is also its rank, or ``NO_RANK``.
    """
    symbols = _SymbolList(pre_tokens, pair_ranks, rank_count)
    while symbols.queue:
        symbols.merge(*symbols.queue.pop())
    return symbols.rows()


class _SymbolList:
    """A doubly linked list of tokens, with an unmergeable sentinel terminating each pre-token."""

    def __init__(
        self, pre_tokens: RaggedArray, pair_ranks: PairRanks, rank_count: int
    ) -> None:
        self._pair_ranks = pair_ranks
        self._fence = rank_count
        self._fences = pre_tokens.offsets + np.arange(len(pre_tokens.offsets))
        self._token = np.insert(
            pre_tokens.values.astype(np.int32), pre_tokens.offsets, self._fence
        )
        positions = np.arange(len(self._token), dtype=np.int32)
        self._previous = positions - 1
        self._next = positions + 1
        self._rank = np.full(len(positions), NO_RANK, np.int32)
        self.queue = RankQueue(rank_count)
        self._enqueue(positions[:-1], pair_ranks(self._token[:-1], self._token[1:]))

    def merge(self, rank: int, positions: np.ndarray) -> None:
        left = self._without_overlaps(positions[self._rank[positions] == rank])
        if not len(left):
            return
        right = self._next[left]
        before, after = self._previous[left], self._next[right]
        # When two merges are adjacent, the first one's merged token is the second's predecessor.
        adjacent = np.flatnonzero(after[:-1] == left[1:]) + 1
        before[adjacent] = left[adjacent - 1]
        token_before = self._token[before]
        merged = np.full(len(left), rank)
        token_before[adjacent] = rank
        rank_before = self._pair_ranks(token_before, merged)
        rank_after = self._pair_ranks(merged, self._token[after])
        is_deferred = self._must_wait(left, rank, rank_before, rank_after)
        if is_deferred.any():
            self.queue.push(np.full(len(positions), rank), positions)
            left, right, before, after, rank_before, rank_after = (
                values[~is_deferred]
                for values in (left, right, before, after, rank_before, rank_after)
            )
        self._token[left], self._token[right], self._rank[right] = (
            rank,
            self._fence,
            NO_RANK,
        )
        self._next[left], self._previous[after] = after, left
        self._enqueue(left, rank_after)
        self._enqueue(before, rank_before)

    def rows(self) -> RaggedArray:
        token_positions = np.flatnonzero(self._token != self._fence)
        return RaggedArray(
            self._token[token_positions], np.searchsorted(token_positions, self._fences)
        )

    def _enqueue(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank[positions] = ranks
        self.queue.push(ranks, positions)

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, in each chain of overlapping pairs (e.g. ``aaaa``)."""
        overlaps = self._next[left[:-1]] == left[1:]
        if not overlaps.any():
            return left
        index = np.arange(len(left))
        chain_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return left[(index - chain_start) % 2 == 0]

    def _must_wait(
        self, left: np.ndarray, rank: int, *new_ranks: np.ndarray
    ) -> np.ndarray:
        """Flag merges to defer because an earlier one in their pre-token creates a lower-rank pair."""
        rank_matrix = np.array(new_ranks)
        creates_lower_rank = ((rank_matrix != NO_RANK) & (rank_matrix < rank)).any(
            axis=0
        )
        if not creates_lower_rank.any():
            return creates_lower_rank
        pre_token_ids = np.searchsorted(self._fences, left)
        last_blocked_id = np.maximum.accumulate(
            np.where(creates_lower_rank, pre_token_ids, -1)
        )
        return np.append(False, last_blocked_id[:-1] == pre_token_ids[1:])
