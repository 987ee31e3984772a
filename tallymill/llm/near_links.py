"""Near-duplicate similarity criteria and pairwise matching within a bounded-size tile."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import Columns, RaggedArray, ragged_ranges, run_start_mask
from tallymill.llm.hashing import mix, split_words, word_hashes
from tallymill.llm.set_sketch import REGISTER, RegisterComparison, sketch_sets

# Keeps the sketch filter's false negative rate below 1e-7 for pairs exactly at the threshold.
_DEVIATIONS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold (``percent``) over shingles of ``shingle_words`` words.

    A pair is a candidate if its sketches match in any of ``bands`` bands of ``band_width``
    registers. The defaults miss three in a million pairs at 80% similarity and a negligible number
    above 85%. A lower ``percent`` requires narrower bands; see :meth:`miss_rate`.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_width: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_width) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("Sizes must be positive, and percent between 1 and 100.")

    def miss_rate(self) -> float:
        """Return the probability that a pair exactly at the threshold has no matching band."""
        return (1 - (self.percent / 100) ** self.band_width) ** self.bands

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the shingle set of a non-blank text. Texts with too few words yield one shingle."""
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Return ``n_shingles``, ``registers`` and ``digest`` for each row's lowercased ``text``."""
        lowercased = [text.lower() for text in batch["text"].to_pylist()]
        shingle_sets = self._hashed_sets(
            RaggedArray.from_binary(pa.array(lowercased, pa.large_binary()))
        )
        registers = sketch_sets(shingle_sets, self.bands * self.band_width)
        return {
            "digest": [hashlib.sha256(text).digest() for text in lowercased],
            "n_shingles": shingle_sets.lengths,
            "registers": [row.tobytes() for row in registers],
        }

    def shingle_hashes(self, batch: pa.RecordBatch) -> Columns:
        """Return the distinct 64-bit shingle ``hashes`` for each row's ``text``."""
        lowercased = pa.array(
            [text.lower() for text in batch["text"].to_pylist()], pa.large_binary()
        )
        hashes, offsets = self._hashed_sets(RaggedArray.from_binary(lowercased))
        return {"hashes": RaggedArray(hashes.view(np.int64), offsets).to_lists()}

    def _hashed_sets(self, texts: RaggedArray) -> RaggedArray:
        words = word_hashes(texts, split_words(texts))
        counts = np.maximum(words.lengths - self.shingle_words + 1, words.lengths > 0)
        starts = ragged_ranges(words.offsets[:-1], counts)
        text_ends = np.repeat(words.offsets[1:], counts)
        hashes = np.zeros(len(text_ends), np.uint64)
        for offset in range(self.shingle_words):
            word_indices = starts.values + offset
            hashes = mix(
                hashes
                + words.values.take(word_indices, mode="clip")
                * (word_indices < text_ends)
            )
        for row in RaggedArray(hashes, starts.offsets).rows():
            row.sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[starts.offsets[:-1][counts > 0]] = True
        distinct_indices = np.flatnonzero(distinct_mask)
        return RaggedArray(
            hashes[distinct_indices], np.searchsorted(distinct_indices, starts.offsets)
        )

    def tile_links(self, tile: pa.Table) -> pa.Table:
        """Merge a tile's groups wherever a probe (``is_guest``) matches a target (``is_host``).

        Sketches filter out most pairs. The rest are verified on their full shingle sets, unless
        their groups are already merged. Return an edge from each merged ``group`` to the smallest
        group ID in its component.
        """
        groups, group_indices = np.unique(tile["group"].to_numpy(), return_inverse=True)
        roots = np.arange(len(groups))
        get_shingles = cache(
            lambda row_idx: self.shingles(tile["text"][row_idx].as_py())
        )
        for left, right in self._likely_pairs(tile):
            min_root, max_root = sorted(
                (roots[group_indices[left]], roots[group_indices[right]])
            )
            if min_root != max_root and self._are_linked(
                get_shingles(left), get_shingles(right)
            ):
                roots[roots == max_root] = min_root
        is_merged = groups != groups[roots]
        return pa.table({"node": groups[is_merged], "other": groups[roots][is_merged]})

    def _are_linked(self, left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def _likely_pairs(self, tile: pa.Table) -> list[list[int]]:
        group, size, is_probe, is_target = (
            tile[name].to_numpy()
            for name in ("group", "n_shingles", "is_guest", "is_host")
        )
        pair_mask = is_probe[:, None] & is_target
        pair_mask = np.triu(pair_mask | pair_mask.T) & (group[:, None] != group)
        pair_mask &= 100 * np.minimum.outer(
            size, size
        ) >= self.percent * np.maximum.outer(size, size)
        pairs = np.argwhere(pair_mask)
        if not len(pairs):
            return []
        registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), REGISTER)
        registers = registers.reshape(len(tile), -1)
        candidate_pairs = []
        for chunk in np.array_split(pairs, len(pairs) // 4096 + 1):
            (left, right), (left_size, right_size) = registers[chunk.T], size[chunk.T]
            num_greater = (left > right).sum(axis=1)
            num_less = (left < right).sum(axis=1)
            num_equal = registers.shape[1] - num_greater - num_less
            left_fraction = left_size / (left_size + right_size)
            comparison = RegisterComparison(
                num_greater, num_less, num_equal, left_fraction
            )
            candidate_pairs += chunk[
                comparison.may_reach(self.percent / 100, _DEVIATIONS)
            ].tolist()
        return candidate_pairs
