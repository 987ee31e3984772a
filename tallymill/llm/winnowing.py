"""Winnowing (Schleimer, Wilkerson and Aiken, 2003) over sliding windows of words or bytes.

Each window is anchored at its minimizer: the *seed* (a shorter n-gram inside the window) with the
smallest hash. The choice depends only on the window's content, so identical windows have the same
seed at the same offset. Adjacent windows usually share an anchor, and each such run is a *piece*.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import RaggedArray, offsets_from_lengths, run_start_mask
from tallymill.llm.hashing import ngram_hashes, split_words, word_hashes

_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class ByteUnits:
    """A batch of texts represented as byte sequences."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = self.codes = RaggedArray.from_binary(texts)

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges unchanged, as they are already byte offsets into the batch."""
        return starts, stops

    def joined(self, selection: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Rebuild texts from the selected bytes, given the number selected per text."""
        return RaggedArray(
            self.texts.values[selection], offsets_from_lengths(lengths)
        ).to_binary()

    @staticmethod
    def canonical(content: bytes) -> bytes:
        """Return the content unchanged, as byte sequences need no normalization."""
        return content


class WordUnits:
    """A batch of texts represented as word sequences, ignoring whitespace differences."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = RaggedArray.from_binary(texts)
        self._words = split_words(self.texts)
        self.codes = word_hashes(self.texts, self._words)

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to byte offsets into the batch."""
        return self._words.starts[starts], self._words.ends[stops - 1]

    def joined(self, selection: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Rebuild space-separated texts from the selected words, given the number per text."""
        words = extract_byte_ranges(
            self.texts, self._words.starts[selection], self._words.ends[selection]
        )
        space = pa.scalar(b" ", words.type)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets_from_lengths(lengths), words), space
        )

    @staticmethod
    def canonical(content: bytes) -> bytes:
        """Normalize whitespace so that spans with the same words compare equal."""
        return b" ".join(content.split())


class Pieces(NamedTuple):
    """Runs of windows that begin in ``[start, stop)`` of text ``row`` and share an ``anchor``.

    Positions are unit offsets from the start of the batch. ``seed`` is the hash at the anchor.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    seed: np.ndarray

    def take(self, selection: np.ndarray) -> Pieces:
        """Select pieces by boolean mask or index array."""
        return Pieces(*(column[selection] for column in self))


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` units, anchored at seeds of ``seed_length`` units."""

    units: type[ByteUnits | WordUnits]
    length: int
    seed_length: int

    def __post_init__(self) -> None:
        if not 0 < self.seed_length < self.length:
            raise ValueError("A seed must be shorter than a window, and not empty.")

    def pieces(self, codes: RaggedArray) -> Pieces:
        """Group the windows of every text into pieces, in batch order."""
        num_windows = max(0, len(codes.values) - self.length + 1)
        chunk_offsets = range(0, num_windows or 1, _WINDOWS_PER_CHUNK)
        chunk_anchors = [
            self._anchors(codes.values, offset) for offset in chunk_offsets
        ]
        start, anchor, seed = map(np.concatenate, zip(*chunk_anchors))
        start, anchor, seed = (
            column[run_start_mask(anchor)] for column in (start, anchor, seed)
        )
        # The batch was winnowed as one sequence, so drop windows that cross text boundaries.
        row = np.searchsorted(codes.offsets, anchor, "right") - 1
        stop = np.minimum(
            np.append(start, num_windows)[1:], codes.offsets[row + 1] - self.length + 1
        )
        start = np.maximum(start, codes.offsets[row])
        return Pieces(row, start, stop, anchor, seed.view(np.int64)).take(start < stop)

    def _anchors(
        self, codes: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunk = codes[offset : offset + _WINDOWS_PER_CHUNK + self.length - 1]
        seeds = ngram_hashes(chunk, self.seed_length)
        minimizers = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
        seeds_per_window = self.length - self.seed_length + 1
        covered = 1
        while covered < seeds_per_window:
            step = min(covered, seeds_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        starts = np.flatnonzero(run_start_mask(minimizers))
        anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        return offset + starts, offset + anchors, seeds[anchors]


def extract_byte_ranges(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges from a batch. The ranges must be ascending and disjoint."""
    bounds = np.append(np.column_stack([starts, ends]), len(texts.values))
    return (
        RaggedArray(texts.values, bounds).to_binary().take(2 * np.arange(len(starts)))
    )
