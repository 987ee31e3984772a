"""Vectorized word splitting and 64-bit hashing of words and n-grams over a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallymill.llm.batches import RaggedArray, ragged_ranges, run_start_mask

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """The byte range of every word in a batch, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_words(texts: RaggedArray) -> WordSpans:
    """Split texts into word spans on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    is_word_byte = (texts.values != 0x20) & (
        (texts.values < 0x09) | (texts.values > 0x0D)
    )
    is_boundary = np.ones(len(is_word_byte) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: RaggedArray, words: WordSpans) -> RaggedArray:
    """Hash every word in each text, using all of the word's bytes."""
    lengths = words.ends - words.starts
    blocks = ragged_ranges(0, (lengths + 7) // 8)
    word_idx = blocks.owners()
    byte_offsets = blocks.values * 8
    content = sliding_uint64(texts.values)[words.starts[word_idx] + byte_offsets]
    remaining = lengths[word_idx] - byte_offsets
    content &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    prefix_sums = np.cumsum(mix(content + remaining.view(np.uint64) * GOLDEN_RATIO_64))[
        blocks.offsets[1:] - 1
    ]
    return RaggedArray(np.diff(prefix_sums, prepend=np.uint64(0)), words.offsets)


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes or word hashes, in about log2(ngram_size) passes."""
    if values.dtype == np.uint8 and ngram_size >= 8:
        hashes = sliding_uint64(values)[:-7].copy()
        window_size = 8
    else:
        hashes, window_size = values.astype(np.uint64), 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = mix(hashes[:-step]) + hashes[step:]
        window_size += step
    return mix(hashes)


def hash_to_buckets(codes: np.ndarray, feature_type: int, bits: int) -> np.ndarray:
    """Hash each code to one of ``2**bits`` buckets, using a separate mapping per ``feature_type``."""
    multiplier = mix(
        np.array([feature_type + 1], np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)
    hashed = (codes.astype(np.uint64) + np.uint64(1)) * multiplier
    return (hashed >> np.uint64(64 - bits)).view(np.int64)


def count_buckets(
    row_indices: np.ndarray, buckets: np.ndarray, row_count: int, bits: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct buckets in ascending order, along with their per-row counts."""
    keys = (row_indices << bits | buckets).astype(
        np.uint32 if row_count << bits < 2**32 else np.int64
    )
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[run_starts].astype(np.int64)
    offsets = np.searchsorted(distinct_keys, np.arange(row_count + 1) << bits)
    return RaggedArray(distinct_keys & ((1 << bits) - 1), offsets), np.diff(
        run_starts, append=len(keys)
    )
