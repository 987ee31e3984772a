"""Pure-Python reference implementations of the library's text rules that SQL cannot verify."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from tallymill.plans.sql_parts import STOP_WORDS

_WHITE_SPACE = " \t\n\v\f\r"
_UINT32_MASK = 0xFFFFFFFF


def random_texts(
    fragments: Sequence[str], count: int, max_fragments: int, seed: int = 1
) -> list[str]:
    """Generate reproducible random strings of up to ``max_fragments`` fragments each."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def words(text: str) -> list[str]:
    """Normalize and split text into words as the word count does."""
    return "".join(
        c for c in text.lower() if "a" <= c <= "z" or c in _WHITE_SPACE
    ).split()


def tokens(text: str) -> list[str]:
    """Tokenize text and remove stop words as the classifier does."""
    raw_tokens = re.split(f"[{_WHITE_SPACE}]", text.lower())
    while text and raw_tokens and not raw_tokens[-1]:
        raw_tokens.pop()
    return [token for token in raw_tokens if token not in STOP_WORDS]


def _rotate_left(value: int, shift: int) -> int:
    return (value << shift | value >> 32 - shift) & _UINT32_MASK


def bucket(token: str, num_buckets: int = 1000) -> int:
    """Return a token's bucket index using signed 32-bit MurmurHash3 with seed 42."""
    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        mixed = _rotate_left(
            int.from_bytes(block, "little") * 0xCC9E2D51 & _UINT32_MASK, 15
        )
        state ^= mixed * 0x1B873593 & _UINT32_MASK
        if len(block) == 4:
            state = (_rotate_left(state, 13) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _UINT32_MASK
    state ^= state >> 16
    return (state - (state >> 31 << 32)) % num_buckets
