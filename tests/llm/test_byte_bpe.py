"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

from __future__ import annotations

import base64
import os
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tallymill.llm.batches import RaggedArray
from tallymill.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from tallymill.llm.queries import VOCABULARY_FILE, read_documents, token_round_trip
from tallymill.llm.rank_queue import NO_RANK, RankQueue
from tests.comparing import assert_rows
from tests.llm.corpus import read_document_rows, words


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_same_ids(ranks: dict[bytes, int], texts: list[str]) -> None:
    actual = Vocabulary(ranks).encode(pa.array(texts).cast(pa.binary()))
    encoding = make_tiktoken_encoding(ranks)
    for text, ids in zip(texts, actual.rows(), strict=True):
        assert ids.tolist() == encoding.encode_ordinary(text), ascii(text[:80])


def test_round_trip_digests_match_tiktoken_and_source_text(spark, corpus, ranks):
    encoding = make_tiktoken_encoding(ranks)
    expected = []
    for doc_id, text in read_document_rows(corpus):
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        digests = (
            sha256(data).hexdigest() for data in (ids.tobytes(), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(token_round_trip(spark, corpus), expected)


@pytest.mark.parametrize("packed", [False, True])
def test_decode_restores_original_text(spark, odd_corpus, ranks, packed):
    vocabulary = Vocabulary(ranks)
    decoded_df = decode(
        encode(read_documents(spark, odd_corpus), vocabulary, packed), vocabulary
    )
    assert_rows(
        decoded_df,
        [
            (doc_id, (text or "").encode())
            for doc_id, text in read_document_rows(odd_corpus)
        ],
    )


def test_very_long_pre_tokens(ranks):
    runs = [unit * 9_001 for unit in ("a", "ab", " ", "\n", "7", "=", "é", "漢")]
    assert_same_ids(ranks, [*runs, "".join(words(5_000, 1)), "", "it's  they'LL \r\n"])


def test_unicode_pre_tokenization_matches_tiktoken(ranks):
    code_points = [cp for cp in range(0x110000) if not 0xD800 <= cp < 0xE000]
    sampled_code_points = [cp for cp in code_points if cp < 0x34000 or cp % 997 == 0]
    snippets = [f"{chr(cp)}'s" for cp in sampled_code_points]
    texts = ["".join(snippets[i : i + 16]) for i in range(0, len(snippets), 16)]
    assert_same_ids(
        ranks, [*texts, *(f"a {chr(cp)} {chr(cp)}b" for cp in range(0x3100))]
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_vocabulary_merges_lowest_rank_then_leftmost(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    ranked_tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 40)
    texts = ["".join(rng.choices("aaaabbb ", k=rng.randrange(60))) for _ in range(200)]
    assert_same_ids({token: rank for rank, token in enumerate(ranked_tokens)}, texts)


def test_rank_queue_pops_lowest_rank_across_levels():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 4096, NO_RANK, 63, 4096]), np.array([0, 9, 2, 3, 4]))
    assert queue.pop()[0] == 63
    queue.push(np.array([0]), np.array([5]))
    popped = [
        (rank, positions.tolist())
        for rank, positions in (queue.pop() for _ in range(3))
    ]
    assert popped == [(0, [5]), (4096, [4, 9]), (299_999, [0])] and not queue


@pytest.mark.parametrize("unknown", [-1, 50_256])
def test_decode_rejects_unknown_token_ids(ranks, unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        Vocabulary(ranks).decode(RaggedArray(np.array([unknown]), np.array([0, 1])))
