"""Byte-level BPE encoding and decoding using a ranked vocabulary, as in ``.tiktoken`` files.

Each task splits its texts into pre-tokens, applies BPE merges once per distinct pre-token
(:mod:`tallymill.llm.rank_queue`) and maps the tokens back to their texts. No shuffle is required.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.batches import (
    ARROW_BATCH_BYTES,
    Columns,
    RaggedArray,
    map_texts,
    offsets_from_lengths,
)
from tallymill.llm.frames import doc_id, text_bytes
from tallymill.llm.rank_queue import NO_RANK, merge_symbols
from tallymill.sources.filesystem import read_text_file

# Pre-tokenization pattern used by the GPT-2 family of byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex package recognizes them, but
# tiktoken does not yet, and splits them as symbols.
_NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER = re.compile(
    "["
    + re.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CHARACTERS)
    + "]"
)

# More text per merge queue means more repeated pre-tokens and fuller buckets. Leave headroom to
# process each Arrow batch whole, even though its last row pushes it over the size limit.
_BATCH_BYTES = ARROW_BATCH_BYTES * 5 // 4
_PACKED_ID = np.dtype("<u4")


class Vocabulary:
    """Ranked BPE vocabulary. A token's rank is its id, and lower-ranked merges are applied first."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._pattern = regex.compile(pattern)
        self._size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self._size)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (2**63 - 1, NO_RANK)], np.int64
        ).T.copy()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each binary text as token ids. Invalid UTF-8 is replaced with U+FFFD."""
        split_texts = [
            pa.array(self._split(text.as_py()), pa.string()) for text in texts
        ]
        pre_tokens = pa.concat_arrays(split_texts).dictionary_encode()
        encoded = self._encode_distinct(pre_tokens.dictionary.cast(pa.large_binary()))
        ids, offsets = RaggedArray.from_lists(encoded.take(pre_tokens.indices))
        return RaggedArray(
            ids, offsets[offsets_from_lengths([len(pieces) for pieces in split_texts])]
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        in_range = (
            not len(ids.values)
            or 0 <= ids.values.min() <= ids.values.max() < self._size
        )
        tokens = self._tokens.take(ids.values) if in_range else None
        if tokens is None or tokens.null_count:
            raise ValueError("An id is not in the vocabulary.")
        content, offsets = RaggedArray.from_binary(tokens)
        return RaggedArray(content, offsets[ids.offsets])

    def _split(self, content: bytes) -> list[str]:
        text = content.decode(errors="replace")
        if text.isascii() or not _NEWER.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(_NEWER.sub("\N{REPLACEMENT CHARACTER}", text))
        return [text[match.start() : match.end()] for match in matches]

    def _encode_distinct(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as a list of ids. Pre-tokens already in the vocabulary are not split."""
        vocab_ids = pc.index_in(pre_tokens, self._tokens).fill_null(NO_RANK).to_numpy()
        content = RaggedArray.from_binary(pre_tokens)
        in_vocab = vocab_ids != NO_RANK
        symbols = self._byte_ids[content.values]
        keep_mask = np.repeat(~in_vocab, content.lengths)
        starts = content.offsets[:-1][in_vocab]
        symbols[starts], keep_mask[starts] = vocab_ids[in_vocab], True
        pieces = RaggedArray(
            symbols[keep_mask],
            offsets_from_lengths(np.where(in_vocab, 1, content.lengths)),
        )
        return merge_symbols(pieces, self._pair_ranks, self._size).to_lists()

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], NO_RANK
        )


def load_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a vocabulary (one Base64 token and rank per line) from any Spark-accessible file system."""
    lines = (
        line.split()
        for line in read_text_file(spark, path).splitlines()
        if line.strip()
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row, without special tokens.

    ``token_ids`` is an array or, if ``packed``, a binary of little-endian uint32 values, the format
    training data loaders read. Null or empty texts have no tokens. Rows are encoded independently.
    """
    return _tokenize(docs, vocabulary, packed, and_decode=False)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Like :func:`encode`, but also decode the ids to a binary ``decoded`` column in the same pass."""
    return _tokenize(docs, vocabulary, packed, and_decode=True)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode array or packed ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null ``token_ids`` decode to empty bytes. An out-of-vocabulary id fails the job.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        if pa.types.is_nested(batch["token_ids"].type):
            ids = RaggedArray.from_lists(batch["token_ids"])
        else:
            content, offsets = RaggedArray.from_binary(
                batch["token_ids"].fill_null(b"")
            )
            ids = RaggedArray(content.view(_PACKED_ID), offsets // _PACKED_ID.itemsize)
        return {"decoded": vocabulary.decode(ids).to_binary()}

    tokens_df = encoded_df.select(doc_id(), "token_ids")
    return map_texts(
        tokens_df, decode_batch, "doc_id long, decoded binary", column="token_ids"
    )


def _tokenize(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool, and_decode: bool
) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids = vocabulary.encode(batch["text"])
        uint32_ids = RaggedArray(ids.values.astype(_PACKED_ID), ids.offsets)
        return {
            "n_tokens": ids.lengths,
            "token_ids": uint32_ids.to_binary() if packed else ids.to_lists(),
            "decoded": vocabulary.decode(ids).to_binary() if and_decode else None,
        }

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    if and_decode:
        schema += ", decoded binary"
    return map_texts(
        docs.select(doc_id(), text_bytes()), tokenize_batch, schema, _BATCH_BYTES
    )
