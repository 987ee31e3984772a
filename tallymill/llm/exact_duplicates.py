"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, and each chunk is identified by a short hash. The
distinct chunks are shuffled once to verify that there are no hash collisions. Each text is then
represented by its *recipe*, the ordered list of its chunk hashes. A recipe is about 1% of the size
of its text, and two recipes are equal if and only if their texts are.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallymill.llm.batches import Columns, RaggedArray, map_texts
from tallymill.llm.frames import (
    IDENTITY_COLUMNS,
    texts_with_identity,
    filter_kept_documents,
    checkpoint_and_cleanup,
    text_bytes,
)
from tallymill.llm.hashing import GOLDEN_RATIO_64, sliding_uint64

_WINDOW_BYTES = 8


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings. About one in ``spacing`` 8-byte windows ends a chunk, subject to size limits.

    ``name_bytes`` is the digest size of the chunk hash. It is doubled until there are no hash
    collisions.
    """

    spacing: int = 2048
    smallest: int = 256
    largest: int = 16384
    name_bytes: int = 16

    def __post_init__(self) -> None:
        if (
            not _WINDOW_BYTES <= self.smallest <= self.largest
            or min(self.spacing, self.name_bytes) < 1
        ):
            raise ValueError(
                f"Sizes must be positive, with {_WINDOW_BYTES} <= smallest <= largest."
            )

    def cut(self, texts: pa.Array) -> list[list[bytes]]:
        """Lowercase A-Z and split each text into chunks. An empty text produces no chunks."""
        values, offsets = RaggedArray.from_binary(texts)
        content = values.tobytes().lower()
        text_offsets = offsets.tolist()
        window_hashes = (
            sliding_uint64(np.frombuffer(content, np.uint8)) * GOLDEN_RATIO_64
        )
        boundary_windows = np.flatnonzero(
            window_hashes >= np.uint64(2**64 - 2**64 // self.spacing)
        )
        boundaries = [
            *(boundary_windows + _WINDOW_BYTES).tolist(),
            len(content) + self.smallest,
        ]
        chunked_texts = []
        for start, stop in zip(text_offsets, text_offsets[1:]):
            chunks = []
            while start < stop:
                next_boundary = boundaries[
                    bisect_left(boundaries, start + self.smallest)
                ]
                end = min(next_boundary, start + self.largest, stop)
                chunks.append(content[start:end])
                start = end
            chunked_texts.append(chunks)
        return chunked_texts

    def name(self, chunk: bytes) -> bytes:
        """Return the BLAKE2b digest that identifies a chunk."""
        return hashlib.blake2b(chunk, digest_size=self.name_bytes).digest()


def build_chunk_store(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each distinct ``chunk`` and its hash (``name``), deduplicating map-side before the shuffle."""

    def hash_chunks(batch: pa.RecordBatch) -> Columns:
        chunks = [
            chunk
            for text_chunks in chunking.cut(batch["text"])
            for chunk in text_chunks
        ]
        return {"name": list(map(chunking.name, chunks)), "chunk": chunks}

    chunks_df = map_texts(
        docs.select(text_bytes()), hash_chunks, "name binary, chunk binary"
    )
    return chunks_df.distinct()


def resolve_chunk_collisions(
    docs: DataFrame, chunking: ChunkingConfig
) -> ChunkingConfig:
    """Return the chunking config with a digest size large enough to avoid collisions in ``docs``."""
    while (
        build_chunk_store(docs, chunking)
        .groupBy("name")
        .count()
        .filter("count > 1")
        .count()
    ):
        chunking = replace(chunking, name_bytes=2 * chunking.name_bytes)
    return chunking


def build_chunk_recipes(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, the identity columns, ``recipe`` and ``text_sha256`` for each row."""

    def compute_recipes(batch: pa.RecordBatch) -> Columns:
        chunked_texts = chunking.cut(batch["text"])
        return {
            "recipe": [
                b"".join(map(chunking.name, chunks)) for chunks in chunked_texts
            ],
            "text_sha256": [
                hashlib.sha256(b"".join(chunks)).hexdigest() for chunks in chunked_texts
            ],
        }

    schema = "doc_id long, id long, tag long, recipe binary, text_sha256 string"
    return map_texts(texts_with_identity(docs), compute_recipes, schema)


def exact_duplicate_groups(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they match after lowercasing A-Z; null is treated as empty. Each group
    keeps the row with the largest ``doc_id``, and only one row on a tie. A null ``doc_id`` has the
    lowest priority. ``text_sha256`` is the digest of the lowercased text.
    """
    return _dedup_decisions(docs, chunking).drop(*IDENTITY_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicate_groups`, with all their original columns."""
    return filter_kept_documents(docs, _dedup_decisions(docs, chunking))


def _dedup_decisions(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    recipes_df = build_chunk_recipes(docs, resolve_chunk_collisions(docs, chunking))
    indexed_df = checkpoint_and_cleanup(
        recipes_df.withColumn("row_no", monotonically_increasing_id())
    )
    row_key = struct("doc_id", "tag", "row_no")
    groups_df = indexed_df.groupBy("recipe").agg(
        F.max(row_key).alias("keeper"), count("*").alias("size")
    )
    # Checkpoint so both sides of the join are fresh shuffles, letting Spark split skewed recipe keys.
    duplicate_groups_df = checkpoint_and_cleanup(groups_df.filter(col("size") > 1))
    canonical_key = coalesce("keeper", row_key)
    return indexed_df.join(duplicate_groups_df.hint("merge"), "recipe", "left").select(
        "doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical_key["row_no"] == col("row_no")).alias("kept"),
        "text_sha256",
        *IDENTITY_COLUMNS,
    )
