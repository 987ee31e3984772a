"""Spark pipeline that shards, matches and removes repeated windows.

1. Documents are joined on their winnowed seeds. A piece with a unique seed cannot contain a
   repeated window, so its text is not sent to any shard.
2. The remaining pieces, the *candidates*, are partitioned by seed into shards of bounded size.
   Pieces with a hot (``crowded``) seed are split into single windows and partitioned by content.
3. A matcher scans each shard and returns the windows to keep (the *cleared* windows). Excess copies
   of a piece can never be cleared, so tasks drop them before the shuffle to limit skew.
4. Candidate windows that were not cleared are removed from their texts.

Steps 2 and 4 reuse the same shuffle of the documents, so full texts are shuffled only once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from tallymill.llm.batches import (
    Columns,
    RaggedArray,
    map_arrow_partitions,
    map_texts,
    ragged_ranges,
    run_start_mask,
    slice_text_batches,
)
from tallymill.llm.frames import (
    IDENTITY_COLUMNS,
    texts_with_identity,
    checkpoint_and_cleanup,
)
from tallymill.llm.winnowing import Pieces, Windows

# ``start`` is the piece's unit offset in its document; ``lead`` counts the units before its anchor.
PIECE_SCHEMA = "key long, id long, tag long, start int, lead int, content binary"
# Each row covers a document's windows whose start offsets are in ``[start, stop)``.
CLEARED_SCHEMA = "id long, tag long, start long, stop long"

_MAX_TRACKED_PIECES = 100_000


@dataclass(frozen=True)
class ShardingConfig:
    """Targets ``shard_pieces`` pieces per shard; seeds in more than ``crowded`` pieces are split."""

    shard_pieces: int = 4096
    crowded: int = 2048

    def __post_init__(self) -> None:
        if min(self.shard_pieces, self.crowded) < 1:
            raise ValueError("Both sizes must be positive.")


class DuplicateLimiter:
    """Keeps the first ``copies`` occurrences of each value. A cache reset only lets more through."""

    def __init__(self, copies: int) -> None:
        self._copies = copies
        self._seen: dict[bytes, int] = {}

    def passes(self, contents: list[bytes]) -> np.ndarray:
        """Count each value and return a mask of the occurrences within the copy limit."""
        seen, counts = self._seen, []
        if len(seen) > _MAX_TRACKED_PIECES:
            seen.clear()
        for content in contents:
            seen[content] = count = seen.get(content, 0) + 1
            counts.append(count)
        return np.array(counts, np.int64) <= self._copies


def cleared_ranges(
    pieces: pa.RecordBatch, piece_idx: np.ndarray, window_idx: np.ndarray
) -> Columns:
    """Build a matcher's output ranges from sorted piece indices and their cleared window indices."""
    run_starts = np.flatnonzero(
        run_start_mask(piece_idx)
        | run_start_mask(window_idx - np.arange(len(window_idx)))
    )
    run_pieces = pieces.select([*IDENTITY_COLUMNS, "start"]).take(piece_idx[run_starts])
    start = run_pieces["start"].to_numpy() + window_idx[run_starts]
    stop = start + np.diff(run_starts, append=len(piece_idx))
    return {
        "id": run_pieces["id"],
        "tag": run_pieces["tag"],
        "start": start,
        "stop": stop,
    }


def remove_repeats(
    docs: DataFrame,
    windows: Windows,
    matcher: Callable[[DataFrame], DataFrame],
    copies: int,
    spread: ShardingConfig,
) -> DataFrame:
    """Return ``doc_id``, ``n_units``, ``n_removed``, removed ``spans`` and ``kept`` bytes per row.

    ``matcher`` maps pieces with a ``shard`` column to cleared ranges. All occurrences of a window
    go to the same shard, though any after the first ``copies`` may be dropped.
    """
    texts_df = texts_with_identity(docs)
    candidates_df, piece_count = _find_candidate_pieces(
        texts_df, windows, spread.crowded
    )
    candidates_df = candidates_df.hint("merge")
    candidate_texts_df = texts_df.join(
        candidates_df, IDENTITY_COLUMNS
    ).sortWithinPartitions(*IDENTITY_COLUMNS)
    pieces_df = map_arrow_partitions(
        candidate_texts_df,
        lambda partition: _extract_pieces(partition, windows, copies),
        PIECE_SCHEMA,
    )
    shard = pmod(xxhash64("key"), lit(piece_count // spread.shard_pieces + 1))
    cleared_df = (
        matcher(pieces_df.withColumn("shard", shard).drop("key"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_list("start").alias("starts"), collect_list("stop").alias("stops"))
    )
    return map_texts(
        texts_df.join(candidates_df, IDENTITY_COLUMNS, "left").join(
            cleared_df.hint("merge"), IDENTITY_COLUMNS, "left"
        ),
        lambda batch: _remove_uncleared(batch, windows),
        "doc_id long, n_units long, n_removed long, spans array<struct<start: long, stop: long>>,"
        " kept binary",
    )


def _find_candidate_pieces(
    texts_df: DataFrame, windows: Windows, hot_threshold: int
) -> tuple[DataFrame, int]:
    """Return each document's ``shared`` and ``crowded`` piece indices, and the total candidate count."""

    def extract_seeds(batch: pa.RecordBatch) -> Columns:
        pieces = windows.pieces(windows.units(batch["text"]).codes)
        return {
            "seeds": RaggedArray(
                pieces.seed, _row_offsets(pieces.row, batch)
            ).to_lists()
        }

    seeds_df = map_texts(
        texts_df, extract_seeds, "id long, tag long, seeds array<long>"
    )
    seeds_df = checkpoint_and_cleanup(
        seeds_df.withColumn("row_no", monotonically_increasing_id())
    )
    anchors_df = seeds_df.select("row_no", posexplode("seeds").alias("piece", "seed"))
    counts_df = checkpoint_and_cleanup(
        anchors_df.groupBy("seed").count().filter("count > 1")
    )
    is_hot = col("count") > hot_threshold
    piece_lists_df = (
        anchors_df.join(counts_df.hint("merge"), "seed")
        .groupBy("row_no")
        .agg(
            sort_array(collect_list(when(~is_hot, col("piece")))).alias("shared"),
            sort_array(collect_list(when(is_hot, col("piece")))).alias("crowded"),
        )
    )
    candidates_df = piece_lists_df.join(
        seeds_df.drop("seeds").hint("merge"), "row_no"
    ).drop("row_no")
    return (
        checkpoint_and_cleanup(candidates_df.dropDuplicates(IDENTITY_COLUMNS)),
        counts_df.agg(F.sum("count")).first()[0] or 0,
    )


def _row_offsets(row_indices: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return np.searchsorted(row_indices, np.arange(batch.num_rows + 1))


def _to_batch_indices(index_lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert document-relative indices to batch-relative indices."""
    indices = RaggedArray.from_lists(index_lists)
    return offsets[indices.owners()] + indices.values


def _take_listed_pieces(pieces: Pieces, batch: pa.RecordBatch, column: str) -> Pieces:
    return pieces.take(
        _to_batch_indices(batch[column], _row_offsets(pieces.row, batch))
    )


def _extract_pieces(
    partition: Iterable[pa.RecordBatch], windows: Windows, copies: int
) -> Iterator[Columns]:
    """Yield the candidate pieces from a partition of documents sorted in corpus order."""
    shared_limiter = DuplicateLimiter(copies)
    hot_limiter = DuplicateLimiter(copies)
    window_limiter = DuplicateLimiter(copies)
    for batch in slice_text_batches(partition):
        extractor = _PieceExtractor(batch, windows)
        for pieces, contents in extractor.cut(
            extractor.listed("shared"), shared_limiter
        ):
            yield extractor.rows(pieces, contents, pieces.seed)
        for hot_pieces, _ in extractor.cut(extractor.listed("crowded"), hot_limiter):
            starts = ragged_ranges(hot_pieces.start, hot_pieces.stop - hot_pieces.start)
            single_windows = hot_pieces.take(starts.owners())
            single_windows = single_windows._replace(
                start=starts.values, stop=starts.values + 1
            )
            for pieces, contents in extractor.cut(single_windows, window_limiter):
                keys = [
                    zlib.crc32(windows.units.canonical(content)) for content in contents
                ]
                yield extractor.rows(pieces, contents, np.array(keys, np.int64))


class _PieceExtractor:
    """Extracts pieces from the texts in one batch."""

    def __init__(self, batch: pa.RecordBatch, windows: Windows) -> None:
        self._batch, self._length = batch, windows.length
        self._units = windows.units(batch["text"])
        self._pieces = windows.pieces(self._units.codes)
        self._bytes = self._units.texts.values.tobytes()

    def listed(self, column: str) -> Pieces:
        return _take_listed_pieces(self._pieces, self._batch, column)

    def cut(
        self, pieces: Pieces, limiter: DuplicateLimiter
    ) -> Iterator[tuple[Pieces, list[bytes]]]:
        for offset in range(0, len(pieces.row), _MAX_TRACKED_PIECES):
            chunk = pieces.take(slice(offset, offset + _MAX_TRACKED_PIECES))
            starts, ends = self._units.byte_ranges(
                chunk.start, chunk.stop + self._length - 1
            )
            contents = [
                self._bytes[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            keep_mask = limiter.passes(contents)
            yield chunk.take(keep_mask), list(compress(contents, keep_mask.tolist()))

    def rows(self, pieces: Pieces, contents: list[bytes], keys: np.ndarray) -> Columns:
        return {
            "key": keys,
            **{name: self._batch[name].take(pieces.row) for name in IDENTITY_COLUMNS},
            "start": pieces.start - self._units.codes.offsets[pieces.row],
            "lead": pieces.anchor - pieces.start,
            "content": pa.array(contents, pa.binary()),
        }


def _interval_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size``, true where cumulative starts outnumber cumulative stops."""
    deltas = np.zeros(size + 1, np.int8)
    np.add.at(deltas, starts, np.int8(1))
    np.add.at(deltas, stops, np.int8(-1))
    return np.cumsum(deltas[:-1], dtype=np.int8) > 0


def _remove_uncleared(batch: pa.RecordBatch, windows: Windows) -> Columns:
    units = windows.units(batch["text"])
    offsets = units.codes.offsets
    size = len(units.codes.values)
    pieces = windows.pieces(units.codes)
    shared_pieces = _take_listed_pieces(pieces, batch, "shared")
    hot_pieces = _take_listed_pieces(pieces, batch, "crowded")
    is_repeated = _interval_mask(
        size,
        np.concatenate(
            [
                shared_pieces.start,
                hot_pieces.start,
                _to_batch_indices(batch["stops"], offsets),
            ]
        ),
        np.concatenate(
            [
                shared_pieces.stop,
                hot_pieces.stop,
                _to_batch_indices(batch["starts"], offsets),
            ]
        ),
    )
    edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    start = edges[::2]
    stop = edges[1::2] + windows.length - 1
    row = np.searchsorted(offsets, start, "right") - 1
    # Merge adjacent or overlapping runs of windows within a document into one maximal span.
    is_span_start = run_start_mask(row) | (start > np.roll(stop, 1))
    row = row[is_span_start]
    start = start[is_span_start]
    stop = stop[np.roll(is_span_start, -1)]
    span_offsets = _row_offsets(row, batch)
    n_removed = RaggedArray(stop - start, span_offsets).sums(np.int64)
    bounds = [start - offsets[row], stop - offsets[row]]
    spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
    return {
        "n_units": units.codes.lengths,
        "n_removed": n_removed,
        "spans": pa.LargeListArray.from_arrays(span_offsets, spans),
        "kept": units.joined(
            ~_interval_mask(size, start, stop), units.codes.lengths - n_removed
        ),
    }
