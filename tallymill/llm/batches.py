"""Shared helpers for processing Arrow batches of text as flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text and are fastest when they fit in cache.
SLICE_BYTES = 1 << 20

# Spark defaults to 64 MiB, but several copies of each batch are held off-heap and in the worker.
ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


class RaggedArray(NamedTuple):
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes in an Arrow binary or string array."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, array: pa.Array) -> RaggedArray:
        """Create a ragged array from a numeric Arrow list array. Null lists become empty rows."""
        lengths = pc.list_value_length(array).fill_null(0).to_numpy()
        return cls(array.flatten().to_numpy(), offsets_from_lengths(lengths))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Return the sum of each row."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        bounds = self.offsets.tolist()
        return [self.values[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.offsets * self.values.itemsize
        values = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> RaggedArray:
    """Build one row of consecutive integers for each start and length."""
    offsets = offsets_from_lengths(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def bounded_slices(column: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of up to ``max_size`` bytes or list elements, or a single oversized row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    offsets = offsets_from_lengths(length_fn(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``max_bytes`` of text each."""
    for batch in batches:
        for row_slice in bounded_slices(batch[column], max_bytes):
            yield batch[row_slice]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The setting is not restored, because Spark reads it only when the caller executes the query.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name, casting them to ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to size-limited batches. Columns in ``schema`` that it omits pass through."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, max_bytes, column):
            yield {**dict(zip(batch.schema.names, batch.columns)), **func(batch)}

    return map_arrow_partitions(df, process_partition, schema)
