"""Persist fitted model arrays in a small Parquet table so later batches are scored consistently.

Each array is stored as one row in NumPy's ``.npy`` format. Pickling is disabled, so loading a model
cannot execute code.
"""

from __future__ import annotations

from io import BytesIO

import numpy as np
from pyspark.sql import SparkSession

from tallymill.errors import JobError
from tallymill.sources.filesystem import escape_glob

_SCHEMA = "name string, content binary"


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Save named arrays to a new directory."""
    rows = []
    for name, array in arrays.items():
        buffer = BytesIO()
        np.save(buffer, array, allow_pickle=False)
        rows.append((name, buffer.getvalue()))
    spark.createDataFrame(rows, _SCHEMA).write.parquet(path)


def load_arrays(spark: SparkSession, path: str, *names: str) -> list[np.ndarray]:
    """Load the named arrays, raising ``JobError`` unless the stored names match exactly."""
    arrays_df = spark.read.schema(_SCHEMA).parquet(escape_glob(path))
    content_by_name = dict(arrays_df.limit(len(names) + 1).collect())
    if content_by_name.keys() != set(names):
        raise JobError(f"{path} holds no saved model of this kind.")
    return [
        np.load(BytesIO(content_by_name[name]), allow_pickle=False) for name in names
    ]
