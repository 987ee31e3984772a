"""Idempotent writes to partitioned directories that any Parquet reader can open."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallymill.sources import filesystem
from tallymill.sources.literals import create_literal_df


def partition_overwrite_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_cols)


@dataclass(frozen=True)
class BatchLog:
    """A streaming sink that writes each micro-batch to its own ``batch_no=<n>`` partition.

    Spark's file sink only supports append mode; this gives other output modes the same exactly-once
    guarantee. Batch IDs come from the stream's checkpoint, so a new checkpoint needs a new log.
    """

    spark: SparkSession
    root: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. A replayed batch overwrites its previous attempt."""
        batch_df = df.select(*self._columns(), lit(batch_id).alias("batch_no"))
        partition_overwrite_writer(batch_df, "batch_no").parquet(self.root)

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        if not filesystem.exists(self.spark, self.root):
            return create_literal_df(self.spark, [], self.schema)
        log_df = self.spark.read.schema(self.schema).parquet(
            filesystem.escape_glob(self.root)
        )
        return log_df.select(*self._columns())

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
