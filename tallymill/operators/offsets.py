"""Topic offset ranges, used to check the input before a run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length


def offset_ranges(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the offset range and backlog of each partition of the given topics.

    ``latest_offset`` is exclusive: a consumer reading only new records would start there. Offsets
    can have gaps, so records are counted rather than inferred from the range.
    """
    topic_dfs = [
        records.withColumn("topic_name", lit(name)) for name, records in topics.items()
    ]
    by_partition = reduce(DataFrame.unionByName, topic_dfs).groupBy(
        "topic_name", "partition_no"
    )
    return by_partition.agg(
        F.min("record_offset").alias("earliest_offset"),
        (F.max("record_offset") + 1).alias("latest_offset"),
        count("*").alias("record_count"),
        count_if(col("record_value").isNull()).alias("null_values"),
        coalesce(F.sum(octet_length("record_value")), lit(0)).alias("value_bytes"),
        F.max("appended_at").alias("last_appended_at"),
    )
