"""Offset ranges for the three topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.offsets import offset_ranges
from tallymill.sources.tables import TOPIC_TABLES, read_table


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest offset, latest offset and backlog size for each topic partition."""
    return offset_ranges(
        {name: read_table(spark, data_dir, name) for name in TOPIC_TABLES}
    )


TOPIC_OFFSET_RANGES_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS topic_name, partition_no, min(record_offset) AS earliest_offset,
       max(record_offset) + 1 AS latest_offset, count(*) AS record_count,
       count(*) - count(record_value) AS null_values,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       make_timestamp(epoch_us(max(appended_at))) AS last_appended_at
FROM {name} GROUP BY partition_no
""" for name in TOPIC_TABLES)
