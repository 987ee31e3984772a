"""Date-partitioned archiving of raw lines, and small-file compaction.

Each date partition is staged under ``_compaction/<run>/new``, validated, and swapped in with two
renames. The replaced files move to ``_compaction/<run>/old`` and must be deleted manually.
LF is the only line terminator, and content is preserved byte for byte.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    substr,
    substring,
    substring_index,
    unix_seconds,
)

from tallymill.errors import JobError
from tallymill.functions.time import utc_date
from tallymill.scaling import broadcast_if_small
from tallymill.session import truncate_lineage
from tallymill.sources import filesystem
from tallymill.sources.landing import (
    FILE_LIMIT_OPTIONS,
    BYTE_ORDER_MARK,
    BOM_PARTITION,
    landing_values,
)
from tallymill.sources.listings import list_files

TARGET_BYTES = 128 * 1024 * 1024

_DATE_COLUMN = "landing_date"
_SECONDS_PER_HOUR = 60 * 60


def archive_by_hour(records: DataFrame, landing_path: str) -> None:
    """Append each value and a line feed under ``landing_date=<day>/hour=<hour>`` of its arrival."""
    hour = pmod(floor(unix_seconds("appended_at") / _SECONDS_PER_HOUR), lit(24))
    values = landing_values(
        records, utc_date(col("appended_at")).alias(_DATE_COLUMN), hour.alias("hour")
    )
    writer = (
        values.drop(BOM_PARTITION).write.mode("append").options(**FILE_LIMIT_OPTIONS)
    )
    writer.partitionBy(_DATE_COLUMN, "hour").text(landing_path, compression="none")


def compact(
    spark: SparkSession, landing_path: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact each day into files of about ``target_bytes``; return before and after file counts.

    Partitions at or below their target file count are skipped. If any partition's line count, byte
    count or checksum would change, the job fails without replacing anything. An interrupted run is
    safe to retry. No other job may write to a partition while it is being compacted.
    """
    _recover_interrupted_swaps(spark, landing_path)
    files = _list_data_files(spark, landing_path)
    target_file_count = floor(F.sum("size_bytes") / target_bytes) + 1
    counts_before = files.groupBy("day").agg(
        count("*").alias("files_before"), target_file_count.alias("needed")
    )
    counts_before = truncate_lineage(counts_before)
    days_to_compact = [
        day
        for (day,) in counts_before.filter("files_before > needed")
        .select("day")
        .collect()
    ]
    if days_to_compact:
        work_dir = f"{landing_path}/_compaction/{uuid.uuid4().hex}"
        source_paths = [
            filesystem.escape_glob(f"{landing_path}/{day}") for day in days_to_compact
        ]
        _write_merged(source_paths, files, target_bytes, f"{work_dir}/new")
        staged_paths = [
            filesystem.escape_glob(f"{work_dir}/new/{day}") for day in days_to_compact
        ]
        if set(_compute_control_totals(spark, source_paths).collect()) != set(
            _compute_control_totals(spark, staged_paths).collect()
        ):
            raise JobError(
                f"Compacting would change the lines in {landing_path}; nothing was replaced."
            )
        for day in days_to_compact:
            filesystem.move(spark, f"{landing_path}/{day}", f"{work_dir}/old/{day}")
            filesystem.move(spark, f"{work_dir}/new/{day}", f"{landing_path}/{day}")
    counts_after = (
        _list_data_files(spark, landing_path)
        .groupBy("day")
        .agg(count("*").alias("files_after"))
    )
    return counts_before.join(counts_after, "day").select(
        _landing_date(), "files_before", "files_after"
    )


def control_totals(spark: SparkSession, landing_path: str) -> DataFrame:
    """Return ``line_count``, ``total_bytes`` and ``line_checksum`` (sum of line CRCs) per day."""
    totals = _compute_control_totals(spark, [filesystem.escape_glob(landing_path)])
    return totals.select(_landing_date(), "*").drop("day")


def _day_partition_from_path(path_col: str) -> Column:
    return regexp_extract(path_col, rf".*/({_DATE_COLUMN}=[^/]+)/", 1).alias("day")


def _landing_date() -> Column:
    return substring_index("day", "=", -1).try_cast("date").alias(_DATE_COLUMN)


def _list_data_files(spark: SparkSession, landing_path: str) -> DataFrame:
    files = list_files(spark, landing_path).withColumn(
        "day", _day_partition_from_path("path")
    )
    return files.filter("day <> '' AND size_bytes > 0")


def _read_binary_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)


def _write_merged(
    source_paths: list[str], files: DataFrame, target_bytes: int, output_path: str
) -> None:
    """Concatenate whole input files into output files of about ``target_bytes`` each."""
    byte_offset = (
        F.sum("size_bytes").over(Window.partitionBy("day").orderBy("path"))
        - files.size_bytes
    )
    part_assignments = files.select(
        "path", "day", floor(byte_offset / target_bytes).alias("part")
    )
    assigned_files = _read_binary_files(files.sparkSession, source_paths).join(
        broadcast_if_small(part_assignments), "path"
    )
    # Strip each file's trailing LF, since the writer appends one to every row.
    value = substring("content", 1, length("content") - 1).cast("string").alias("value")
    rows = assigned_files.repartition("day", "part").select(
        _landing_date(), "part", value
    )
    writer = rows.write.option("maxRecordsPerFile", 0).partitionBy(_DATE_COLUMN, "part")
    writer.text(output_path, compression="none")


def _compute_control_totals(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Compute daily control totals, correcting for the leading BOMs that the text reader strips."""
    line_stats = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        _day_partition_from_path("_metadata.file_path"),
        lit(1).alias("lines"),
        (octet_length("value") + 1).alias("bytes"),
        crc32(col("value").cast("binary")).alias("checksum"),
    )
    bom = BYTE_ORDER_MARK.encode()
    first_line = substring_index(col("content").cast("string"), "\n", 1).cast("binary")
    checksum_delta = crc32(first_line) - crc32(substr(first_line, lit(len(bom) + 1)))
    bom_files = _read_binary_files(spark, paths).filter(
        substring("content", 1, len(bom)) == lit(bom)
    )
    adjusted_stats = line_stats.union(
        bom_files.select(
            _day_partition_from_path("path"), lit(0), lit(len(bom)), checksum_delta
        )
    )
    checksum = pmod(F.sum(col("checksum").cast("decimal(20)")), lit(2**32)).cast(
        "bigint"
    )
    return adjusted_stats.groupBy("day").agg(
        F.sum("lines").alias("line_count"),
        F.sum("bytes").alias("total_bytes"),
        checksum.alias("line_checksum"),
    )


def _recover_interrupted_swaps(spark: SparkSession, landing_path: str) -> None:
    """Complete swaps of validated partitions that were interrupted after the first rename."""
    for staged_path in filesystem.glob_paths(
        spark, landing_path, f"_compaction/*/new/{_DATE_COLUMN}=*"
    ):
        work_dir, _, day = staged_path.rpartition("/new/")
        if filesystem.exists(spark, f"{work_dir}/old/{day}"):
            has_new_lines = filesystem.exists(spark, f"{landing_path}/{day}")
            target_subdir = (
                f"{day}/restored-{uuid.uuid4().hex}" if has_new_lines else day
            )
            filesystem.move(spark, staged_path, f"{landing_path}/{target_subdir}")
