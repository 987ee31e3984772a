"""SparkSession setup and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallymill.errors import JobError
from tallymill.settings import SMALL_SPLIT_SETTINGS

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for a job. Master and resources come from spark-submit or ``settings``.

    Results do not depend on the session time zone. It defaults to UTC only so that displayed
    timestamps match the UTC days and hours that the jobs group by.
    """
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **SMALL_SPLIT_SETTINGS,
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return builder.getOrCreate()


def catalog_settings(
    catalog_uri: str | None, warehouse_dir: str | None
) -> dict[str, str]:
    """Return settings for a Hive metastore, or for the in-memory catalog if no URI is given."""
    settings = {}
    if catalog_uri:
        settings["spark.sql.catalogImplementation"] = "hive"
        settings["spark.hadoop.hive.metastore.uris"] = catalog_uri
    if warehouse_dir:
        settings["spark.sql.warehouse.dir"] = warehouse_dir
    return settings


def has_metastore(spark: SparkSession) -> bool:
    """Return whether the catalog is backed by a persistent Hive metastore."""
    return spark.conf.get("spark.sql.catalogImplementation") == "hive"


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder: on a cluster such a folder
    would be a different one on every host and would vanish with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_single_machine(spark):
        raise JobError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()
