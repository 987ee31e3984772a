"""Tests for the shared checkpoint directory and Spark session configuration."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tallymill import session
from tallymill.errors import JobError
from tallymill.settings import default_settings, scoped_settings


def _mock_session_without_shared_dir(master: str) -> MagicMock:
    spark = MagicMock()
    spark.conf.get.return_value = None
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_truncate_lineage_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert session.truncate_lineage(spark.range(5)).count() == 5
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert Path(session.new_work_path(spark, "report")).parent == checkpoint_dir


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "k8s://https://api"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        session.get_shared_dir(_mock_session_without_shared_dir(master))


def test_local_mode_creates_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(session.tempfile, "tempdir", str(tmp_path))
    spark = _mock_session_without_shared_dir("local[2]")
    session.get_shared_dir(spark)
    (checkpoint_dir,) = tmp_path.iterdir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(str(checkpoint_dir))


def test_scoped_settings_restore_config_on_error(spark):
    original_conf = spark.conf.getAll
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "3",
    }
    with pytest.raises(JobError), scoped_settings(spark, settings):
        assert all(spark.conf.get(key) == "3" for key in settings)
        raise JobError("stopped")
    assert spark.conf.getAll == original_conf


def test_scoped_settings_are_thread_safe(spark):
    key = "spark.sql.shuffle.partitions"

    def read_scoped_value(value):
        with scoped_settings(spark, {key: value}):
            time.sleep(0.05)
            return spark.conf.get(key)

    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(read_scoped_value, "123")) == ["1", "2", "3"]
    assert spark.conf.get(key) == "8"


def test_default_settings_do_not_override_session_config(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "3",
    }
    with default_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["8", "3"]


def test_hive_metastore_is_enabled_only_when_uri_is_set():
    assert session.catalog_settings(None, None) == {}
    assert session.catalog_settings("thrift://catalog:9083", "hdfs:///warehouse") == {
        "spark.sql.catalogImplementation": "hive",
        "spark.hadoop.hive.metastore.uris": "thrift://catalog:9083",
        "spark.sql.warehouse.dir": "hdfs:///warehouse",
    }
