"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallymill.sources.topics import FolderTopic
from tallymill.streaming.runner import StreamRun
from tests.building import write_tables
from tests.odd_rows import EDGE_CASE_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session with task retries and a fractional-hour UTC offset to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.getbasetemp() / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Directory of generated tables large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Data directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    """Empty file-backed topic."""
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def run(tmp_path) -> StreamRun:
    """Stream run with a fresh checkpoint location."""
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def output(tmp_path) -> str:
    """Output path that does not exist yet."""
    return str(tmp_path / "output")
