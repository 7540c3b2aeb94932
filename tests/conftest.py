"""Fixtures shared by all tests."""

import os
from collections import defaultdict

import pytest

from airshed.operators.segments import LONG_SERIES_SETTING
from airshed.session import build_session
from airshed.sources.keyed_table import KeyedTable
from airshed.workspace import Workspace


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession. Its time zone has an unusual UTC offset and DST to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module", params=["odd_tables", "small_tables"])
def tables(request):
    """Parametrize a test over the generated edge-case tables and the smallest sample dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def long_series_from(spark):
    """Yield a function that sets the row count above which a series is treated as long, until the test ends."""
    yield lambda row_threshold: spark.conf.set(LONG_SERIES_SETTING, row_threshold)
    spark.conf.unset(LONG_SERIES_SETTING)


@pytest.fixture
def periods_read(monkeypatch):
    """Record the period partitions read during the test, keyed by table name."""
    periods_by_table = defaultdict(set)
    original_read = KeyedTable._read

    def read_spy(table, partition_dirs):
        periods_by_table[table.spec.name].update(
            partition_dir.rpartition("=")[2] for partition_dir in partition_dirs
        )
        return original_read(table, partition_dirs)

    monkeypatch.setattr(KeyedTable, "_read", read_spy)
    return periods_by_table
