"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lapsewise.operators import ordering
from lapsewise.operators.joins import BROADCAST_LIMIT_SETTING
from lapsewise.session import build_session
from tests.odd_tables import write_edge_case_tables

# Tests run thousands of tiny jobs, which do not benefit from a large heap or the optimising JIT compiler.
TEST_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    ),
}


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession with four cores and one retry per failed task, to mimic a cluster."""
    session = build_session("local[4, 2]", TEST_SPARK_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_data_dir("sf0.01")


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_ranges(monkeypatch):
    """Lower the range size limit so that even a few hundred rows are sorted across multiple tasks."""
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_RANGE", 90)
    monkeypatch.setattr(ordering, "SAMPLES_PER_RANGE", 4)


@pytest.fixture
def no_broadcast(settings):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    settings(BROADCAST_LIMIT_SETTING, "-1")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
