"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders; tests that read those tables are skipped when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

# Collected zoned timestamps are turned into naive local times by PySpark;
# pinning the process zone makes them UTC like the session's.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("caretide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caretide-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d.rstrip("/")


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{_data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{_data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    d = f"{_data_dir()}/odd"
    if not os.path.isdir(d):
        pytest.skip("no odd tables beside the scale folders")
    return d


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="caretide-test-")
