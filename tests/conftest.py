"""Shared Spark session for the tests.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from roomrate.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", {"spark.sql.shuffle.partitions": "8",
                                   "spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        s.sparkContext.setCheckpointDir(path)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")
