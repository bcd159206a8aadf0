"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from mercato.session import build_session


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.driver.memory": "4g",
    })
    scratch = tempfile.mkdtemp(prefix="mercato-test-")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="mercato-run-")
