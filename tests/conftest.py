"""Shared fixtures: one local Spark session and the folders of the input tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="rulebook-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rulebook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _tables(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    """The smallest table set."""
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """A small table set with nulls, repeated rows and repeated keys."""
    return _tables("odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def any_tables(request) -> str:
    return _tables(request.param)
