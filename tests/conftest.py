"""Shared fixtures: one local Spark session and the sample-data folders.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1, odd) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from embudo.session import build_session

# Collected timestamps are converted in the process's zone; keep it at UTC like the session.
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="embudo-tests-")
    session = build_session("local[8]", "embudo-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    folder = f"{data_dir()}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows sample next to the scale folders")
    return folder


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="embudo-case-")


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
