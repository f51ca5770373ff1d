"""Shared fixtures: a local Spark session and the landed test tables."""

from __future__ import annotations

import os
import sys
import tempfile
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from ventwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = build_session("local[4]", "ventwatch-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": f"{scratch}/ckpt",
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-scratch-"))


def naive_rows(path: str, columns=None):
    """Rows of a Parquet file as tuples, timestamps as naive UTC datetimes."""
    table = pq.read_table(path, columns=columns)
    out = []
    for rec in table.to_pylist():
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None
                         and getattr(v, "tzinfo", None) is not None else v for v in rec.values()))
    return out
