"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd`` (a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import json
import math
import os
import subprocess
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="patentlake-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("patentlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def peak_task_memory(code: str) -> int:
    """Most bytes that one task sorted or aggregated in while ``code`` ran, by Spark's event log.

    The code runs in a process and session of its own, named ``spark``.
    """
    events = tempfile.mkdtemp(prefix="events-")
    conf = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2", "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": f"file://{events}", "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false"}
    begin = f"from pyspark.sql import SparkSession\nspark = SparkSession.builder.master('local[2]').config(map={conf}).getOrCreate()\n"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", f"{begin}{code}\nspark.stop()"], cwd=root, check=True, timeout=300)
    with open(os.path.join(events, os.listdir(events)[0]), encoding="utf-8") as log:
        ended = [e for e in map(json.loads, log) if e["Event"] == "SparkListenerTaskEnd"]
    assert ended
    return max(e["Task Metrics"]["Peak Execution Memory"] for e in ended)


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    return v


def rows_of(df):
    """Spark rows as a sorted list of tuples (nulls sort first)."""
    rows = [tuple(_norm_value(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, v) if v is not None else (True, "") for v in r))


def duck_rows(root: str, sql: str, tables=None):
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            if tables is None or name in tables:
                con.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')"
                )
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(_norm_value(v) for v in r) for r in res.fetchall()]
    rows = sorted(rows, key=lambda r: tuple((v is None, v) if v is not None else (True, "") for v in r))
    return cols, rows


def assert_same(df, root: str, sql: str):
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected
