"""Shared fixtures: one local SparkSession, the test-data folder and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from plantrisk.session import DEFAULT_CONF


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="plantrisk-test-ckpt-")
    s = (SparkSession.builder.master("local[4]").config(map=DEFAULT_CONF)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.checkpoint.dir", ckpt)
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row: tuple) -> str:
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def rows_of(df) -> list[tuple]:
    """Spark DataFrame rows as sortable, comparable tuples."""
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(root: str, sql: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in out), key=_key)


def assert_same_rows(spark_rows, duck, label=""):
    assert len(spark_rows) == len(duck), f"{label}: {len(spark_rows)} rows vs {len(duck)}"
    for a, b in zip(spark_rows, duck):
        same = len(a) == len(b) and all(
            math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float)
            else x == y for x, y in zip(a, b))
        assert same, f"{label}: {a} != {b}"
