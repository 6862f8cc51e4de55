"""Append-only folders with commit markers.

Jobs never delete or overwrite: every run writes into a new attempt folder and, once every part is
complete, adds a small commit record under ``<root>/_commits/``. Readers follow the newest commit,
so an attempt that stopped half-way is simply never read, and a rerun produces a fresh, complete
attempt. All I/O goes through Spark, so the same code works on local disks and cluster file systems.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

COMMITS = "_commits"


def new_attempt(root: str) -> str:
    """A fresh attempt folder path under ``root`` (created by the first write into it)."""
    return os.path.join(root, f"attempt-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:10]}")


def commit(spark: SparkSession, root: str, attempt: str, info: dict | None = None) -> None:
    """Record ``attempt`` as the current content of ``root``."""
    record = {"attempt": attempt, "committed_at": time.time_ns(), "info": json.dumps(info or {})}
    marker = os.path.join(root, COMMITS, f"{record['committed_at']}-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([record], "attempt string, committed_at long, info string") \
        .coalesce(1).write.mode("errorifexists").json(marker)


def is_missing(error: AnalysisException) -> bool:
    """Whether ``error`` says that a path does not exist, and nothing else."""
    return error.getCondition() == "PATH_NOT_FOUND"


def newest(spark: SparkSession, root: str) -> Row | None:
    """The newest commit under ``root`` (its ``attempt`` folder and ``info``), or None when nothing is committed."""
    try:
        commits = spark.read.schema("attempt string, committed_at long, info string").json(
            os.path.join(root, COMMITS, "*"))
        return commits.orderBy("committed_at", ascending=False).first()
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return None


def current(spark: SparkSession, root: str) -> str | None:
    """The attempt folder of the newest commit under ``root``, or None when nothing is committed."""
    row = newest(spark, root)
    return row["attempt"] if row else None


def resolve(spark: SparkSession, root: str) -> str:
    """The committed attempt of ``root`` if it has commits, else ``root`` itself (a plain folder)."""
    return current(spark, root) or root
