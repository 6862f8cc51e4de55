"""Session helpers: a configured SparkSession and the shared work folder of a cluster."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; applied only where the session leaves them unset.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state on the executors' disks rather than in their memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "plantrisk", conf: dict | None = None) -> SparkSession:
    """A session for command-line runs. On a cluster, master and resources come from spark-submit."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``. Where it is unset (local
    runs and tests) a fresh private folder is created and registered."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="plantrisk-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never-used folder path under the shared work folder (not created here)."""
    base = checkpoint_root(spark)
    # getCheckpointDir appends a per-application uuid folder; keep work beside it.
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder in the shared work folder and read back. Unlike a checkpoint, it is computed once and
    its size is known to later joins."""
    at = fresh_dir(df.sparkSession, label)
    df.write.parquet(at)
    return df.sparkSession.read.schema(df.schema).parquet(at)


@contextmanager
def on_disk(*tables: DataFrame) -> Iterator[None]:
    """Keeps ``tables`` on the executors' disks, from their first use to the end of the block, so that jobs which share them
    make them once. Their partitions stay as they are, which files read back do not promise."""
    for df in tables:
        df.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        for df in tables:
            df.unpersist()
