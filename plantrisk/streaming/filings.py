"""Structured Streaming jobs over filings that arrive as files.

Every job reads a folder of Parquet files with the declared filing schema, is checkpointed, and
can be stopped and restarted at any point without losing or repeating rows:

* :func:`ingest_filings` lands rows with a usable receipt day and quarantines the rest, through
  two exactly-once file sinks;
* :func:`count_filings_by_month` keeps per-(month, type) counts as streaming state with no
  watermark, so arbitrarily late filings still count;
* :func:`upsert_latest_filings` keeps each facility's latest filing and filing count as
  streaming state and upserts the changed facilities into a facility table.

``trigger_available_now=True`` processes what is in the folder and stops (batch-style runs and
tests); ``False`` keeps the query running and returns it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantrisk.functions.dates import day, is_iso_day
from plantrisk.schemas import FILINGS
from plantrisk.sources import buckets, lake


def filing_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Filings arriving as Parquet files in ``source_dir``, under the declared schema."""
    reader = spark.readStream.schema(FILINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_query(writer, trigger_available_now: bool) -> StreamingQuery:
    """Start a configured stream writer; with ``trigger_available_now`` wait until it has
    processed everything currently in its source folders."""
    q = writer.trigger(availableNow=True).start() if trigger_available_now else writer.start()
    if trigger_available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
    return q


# --------------------------------------------------------------------------- landing


def ingest_filings(spark: SparkSession, source_dir: str, landed_dir: str, quarantine_dir: str,
                   checkpoint_dir: str, trigger_available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append filings whose receipt starts with a real yyyy-MM-dd day to ``landed_dir`` and all
    others (NULL included) to ``quarantine_dir``. Both sinks are Spark file sinks, whose commit log
    makes each row appear exactly once across restarts."""
    stream = filing_stream(spark, source_dir, max_files_per_trigger)
    ok = is_iso_day("ReceiptDate")
    queries = []
    for name, cond, out in (("landed", ok, landed_dir), ("quarantined", ~ok, quarantine_dir)):
        w = (stream.where(cond).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(checkpoint_dir, name)).outputMode("append"))
        queries.append(run_query(w, trigger_available_now))
    return queries


def landing_status(spark: SparkSession, landed_dir: str, quarantine_dir: str) -> DataFrame:
    """(FacilityID, status) of every row the landing job has committed."""
    landed = spark.read.schema(FILINGS).parquet(landed_dir).select("FacilityID", F.lit("landed").alias("status"))
    quarantined = spark.read.schema(FILINGS).parquet(quarantine_dir).select(
        "FacilityID", F.lit("quarantined").alias("status"))
    return landed.unionByName(quarantined)


# --------------------------------------------------------------------------- monthly counts


def _commit_snapshot(spark: SparkSession, table_root: str):
    """foreachBatch writer: each micro-batch's output becomes a new committed snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = lake.new_attempt(table_root)
        batch.write.mode("errorifexists").parquet(attempt)
        lake.commit(spark, table_root, attempt, {"batch": batch_id})
    return write


def count_filings_by_month(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                           trigger_available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running filings per (receipt month, submission type). The count state lives in the
    checkpoint, so a restart resumes the counts; every batch commits the full (small) table."""
    stream = filing_stream(spark, source_dir, max_files_per_trigger)
    month = F.when(is_iso_day("ReceiptDate"), F.substring("ReceiptDate", 1, 7)).alias("month")
    counts = stream.groupBy(month, "SubmissionType").agg(F.count(F.lit(1)).alias("filings"))
    w = (counts.writeStream.outputMode("complete").foreachBatch(_commit_snapshot(spark, table_root))
         .option("checkpointLocation", checkpoint_dir))
    return run_query(w, trigger_available_now)


def read_committed(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest committed snapshot of a table written by these jobs."""
    path = lake.current(spark, table_root)
    if path is None:
        raise ValueError(f"nothing committed under {table_root}")
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- latest filing


def _upsert_by_key(spark: SparkSession, table_root: str, key: str, flatten=None):
    """foreachBatch writer that merges the batch's rows into the committed table by ``key``
    (NULL-safe), rewriting only the buckets of these rows. Rows carry absolute values taken from streaming
    state, so replaying a batch after a failure writes the same table again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = (flatten(batch) if flatten else batch).persist()
        keys = batch.select(F.col(key).alias("_k"))

        def merge(old: DataFrame | None) -> DataFrame:
            return batch if old is None else old.join(keys, old[key].eqNullSafe(keys["_k"]), "left_anti").unionByName(batch)

        buckets.change(spark, table_root, [key], batch, merge)
        batch.unpersist()
    return write


def _flat_latest(batch: DataFrame) -> DataFrame:
    return batch.select("EPAFacilityID", "_latest.SubmissionID", "_latest.ValidationDate", "_latest.ReceiptDate",
                        "filings")


def latest_filings(spark: SparkSession, table_root: str) -> DataFrame:
    """The facility table that :func:`upsert_latest_filings` keeps."""
    table = buckets.read(spark, table_root)
    if table is None:
        raise ValueError(f"nothing committed under {table_root}")
    return table


def upsert_latest_filings(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                          trigger_available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per non-NULL facility: the filing first by validation day, receipt day and filing id (all
    descending, NULLs last) and the number of filings seen. Both are streaming aggregates whose
    state survives restarts; changed facilities are upserted after every micro-batch, so the table
    does not depend on arrival order."""
    stream = filing_stream(spark, source_dir, max_files_per_trigger).where(F.col("EPAFacilityID").isNotNull())
    latest = F.struct(day("CompletionCheckDate").alias("ValidationDate"), day("ReceiptDate").alias("ReceiptDate"),
                      F.col("FacilityID").alias("SubmissionID"))
    rows = stream.select("EPAFacilityID", latest.alias("_latest")).groupBy("EPAFacilityID").agg(
        F.max("_latest").alias("_latest"), F.count(F.lit(1)).alias("filings"))
    w = (rows.writeStream.outputMode("update").foreachBatch(_upsert_by_key(spark, table_root, "EPAFacilityID", _flat_latest))
         .option("checkpointLocation", checkpoint_dir))
    return run_query(w, trigger_available_now)
