"""Streaming accident deduplication: the deduplicated accident list kept current while accident
reports and filings arrive as files, in any order.

A stream-stream inner join pairs each report with its filing (whichever arrives first waits in
join state, so orphan reports never surface). Every micro-batch of joined reports then updates
the result table for the (facility, accident day) groups it touches: the group's survivors are
re-ranked together with the new reports. A filing's recency never changes, so a report that lost
once can never win later, and the current survivors plus the new reports are all the ranking
needs. Superseded reports are retracted by rewriting only the buckets of those groups; re-applying a batch after
a failure gives the same table because rows are de-duplicated by report id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantrisk.functions.dates import day
from plantrisk.operators.latest import latest_batch
from plantrisk.schemas import ACCIDENTS, FILINGS
from plantrisk.sources import buckets
from plantrisk.streaming.filings import run_query

RESULT_COLUMNS = ["AccidentHistoryID", "EPAFacilityID", "SubmissionID", "AccidentDate"]
_GROUP = ["EPAFacilityID", "AccidentDate"]


def _survivors(rows: DataFrame) -> DataFrame:
    return latest_batch(rows, _GROUP, ["_vd", "_rd", "SubmissionID"], "SubmissionID")


def _apply_batch(spark: SparkSession, table_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()

        def merge(old: DataFrame | None) -> DataFrame:
            # Ranking survivors among themselves keeps them all, so whole buckets can be ranked again.
            rows = batch if old is None else old.unionByName(batch)
            return _survivors(rows.dropDuplicates(["AccidentHistoryID"]))

        buckets.change(spark, table_root, _GROUP, batch, merge)
        batch.unpersist()
    return write


def maintain_deduplicated_accidents(spark: SparkSession, reports_dir: str, filings_dir: str, table_root: str,
                                    checkpoint_dir: str, trigger_available_now: bool = True,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``table_root`` equal to the surviving reports (AccidentHistoryID, EPAFacilityID,
    SubmissionID, AccidentDate, plus the winner's recency fields) of everything streamed so far."""
    r_reader, f_reader = spark.readStream.schema(ACCIDENTS), spark.readStream.schema(FILINGS)
    if max_files_per_trigger:
        r_reader = r_reader.option("maxFilesPerTrigger", max_files_per_trigger)
        f_reader = f_reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reports = (r_reader.parquet(reports_dir)
               .select("AccidentHistoryID", F.col("FacilityID").alias("SubmissionID"),
                       day("AccidentDate").alias("AccidentDate"))
               .where(F.col("AccidentDate").isNotNull()))
    filings = (f_reader.parquet(filings_dir).where(F.col("EPAFacilityID").isNotNull())
               .select(F.col("FacilityID").alias("_fid"), "EPAFacilityID",
                       day("CompletionCheckDate").alias("_vd"), day("ReceiptDate").alias("_rd")))
    joined = reports.join(filings, reports["SubmissionID"] == filings["_fid"], "inner").drop("_fid")
    w = (joined.writeStream.outputMode("append").foreachBatch(_apply_batch(spark, table_root))
         .option("checkpointLocation", checkpoint_dir))
    return run_query(w, trigger_available_now)


def deduplicated_accidents(spark: SparkSession, table_root: str) -> DataFrame:
    """The committed result: one row per surviving report."""
    table = buckets.read(spark, table_root)
    if table is None:
        raise ValueError(f"nothing committed under {table_root}")
    return table.select(*RESULT_COLUMNS)
