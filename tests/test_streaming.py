"""Streaming jobs on small arriving files built here: restarts neither lose nor repeat rows, and
results match the batch datasets."""

from __future__ import annotations

import os
import tempfile

from plantrisk.plans import datasets as D
from plantrisk.streaming import accidents as SA
from plantrisk.streaming import filings as SF
from tests import fixture


def _land(df, folder, n=2):
    df.repartition(n).write.mode("append").parquet(folder)


def test_ingest_then_restart_lands_each_row_once(spark):
    raw = fixture.build(spark)
    base = tempfile.mkdtemp(prefix="st-")
    src, landed, quar, ck = (os.path.join(base, x) for x in ("in", "landed", "quar", "ck"))
    # A receipt in the wrong layout, made up for the test, must be quarantined.
    bad = spark.createDataFrame([(8, "D", "03/14/2011")], "FacilityID long, EPAFacilityID string, ReceiptDate string")
    first, second = raw.filings.where("FacilityID <= 3"), raw.filings.where("FacilityID > 3")
    _land(first, src)
    SF.ingest_filings(spark, src, landed, quar, ck, max_files_per_trigger=1)
    _land(second.unionByName(bad, allowMissingColumns=True), src)
    SF.ingest_filings(spark, src, landed, quar, ck, max_files_per_trigger=1)
    SF.ingest_filings(spark, src, landed, quar, ck)  # nothing new: a no-op restart
    status = {r.FacilityID: r.status for r in SF.landing_status(spark, landed, quar).collect()}
    assert SF.landing_status(spark, landed, quar).count() == 8
    assert status[8] == "quarantined" and all(status[i] == "landed" for i in range(1, 8))


def test_latest_upsert_matches_batch_latest(spark):
    raw = fixture.build(spark)
    base = tempfile.mkdtemp(prefix="st-")
    src, table, ck = (os.path.join(base, x) for x in ("in", "t", "ck"))
    _land(raw.filings.where("FacilityID in (2, 5, 6)"), src)
    SF.upsert_latest_filings(spark, src, table, ck)
    _land(raw.filings.where("FacilityID not in (2, 5, 6)"), src)  # older filings arrive late
    SF.upsert_latest_filings(spark, src, table, ck)
    got = {r.EPAFacilityID: (r.SubmissionID, r.filings) for r in SF.latest_filings(spark, table).collect()}
    assert got == {"A": (2, 3), "B": (4, 2), "C": (6, 1)}


def test_accident_dedup_stream_retracts_superseded_reports(spark):
    raw = fixture.build(spark)
    base = tempfile.mkdtemp(prefix="st-")
    rep, fil, table, ck = (os.path.join(base, x) for x in ("r", "f", "t", "ck"))
    # Wave one: old filings only, so report 10 wins its day; wave two brings filing 3, which supersedes it.
    _land(raw.accidents, rep)
    _land(raw.filings.where("FacilityID in (1, 2, 6)"), fil)
    SA.maintain_deduplicated_accidents(spark, rep, fil, table, ck)
    first = {r.AccidentHistoryID for r in SA.deduplicated_accidents(spark, table).collect()}
    assert 10 in first
    _land(raw.filings.where("FacilityID not in (1, 2, 6)"), fil)
    SA.maintain_deduplicated_accidents(spark, rep, fil, table, ck)
    final = {r.AccidentHistoryID for r in SA.deduplicated_accidents(spark, table).collect()}
    assert final == {r.AccidentHistoryID for r in D.accidents(raw).collect()}


def test_monthly_counts_survive_restart(spark):
    raw = fixture.build(spark)
    base = tempfile.mkdtemp(prefix="st-")
    src, table, ck = (os.path.join(base, x) for x in ("in", "t", "ck"))
    _land(raw.filings.where("FacilityID < 4"), src)
    SF.count_filings_by_month(spark, src, table, ck)
    _land(raw.filings.where("FacilityID >= 4"), src)
    SF.count_filings_by_month(spark, src, table, ck)
    got = {(r.month, r.SubmissionType): r.filings for r in SF.read_committed(spark, table).collect()}
    assert sum(got.values()) == 7 and got[("2020-02", None)] == 2
