"""Landing, releases built from landings, complete change sets, and lookups of committed tables."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plantrisk.functions.text import FOLDED, case_fold
from plantrisk.operators.sequence import group_sequence
from plantrisk.plans import releases as R
from plantrisk.sources import lake
from plantrisk.sources.raw import RawTables


def folder() -> str:
    return tempfile.mkdtemp(prefix="plantrisk-test-")


def test_a_uri_root_finds_the_prior_code_table(spark, sf0001):
    plain, uri = (RawTables.load(spark, root).as_of("2024-01-01") for root in (sf0001, f"file://{sf0001}"))
    assert plain.naics.exceptAll(uri.naics).count() == 0 == uri.naics.exceptAll(plain.naics).count()
    assert uri.naics.exceptAll(RawTables.load(spark, sf0001).naics).count() > 0


def test_a_past_release_needs_the_prior_code_table(spark, sf0001):
    import dataclasses
    with pytest.raises(ValueError):
        dataclasses.replace(RawTables.load(spark, sf0001), naics_prior=None).as_of("2024-01-01")


def test_a_release_is_built_from_the_newest_landing(spark, sf0001):
    root = folder()
    R.ingest_raw_tables(spark, sf0001, root)
    landed = RawTables.load(spark, root)
    want = RawTables.load(spark, sf0001)
    assert landed.filings.exceptAll(want.filings).count() == 0 and landed.filings.count() == want.filings.count()
    counts = {r.dataset: r.rows for r in R.export_release(spark, landed, folder() + "/release").collect()}
    assert counts["submissions"] == want.filings.count()


def test_only_a_missing_folder_counts_as_nothing_committed(spark):
    root = folder()
    assert lake.current(spark, root) is None
    os.makedirs(os.path.join(root, lake.COMMITS, "x"))
    with open(os.path.join(root, lake.COMMITS, "x", "part.json"), "w") as f:
        f.write('{"attempt": "a", "committed_at": 5}\n')
    assert lake.current(spark, root) == "a"
    with pytest.raises(PySparkException):
        lake.current(spark, "broken://[")


def test_names_fold_like_unicode(spark):
    names = ["straße", "STRAẞE", "ΝΙΚΟΣ", "νίκος", "ﬁne ﬄ", "ıI", "İx", "Ŀ", *FOLDED]
    rows = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r.n: r.f for r in rows.select("n", case_fold(F.col("n")).alias("f")).collect()} == {n: n.casefold() for n in names}


def test_null_is_a_group_of_its_own(spark):
    rows = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "g string, k long")
    found = {(r.g, r.k): (r.seq, r.prev_k) for r in group_sequence(rows, "g", [F.col("k").asc()], lag=["k"]).collect()}
    assert found == {(None, 1): (1, None), (None, 2): (2, 1), ("a", 5): (1, None)}


def test_a_past_release_written_with_the_current_one_equals_one_built_alone(spark, sf0001):
    raw, root = RawTables.load(spark, sf0001), folder()
    current, past, alone = (os.path.join(root, x) for x in ("current", "past", "alone"))
    R.export_release(spark, raw, current, past)
    R.export_release(spark, raw.as_of(R.DEFAULT_AS_OF), alone)
    found, want = R.read_release(spark, past), R.read_release(spark, alone)
    for name in want:
        assert found[name].count() == want[name].count() > 0
        assert found[name].exceptAll(want[name]).count() == 0
    ids = [int(r.SubmissionID) for r in R.read_release(spark, current)["submissions"].select("SubmissionID").collect()]
    assert ids == sorted(ids, reverse=True) and len(ids) == raw.filings.count()
    files = os.listdir(os.path.join(lake.current(spark, current), "submissions"))
    assert any(f.endswith(".csv.gz") for f in files)
