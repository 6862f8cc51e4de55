"""Keyed diff laws and CSV release round trips, on small tables built here."""

from __future__ import annotations

import dataclasses
import os
import tempfile

import pytest
from plantrisk.plans import releases as R
from tests import fixture

NAICS = "NAICSCode string, Description string"


# Awkward CSV values, made up for the test.
ODD_TEXT = [None, "", "  padded  ", 'x"y', "a,b", "a • b", "line\nbreak", "01234", "Ünïcode"]


def test_past_tables_are_made_once_for_a_release(spark, monkeypatch):
    raw, base, seen = fixture.build(spark), tempfile.mkdtemp(prefix="past-"), []

    def export(spark, tables, root):
        seen.extend([tables.processes, tables.accidents, tables.accident_chemicals])
        assert all(df.storageLevel.useDisk for df in seen)
        return export_release(spark, tables, root)

    export_release = R.export_release
    monkeypatch.setattr(R, "export_release", export)
    counts = {r.dataset: r.rows for r in R.export_release_as_of(spark, raw, base, "2016-01-01").collect()}
    assert counts["submissions"] == 3 and counts["naics-codes"] == 3
    assert seen and not any(df.storageLevel.useDisk for df in seen)


def test_chosen_facilities_are_rows_of_the_whole_table(spark):
    from plantrisk.plans import datasets as D
    raw = fixture.build(spark)
    every = {r.EPAFacilityID: r for r in D.facilities(raw).collect()}
    some = [k for k in every if k is None or k == max(filter(None, every))]
    among = spark.createDataFrame([(k,) for k in some * 2], "EPAFacilityID string")
    assert {r.EPAFacilityID: r for r in D.facilities(raw, among).collect()} == {k: every[k] for k in some}


def test_incremental_refresh_equals_full_build_and_is_restartable(spark):
    from plantrisk.plans import datasets as D
    raw = fixture.build(spark)
    root = os.path.join(tempfile.mkdtemp(prefix="inc-"), "facilities")
    first = R.incremental_release_refresh(spark, raw, root, cutoff="2016-01-01")
    again = R.incremental_release_refresh(spark, raw, root, cutoff="2016-01-01")  # a rerun after a stop
    full = D.facilities(raw)
    for t in (first, again):
        assert t.count() == full.count() == t.select("EPAFacilityID").distinct().count()
        assert t.exceptAll(full.select(*t.columns)).count() == 0
