"""Versions of published rows, owners of past accidents and running totals, worked out by hand."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Window
from pyspark.sql import functions as F

from plantrisk.operators.sequence import group_sequence
from plantrisk.plans import analytics as A
from plantrisk.plans import datasets as D
from plantrisk.plans import history as H
from tests import fixture


def test_versions_cover_exactly_the_release_of_each_month(spark):
    raw = fixture.build(spark)
    months = ("2011-01", "2013-01", "2015-06", "2018-01", "2020-03")
    history = H.facility_release_history(raw, months).persist()
    spans = {(r.EPAFacilityID, r.valid_from, r.valid_to) for r in history.collect()}
    assert spans == {("A", "2011-01", "2011-01"), ("A", "2013-01", "2013-01"), ("A", "2015-06", "2020-03"),
                     ("B", "2020-03", "2020-03"), ("C", "2020-03", "2020-03"), (None, "2020-03", "2020-03")}
    for m in months:
        got = history.where((F.col("valid_from") <= m) & (F.col("valid_to") >= m)).select(*D.FACILITY_COLUMNS)
        want = D.facilities(raw.restricted_to(raw.filings.where(F.col("ReceiptDate") < f"{m}-01")))
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    history.unpersist()


def test_equal_rows_of_different_filings_are_one_version(spark):
    # Filings without a facility id have no filing count, so two of them can publish the same row.
    raw = fixture.build(spark)
    first = raw.filings.where("FacilityID = 7")
    second = first.withColumns({"FacilityID": F.lit(8).cast("long"), "ReceiptDate": F.lit("2019-01-01 10:00:00")})
    months = ("2019-01-01 05", "2019-02")  # cut-offs are compared as text, so the first one falls between the two
    history = H.facility_release_history(dataclasses.replace(raw, filings=first.unionByName(second)), months)
    assert [(r.valid_from, r.valid_to) for r in history.collect()] == [months]


def test_accidents_count_for_the_owner_that_first_reported_them(spark):
    raw = fixture.build(spark)
    # Owner names made up for the test.
    owner = F.when(F.col("FacilityID") == 1, "  Straße \t AG ").when(F.col("FacilityID") == 3, "STRASSE ag").when(F.col("FacilityID") == 2, "Later")
    raw = dataclasses.replace(raw, filings=raw.filings.withColumn("ParentCompanyName", owner),
                              accidents=raw.accidents.withColumn("DeathsWorkers", F.col("AccidentHistoryID")))
    got = {r.owner: (r.accidents, r.facilities, r.deaths) for r in A.company_accident_record(raw).collect()}
    assert got == {"strasse ag": (4, 1, 11 + 12 + 13 + 15), None: (1, 1, 18)}


def test_causes_have_a_row_for_every_pair_even_without_reports(spark):
    raw = fixture.build(spark)
    rows = A.accident_causes_and_remedies(dataclasses.replace(raw, accidents=raw.accidents.limit(0))).collect()
    assert len(rows) == 110 and {(r.factor_accidents, r.accidents, r.share) for r in rows} == {(0, 0, None)}


def test_running_totals_of_a_group_that_spans_partitions(spark):
    rows = [("hot", i, i % 5) for i in range(3000)] + [(None, i, 1) for i in range(9)]
    df = spark.createDataFrame(rows, "g string, k long, v long").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = group_sequence(df, "g", [F.col("k").asc()], running={"total": "v"})
        assert got.where("g = 'hot'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = df.select("g", "k", F.sum("v").over(Window.partitionBy("g").orderBy("k")).alias("total"))
    assert sorted(map(repr, got.select("g", "k", "total").collect())) == sorted(map(repr, want.collect()))
