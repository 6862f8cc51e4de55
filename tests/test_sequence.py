"""The skew-safe group sequence equals a plain window, also when one group spans many partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from plantrisk.operators.sequence import group_sequence
from plantrisk.plans import analytics as A
from tests import fixture


def test_hot_group_split_across_partitions_matches_window(spark):
    # Group "hot" holds most rows, so the range partitioner cuts inside it.
    rows = [("hot", i, f"v{i % 7}") for i in range(3000)] + [(f"g{j}", i, f"w{i}") for j in range(40) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, k long, v string").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = group_sequence(df, "g", [F.col("k").asc()], lag=["v"], lead=["v"])
        chunks = got.where("g = 'hot'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert chunks > 1
    w = Window.partitionBy("g").orderBy("k")
    want = df.select("g", "k", "v", F.row_number().over(w).cast("bigint").alias("seq"),
                     F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"))
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_owner_changes_normalise_names(spark):
    raw = fixture.build(spark)
    # Company names made up for the test: the same owner spelt with other case and spacing.
    owners = {1: "  Acme   Corp ", 3: "ACME corp", 2: "Other Holdings", 4: "Beta", 5: None}
    f = raw.filings.withColumn("ParentCompanyName", F.create_map(
        *[x for k, v in owners.items() for x in (F.lit(k), F.lit(v))])[F.col("FacilityID")])
    import dataclasses
    got = {r.SubmissionID: (r.prev_submission_id, r.old_owner, r.new_owner)
           for r in A.facility_owner_changes(dataclasses.replace(raw, filings=f)).collect()}
    assert got == {2: (3, "acme corp", "other holdings"), 4: (5, None, "beta")}
