"""How many different facilities filed in any range of years, from small stored summaries.

A summary is a sketch of the facility ids of one state and year. Sketches merge without loss: the sketch of a range is
that of its years together, so that a facility which files every year counts once. New filings only add summaries;
older filings are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrisk.functions.dates import iso_date

FIRST_YEAR, LAST_YEAR = 1999, 2025
LOG_BUCKETS = 14  # estimates are off by about 0.8%


def add_summaries(filings: DataFrame, folder: str) -> None:
    """Summarise ``filings`` by state and receipt year and add the result to ``folder``. Filings may come in any parts,
    and twice without effect. Rows without a facility or a usable receipt year are ignored."""
    state = F.upper(F.trim("FacilityState"))
    rows = filings.where(F.col("EPAFacilityID").isNotNull()).select(
        F.when(state != "", state).alias("state"), F.year(iso_date("ReceiptDate")).alias("year"), "EPAFacilityID").where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    sketches = rows.groupBy("state", "year").agg(F.hll_sketch_agg("EPAFacilityID", F.lit(LOG_BUCKETS)).alias("sketch"))
    sketches.write.mode("append").parquet(folder)


def facilities_by_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """(state, first_year, last_year, facilities) for every range of years in which a state has filings, estimated from the
    summaries in ``folder`` alone."""
    stored = spark.read.schema("state string, year int, sketch binary").parquet(folder)
    yearly = stored.groupBy("state", "year").agg(F.hll_union_agg("sketch").alias("sketch"))
    ranges = yearly.withColumn("first_year", F.explode(F.sequence(F.lit(FIRST_YEAR), F.col("year")))) \
        .withColumn("last_year", F.explode(F.sequence(F.col("year"), F.lit(LAST_YEAR))))
    merged = ranges.groupBy("state", "first_year", "last_year").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("state", "first_year", "last_year", F.hll_sketch_estimate("sketch").cast("double").alias("facilities"))
