"""How filings, holdings and the published facilities looked at successive points in time.

A series of cut-off days is handled in one pass: each filing is assigned the first *step* at which it counts, the
latest filing per (facility, step) is aggregated map-side, and a window over those few rows per facility carries it
forward. Nothing is computed once per cut-off, and no filing is copied to every later cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantrisk.functions.dates import day, iso_date, plus_years
from plantrisk.operators.latest import argmax_struct
from plantrisk.plans import datasets as D
from plantrisk.plans.analytics import finite, held_by_filing
from plantrisk.sources.raw import RawTables

# Months whose first day is the cut-off of a published release.
RELEASE_MONTHS = ("2023-07", "2023-11", "2024-01", "2024-04", "2024-07", "2025-01", "2025-04")


def latest_filings_by_step(filings: DataFrame, step: Column, last_step: int, extra: dict[str, Column] | None = None) -> DataFrame:
    """Each facility's latest filing over a series of steps, as ranges of steps.

    ``step`` is the first step at which a filing counts (NULL: never); it counts at all later ones too. Returns
    EPAFacilityID (NULL is one facility), ``from_step``, ``to_step``, SubmissionID, ``_filings`` (those counted so
    far) and the ``extra`` columns of the filing. One row per facility and step with new filings."""
    extra = extra or {}
    rows = filings.select("EPAFacilityID", step.alias("from_step"), day("CompletionCheckDate").alias("ValidationDate"),
                          day("ReceiptDate").alias("ReceiptDate"), F.col("FacilityID").alias("SubmissionID"),
                          *[c.alias(name) for name, c in extra.items()]).where(F.col("from_step").isNotNull())
    # Filing ids are unique, so the extra fields never decide which filing is the latest.
    new = rows.groupBy("EPAFacilityID", "from_step").agg(
        argmax_struct(*D.RECENCY_COLUMNS, *extra).alias("_latest"), F.count(F.lit(1)).alias("_new"))
    w = Window.partitionBy("EPAFacilityID").orderBy("from_step")
    so_far = new.select("EPAFacilityID", "from_step",
                        F.coalesce(F.lead("from_step").over(w) - 1, F.lit(last_step)).alias("to_step"),
                        F.max("_latest").over(w).alias("_latest"), F.sum("_new").over(w).alias("_filings"))
    return so_far.select("EPAFacilityID", "from_step", "to_step", "_latest.SubmissionID", "_filings",
                         *[f"_latest.{name}" for name in extra])


def facility_release_history(raw: RawTables, months: tuple[str, ...] = RELEASE_MONTHS) -> DataFrame:
    """Every version of a facility's published row with the first and last release it was valid in.

    The release of a month holds the filings received before its first day. A version ends when any column changes;
    a row that returns to earlier values is a new version."""
    step = F.coalesce(*[F.when(F.col("ReceiptDate") < f"{m}-01", i) for i, m in enumerate(months)])
    latest = latest_filings_by_step(raw.filings, step, len(months) - 1)
    rows = D.facilities_of(raw, latest, latest.select("SubmissionID"), "from_step")
    w = Window.partitionBy("EPAFacilityID").orderBy("from_step")
    values = F.struct(*D.FACILITY_COLUMNS[1:])
    versions = rows.withColumn("_before", F.lag(values).over(w)).where(~values.eqNullSafe(F.col("_before")))
    month = F.array(*[F.lit(m) for m in months])
    last = F.coalesce(F.lead("from_step").over(w) - 1, F.lit(len(months) - 1))
    return versions.select("EPAFacilityID", F.get(month, F.col("from_step")).alias("valid_from"),
                           F.get(month, last).alias("valid_to"), *D.FACILITY_COLUMNS[1:])


def held_by_year(raw: RawTables, *columns: Column, first_year: int = 1999, last_year: int = 2024) -> DataFrame:
    """The held-chemical rows of every filing that was its registered facility's latest at the end of some year, with
    FacilityID, ChemicalID, ChemicalName, the ``years`` at whose end it was, the first and last of them (``from_step``,
    ``to_step``), and ``columns``."""
    received = F.year(iso_date("ReceiptDate"))
    step = F.when(received <= last_year, F.greatest(received, F.lit(first_year)))
    latest = latest_filings_by_step(raw.filings.where(F.col("EPAFacilityID").isNotNull()), step, last_year,
                                    {"_dereg": day("DeRegistrationDate")})
    years = F.filter(F.sequence("from_step", "to_step"),
                     lambda y: F.col("_dereg").isNull() | (F.col("_dereg") > F.concat(y.cast("string"), F.lit("-12-31"))))
    # A deregistration only cuts years off the end.
    in_force = latest.select(F.col("SubmissionID").alias("FacilityID"), "from_step", F.array_max(years).alias("to_step")).where("to_step is not null")
    return held_by_filing(raw, in_force).select(
        "FacilityID", "from_step", "to_step", "ChemicalID", "ChemicalName", F.sequence("from_step", "to_step").alias("years"), *columns)


def chemical_inventory_by_year(raw: RawTables, first_year: int = 1999, last_year: int = 2024) -> DataFrame:
    """Per 31 December and held chemical: facilities holding it and their total finite quantity, by each facility's
    latest filing received until then. Facilities deregistered by that day are left out."""
    # One row per filing and chemical before the years are told apart: each year counts a facility once.
    held = held_by_year(raw, finite(F.col("Quantity")).alias("quantity"), first_year=first_year, last_year=last_year).groupBy("FacilityID", "from_step", "ChemicalID").agg(
        F.first("ChemicalName").alias("ChemicalName"), F.first("to_step").alias("to_step"), F.sum("quantity").alias("quantity"))
    per_year = held.withColumn("_year", F.explode(F.sequence("from_step", "to_step"))).groupBy(F.col("_year").cast("string").alias("year"), "ChemicalID")
    return per_year.agg(
        F.first("ChemicalName").alias("ChemicalName"), F.count(F.lit(1)).alias("facilities"), F.sum("quantity").alias("total_quantity"))


def omitted_accidents(raw: RawTables, years: int = 5) -> DataFrame:
    """Accidents that a facility reported once but left out of a later filing received within ``years`` of them.

    ``nearest_reported`` is the accident day in that filing closest to the missing one (the earlier on a tie), which
    reveals accidents given another date. Only valid days count. Each filing carries the set of days it reports, so
    repeated reports change nothing; accidents meet filings by facility and receipt year, which also spreads the
    filings of a very large facility."""
    reported = raw.accidents.select("FacilityID", iso_date("AccidentDate").alias("_day")).groupBy("FacilityID").agg(
        F.collect_set("_day").alias("_days"))
    filings = raw.filings.where(F.col("EPAFacilityID").isNotNull()).select(
        "FacilityID", "EPAFacilityID", iso_date("ReceiptDate").alias("_received")).where(F.col("_received").isNotNull())
    filings = filings.join(reported, "FacilityID", "left")
    accidents = (filings.select("EPAFacilityID", "_received", F.explode("_days").alias("_day"))
                 .where(F.col("_received") >= F.col("_day"))
                 .groupBy("EPAFacilityID", "_day").agg(F.min("_received").alias("_first")))
    due = plus_years(F.col("_day"), years)
    accidents = accidents.where(F.col("_first") < due).select(
        "*", F.explode(F.sequence(F.year("_first"), F.year(due))).alias("_year"))
    later = accidents.join(filings.withColumn("_year", F.year("_received")), ["EPAFacilityID", "_year"]).where(
        (F.col("_received") > F.col("_first")) & (F.col("_received") <= due)
        & ~F.coalesce(F.array_contains("_days", F.col("_day")), F.lit(False)))
    nearest = F.array_min(F.transform("_days", lambda d: F.struct(F.abs(F.datediff(d, F.col("_day"))).alias("gap"), d.alias("day"))))
    text = lambda d: F.date_format(d, "yyyy-MM-dd")
    return later.select("EPAFacilityID", text(F.col("_day")).alias("AccidentDate"), F.col("FacilityID").alias("SubmissionID"),
                        text(F.col("_first")).alias("first_reported"), text(F.col("_received")).alias("ReceiptDate"),
                        text(nearest["day"]).alias("nearest_reported"))
