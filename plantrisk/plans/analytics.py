"""Analytics over the filing database: accident records after deduplication, latest-filing
holdings, filing histories, data-quality reports, spatial and corporate groupings.

Conventions shared by every query here:

* *latest filing* of a facility: first by validation day, receipt day and filing id, all
  descending with NULLs last (:func:`latest_filings`);
* *surviving report*: a report kept by deduplication (:func:`plantrisk.plans.datasets.surviving_reports`);
* *filing sequence*: a facility's filings by receipt day ascending (NULLs first), then filing id.

Distinct counts over a skewed grouping key are written as two aggregates, first on
(key, distinct value) and then on the key, so each step combines map-side and no task receives
every row of a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantrisk.functions.dates import day, iso_date, is_iso_day, plus_years
from plantrisk.functions.geo import EARTH_RADIUS_KM, haversine_km
from plantrisk.functions.text import address_key, normalize_name, zip5
from plantrisk.operators.graph import bipartite_components
from plantrisk.operators.sequence import group_sequence
from plantrisk.plans import datasets as D
from plantrisk.session import saved
from plantrisk.sources.raw import RawTables

DEATH_COLUMNS = ["DeathsWorkers", "DeathsPublicResponders", "DeathsPublic", "OffsiteDeaths"]
IMPACT_COLUMNS = ["DeathsWorkers", "DeathsPublic", "InjuriesWorkers", "InjuriesPublic", "Evacuated",
                  "OnsitePropertyDamage"]

# Flags of a report: what contributed to the accident, and what was changed after it.
CAUSE_COLUMNS = [
    "CF_EquipmentFailure", "CF_HumanError", "CF_ImproperProcedure", "CF_Overpressurization", "CF_UpsetCondition",
    "CF_BypassCondition", "CF_Maintenance", "CF_ProcessDesignFailure", "CF_UnsuitableEquipment", "CF_UnusualWeather",
    "CF_ManagementError",
]
REMEDY_COLUMNS = [
    "CI_ImprovedEquipment", "CI_RevisedMaintenance", "CI_RevisedTraining", "CI_RevisedOpProcedures", "CI_NewProcessControls",
    "CI_NewMitigationSystems", "CI_RevisedERPlan", "CI_ChangedProcess", "CI_ReducedInventory", "CI_None",
]


# --------------------------------------------------------------------------- shared building blocks


def latest_filings(raw: RawTables, include_null_facility: bool = False) -> DataFrame:
    """The raw filing row of each facility's latest filing, plus ``_filings`` (its filing count)."""
    winners = D.latest_filing_ids(raw)
    if not include_null_facility:
        winners = winners.where(F.col("EPAFacilityID").isNotNull())
    ids = winners.select(F.col("SubmissionID").alias("FacilityID"), "_filings")
    return raw.filings.join(ids, "FacilityID")


def known_held_chemicals(raw: RawTables) -> DataFrame:
    """Held-chemical rows whose id is in the code table and not the placeholder 0, with names.
    The code table is broadcast (size-checked), so the dominant chemical id never shuffles."""
    known = raw.chemicals.where(F.col("ChemicalID") != 0)
    return raw.process_chemicals.join(known, "ChemicalID")


def held_by_filing(raw: RawTables, filings: DataFrame) -> DataFrame:
    """Known, non-placeholder held-chemical rows of the given filings (column ``FacilityID``),
    with the filing's other columns attached."""
    procs = raw.processes.join(filings, "FacilityID")
    return known_held_chemicals(raw).join(procs, "ProcessID")


def filing_sequence(raw: RawTables, extra: dict[str, Column] | None = None, lag: list[str] = (),
                    lead: list[str] = ()) -> DataFrame:
    """Filings of non-NULL facilities in each facility's filing order with ``seq`` (1-based),
    ``prev_submission_id``, ``_prev_receipt``, ``prev_<c>`` for ``lag`` and ``next_<c>`` for
    ``lead`` columns (``extra`` adds named columns first). Built with
    :func:`plantrisk.operators.sequence.group_sequence`, so a facility with a very large share of
    all filings is split across tasks instead of landing in one window partition."""
    extra = extra or {}
    f = raw.filings.where(F.col("EPAFacilityID").isNotNull()).select(
        "FacilityID", "EPAFacilityID", day("ReceiptDate").alias("_receipt"),
        *[c.alias(name) for name, c in extra.items()])
    order = [F.col("_receipt").asc_nulls_first(), F.col("FacilityID").asc()]
    seq = group_sequence(f, "EPAFacilityID", order, lag=["FacilityID", "_receipt", *lag], lead=list(lead))
    return (seq.withColumnRenamed("prev_FacilityID", "prev_submission_id")
               .withColumnRenamed("prev__receipt", "_prev_receipt"))


def finite(c: Column) -> Column:
    """``c`` where it is a finite number, else NULL."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


# --------------------------------------------------------------------------- accident record


def facility_accident_counts(raw: RawTables) -> DataFrame:
    """Per facility: distinct accidents after removing re-reports, first and last accident day."""
    return D.surviving_reports(raw).groupBy("EPAFacilityID").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.min("AccidentDate").alias("first_accident_date"),
        F.max("AccidentDate").alias("last_accident_date"),
    )


def _impact_totals(rows: DataFrame, key: Column) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("accidents")] + [F.sum(c).alias(c) for c in IMPACT_COLUMNS]
    return rows.groupBy(key).agg(*aggs)


def accident_impacts_by_year(raw: RawTables) -> DataFrame:
    """Per accident year: surviving reports and their summed deaths, injuries, evacuations and
    on-site damage (NULL when every value is NULL)."""
    rows = D.surviving_reports(raw, extra=IMPACT_COLUMNS)
    return _impact_totals(rows, F.substring("AccidentDate", 1, 4).alias("year"))


def accident_impacts_by_state(raw: RawTables) -> DataFrame:
    """Per state of the reporting filing (exact text): surviving reports and impact totals."""
    rows = D.surviving_reports(raw, extra=IMPACT_COLUMNS, filing_extra=["FacilityState"])
    return _impact_totals(rows, F.col("FacilityState").alias("State"))


def chemical_release_summary(raw: RawTables) -> DataFrame:
    """Per released chemical (in the code table, 0 included): surviving reports releasing it,
    release rows and total finite quantity released."""
    kept = D.surviving_reports(raw).select("AccidentHistoryID")
    rel = raw.accident_chemicals.join(raw.chemicals, "ChemicalID").join(kept, "AccidentHistoryID")
    per_report = rel.groupBy("ChemicalID", "AccidentHistoryID").agg(
        F.first("ChemicalName").alias("ChemicalName"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(finite(F.col("QuantityReleased"))).alias("_qty"),
    )
    return per_report.groupBy("ChemicalID").agg(
        F.first("ChemicalName").alias("ChemicalName"),
        F.count(F.lit(1)).alias("accidents"),
        F.sum("_rows").alias("release_rows"),
        F.sum("_qty").alias("total_released"),
    )


def top_facilities_by_accidents(raw: RawTables, k: int = 100) -> DataFrame:
    """The ``k`` facilities with the most surviving reports, ties by id ascending; rank 1..k.
    ``orderBy().limit()`` is a distributed top-k (per-partition heaps merged), never a full sort."""
    counts = D.surviving_reports(raw).groupBy("EPAFacilityID").agg(F.count(F.lit(1)).alias("accidents"))
    top = counts.orderBy(F.col("accidents").desc(), F.col("EPAFacilityID").asc()).limit(k)
    w = Window.orderBy(F.col("accidents").desc(), F.col("EPAFacilityID").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "EPAFacilityID", "accidents")


def chemical_cooccurrence(raw: RawTables) -> DataFrame:
    """Pairs of known chemicals released by a common surviving report, with the number of such
    reports. Pairs are formed inside one report only (a self-join on the report id)."""
    kept = D.surviving_reports(raw).select("AccidentHistoryID")
    known = raw.chemicals.select("ChemicalID")
    chems = (raw.accident_chemicals.select("AccidentHistoryID", "ChemicalID").join(known, "ChemicalID")
             .join(kept, "AccidentHistoryID").distinct())
    a = chems.select("AccidentHistoryID", F.col("ChemicalID").alias("chemical_a"))
    b = chems.select("AccidentHistoryID", F.col("ChemicalID").alias("chemical_b"))
    pairs = a.join(b, "AccidentHistoryID").where(F.col("chemical_a") < F.col("chemical_b"))
    return pairs.groupBy("chemical_a", "chemical_b").agg(F.count(F.lit(1)).alias("accidents"))


def accidents_by_naics_code(raw: RawTables) -> DataFrame:
    """Per industry code reported on the accident (exact text, NULL a group): surviving reports,
    distinct facilities and the code's description."""
    rows = D.surviving_reports(raw, extra=["NAICSCode"])
    per_fac = rows.groupBy(F.col("NAICSCode").alias("code"), "EPAFacilityID").agg(F.count(F.lit(1)).alias("_n"))
    per_code = per_fac.groupBy("code").agg(F.sum("_n").alias("accidents"), F.count(F.lit(1)).alias("facilities"))
    lk = raw.naics.select(F.col("NAICS_CODE").alias("_c"),
                                            F.col("NAICS_DESCRIPTION").alias("description"))
    return per_code.join(lk, per_code["code"] == lk["_c"], "left").select(
        "code", "description", "accidents", "facilities")


def accident_causes_and_remedies(raw: RawTables) -> DataFrame:
    """Per contributing factor and corrective change: surviving reports with the factor, those with the change too,
    and their share. Every pair has a row, also where nothing was reported. One aggregate without a key counts all
    pairs at once, so that tasks exchange one row each."""
    flag = lambda c: F.coalesce(F.col(c) == "Y", F.lit(False))
    rows = D.surviving_reports(raw, extra=[*CAUSE_COLUMNS, *REMEDY_COLUMNS])
    counts = rows.agg(*[F.count_if(flag(f)).alias(f) for f in CAUSE_COLUMNS],
                      *[F.count_if(flag(f) & flag(c)).alias(f"{f}+{c}") for f in CAUSE_COLUMNS for c in REMEDY_COLUMNS])
    pairs = counts.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.lit(c).alias("change"), F.col(f).alias("factor_accidents"), F.col(f"{f}+{c}").alias("accidents"))
        for f in CAUSE_COLUMNS for c in REMEDY_COLUMNS])))
    return pairs.withColumn("share", F.when(F.col("factor_accidents") > 0, F.col("accidents") / F.col("factor_accidents")))


def company_accident_record(raw: RawTables) -> DataFrame:
    """Per parent company (normalised name, NULL a group): surviving reports, their facilities and deaths. An accident
    counts for the owner named in the first filing that reported it, whoever owns the facility later. Reports are
    summed per filing first, so one aggregate finds both the first filing and the one whose reports survive."""
    deaths = reduce(Column.__add__, [F.coalesce(F.col(c), F.lit(0)) for c in DEATH_COLUMNS])
    rows = D.report_keys(raw, extra=DEATH_COLUMNS, filing_extra=["ParentCompanyName"]).where(
        F.col("_has_filing") & F.col("EPAFacilityID").isNotNull() & F.col("AccidentDate").isNotNull())
    per_filing = rows.groupBy("EPAFacilityID", "AccidentDate", "SubmissionID").agg(
        F.first("_ValidationDate").alias("_vd"), F.first("_ReceiptDate").alias("_rd"),
        F.first("ParentCompanyName").alias("_owner"), F.count(F.lit(1)).alias("_n"), F.sum(deaths).alias("_deaths"))
    per_day = per_filing.groupBy("EPAFacilityID", "AccidentDate").agg(
        F.max(F.struct("_vd", "_rd", "SubmissionID", "_n", "_deaths")).alias("_kept"),
        F.min(F.struct("_rd", "SubmissionID", "_owner")).alias("_first"))
    per_facility = per_day.groupBy(normalize_name(F.col("_first._owner")).alias("owner"), "EPAFacilityID").agg(
        F.sum("_kept._n").alias("_n"), F.sum("_kept._deaths").alias("_deaths"))
    return per_facility.groupBy("owner").agg(F.sum("_n").alias("accidents"), F.count(F.lit(1)).alias("facilities"),
                                             F.sum("_deaths").alias("deaths"))


def accident_rereport_groups(raw: RawTables) -> DataFrame:
    """Per (facility, accident day) with a filing: reports, distinct filings, smallest filing id,
    the winning filing and how many reports it holds. Two aggregates, both map-side combined."""
    rows = D.report_keys(raw).where(
        F.col("_has_filing") & F.col("EPAFacilityID").isNotNull() & F.col("AccidentDate").isNotNull())
    per_filing = rows.groupBy("EPAFacilityID", "AccidentDate", "SubmissionID").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_ValidationDate").alias("_vd"),
        F.first("_ReceiptDate").alias("_rd"))
    g = per_filing.groupBy("EPAFacilityID", "AccidentDate").agg(
        F.sum("_n").alias("reports"),
        F.count(F.lit(1)).alias("filings"),
        F.min("SubmissionID").alias("first_submission_id"),
        F.max(F.struct("_vd", "_rd", "SubmissionID", "_n")).alias("_w"),
    )
    return g.select("EPAFacilityID", "AccidentDate", "reports", "filings", "first_submission_id",
                    F.col("_w.SubmissionID").alias("winner_submission_id"),
                    F.col("_w._n").alias("kept_reports"))


def dedup_audit_summary(raw: RawTables) -> DataFrame:
    """One row: all reports, reports without a usable key, superseded and kept reports."""
    keys = D.report_keys(raw)
    no_key = ~F.col("_has_filing") | F.col("EPAFacilityID").isNull() | F.col("AccidentDate").isNull()
    totals = keys.agg(F.count(F.lit(1)).alias("entries"),
                      F.sum(no_key.cast("long")).alias("no_key"),
                      F.lit(0).cast("long").alias("kept"))
    kept = D.surviving_reports(raw).agg(F.lit(0).cast("long").alias("entries"),
                                        F.lit(0).cast("long").alias("no_key"),
                                        F.count(F.lit(1)).alias("kept"))
    both = totals.unionByName(kept).agg(F.sum("entries").alias("entries"),
                                         F.coalesce(F.sum("no_key"), F.lit(0)).alias("no_key"),
                                         F.sum("kept").alias("kept"))
    return both.select("entries", "no_key",
                       (F.col("entries") - F.col("no_key") - F.col("kept")).alias("superseded"), "kept")


def accident_chemicals_long(raw: RawTables) -> DataFrame:
    """One row per released-chemical row of a surviving report, with facility, day and name."""
    kept = D.surviving_reports(raw).select("AccidentHistoryID", "EPAFacilityID", "AccidentDate")
    rel = raw.accident_chemicals.join(kept, "AccidentHistoryID").join(
        raw.chemicals, "ChemicalID", "left")
    return rel.select("AccidentChemicalID", "AccidentHistoryID", "EPAFacilityID", "AccidentDate",
                      "ChemicalID", "ChemicalName", "QuantityReleased")


def redated_accident_candidates(raw: RawTables, max_gap_days: int = 20) -> DataFrame:
    """Pairs of reports of one facility in different filings whose valid days differ by 1 to
    ``max_gap_days`` and whose chemical lists are equal and non-NULL.

    Re-reports of one accident share a day, so pairing reports directly would form every
    same-day pair only to drop it. Instead the distinct (facility, list, day) keys are paired
    first, by a range join on day buckets ``max_gap_days + 1`` wide (one side copied to the
    neighbouring buckets), and only then expanded to the reports of the two days, so every
    formed report pair is either output or differs only in sharing a filing."""
    width = max_gap_days + 1
    entries = D.accident_entries(raw).select("AccidentHistoryID", "EPAFacilityID", "SubmissionID",
                                             "AccidentDate", "AccidentChemicals")
    r = (entries.where(F.col("EPAFacilityID").isNotNull() & F.col("AccidentChemicals").isNotNull())
         .withColumn("_d", iso_date("AccidentDate")).where(F.col("_d").isNotNull())
         .select("AccidentHistoryID", "EPAFacilityID", "SubmissionID", "AccidentChemicals",
                 F.datediff(F.col("_d"), F.lit("1970-01-01").cast("date")).alias("_day")))
    key = ["EPAFacilityID", "AccidentChemicals"]
    days = r.select(*key, "_day").distinct().withColumn("_bucket", F.floor(F.col("_day") / width))
    lo = days.select(*key, F.col("_day").alias("_d1"), "_bucket")
    hi = days.select(*key, F.col("_day").alias("_d2"),
                     F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)).alias("_bucket"))
    day_pairs = (lo.join(hi, [*key, "_bucket"])
                 .where(((F.col("_d2") - F.col("_d1")) >= 1) & ((F.col("_d2") - F.col("_d1")) <= max_gap_days))
                 .drop("_bucket"))
    a = r.select(*key, F.col("_day").alias("_d1"), F.col("AccidentHistoryID").alias("_ia"), F.col("SubmissionID").alias("_sa"))
    b = r.select(*key, F.col("_day").alias("_d2"), F.col("AccidentHistoryID").alias("_ib"), F.col("SubmissionID").alias("_sb"))
    pairs = day_pairs.join(a, [*key, "_d1"]).join(b, [*key, "_d2"]).where(F.col("_sa") != F.col("_sb"))
    return pairs.select(F.least("_ia", "_ib").alias("id_a"), F.greatest("_ia", "_ib").alias("id_b"), "EPAFacilityID",
                        (F.col("_d2") - F.col("_d1")).cast("int").alias("day_gap"))


# --------------------------------------------------------------------------- latest-filing views


def facilities_by_chemical_latest(raw: RawTables) -> DataFrame:
    """Per held chemical: facilities holding it in their latest filing, largest finite quantity."""
    latest = latest_filings(raw).select("FacilityID", "EPAFacilityID")
    held = held_by_filing(raw, latest)
    per_fac = held.groupBy("ChemicalID", "EPAFacilityID").agg(
        F.first("ChemicalName").alias("ChemicalName"), F.max(finite(F.col("Quantity"))).alias("_q"))
    return per_fac.groupBy("ChemicalID").agg(
        F.first("ChemicalName").alias("ChemicalName"), F.count(F.lit(1)).alias("facilities"),
        F.max("_q").alias("max_quantity"))


def state_chemical_holdings_latest(raw: RawTables) -> DataFrame:
    """Per (state of the latest filing, held chemical): facilities holding it."""
    latest = latest_filings(raw).select("FacilityID", "EPAFacilityID", F.col("FacilityState").alias("State"))
    held = held_by_filing(raw, latest)
    per_fac = held.groupBy("State", "ChemicalID", "EPAFacilityID").agg(F.first("ChemicalName").alias("ChemicalName"))
    return per_fac.groupBy("State", "ChemicalID").agg(
        F.first("ChemicalName").alias("ChemicalName"), F.count(F.lit(1)).alias("facilities"))


def naics_sector_summary(raw: RawTables) -> DataFrame:
    """Per two-digit sector (first two characters of a code, untrimmed): facilities whose latest
    filing lists a code in it and their surviving accident reports, with the sector's own description
    when the code table has one."""
    latest = latest_filings(raw).select("FacilityID", "EPAFacilityID")
    procs = raw.processes.join(latest, "FacilityID")
    codes = raw.process_naics.where(F.col("NAICSCode").isNotNull()).join(procs, "ProcessID")
    per_fac = codes.groupBy(F.substring("NAICSCode", 1, 2).alias("sector"), "EPAFacilityID").count()
    per_sector = per_fac.join(facility_accident_counts(raw), "EPAFacilityID", "left").groupBy("sector").agg(
        F.count(F.lit(1)).alias("facilities"), F.coalesce(F.sum("accidents"), F.lit(0).cast("bigint")).alias("accidents"))
    lk = raw.naics.select(F.col("NAICS_CODE").alias("_c"),
                                            F.col("NAICS_DESCRIPTION").alias("description"))
    return per_sector.join(lk, per_sector["sector"] == lk["_c"], "left").select(
        "sector", "description", "facilities", "accidents")


def deregistered_facilities(raw: RawTables) -> DataFrame:
    """Facilities (the NULL id included) whose latest filing reports a deregistration."""
    latest = latest_filings(raw, include_null_facility=True).where(F.col("DeRegistrationDate").isNotNull())
    return latest.select("EPAFacilityID", F.col("FacilityName").alias("Name"),
                         F.col("FacilityState").alias("State"),
                         day("DeRegistrationDate").alias("LatestDeregDate"),
                         day("DeRegistrationEffectiveDate").alias("LatestDeregEffDate"))


def county_summary(raw: RawTables) -> DataFrame:
    """Per county of the latest filing: facilities, still-registered ones and those whose latest
    filing reports any accident."""
    latest = latest_filings(raw).select("FacilityID", "FacilityCountyFIPS", "DeRegistrationDate")
    reporting = raw.accidents.select("FacilityID").distinct().withColumn("_acc", F.lit(1))
    rows = latest.join(reporting, "FacilityID", "left")
    return rows.groupBy(F.col("FacilityCountyFIPS").alias("CountyFIPS")).agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count(F.when(F.col("DeRegistrationDate").isNull(), 1)).alias("active"),
        F.count("_acc").alias("with_accidents"))


def overdue_resubmissions(raw: RawTables, as_of_day: str = "2025-03-31", years: int = 5) -> DataFrame:
    """Registered facilities whose latest filing's receipt day plus ``years`` falls before
    ``as_of_day``."""
    latest = latest_filings(raw).where(F.col("DeRegistrationDate").isNull())
    d = iso_date("ReceiptDate")
    rows = latest.select("EPAFacilityID", F.col("FacilityID").alias("latest_submission_id"),
                         day("ReceiptDate").alias("latest_receipt"), plus_years(d, years).alias("_due"))
    return rows.where(F.col("_due") < F.lit(as_of_day).cast("date")).select(
        "EPAFacilityID", "latest_submission_id", "latest_receipt",
        F.date_format("_due", "yyyy-MM-dd").alias("due_date"))


def facility_risk_profile(raw: RawTables) -> DataFrame:
    """Per facility: name and state of the latest filing, filing count, registration flag, and
    its all-time surviving accidents, last accident day and deaths."""
    latest = latest_filings(raw).select(
        "EPAFacilityID", F.col("FacilityName").alias("Name"), F.col("FacilityState").alias("State"),
        F.col("_filings").alias("filings"),
        F.col("DeRegistrationDate").isNull().cast("int").alias("registered"))
    deaths = sum((F.coalesce(F.col(c), F.lit(0)) for c in DEATH_COLUMNS[1:]),
                 F.coalesce(F.col(DEATH_COLUMNS[0]), F.lit(0)))
    record = D.surviving_reports(raw, extra=DEATH_COLUMNS).groupBy("EPAFacilityID").agg(
        F.count(F.lit(1)).alias("accidents"), F.max("AccidentDate").alias("last_accident_date"),
        F.sum(deaths).alias("deaths"))
    return latest.join(record, "EPAFacilityID", "left").select(
        "EPAFacilityID", "Name", "State", "filings", "registered",
        F.coalesce(F.col("accidents"), F.lit(0).cast("bigint")).alias("accidents"),
        "last_accident_date",
        F.coalesce(F.col("deaths"), F.lit(0).cast("bigint")).alias("deaths"))


# --------------------------------------------------------------------------- filing histories


def facility_submission_timeline(raw: RawTables) -> DataFrame:
    """Each filing's place in its facility's sequence, previous filing and gap in days."""
    seq = filing_sequence(raw)
    gap = F.datediff(iso_date(F.col("_receipt")), iso_date(F.col("_prev_receipt")))
    return seq.select(F.col("FacilityID").alias("SubmissionID"), "EPAFacilityID",
                      F.col("seq").cast("bigint").alias("seq"), "prev_submission_id",
                      gap.cast("int").alias("days_since_prev"))


def facility_name_runs(raw: RawTables) -> DataFrame:
    """Each filing's place in its facility's sequence, previous filing, gap in days and the number of the run of equal
    names it belongs to (exact text, NULL equal to NULL)."""
    seq = filing_sequence(raw, extra={"FacilityName": F.col("FacilityName")}, lag=["FacilityName"])
    new_name = (F.col("seq") == 1) | ~F.col("FacilityName").eqNullSafe(F.col("prev_FacilityName"))
    gap = F.datediff(iso_date(F.col("_receipt")), iso_date(F.col("_prev_receipt")))
    steps = seq.select(F.col("FacilityID").alias("SubmissionID"), "EPAFacilityID", F.col("seq").cast("bigint").alias("seq"),
                       "prev_submission_id", gap.cast("int").alias("days_since_prev"), new_name.cast("bigint").alias("_new"))
    runs = group_sequence(steps, "EPAFacilityID", [F.col("seq").asc()], seq="_seq", running={"name_run": "_new"})
    return runs.drop("_new", "_seq")


def facility_name_history(raw: RawTables) -> DataFrame:
    """Runs of consecutive filings with the same exact name (NULL equal to NULL), one row each.
    A run starts where the name differs from the previous filing's and ends where it differs from
    the next one's; the k-th start and the k-th end of a facility delimit its k-th run. Every
    step is a skew-safe sequence, so a facility's rows never need to meet in one task."""
    seq = filing_sequence(raw, extra={"FacilityName": F.col("FacilityName")}, lag=["FacilityName"],
                          lead=["FacilityID", "FacilityName"])
    starts = seq.where((F.col("seq") == 1) | ~F.col("FacilityName").eqNullSafe(F.col("prev_FacilityName")))
    ends = seq.where(F.col("next_FacilityID").isNull() | ~F.col("FacilityName").eqNullSafe(F.col("next_FacilityName")))
    s = group_sequence(starts.select("EPAFacilityID", "FacilityID", "FacilityName", "_receipt", "seq"),
                       "EPAFacilityID", [F.col("seq").asc()], seq="_run")
    e = group_sequence(ends.select("EPAFacilityID", F.col("FacilityID").alias("to_submission_id"),
                                   F.col("_receipt").alias("to_receipt"), F.col("seq").alias("_end")),
                       "EPAFacilityID", [F.col("_end").asc()], seq="_run")
    runs = s.join(e, ["EPAFacilityID", "_run"])
    return runs.select("EPAFacilityID", F.col("FacilityName").alias("FacName"),
                       F.col("FacilityID").alias("from_submission_id"), "to_submission_id",
                       F.col("_receipt").alias("from_receipt"), "to_receipt",
                       (F.col("_end") - F.col("seq") + 1).cast("bigint").alias("filings"))


def facility_owner_changes(raw: RawTables) -> DataFrame:
    """Filings whose normalised parent company differs from the facility's previous filing."""
    seq = filing_sequence(raw, extra={"_owner": normalize_name("ParentCompanyName")}, lag=["_owner"])
    return seq.where((F.col("seq") > 1) & ~F.col("_owner").eqNullSafe(F.col("prev__owner"))).select(
        F.col("FacilityID").alias("SubmissionID"), "EPAFacilityID", "prev_submission_id",
        F.col("prev__owner").alias("old_owner"), F.col("_owner").alias("new_owner"))


def facility_chemical_changes(raw: RawTables) -> DataFrame:
    """Chemicals added or dropped by each filing relative to the facility's previous filing."""
    steps = filing_sequence(raw).where(F.col("prev_submission_id").isNotNull()).select(
        F.col("FacilityID").alias("SubmissionID"), "EPAFacilityID", "prev_submission_id")
    sets = (known_held_chemicals(raw).join(raw.processes.select("ProcessID", "FacilityID"), "ProcessID")
            .select(F.col("FacilityID").alias("_sid"), F.col("ChemicalID")).distinct())
    cur = steps.join(sets, steps["SubmissionID"] == sets["_sid"]).drop("_sid")
    prev = steps.join(sets, steps["prev_submission_id"] == sets["_sid"]).drop("_sid")
    added = cur.join(sets, (cur["prev_submission_id"] == sets["_sid"]) & (cur["ChemicalID"] == sets["ChemicalID"]),
                     "left_anti").withColumn("change", F.lit("added"))
    dropped = prev.join(sets, (prev["SubmissionID"] == sets["_sid"]) & (prev["ChemicalID"] == sets["ChemicalID"]),
                        "left_anti").withColumn("change", F.lit("dropped"))
    return added.unionByName(dropped).select("SubmissionID", "EPAFacilityID", "prev_submission_id", "change",
                                             "ChemicalID")


def reregistered_facilities(raw: RawTables) -> DataFrame:
    """Facilities that filed (valid receipt day) after their earliest valid deregistration day."""
    f = raw.filings.where(F.col("EPAFacilityID").isNotNull()).select(
        "EPAFacilityID", iso_date("DeRegistrationDate").alias("_dereg"), iso_date("ReceiptDate").alias("_rec"))
    # One row per facility and receipt day, so that a facility with very many filings stays small.
    days = f.groupBy("EPAFacilityID", "_rec").agg(F.count(F.lit(1)).alias("_n"), F.min("_dereg").alias("_dereg"))
    first = days.groupBy("EPAFacilityID").agg(F.min("_dereg").alias("_first")).where(F.col("_first").isNotNull())
    later = days.join(first, "EPAFacilityID").where(F.col("_rec") > F.col("_first"))
    return later.groupBy("EPAFacilityID").agg(
        F.date_format(F.first("_first"), "yyyy-MM-dd").alias("first_dereg_date"),
        F.sum("_n").alias("later_filings"),
        F.date_format(F.max("_rec"), "yyyy-MM-dd").alias("last_receipt"))


# --------------------------------------------------------------------------- filing-level reports


def submission_type_mix_by_year(raw: RawTables) -> DataFrame:
    """Per (valid receipt year, submission type): filings and distinct facilities."""
    year = F.when(is_iso_day("ReceiptDate"), F.substring("ReceiptDate", 1, 4)).alias("year")
    per_fac = raw.filings.groupBy(year, "SubmissionType", "EPAFacilityID").agg(F.count(F.lit(1)).alias("_n"))
    return per_fac.groupBy("year", "SubmissionType").agg(
        F.sum("_n").alias("filings"), F.count("EPAFacilityID").alias("facilities"))


def validation_lag_by_year(raw: RawTables) -> DataFrame:
    """Per receipt year: filings with valid receipt and validation days, mean and maximum lag."""
    rec, val = iso_date("ReceiptDate"), iso_date("CompletionCheckDate")
    rows = raw.filings.select(F.substring("ReceiptDate", 1, 4).alias("year"), F.datediff(val, rec).alias("_lag")) \
        .where(F.col("_lag").isNotNull())
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("filings"),
                                    F.avg("_lag").cast("double").alias("mean_lag_days"),
                                    F.max("_lag").cast("int").alias("max_lag_days"))


def coordinate_discrepancy(raw: RawTables) -> DataFrame:
    """Per filing with both locations: haversine distance between reported and registry points."""
    f = raw.filings.where(F.col("FacilityLatDecDegs").isNotNull() & F.col("FacilityLongDecDegs").isNotNull()
                          & F.col("FRS_Lat").isNotNull() & F.col("FRS_Long").isNotNull())
    return f.select(F.col("FacilityID").alias("SubmissionID"), "EPAFacilityID",
                    haversine_km(F.col("FacilityLatDecDegs"), F.col("FacilityLongDecDegs"),
                                 F.col("FRS_Lat"), F.col("FRS_Long")).alias("distance_km"))


def unknown_code_report(raw: RawTables) -> DataFrame:
    """Codes used but missing from their lookup (exact text), with their occurrence counts.
    Each anti-join is against a broadcast (size-checked) lookup, so the large tables never shuffle
    before the final, map-side combined count."""
    reasons = raw.filings.select(F.col("RMPSubmissionReasonCode").alias("code")).where(F.col("code").isNotNull())
    reasons = reasons.join(raw.reasons.select(F.col("LookupCode").alias("code")), "code",
                           "left_anti").withColumn("kind", F.lit("reason"))
    naics = raw.process_naics.select(F.col("NAICSCode").alias("code")).where(F.col("code").isNotNull())
    naics = naics.join(raw.naics.select(F.col("NAICS_CODE").alias("code")), "code",
                       "left_anti").withColumn("kind", F.lit("naics"))
    ids = raw.process_chemicals.select("ChemicalID").unionByName(raw.accident_chemicals.select("ChemicalID"))
    chems = (ids.where(F.col("ChemicalID").isNotNull())
             .join(raw.chemicals.select("ChemicalID"), "ChemicalID", "left_anti")
             .select(F.col("ChemicalID").cast("string").alias("code")).withColumn("kind", F.lit("chemical")))
    return (reasons.unionByName(naics).unionByName(chems)
            .groupBy("kind", "code").agg(F.count(F.lit(1)).alias("occurrences")))


def submission_chemicals_long(raw: RawTables) -> DataFrame:
    """Every held-chemical row with its filing, facility and chemical name; nothing filtered."""
    procs = raw.processes.select("ProcessID", F.col("FacilityID").alias("SubmissionID"))
    owners = raw.filings.select(F.col("FacilityID").alias("SubmissionID"), "EPAFacilityID")
    rows = (raw.process_chemicals.join(procs, "ProcessID", "left").join(owners, "SubmissionID", "left")
            .join(raw.chemicals, "ChemicalID", "left"))
    return rows.select("ProcessChemicalID", "ProcessID", "SubmissionID", "EPAFacilityID", "ChemicalID",
                       "ChemicalName", "Quantity")


# --------------------------------------------------------------------------- spatial and graph


def facility_neighbors_within_radius(raw: RawTables, radius_km: float = 1.0) -> DataFrame:
    """Pairs of facilities whose latest locations lie within ``radius_km`` (haversine).

    Points are placed on a 3-D grid of cubes ``radius_km`` wide in Earth-centred coordinates: two
    points within the radius along the surface are within it in a straight line too, so they sit
    in the same or adjacent cubes. One side is copied to its 27 neighbouring cubes and joined on
    the cube; poles and the date line need no special case."""
    latest = latest_filings(raw).select("EPAFacilityID", F.col("FacilityLatDecDegs").alias("lat"),
                                        F.col("FacilityLongDecDegs").alias("lng"))
    pts = latest.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()
                       & ~((F.col("lat") == 0) & (F.col("lng") == 0)))
    phi, lam = F.radians("lat"), F.radians("lng")
    r = F.lit(EARTH_RADIUS_KM / radius_km)
    pts = pts.select("EPAFacilityID", "lat", "lng",
                     F.floor(r * F.cos(phi) * F.cos(lam)).alias("_cx"),
                     F.floor(r * F.cos(phi) * F.sin(lam)).alias("_cy"),
                     F.floor(r * F.sin(phi)).alias("_cz"))
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    a = pts.select(F.col("EPAFacilityID").alias("facility_a"), F.col("lat").alias("_la"),
                   F.col("lng").alias("_ga"), "_cx", "_cy", "_cz")
    b = (pts.withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
         .withColumn("_dz", F.explode(offsets))
         .select(F.col("EPAFacilityID").alias("facility_b"), F.col("lat").alias("_lb"), F.col("lng").alias("_gb"),
                 (F.col("_cx") + F.col("_dx")).alias("_cx"), (F.col("_cy") + F.col("_dy")).alias("_cy"),
                 (F.col("_cz") + F.col("_dz")).alias("_cz")))
    pairs = a.join(b, ["_cx", "_cy", "_cz"]).where(F.col("facility_a") < F.col("facility_b"))
    dist = haversine_km(F.col("_la"), F.col("_ga"), F.col("_lb"), F.col("_gb"))
    return pairs.select("facility_a", "facility_b", dist.alias("distance_km")).where(
        F.col("distance_km") <= F.lit(radius_km))


def facility_company_components(raw: RawTables) -> DataFrame:
    """Corporate families: connected components of facilities and the normalised owner, second
    company and operator names of any of their filings."""
    f = raw.filings.where(F.col("EPAFacilityID").isNotNull())
    names = F.array(normalize_name("ParentCompanyName"), normalize_name("Company2Name"),
                    normalize_name("OperatorName"))
    edges = saved(f.select("EPAFacilityID", F.explode(names).alias("name")).where(F.col("name").isNotNull()).distinct(), "owners")
    nodes = f.select("EPAFacilityID").distinct()
    fac_labels, name_labels = bipartite_components(edges, "EPAFacilityID", "name", nodes=nodes)
    sizes = fac_labels.groupBy("label").agg(F.count(F.lit(1)).alias("facilities"))
    companies = name_labels.groupBy("label").agg(F.count(F.lit(1)).alias("companies"))
    return (fac_labels.join(sizes, "label").join(companies, "label", "left")
            .select("EPAFacilityID", F.col("label").alias("component_id"), "facilities",
                    F.coalesce(F.col("companies"), F.lit(0).cast("bigint")).alias("companies")))


def facility_address_clusters(raw: RawTables) -> DataFrame:
    """Facility ids linked (transitively) by an identical normalised street address and ZIP;
    one row per facility in a cluster of two or more."""
    f = raw.filings.where(F.col("EPAFacilityID").isNotNull() & F.col("FacilityStr1").isNotNull()
                          & F.col("FacilityZipCode").isNotNull())
    edges = f.select("EPAFacilityID", F.concat_ws("\u0001", address_key("FacilityStr1"),
                                                  zip5("FacilityZipCode")).alias("site"))
    fac_labels, _ = bipartite_components(edges, "EPAFacilityID", "site")
    sizes = fac_labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    return fac_labels.join(sizes, "label").select("EPAFacilityID", F.col("label").alias("cluster_id"), "size")


# --------------------------------------------------------------------------- estimates


def approx_facilities_per_chemical(raw: RawTables, rsd: float = 0.01) -> DataFrame:
    """Per held chemical: estimated distinct facilities that ever held it (HyperLogLog++ with
    relative standard deviation ``rsd``; sketches merge map-side, so a hot chemical is cheap)."""
    owners = raw.filings.where(F.col("EPAFacilityID").isNotNull()).select("FacilityID", "EPAFacilityID")
    held = held_by_filing(raw, owners)
    return held.groupBy("ChemicalID").agg(
        F.first("ChemicalName").alias("ChemicalName"),
        F.approx_count_distinct("EPAFacilityID", rsd).cast("double").alias("facilities"))


def approx_held_quantity_quantiles(raw: RawTables, accuracy: int = 1000) -> DataFrame:
    """Per held chemical: exact row count and estimated 50th, 90th and 99th percentile quantity
    (Greenwald-Khanna summaries merged map-side; rank error about 1/``accuracy``)."""
    q = F.col("Quantity")
    rows = known_held_chemicals(raw).where(q.isNotNull() & ~F.isnan(q) & (F.abs(q) != F.lit(float("inf"))))
    pct = F.percentile_approx("Quantity", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("ChemicalID").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p")).select(
        "ChemicalID", "n", F.col("_p")[0].alias("q50"), F.col("_p")[1].alias("q90"), F.col("_p")[2].alias("q99"))
