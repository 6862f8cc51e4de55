"""The flattened datasets of a filing release, built from the raw tables.

A *filing* (submission) is one risk-plan report of a facility; raw ``FacilityID`` identifies the
filing and ``EPAFacilityID`` the facility. Child rows (processes, industry codes, held chemicals,
accident reports, released chemicals) are rolled up per filing into counts and ordered lists; the
facility view takes each facility's latest filing; the accident view drops reports that a later
filing of the same facility re-reports for the same day.

Plan shape, chosen for very large inputs:

* roll-ups aggregate each child table once per filing *before* joining (no fan-out), and all of
  them are keyed by ``SubmissionID`` so the final joins share one hash partitioning;
* code tables (chemicals, reasons) are broadcast behind a row-count check, which also keeps the
  heavily skewed chemical id out of any shuffle;
* "latest" uses ``max(struct(...))`` aggregates (map-side combined, immune to a facility that owns
  a large share of filings) and only the winners' attributes are joined back;
* deduplication aggregates the winning filing per facility-day map-side and keeps its reports
  with a semi join;
* no dataset sorts; published order is applied by the CSV writer only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantrisk.functions.dates import day, hhmm
from plantrisk.functions.text import quantity_item
from plantrisk.operators.latest import argmax_struct, latest_batch
from plantrisk.operators.rollup import distinct_sorted_list, ordered_list
from plantrisk.schemas import ACCIDENT_PASSTHROUGH_NAMES
from plantrisk.sources.raw import RawTables

# Recency of a filing: validation day, then receipt day, then id, all descending, NULLs last.
RECENCY_COLUMNS = ("ValidationDate", "ReceiptDate", "SubmissionID")

# List order of chemical items: untruncated quantity descending, then name by bytes.
CHEMICAL_ORDER = [("Quantity", True), ("ChemicalName", False)]

SUBMISSION_META_COLUMNS = [
    "SubmissionID", "EPAFacilityID", "ReceiptDate", "ValidationDate", "DeregDate", "DeregEffDate",
    "SubType", "SubReasonCode", "FacName", "FacLat", "FacLng", "FRSLat", "FRSLng", "FacFTE",
    "FacCompany1", "FacCompany2", "FacOperator", "Addr1", "Addr2", "City", "State", "ZipCode",
    "CountyFIPS",
]

ACCIDENT_COLUMNS = [
    "EPAFacilityID", "SubmissionID", "AccidentHistoryID", "AccidentDate", "AccidentTime",
    "AccidentChemicals", *ACCIDENT_PASSTHROUGH_NAMES,
]

SUBMISSION_COLUMNS = [
    "SubmissionID", "ReceiptDate", "ValidationDate", "DeregDate", "DeregEffDate", "SubType",
    "SubReason", "EPAFacilityID", "FacName", "FacLat", "FacLng", "FRSLat", "FRSLng", "FacFTE",
    "FacCompany1", "FacCompany2", "FacOperator", "NAICSCodes", "Chemicals", "AccidentChemicals",
    "NumAccidents", "LatestAccidentDate",
]

LATEST_SUBMISSION_COLUMNS = [
    "SubmissionID", "EPAFacilityID", "FacCompany1", "FacCompany2", "FacOperator", "FacLat",
    "FacLng", "ValidationDate", "ReceiptDate", "DeregDate", "DeregEffDate", "NAICSCodes",
    "Chemicals", "NumAccidents", "LatestAccidentDate", "AccidentChemicals",
]

FACILITY_COLUMNS = [
    "EPAFacilityID", "Name", "LatestCompany1", "LatestCompany2", "LatestOperator", "Addr1",
    "Addr2", "City", "State", "ZipCode", "CountyFIPS", "Lat", "Lng", "NumSubmissions",
    "LatestValidationDate", "LatestReceiptDate", "LatestDeregDate", "LatestDeregEffDate",
    "NAICSCodesInLatest", "ChemicalsInLatest", "AccidentChemicalsInLatest", "NumAccidentsInLatest",
]

NAICS_CODE_COLUMNS = ["NAICSCode", "Description"]


# --------------------------------------------------------------------------- filing level


def submission_meta(raw: RawTables) -> DataFrame:
    """One renamed row per filing, four dates cut to the day; the base every dataset joins to."""
    f = raw.filings
    return f.select(
        F.col("FacilityID").alias("SubmissionID"),
        F.col("EPAFacilityID"),
        day("ReceiptDate").alias("ReceiptDate"),
        day("CompletionCheckDate").alias("ValidationDate"),
        day("DeRegistrationDate").alias("DeregDate"),
        day("DeRegistrationEffectiveDate").alias("DeregEffDate"),
        F.col("SubmissionType").alias("SubType"),
        F.col("RMPSubmissionReasonCode").alias("SubReasonCode"),
        F.col("FacilityName").alias("FacName"),
        F.col("FacilityLatDecDegs").alias("FacLat"),
        F.col("FacilityLongDecDegs").alias("FacLng"),
        F.col("FRS_Lat").alias("FRSLat"),
        F.col("FRS_Long").alias("FRSLng"),
        F.col("FTE").alias("FacFTE"),
        F.col("ParentCompanyName").alias("FacCompany1"),
        F.col("Company2Name").alias("FacCompany2"),
        F.col("OperatorName").alias("FacOperator"),
        F.col("FacilityStr1").alias("Addr1"),
        F.col("FacilityStr2").alias("Addr2"),
        F.col("FacilityCity").alias("City"),
        F.col("FacilityState").alias("State"),
        F.col("FacilityZipCode").alias("ZipCode"),
        F.col("FacilityCountyFIPS").alias("CountyFIPS"),
    )


def filing_recency(raw: RawTables) -> DataFrame:
    """Narrow filing meta: (SubmissionID, EPAFacilityID, ValidationDate, ReceiptDate)."""
    return raw.filings.select(
        F.col("FacilityID").alias("SubmissionID"),
        F.col("EPAFacilityID"),
        day("CompletionCheckDate").alias("ValidationDate"),
        day("ReceiptDate").alias("ReceiptDate"),
    )


def latest_filing_ids(raw: RawTables, with_count: bool = True) -> DataFrame:
    """Per EPAFacilityID (NULL is one facility): the latest filing's SubmissionID and, with
    ``with_count``, the number of filings (``_filings``). One map-side combined aggregate over
    narrow rows."""
    aggs = [argmax_struct(*RECENCY_COLUMNS).alias("_latest")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("_filings"))
    out = filing_recency(raw).groupBy("EPAFacilityID").agg(*aggs)
    return out.select("EPAFacilityID", F.col("_latest.SubmissionID").alias("SubmissionID"),
                      *(["_filings"] if with_count else []))


def latest_filing_keys(raw: RawTables) -> DataFrame:
    """SubmissionIDs of the facilities' latest filings. Always built the same way, so the several
    roll-ups restricted to them share one computed exchange."""
    return latest_filing_ids(raw, with_count=False).select("SubmissionID")


def _restrict(df: DataFrame, col: str, only: DataFrame | None) -> DataFrame:
    """Keep rows whose ``col`` is one of ``only``'s SubmissionIDs (left-semi: only keys move)."""
    if only is None:
        return df
    ids = only.select(F.col("SubmissionID").alias("_only_id"))
    return df.join(ids, df[col] == ids["_only_id"], "left_semi")


# --------------------------------------------------------------------------- accident level


def _released_chemicals(raw: RawTables) -> DataFrame:
    """Released-chemical rows with decoded names (unknown or NULL id gives a NULL name)."""
    return raw.accident_chemicals.join(raw.chemicals, "ChemicalID", "left").select(
        "AccidentHistoryID", "ChemicalName", F.col("QuantityReleased").alias("Quantity")
    )


def accident_chemicals(raw: RawTables) -> DataFrame:
    """One row per report and released chemical, names decoded; a report without chemicals keeps
    one row with NULL name and quantity. Chemical rows of no report are dropped."""
    reports = raw.accidents.select(F.col("FacilityID").alias("SubmissionID"), "AccidentHistoryID")
    return reports.join(_released_chemicals(raw), "AccidentHistoryID", "left").select(
        "SubmissionID", "AccidentHistoryID", "ChemicalName", "Quantity"
    )


def _with_item(df: DataFrame) -> DataFrame:
    return df.withColumn("_item", quantity_item("ChemicalName", "Quantity"))


def accident_chemicals_by_accident(raw: RawTables) -> DataFrame:
    """One row per report with its released chemicals as a quantity-ordered list."""
    return (
        _with_item(accident_chemicals(raw))
        .groupBy("SubmissionID", "AccidentHistoryID")
        .agg(ordered_list("_item", CHEMICAL_ORDER).alias("AccidentChemicals"))
    )


def _report_chemical_lists(raw: RawTables) -> DataFrame:
    """(AccidentHistoryID, AccidentChemicals) straight from the released-chemical rows. Report ids
    are unique, so this equals the per-report list without first joining the wide report rows."""
    return (
        _with_item(_released_chemicals(raw))
        .where(F.col("AccidentHistoryID").isNotNull())
        .groupBy("AccidentHistoryID")
        .agg(ordered_list("_item", CHEMICAL_ORDER).alias("AccidentChemicals"))
    )


def report_rows(raw: RawTables) -> DataFrame:
    """Every report's own columns: its ids, day, HHMM time and the 66 raw columns."""
    return raw.accidents.select(
        F.col("FacilityID").alias("SubmissionID"), "AccidentHistoryID", day("AccidentDate").alias("AccidentDate"),
        hhmm("AccidentTime").alias("AccidentTime"), *ACCIDENT_PASSTHROUGH_NAMES)


def with_report_details(reports: DataFrame, raw: RawTables) -> DataFrame:
    """``reports(SubmissionID, AccidentHistoryID, ...)`` with their facility and chemical list, and the hidden recency fields
    of their filing (``_ValidationDate``, ``_ReceiptDate``)."""
    meta = filing_recency(raw).select("SubmissionID", "EPAFacilityID", F.col("ValidationDate").alias("_ValidationDate"),
                                      F.col("ReceiptDate").alias("_ReceiptDate"))
    return reports.join(_report_chemical_lists(raw), "AccidentHistoryID", "left").join(meta, "SubmissionID", "left")


def _accident_rows(raw: RawTables) -> DataFrame:
    """Every report's published columns plus its filing's recency fields."""
    return with_report_details(report_rows(raw), raw)


def accident_entries(raw: RawTables, rows: DataFrame | None = None) -> DataFrame:
    """Accidents with duplicates: one 72-column row per raw report, re-reports included."""
    return (rows if rows is not None else _accident_rows(raw)).select(*ACCIDENT_COLUMNS)


# Recency of the filing behind a report row, and the column naming that filing.
_DEDUP_RECENCY = ["_ValidationDate", "_ReceiptDate", "SubmissionID"]


def accidents(raw: RawTables) -> DataFrame:
    """Deduplicated accidents: for each (facility, accident day), every report of the latest
    filing that reports that day. Reports without a filing, facility or day are dropped."""
    return latest_batch(_accident_rows(raw), ["EPAFacilityID", "AccidentDate"], _DEDUP_RECENCY, "SubmissionID").select(*ACCIDENT_COLUMNS)


def report_keys(raw: RawTables, extra: list[str] | tuple[str, ...] = (),
                filing_extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Narrow report rows for analytics: AccidentHistoryID, SubmissionID, EPAFacilityID,
    AccidentDate (day), the filing's recency fields, ``_has_filing``, any ``extra`` raw report
    columns and any ``filing_extra`` raw filing columns (NULL for orphan reports)."""
    a = raw.accidents
    meta = raw.filings.select(
        F.col("FacilityID").alias("_sid"), "EPAFacilityID",
        day("CompletionCheckDate").alias("_ValidationDate"), day("ReceiptDate").alias("_ReceiptDate"),
        *[F.col(c) for c in filing_extra],
    )
    return a.join(meta, a["FacilityID"] == meta["_sid"], "left").select(
        "AccidentHistoryID", F.col("FacilityID").alias("SubmissionID"), "EPAFacilityID",
        day("AccidentDate").alias("AccidentDate"), "_ValidationDate", "_ReceiptDate",
        F.col("_sid").isNotNull().alias("_has_filing"), *[F.col(c) for c in extra],
        *[F.col(c) for c in filing_extra],
    )


def surviving_reports(raw: RawTables, extra: list[str] | tuple[str, ...] = (),
                      filing_extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The reports kept by deduplication, narrow (see :func:`report_keys`)."""
    rows = report_keys(raw, extra, filing_extra).where(F.col("_has_filing"))
    return latest_batch(rows, ["EPAFacilityID", "AccidentDate"], _DEDUP_RECENCY, "SubmissionID")


def accident_date_latest_submissions(raw: RawTables) -> DataFrame:
    """Per (facility, accident day), NULLs forming groups: the largest validation day and the
    reporting filing first in recency order."""
    rows = report_keys(raw).select(
        "EPAFacilityID", "AccidentDate", F.col("_ValidationDate").alias("ValidationDate"),
        F.col("_ReceiptDate").alias("ReceiptDate"), "SubmissionID",
    )
    return rows.groupBy("EPAFacilityID", "AccidentDate").agg(
        F.max("ValidationDate").alias("MaxValidationDate"),
        argmax_struct(*RECENCY_COLUMNS).getField("SubmissionID").alias("SubmissionIDLatest"),
    )


# --------------------------------------------------------------------------- filing roll-ups


def process_naics_by_submission(raw: RawTables, only: DataFrame | None = None) -> DataFrame:
    """Per filing with processes: distinct industry codes of all its processes, ascending."""
    p = _restrict(raw.processes, "FacilityID", only)
    return (
        p.join(raw.process_naics, "ProcessID", "left")
        .groupBy(F.col("FacilityID").alias("SubmissionID"))
        .agg(distinct_sorted_list("NAICSCode").alias("NAICSCodes"))
    )


def process_chemicals_by_submission(raw: RawTables, only: DataFrame | None = None) -> DataFrame:
    """Per filing: chemicals held in all its processes as a quantity-ordered list, without the placeholder (id 0)
    and unknown ids. Rows go to their filing as numbers; names, which take more room, are added there from the
    broadcast code table, so the dominant chemical never becomes a shuffle key."""
    held = raw.process_chemicals.where(F.col("ChemicalID") != 0).select("ProcessID", "ChemicalID", "Quantity")
    p = _restrict(raw.processes, "FacilityID", only).select("ProcessID", "FacilityID")
    by_filing = held.join(p, "ProcessID").select("FacilityID", "ChemicalID", "Quantity").repartition("FacilityID")
    return (
        _with_item(by_filing.join(F.broadcast(raw.chemicals), "ChemicalID"))
        .groupBy(F.col("FacilityID").alias("SubmissionID"))
        .agg(ordered_list("_item", CHEMICAL_ORDER).alias("Chemicals"))
    )


def accident_chemicals_by_submission(raw: RawTables, only: DataFrame | None = None) -> DataFrame:
    """Per report filing (orphans included): chemicals released across all its reports, one list
    ordered across reports."""
    reports = _restrict(raw.accidents, "FacilityID", only).select(
        F.col("FacilityID").alias("SubmissionID"), "AccidentHistoryID")
    rows = reports.join(_released_chemicals(raw), "AccidentHistoryID", "left")
    return (
        _with_item(rows)
        .groupBy("SubmissionID")
        .agg(ordered_list("_item", CHEMICAL_ORDER).alias("AccidentChemicals"))
    )


def accidents_by_submission(raw: RawTables, only: DataFrame | None = None) -> DataFrame:
    """Per report filing: raw report count (before dedup) and latest accident day."""
    a = _restrict(raw.accidents, "FacilityID", only)
    return a.groupBy(F.col("FacilityID").alias("SubmissionID")).agg(
        F.count(F.lit(1)).alias("NumAccidents"),
        day(F.max("AccidentDate")).alias("LatestAccidentDate"),
    )


def process_items(raw: RawTables) -> DataFrame:
    """What the processes of each filing list, one row per industry code (NAICSCode) or held chemical (ChemicalID, Quantity)."""
    held = raw.process_chemicals.where(F.col("ChemicalID") != 0).select("ProcessID", "ChemicalID", "Quantity")
    listed = held.unionByName(raw.process_naics.select("ProcessID", "NAICSCode"), allowMissingColumns=True)
    return listed.join(raw.processes.where("FacilityID is not null"), "ProcessID").select(
        F.col("FacilityID").alias("SubmissionID"), "NAICSCode", "ChemicalID", "Quantity")


def with_held_item(items: DataFrame, raw: RawTables) -> DataFrame:
    """Rows of :func:`process_items` with the list item of their chemical (NULL for unknown ones)."""
    return _with_item(items.join(F.broadcast(raw.chemicals), "ChemicalID", "left"))


def process_lists() -> dict[str, Column]:
    """The aggregates that make a filing's lists of its rows from :func:`with_held_item`."""
    return {"NAICSCodes": distinct_sorted_list("NAICSCode"), "Chemicals": ordered_list("_item", CHEMICAL_ORDER)}


def rolled_up(base: DataFrame, raw: RawTables, only: DataFrame | None = None) -> DataFrame:
    """Attach the four per-filing roll-ups to ``base`` by SubmissionID (left joins, one key)."""
    out = base
    for rollup in (process_naics_by_submission(raw, only), process_chemicals_by_submission(raw, only)):
        out = out.join(rollup, "SubmissionID", "left")
    return with_accident_roll_ups(out, raw, only)


def with_accident_roll_ups(base: DataFrame, raw: RawTables, only: DataFrame | None = None) -> DataFrame:
    """Attach the two roll-ups of accident reports to ``base`` by SubmissionID."""
    out = base
    for rollup in (accident_chemicals_by_submission(raw, only), accidents_by_submission(raw, only)):
        out = out.join(rollup, "SubmissionID", "left")
    return out.withColumn("NumAccidents", F.coalesce(F.col("NumAccidents"), F.lit(0).cast("bigint")))


def submission_meta_with_reason(raw: RawTables) -> DataFrame:
    """Every filing-meta column plus reason text."""
    meta = submission_meta(raw)
    reasons = raw.reasons.select(F.col("LookupCode").alias("_code"), F.col("Description").alias("SubReason"))
    return meta.join(reasons, meta["SubReasonCode"] == reasons["_code"], "left").drop("_code")


def submissions(raw: RawTables, only: DataFrame | None = None) -> DataFrame:
    """Published submissions: one flat row per filing with reason text, code list, held and
    released chemical lists, raw accident count (0 when none) and latest accident day."""
    meta = _restrict(submission_meta_with_reason(raw), "SubmissionID", only)
    return rolled_up(meta, raw, only).select(*SUBMISSION_COLUMNS)


def accidents_by_facility(raw: RawTables) -> DataFrame:
    """Per facility with any accident report (orphans under NULL): flag 1 and latest day."""
    per_filing = accidents_by_submission(raw)
    owners = raw.filings.select(F.col("FacilityID").alias("SubmissionID"), "EPAFacilityID")
    return (
        per_filing.join(owners, "SubmissionID", "left")
        .groupBy("EPAFacilityID")
        .agg((F.count(F.lit(1)) > 0).cast("int").alias("HasAccident"),
             F.max("LatestAccidentDate").alias("LatestAccidentDate"))
    )


def submissions_by_facility(raw: RawTables) -> DataFrame:
    """Number of filings per facility id (exact text; NULL is one group)."""
    return raw.filings.groupBy("EPAFacilityID").agg(F.count(F.lit(1)).alias("NumSubmissions"))


def latest_submissions_by_facility(raw: RawTables) -> DataFrame:
    """Per facility (NULL is one): the submissions row of its latest filing. Roll-ups are
    computed for the winning filings only."""
    return submissions(raw, only=latest_filing_keys(raw)).select(*LATEST_SUBMISSION_COLUMNS)


def facilities(raw: RawTables, among: DataFrame | None = None) -> DataFrame:
    """Published facilities: one row per facility id (NULL and deregistered included) with the
    attributes and lists of its latest filing and its filing count (NULL for the NULL id). The roll-ups are
    built for the latest filings only, so child rows of other filings may be there or not.

    With ``among`` (column EPAFacilityID, NULL counting as an id), only those facilities."""
    winners = latest_filing_ids(raw)
    if among is None:
        return facilities_of(raw, winners, latest_filing_keys(raw))
    ids = among.select(F.col("EPAFacilityID").alias("_k")).distinct()
    winners = winners.join(ids, F.col("EPAFacilityID").eqNullSafe(F.col("_k")), "left_semi")
    return facilities_of(raw, winners, winners.select("SubmissionID"))


def facilities_of(raw: RawTables, winners: DataFrame, only: DataFrame, *extra: str) -> DataFrame:
    """Published facilities built from the given filings: ``winners`` has EPAFacilityID, SubmissionID, ``_filings``
    and any ``extra`` columns to keep in front; ``only`` lists its SubmissionIDs."""
    base = winners.join(submission_meta(raw).drop("EPAFacilityID"), "SubmissionID")
    return published_facilities(rolled_up(base, raw, only), *extra)


def published_facilities(rows: DataFrame, *extra: str) -> DataFrame:
    return rows.select(
        *extra,
        "EPAFacilityID",
        F.col("FacName").alias("Name"),
        F.col("FacCompany1").alias("LatestCompany1"),
        F.col("FacCompany2").alias("LatestCompany2"),
        F.col("FacOperator").alias("LatestOperator"),
        "Addr1", "Addr2", "City", "State", "ZipCode", "CountyFIPS",
        F.col("FacLat").alias("Lat"),
        F.col("FacLng").alias("Lng"),
        F.when(F.col("EPAFacilityID").isNotNull(), F.col("_filings")).alias("NumSubmissions"),
        F.col("ValidationDate").alias("LatestValidationDate"),
        F.col("ReceiptDate").alias("LatestReceiptDate"),
        F.col("DeregDate").alias("LatestDeregDate"),
        F.col("DeregEffDate").alias("LatestDeregEffDate"),
        F.col("NAICSCodes").alias("NAICSCodesInLatest"),
        F.col("Chemicals").alias("ChemicalsInLatest"),
        F.col("AccidentChemicals").alias("AccidentChemicalsInLatest"),
        F.col("NumAccidents").alias("NumAccidentsInLatest"),
    )


def naics_codes(raw: RawTables) -> DataFrame:
    """Published industry-code table, renamed; codes stay text."""
    return raw.naics.select(F.col("NAICS_CODE").alias("NAICSCode"),
                            F.col("NAICS_DESCRIPTION").alias("Description"))


# View names SQL users query by -> dataset builders (see plans.views).
NAMED_VIEWS = {
    "SubmissionMeta": submission_meta,
    "AccidentChemicals": accident_chemicals,
    "AccidentChemicalsByAccident": accident_chemicals_by_accident,
    "AccidentEntries": accident_entries,
    "AccidentDateLatestSubmissions": accident_date_latest_submissions,
    "Accidents": accidents,
    "ProcessNAICSBySubmission": process_naics_by_submission,
    "ProcessChemicalsBySubmission": process_chemicals_by_submission,
    "AccidentChemicalsBySubmission": accident_chemicals_by_submission,
    "AccidentsBySubmission": accidents_by_submission,
    "Submissions": submissions,
    "AccidentsByFacility": accidents_by_facility,
    "SubmissionsByFacility": submissions_by_facility,
    "LatestSubmissionsByFacility": latest_submissions_by_facility,
    "Facilities": facilities,
}
