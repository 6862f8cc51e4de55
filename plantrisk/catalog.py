"""Entry points over a lake folder: each function takes ``(spark, root)``, where ``root`` holds the
raw tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write files put them in fresh
folders under the session's shared checkpoint folder and return what they wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrisk.operators.marks import semi_join
from plantrisk.plans import analytics as A
from plantrisk.plans import chemicals as C
from plantrisk.plans import datasets as D
from plantrisk.plans import history as H
from plantrisk.plans import places as P
from plantrisk.plans import releases as R
from plantrisk.plans import views as V
from plantrisk.plans import year_summaries as Y
from plantrisk.session import fresh_dir
from plantrisk.sources.raw import RawTables


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables.load(spark, root)


def submission_meta(spark: SparkSession, root: str) -> DataFrame:
    return D.submission_meta(_raw(spark, root))


def accident_chemicals(spark: SparkSession, root: str) -> DataFrame:
    return D.accident_chemicals(_raw(spark, root))


def accident_chemicals_by_accident(spark: SparkSession, root: str) -> DataFrame:
    return D.accident_chemicals_by_accident(_raw(spark, root))


def accident_entries(spark: SparkSession, root: str) -> DataFrame:
    return D.accident_entries(_raw(spark, root))


def accidents(spark: SparkSession, root: str) -> DataFrame:
    return D.accidents(_raw(spark, root))


def accident_date_latest_submissions(spark: SparkSession, root: str) -> DataFrame:
    return D.accident_date_latest_submissions(_raw(spark, root))


def process_naics_by_submission(spark: SparkSession, root: str) -> DataFrame:
    return D.process_naics_by_submission(_raw(spark, root))


def process_chemicals_by_submission(spark: SparkSession, root: str) -> DataFrame:
    return D.process_chemicals_by_submission(_raw(spark, root))


def accident_chemicals_by_submission(spark: SparkSession, root: str) -> DataFrame:
    return D.accident_chemicals_by_submission(_raw(spark, root))


def accidents_by_submission(spark: SparkSession, root: str) -> DataFrame:
    return D.accidents_by_submission(_raw(spark, root))


def submissions(spark: SparkSession, root: str) -> DataFrame:
    return D.submissions(_raw(spark, root))


def accidents_by_facility(spark: SparkSession, root: str) -> DataFrame:
    return D.accidents_by_facility(_raw(spark, root))


def submissions_by_facility(spark: SparkSession, root: str) -> DataFrame:
    return D.submissions_by_facility(_raw(spark, root))


def latest_submissions_by_facility(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_submissions_by_facility(_raw(spark, root))


def facilities(spark: SparkSession, root: str) -> DataFrame:
    return D.facilities(_raw(spark, root))


def naics_codes(spark: SparkSession, root: str) -> DataFrame:
    return D.naics_codes(_raw(spark, root))


def facility_accident_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.facility_accident_counts(_raw(spark, root))


def accident_impacts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.accident_impacts_by_year(_raw(spark, root))


def accident_impacts_by_state(spark: SparkSession, root: str) -> DataFrame:
    return A.accident_impacts_by_state(_raw(spark, root))


def chemical_release_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.chemical_release_summary(_raw(spark, root))


def top_facilities_by_accidents(spark: SparkSession, root: str) -> DataFrame:
    return A.top_facilities_by_accidents(_raw(spark, root))


def chemical_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return A.chemical_cooccurrence(_raw(spark, root))


def accidents_by_naics_code(spark: SparkSession, root: str) -> DataFrame:
    return A.accidents_by_naics_code(_raw(spark, root))


def accident_causes_and_remedies(spark: SparkSession, root: str) -> DataFrame:
    return A.accident_causes_and_remedies(_raw(spark, root))


def company_accident_record(spark: SparkSession, root: str) -> DataFrame:
    return A.company_accident_record(_raw(spark, root))


def facility_name_runs(spark: SparkSession, root: str) -> DataFrame:
    return A.facility_name_runs(_raw(spark, root))


def facility_release_history(spark: SparkSession, root: str) -> DataFrame:
    return H.facility_release_history(_raw(spark, root))


def chemical_inventory_by_year(spark: SparkSession, root: str) -> DataFrame:
    return H.chemical_inventory_by_year(_raw(spark, root))


def omitted_accidents(spark: SparkSession, root: str) -> DataFrame:
    return H.omitted_accidents(_raw(spark, root))


def accident_rereport_groups(spark: SparkSession, root: str) -> DataFrame:
    return A.accident_rereport_groups(_raw(spark, root))


def dedup_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.dedup_audit_summary(_raw(spark, root))


def accident_chemicals_long(spark: SparkSession, root: str) -> DataFrame:
    return A.accident_chemicals_long(_raw(spark, root))


def redated_accident_candidates(spark: SparkSession, root: str) -> DataFrame:
    return A.redated_accident_candidates(_raw(spark, root))


def facilities_by_chemical_latest(spark: SparkSession, root: str) -> DataFrame:
    return A.facilities_by_chemical_latest(_raw(spark, root))


def state_chemical_holdings_latest(spark: SparkSession, root: str) -> DataFrame:
    return A.state_chemical_holdings_latest(_raw(spark, root))


def naics_sector_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.naics_sector_summary(_raw(spark, root))


def deregistered_facilities(spark: SparkSession, root: str) -> DataFrame:
    return A.deregistered_facilities(_raw(spark, root))


def county_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.county_summary(_raw(spark, root))


def overdue_resubmissions(spark: SparkSession, root: str) -> DataFrame:
    return A.overdue_resubmissions(_raw(spark, root))


def facility_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.facility_risk_profile(_raw(spark, root))


def facility_submission_timeline(spark: SparkSession, root: str) -> DataFrame:
    return A.facility_submission_timeline(_raw(spark, root))


def facility_name_history(spark: SparkSession, root: str) -> DataFrame:
    return A.facility_name_history(_raw(spark, root))


def facility_owner_changes(spark: SparkSession, root: str) -> DataFrame:
    return A.facility_owner_changes(_raw(spark, root))


def facility_chemical_changes(spark: SparkSession, root: str) -> DataFrame:
    return A.facility_chemical_changes(_raw(spark, root))


def reregistered_facilities(spark: SparkSession, root: str) -> DataFrame:
    return A.reregistered_facilities(_raw(spark, root))


def submission_type_mix_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.submission_type_mix_by_year(_raw(spark, root))


def validation_lag_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.validation_lag_by_year(_raw(spark, root))


def coordinate_discrepancy(spark: SparkSession, root: str) -> DataFrame:
    return A.coordinate_discrepancy(_raw(spark, root))


def unknown_code_report(spark: SparkSession, root: str) -> DataFrame:
    return A.unknown_code_report(_raw(spark, root))


def submission_chemicals_long(spark: SparkSession, root: str) -> DataFrame:
    return A.submission_chemicals_long(_raw(spark, root))


def facility_neighbors_within_radius(spark: SparkSession, root: str) -> DataFrame:
    return A.facility_neighbors_within_radius(_raw(spark, root))


def facility_company_components(spark: SparkSession, root: str) -> DataFrame:
    return A.facility_company_components(_raw(spark, root))


def facility_address_clusters(spark: SparkSession, root: str) -> DataFrame:
    return A.facility_address_clusters(_raw(spark, root))


def approx_facilities_per_chemical(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_facilities_per_chemical(_raw(spark, root))


def approx_held_quantity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_held_quantity_quantiles(_raw(spark, root))


# --------------------------------------------------------------------------- release jobs


def export_release(spark: SparkSession, root: str) -> DataFrame:
    return R.export_release(spark, _raw(spark, root), fresh_dir(spark, "release"))


def export_release_as_of(spark: SparkSession, root: str) -> DataFrame:
    return R.export_release_as_of(spark, _raw(spark, root), fresh_dir(spark, "releases"))


def _changes(spark: SparkSession, root: str) -> tuple[DataFrame, str, str]:
    """Changes between the past and the current release: their counts, and the folders of the change sets and the past release."""
    base = fresh_dir(spark, "releases")
    raw, old, new, changes = _raw(spark, root), *(os.path.join(base, x) for x in ("old", "new", "changes"))
    R.export_release(spark, raw, new, old)
    return R.release_changes(spark, old, new, changes), changes, old


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    return _changes(spark, root)[0]


def release_changes_json(spark: SparkSession, root: str) -> DataFrame:
    """The content of the change-set files between the past and the current release."""
    return R.read_change_sets(spark, _changes(spark, root)[1])


def release_from_change_sets(spark: SparkSession, root: str) -> DataFrame:
    """The cells of the current release as it is made from the past release and the change sets between them."""
    _, changes, old = _changes(spark, root)
    updated = fresh_dir(spark, "updated-release")
    R.update_release(spark, old, changes, updated)
    return R.release_cells(R.read_release(spark, updated))


def release_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Lands the past and then the current raw tables in one folder, and builds a release after each landing from
    that folder alone. Returns (landing, dataset, rows)."""
    raw, base = _raw(spark, root), fresh_dir(spark, "landings")
    landed, out = os.path.join(base, "raw"), None
    for number, tables in enumerate((raw.as_of(R.DEFAULT_AS_OF, semi_join), raw), 1):
        R.land_tables(spark, tables.tables(), landed)
        rows = R.export_release(spark, RawTables.load(spark, landed), os.path.join(base, f"release-{number}"))
        rows = rows.select(F.lit(number).alias("landing"), "dataset", "rows")
        out = rows if out is None else out.unionByName(rows)
    return out


def diff_facilities_release(spark: SparkSession, root: str) -> DataFrame:
    return R.diff_published(_raw(spark, root), "facilities").flat()


def diff_submissions_release(spark: SparkSession, root: str) -> DataFrame:
    return R.diff_published(_raw(spark, root), "submissions").flat()


def diff_accidents_release(spark: SparkSession, root: str) -> DataFrame:
    return R.diff_published(_raw(spark, root), "accidents").flat()


def diff_accidents_with_duplicates_release(spark: SparkSession, root: str) -> DataFrame:
    return R.diff_published(_raw(spark, root), "accidents-with-duplicates").flat()


def release_change_column_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.release_change_column_counts(_raw(spark, root))


def diff_naics_codes(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    R.write_naics_change_set(spark, raw, fresh_dir(spark, "naics-changes"))
    return R.diff_naics_codes(raw)


def ingest_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    return R.ingest_raw_tables(spark, root, fresh_dir(spark, "lake"))


def validate_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    return R.validate_raw_tables(spark, _raw(spark, root), fresh_dir(spark, "quarantine"))


def csv_release_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return R.csv_release_roundtrip(spark, _raw(spark, root), fresh_dir(spark, "roundtrip"))


def incremental_release_refresh(spark: SparkSession, root: str) -> DataFrame:
    return R.incremental_release_refresh(spark, _raw(spark, root), fresh_dir(spark, "facilities-table"))


def register_named_views(spark: SparkSession, root: str) -> DataFrame:
    return V.register_named_views(spark, _raw(spark, root))


def undeclared_chemical_releases(spark: SparkSession, root: str) -> DataFrame:
    return C.undeclared_chemical_releases(_raw(spark, root))


def accident_free_time_by_chemical(spark: SparkSession, root: str) -> DataFrame:
    return C.accident_free_time_by_chemical(_raw(spark, root))


def chemical_sets_held_together(spark: SparkSession, root: str) -> DataFrame:
    return C.chemical_sets_held_together(_raw(spark, root))


def held_quantity_breaks(spark: SparkSession, root: str) -> DataFrame:
    return C.held_quantity_breaks(_raw(spark, root))


def nearest_same_chemical_facilities(spark: SparkSession, root: str) -> DataFrame:
    return P.nearest_same_chemical_facilities(_raw(spark, root))


def accident_hot_spots(spark: SparkSession, root: str) -> DataFrame:
    return P.accident_hot_spots(_raw(spark, root))


def facilities_by_year_range(spark: SparkSession, root: str) -> DataFrame:
    summaries = fresh_dir(spark, "year-summaries")
    Y.add_summaries(_raw(spark, root).filings, summaries)
    return Y.facilities_by_year_range(spark, summaries)
