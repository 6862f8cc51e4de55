"""Hand-worked expectations for the flattened datasets on the tiny fixture database."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantrisk.plans import analytics as A
from plantrisk.plans import datasets as D
from tests import fixture


@pytest.fixture(scope="module")
def raw(spark):
    return fixture.build(spark)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_accident_entries_time_and_lists(raw):
    rows = {r.AccidentHistoryID: r for r in D.accident_entries(raw).collect()}
    assert len(rows) == 9
    assert rows[10].AccidentTime == "1430"
    assert rows[13].AccidentTime == "9:0"  # positional, never repaired
    assert rows[15].AccidentTime is None
    assert rows[18].AccidentTime == "2359"
    assert rows[11].AccidentChemicals == "Chlorine {2} • Ammonia {2}"
    assert rows[12].AccidentChemicals == "Ammonia {2}"
    assert rows[13].AccidentChemicals == "Placeholder {5}"  # id 0 is decoded for accidents
    assert rows[15].AccidentChemicals == "Chlorine {0}"  # NULL quantity and unknown id drop out
    assert rows[18].AccidentChemicals is None
    assert rows[17].EPAFacilityID is None
    assert list(D.accident_entries(raw).columns[:6]) == D.ACCIDENT_COLUMNS[:6]
    assert len(D.accident_entries(raw).columns) == 72


def test_accidents_dedup_keeps_batches_and_old_accidents(raw):
    kept = {r.AccidentHistoryID for r in D.accidents(raw).collect()}
    assert kept == {11, 12, 13, 15, 18}


def test_accidents_subset_and_idempotent(raw):
    entries = D.accident_entries(raw)
    acc = D.accidents(raw)
    assert acc.join(entries, "AccidentHistoryID", "left_anti").count() == 0
    assert acc.count() == acc.distinct().count()


def test_submission_rollups(raw):
    assert as_dict(D.process_naics_by_submission(raw), "SubmissionID", "NAICSCodes") == {
        2: "32531 • 4452", 4: "48-49", 6: None}
    assert as_dict(D.process_chemicals_by_submission(raw), "SubmissionID", "Chemicals") == {
        2: "Ammonia {3000000000} • Chlorine {50} • Chlorine {50} • butane {50}"}
    assert as_dict(D.accident_chemicals_by_submission(raw), "SubmissionID", "AccidentChemicals") == {
        1: "Placeholder {5}", 2: "Chlorine {0}", 3: "Chlorine {2} • Ammonia {2} • Ammonia {2}", 6: None, 99: None}
    counts = {r.SubmissionID: (r.NumAccidents, r.LatestAccidentDate) for r in D.accidents_by_submission(raw).collect()}
    assert counts == {1: (2, "2009-05-01"), 2: (2, "2011-07-07"), 3: (3, "2011-07-07"), 6: (1, "2017-09-09"),
                      99: (1, "2011-07-07")}


def test_submissions(raw):
    rows = {r.SubmissionID: r for r in D.submissions(raw).collect()}
    assert len(rows) == 7
    assert {k for k, r in rows.items() if r.NumAccidents == 0} == {4, 5, 7}
    assert {k for k, r in rows.items() if r.SubReason is not None} == {2, 4, 5}
    assert D.submissions(raw).columns == D.SUBMISSION_COLUMNS


def test_facility_views(raw):
    abf = {r.EPAFacilityID: (r.HasAccident, r.LatestAccidentDate) for r in D.accidents_by_facility(raw).collect()}
    assert abf == {"A": (1, "2011-07-07"), "C": (1, "2017-09-09"), None: (1, "2011-07-07")}
    assert as_dict(D.submissions_by_facility(raw), "EPAFacilityID", "NumSubmissions") == {
        "A": 3, "B": 2, "C": 1, None: 1}
    assert set(as_dict(D.latest_submissions_by_facility(raw), "EPAFacilityID", "SubmissionID").values()) == {2, 4, 6, 7}
    fac = {r.EPAFacilityID: (r.Name, r.NumSubmissions, r.NumAccidentsInLatest) for r in D.facilities(raw).collect()}
    assert fac == {"A": ("Alpha New", 3, 2), "B": ("Beta One", 2, 0), "C": ("Gamma", 1, 1),
                   None: ("Nameless", None, 0)}
    assert D.facilities(raw).columns == D.FACILITY_COLUMNS


def test_accident_date_latest_submissions_null_groups(raw):
    rows = {(r.EPAFacilityID, r.AccidentDate): r.SubmissionIDLatest
            for r in D.accident_date_latest_submissions(raw).collect()}
    assert rows[("A", "2009-05-01")] == 3
    assert rows[("A", "2011-07-07")] == 2
    assert rows[("A", None)] == 2
    assert rows[(None, "2011-07-07")] == 99


def test_dedup_audit_adds_up(raw):
    r = A.dedup_audit_summary(raw).first()
    assert (r.entries, r.no_key, r.kept, r.superseded) == (9, 2, 5, 2)


def test_deregistered_and_overdue(raw):
    assert [r.EPAFacilityID for r in A.deregistered_facilities(raw).collect()] == ["C"]
    overdue = {r.EPAFacilityID: r.due_date for r in A.overdue_resubmissions(raw).collect()}
    assert overdue == {"A": "2020-01-05", "B": "2025-02-02"}


def test_neighbors_within_radius(raw):
    pairs = A.facility_neighbors_within_radius(raw).collect()
    assert [(p.facility_a, p.facility_b) for p in pairs] == [("A", "B")]
    assert 0.1 < pairs[0].distance_km < 0.2


def test_no_python_udf_or_cartesian_in_plans(raw):
    for build in (D.facilities, D.submissions, D.accidents, D.accident_entries, A.chemical_cooccurrence,
                  A.facility_neighbors_within_radius, A.redated_accident_candidates):
        plan = build(raw)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(raw, spark):
    import dataclasses
    shuffled = dataclasses.replace(raw, filings=raw.filings.repartition(3), accidents=raw.accidents.repartition(4))
    a = sorted(D.accidents(raw).select("AccidentHistoryID").collect())
    b = sorted(D.accidents(shuffled).select("AccidentHistoryID").collect())
    assert a == b
    assert D.facilities(shuffled).where(F.col("EPAFacilityID") == "B").first().Name == "Beta One"
