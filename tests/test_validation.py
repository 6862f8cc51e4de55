"""Raw tables are checked against the rules as a plain reading of them would, with each offending row set aside."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

from plantrisk.plans import releases as R
from plantrisk.schemas import LOOKUP_KEYS
from plantrisk.sources.raw import RawTables
from tests.conftest import data_dir


def offences(tables: dict[str, list]) -> dict[tuple[str, str], list]:
    """The offending rows of each (table, rule), found row by row."""
    def values(table: str, column: str) -> Counter:
        return Counter(r[column] for r in tables[table] if r[column] is not None)

    def unusable(q: float | None) -> bool:
        return q is None or math.isnan(q) or not -2.0**63 <= q < 2.0**63

    def known(table: str, column: str, parents: Counter, null: bool):
        return [r for r in tables[table] if (null if r[column] is None else r[column] not in parents)]

    filings, processes, accidents = values("raw_filings", "FacilityID"), values("raw_processes", "ProcessID"), values("raw_accidents", "AccidentHistoryID")
    chemicals, reasons, naics = (values(t, k) for t, k in LOOKUP_KEYS.items())
    out = {(t, "duplicate_key"): [r for r in tables[t] if values_of[r[k]] > 1]
           for t, k in (LOOKUP_KEYS | {"raw_filings": "FacilityID"}).items() for values_of in [values(t, k)]}
    return out | {
        ("raw_filings", "null_facility"): [r for r in tables["raw_filings"] if r.EPAFacilityID is None],
        ("raw_filings", "unknown_reason"): known("raw_filings", "RMPSubmissionReasonCode", reasons, False),
        ("raw_processes", "orphan"): known("raw_processes", "FacilityID", filings, True),
        ("raw_accidents", "orphan"): known("raw_accidents", "FacilityID", filings, True),
        ("raw_accidents", "null_date"): [r for r in tables["raw_accidents"] if r.AccidentDate is None],
        ("raw_process_chemicals", "orphan"): known("raw_process_chemicals", "ProcessID", processes, True),
        ("raw_process_chemicals", "unknown_chemical"): known("raw_process_chemicals", "ChemicalID", chemicals, False),
        ("raw_process_chemicals", "unusable_quantity"): [r for r in tables["raw_process_chemicals"] if unusable(r.Quantity)],
        ("raw_accident_chemicals", "orphan"): known("raw_accident_chemicals", "AccidentHistoryID", accidents, True),
        ("raw_accident_chemicals", "unknown_chemical"): known("raw_accident_chemicals", "ChemicalID", chemicals, False),
        ("raw_accident_chemicals", "unusable_quantity"): [r for r in tables["raw_accident_chemicals"] if unusable(r.QuantityReleased)],
        ("raw_process_naics", "orphan"): known("raw_process_naics", "ProcessID", processes, True),
        ("raw_process_naics", "unknown_code"): known("raw_process_naics", "NAICSCode", naics, False),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counts_and_quarantined_rows(spark, folder):
    raw, root = RawTables.load(spark, os.path.join(data_dir(), folder)), tempfile.mkdtemp(prefix="plantrisk-test-")
    want = offences({name: df.collect() for name, df in raw.tables().items()})
    found = {(r.table, r.rule): r.rows for r in R.validate_raw_tables(spark, raw, root, fail_on_duplicate_lookup=False).collect()}
    assert found == {rule: len(rows) for rule, rows in want.items()}
    for (table, rule), rows in want.items():
        assert sorted(map(repr, R.quarantined(spark, root, table, rule).collect())) == sorted(map(repr, rows)), (table, rule)


def test_a_repeated_code_stops_the_release_after_its_rows_are_set_aside(spark, sf0001):
    import dataclasses
    raw, root = RawTables.load(spark, sf0001), tempfile.mkdtemp(prefix="plantrisk-test-")
    one = raw.chemicals.orderBy("ChemicalID").limit(1)
    with pytest.raises(ValueError, match="lkp_chemicals: 2 rows"):
        R.validate_raw_tables(spark, dataclasses.replace(raw, chemicals=raw.chemicals.unionByName(one)), root)
    assert R.quarantined(spark, root, "lkp_chemicals", "duplicate_key").count() == 2
