"""Chemical sets and quantity breaks against plain searches, and year ranges against exact counts."""

from __future__ import annotations

import dataclasses
import itertools
import math
import random
import statistics

from pyspark.sql import functions as F

from plantrisk.plans import year_summaries
from plantrisk.plans.history import chemical_inventory_by_year
from plantrisk.sources.raw import RawTables
from tests import fixture


def holdings(spark, baskets: list[set[int]]) -> RawTables:
    """One facility, filing and process for each basket of chemicals."""
    raw = fixture.build(spark)
    n = len(baskets)
    one = raw.filings.where("FacilityID = 4")
    filings = spark.range(n).join(one).withColumns({"FacilityID": F.col("id"), "EPAFacilityID": F.concat(F.lit("f"), "id")}).drop("id")
    held = [(i, p, c, 5.0) for i, (p, c) in enumerate((p, c) for p, basket in enumerate(baskets) for c in basket)]
    return dataclasses.replace(
        raw, filings=filings, processes=spark.createDataFrame([(i, i) for i in range(n)], raw.processes.schema),
        process_chemicals=spark.createDataFrame(held, "ProcessChemicalID long, ProcessID long, ChemicalID long, Quantity double").select(raw.process_chemicals.columns),
        chemicals=spark.createDataFrame([(i, f"c{i}") for i in range(8)], raw.chemicals.schema))


def plain_split(values: list[float]) -> list[int]:
    """The best of all ways to cut a series into runs of three or more."""
    options = []
    for cuts in range(len(values) // 3):
        for at in itertools.combinations(range(3, len(values) - 2), cuts):
            parts = [values[a:b] for a, b in zip((0, *at), (*at, len(values)), strict=True)]
            if all(len(p) >= 3 for p in parts):
                options.append((round(cuts + sum(statistics.pvariance(p) * len(p) for p in parts), 9), cuts, at))
    return list(min(options)[2]) if options else []


def test_year_ranges_from_summaries_added_year_by_year(spark, tmp_path):
    rng = random.Random(6)
    rows = [(f"f{rng.randrange(900)}", rng.choice([" tx", "TX", "ks ", "", None]), f"{rng.randrange(1998, 2027)}-03-01 00:00:00") for _ in range(6000)]
    rows += [(None, "TX", "2001-01-01"), ("x", "TX", "03/04/2001"), ("x", "TX", None)]
    filings = spark.createDataFrame(rows, "EPAFacilityID string, FacilityState string, ReceiptDate string")
    folder = str(tmp_path / "summaries")
    early = F.coalesce(F.col("ReceiptDate") < "2010", F.lit(True))
    for part in (early, ~early, F.col("ReceiptDate") > "2020"):  # the last filings come twice
        year_summaries.add_summaries(filings.where(part), folder)
    found = {(r.state, r.first_year, r.last_year): r.facilities for r in year_summaries.facilities_by_year_range(spark, folder).collect()}
    exact = {}
    for facility, state, day in rows[:6000]:
        year = int(day[:4])
        for first in range(1999, year + 1):
            for last in range(year, 2026):
                exact.setdefault(((state or "").strip().upper() or None, first, last), set()).add(facility)
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(v)) <= max(2, 0.05 * len(v)) for k, v in exact.items())
