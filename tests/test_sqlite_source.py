"""Reading raw tables from a database file: rowid-range partitions and per-value type coercion."""

from __future__ import annotations

import os
import sqlite3
import tempfile

from plantrisk.schemas import FILINGS
from plantrisk.sources import lake
from plantrisk.sources.sqlite import ingest_sqlite, read_sqlite_table


def _database() -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="sqlite-"), "raw.sqlite")
    con = sqlite3.connect(path)
    cols = [f.name for f in FILINGS.fields]
    con.execute(f"CREATE TABLE tblS1Facilities ({', '.join(cols)})")
    # Filing rows made up for the test; SQLite keeps whatever type each value was inserted with.
    rows = []
    for i in range(1, 101):
        r = {c: None for c in cols}
        r.update(FacilityID=i, EPAFacilityID=f"1000000000{i:02d}", ReceiptDate="2020-01-01 00:00:00",
                 FTE=i * 2, FacilityLatDecDegs=40.5, FacilityZipCode="01234")
        rows.append(r)
    rows[0].update(FacilityID="1", FTE="12.0", FacilityLatDecDegs="not a number", FacilityZipCode=2345)
    con.executemany(f"INSERT INTO tblS1Facilities VALUES ({', '.join('?' for _ in cols)})",
                    [tuple(r[c] for c in cols) for r in rows])
    con.execute("CREATE TABLE tlkpChemicals (ChemicalID, ChemicalName)")
    con.executemany("INSERT INTO tlkpChemicals VALUES (?, ?)", [(0, "Placeholder"), (1, "Ammonia")])
    con.commit()
    con.close()
    return path


def test_read_coerces_to_declared_schema(spark):
    df = read_sqlite_table(spark, _database(), "tblS1Facilities", partitions=4)
    assert df.schema == FILINGS
    rows = {r.FacilityID: r for r in df.collect()}
    assert len(rows) == 100 and sorted(rows) == list(range(1, 101))
    assert rows[1].FTE == 12 and rows[1].FacilityLatDecDegs is None and rows[1].FacilityZipCode == "2345"
    assert rows[2].FacilityZipCode == "01234" and rows[2].FTE == 4
    assert df.rdd.getNumPartitions() == 4


def test_ingest_lands_present_tables(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="lake-"), "lake")
    counts = {r.table: r.rows for r in ingest_sqlite(spark, _database(), root).collect()}
    assert counts == {"raw_filings": 100, "lkp_chemicals": 2}
    landed = spark.read.parquet(os.path.join(lake.current(spark, root), "lkp_chemicals"))
    assert sorted(r.ChemicalName for r in landed.collect()) == ["Ammonia", "Placeholder"]
