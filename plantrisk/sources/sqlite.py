"""Parallel ingest of the raw tables from the database file they are distributed in.

The raw database ships as one SQLite file. :class:`SQLiteTableSource` is a Spark Python data
source (``spark.read.format("plantrisk_sqlite")``) that splits a table into rowid ranges, one
input partition each, and reads every range on an executor with the standard library's read-only
``sqlite3`` client, returning Arrow batches. SQLite types each value on its own, so values are
coerced to the declared schema (an integer stored as text becomes a number, a number in a text
column becomes its text, anything unusable becomes NULL). The file must be visible at the same
path on every executor (a shared mount).
"""

from __future__ import annotations

import os
import sqlite3

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from plantrisk.schemas import RAW_SCHEMAS
from plantrisk.sources import lake

# Raw table name in the database file -> name in the lake.
DATABASE_TABLES = {
    "tblS1Facilities": "raw_filings",
    "tblS1Processes": "raw_processes",
    "tblS1Process_NAICS": "raw_process_naics",
    "tblS1ProcessChemicals": "raw_process_chemicals",
    "tblS6AccidentHistory": "raw_accidents",
    "tblS6AccidentChemicals": "raw_accident_chemicals",
    "tlkpChemicals": "lkp_chemicals",
    "tlkpSubmissionReasonCodes": "lkp_reasons",
    "tlkpNAICS": "lkp_naics",
}

_BATCH_ROWS = 10_000


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _to_long(v):
    if v is None or isinstance(v, bool):
        return None if v is None else int(v)
    if isinstance(v, int):
        return v if -(1 << 63) <= v < (1 << 63) else None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return int(f) if f.is_integer() and -(2.0 ** 63) <= f < 2.0 ** 63 else None


def _to_double(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _to_text(v):
    if v is None:
        return None
    if isinstance(v, bytes):
        return v.decode("utf-8", errors="replace")
    return str(v)


_COERCE = {T.LongType: _to_long, T.DoubleType: _to_double, T.StringType: _to_text}
_ARROW = {T.LongType: pa.int64(), T.DoubleType: pa.float64(), T.StringType: pa.string()}


class RowidRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        super().__init__((lo, hi))
        self.lo, self.hi = lo, hi


class SQLiteTableReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.partitions_wanted = int(options.get("partitions", "8"))
        self.schema = schema

    def partitions(self):
        with _connect(self.path) as con:
            lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.table}"').fetchone()
        if lo is None:
            return [RowidRange(0, -1)]
        n = max(1, min(self.partitions_wanted, hi - lo + 1))
        step = (hi - lo + n) // n
        return [RowidRange(s, min(s + step - 1, hi)) for s in range(lo, hi + 1, step)]

    def read(self, partition: RowidRange):
        fields = self.schema.fields
        cols = ", ".join(f'"{f.name}"' for f in fields)
        coerce = [_COERCE[type(f.dataType)] for f in fields]
        arrow_schema = pa.schema([(f.name, _ARROW[type(f.dataType)]) for f in fields])
        with _connect(self.path) as con:
            cur = con.execute(f'SELECT {cols} FROM "{self.table}" WHERE rowid BETWEEN ? AND ?',
                              (partition.lo, partition.hi))
            while True:
                rows = cur.fetchmany(_BATCH_ROWS)
                if not rows:
                    break
                arrays = [pa.array([c(r[i]) for r in rows], type=arrow_schema.field(i).type)
                          for i, c in enumerate(coerce)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


class SQLiteTableSource(DataSource):
    """Options: ``path`` (database file), ``table`` (table in the file), ``lake_name`` (which
    declared schema to apply; defaults to the table's lake name), ``partitions``."""

    @classmethod
    def name(cls) -> str:
        return "plantrisk_sqlite"

    def schema(self):
        lake_name = self.options.get("lake_name") or DATABASE_TABLES[self.options["table"]]
        return RAW_SCHEMAS[lake_name]

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return SQLiteTableReader(dict(self.options), schema)


def read_sqlite_table(spark: SparkSession, path: str, table: str, partitions: int = 8) -> DataFrame:
    """One table of the database file under its declared schema."""
    spark.dataSource.register(SQLiteTableSource)
    return (spark.read.format(SQLiteTableSource.name()).option("path", path).option("table", table)
            .option("partitions", str(partitions)).load())


def ingest_sqlite(spark: SparkSession, path: str, lake_root: str, partitions: int = 8) -> DataFrame:
    """Land every raw table present in the database file as Parquet in a new committed attempt of
    ``lake_root``. Returns (table, rows) with lake names."""
    with _connect(path) as con:
        present = {r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type = 'table'")}
    attempt = lake.new_attempt(lake_root)
    counts = []
    for db_name, lake_name in DATABASE_TABLES.items():
        if db_name not in present:
            continue
        obs = Observation(f"sqlite-{lake_name}")
        df = read_sqlite_table(spark, path, db_name, partitions)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            os.path.join(attempt, lake_name))
        counts.append((lake_name, int(obs.get["rows"])))
    lake.commit(spark, lake_root, attempt, dict(counts))
    return spark.createDataFrame(counts, "table string, rows long")
