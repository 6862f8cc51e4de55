"""Releases: publishing the five flat outputs as CSV, comparing releases by key, rebuilding a
past release, landing and validating the raw tables, and refreshing a published table in place.

Every job writes into new folders only (see :mod:`plantrisk.sources.lake`) and returns a small
DataFrame describing what it wrote, built from counts gathered *during* the writes.
"""

from __future__ import annotations

import dataclasses
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plantrisk.functions.render import as_text
from plantrisk.operators.diff import KeyedDiff, keyed_diff, without_equal_rows
from plantrisk.operators.lookup import assert_unique_key
from plantrisk.operators.patch import RECORD, apply_change_set
from plantrisk.operators.ranges import join_in_ranges
from plantrisk.plans import datasets as D
from plantrisk.schemas import LOOKUP_KEYS, RAW_SCHEMAS, RELEASE_KEYS
from plantrisk.session import on_disk, saved
from plantrisk.sources import buckets, lake
from plantrisk.sources.csv_release import read_csv_text, write_csv
from plantrisk.sources.raw import RawTables, read_table

# Cut-off of the as-of release that the current release is compared against.
DEFAULT_AS_OF = "2024-01-01"


def _desc(*cols: str) -> list[Column]:
    """Descending; ids by number, also where a release was read back as text."""
    return [F.col(c).cast("long" if c in ("SubmissionID", "AccidentHistoryID") else "string").desc() for c in cols]


# Published order of each output (the facility and code tables are written by key).
RELEASE_ORDER = {
    "facilities": lambda: [F.col("EPAFacilityID").asc()],
    "submissions": lambda: _desc("SubmissionID"),
    "accidents": lambda: _desc("SubmissionID", "AccidentDate", "AccidentTime", "AccidentHistoryID"),
    "accidents-with-duplicates": lambda: _desc("SubmissionID", "AccidentDate", "AccidentTime", "AccidentHistoryID"),
    "naics-codes": lambda: [F.col("NAICSCode").asc()],
}


# Builders of the five published outputs, by release file name.
PUBLISHED = {
    "facilities": D.facilities,
    "submissions": D.submissions,
    "accidents": D.accidents,
    "accidents-with-duplicates": D.accident_entries,
    "naics-codes": D.naics_codes,
}


# Rows in each file of an output with a row per filing or report.
FILE_ROWS = 100_000

# Upper bound on Spark jobs a release job submits at the same time.
MAX_CONCURRENT_JOBS = 8


def run_concurrently(tasks: dict[str, callable]) -> dict[str, object]:
    """Run independent Spark actions as concurrent jobs (one driver thread each), so their stages
    share the cluster instead of queueing behind each other. Results keep the tasks' order."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), MAX_CONCURRENT_JOBS))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def check_lookups(raw: RawTables) -> None:
    """Fail before building when a code table repeats a key (it would multiply joined rows)."""
    for name, key in LOOKUP_KEYS.items():
        assert_unique_key(raw.tables()[name], key, name)


def release_rows(raw: RawTables, past: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The wide rows per filing (for submissions and facilities) and per report (for both accident outputs), which name
    the facilities whose latest filing it is and the latest filing that reports the day. With the day ``past``, they do so for
    the release of that day too: a filing keeps its processes and reports, so its rows are the same in a past release.

    Both are spread over files by ranges of the published order. Marks and lists of accidents are put together by id alone, and meet
    the many columns of a filing or report only there, so that these are moved once. The lists of processes are made there too."""
    filings, reports = D.submission_meta_with_reason(raw), D.report_rows(raw)
    of_filing = D.with_accident_roll_ups(raw.filings.select(F.col("FacilityID").alias("SubmissionID")).distinct(), raw)
    key = ["SubmissionID", "AccidentHistoryID", "AccidentDate"]
    of_report = D.with_report_details(reports.select(*key).distinct(), raw)
    for tables, mark in ((raw, "_now"), *([(raw.as_of(past), "_past")] if past else [])):
        latest = D.latest_filing_ids(tables).groupBy("SubmissionID").agg(F.collect_list(F.struct("EPAFacilityID", "_filings")).alias(mark))
        of_filing = of_filing.join(latest, "SubmissionID", "left")
        of_day = D.accident_date_latest_submissions(tables).select("EPAFacilityID", "AccidentDate", F.col("SubmissionIDLatest").alias(mark))
        of_report = of_report.join(of_day, ["EPAFacilityID", "AccidentDate"], "left")
    # A filing id that is repeated gives each of its reports several facilities.
    found = F.struct(*[c for c in of_report.columns if c not in key])
    of_report = of_report.groupBy(*key).agg(F.collect_list(found).alias("_found"))
    files = [1 + table.count() // FILE_ROWS for table in (raw.filings, raw.accidents)]
    filings = join_in_ranges(filings, of_filing, ["SubmissionID"], _desc("SubmissionID"), files[0],
                             D.process_items(raw), D.process_lists(), lambda items: D.with_held_item(items, raw))
    reports = join_in_ranges(reports, of_report, key, _desc("SubmissionID", "AccidentDate"), files[1])
    return (filings.withColumn("NumAccidents", F.coalesce("NumAccidents", F.lit(0).cast("long"))),
            reports.select("*", F.inline("_found")).drop("_found"))


def outputs_of(raw: RawTables, filings: DataFrame, reports: DataFrame, past: str | None = None) -> dict[str, DataFrame]:
    """The five outputs of the current release, or of the one of the day ``past``, cut from :func:`release_rows` in their order."""
    mark = "_now"
    if past:
        raw, mark = raw.as_of(past), "_past"
        filings, reports = filings.where(F.col("ReceiptDate") < past), reports.where(F.col("_ReceiptDate") < past)
    return {
        "facilities": D.published_facilities(filings.drop("EPAFacilityID").select("*", F.inline(mark))),
        "submissions": filings.select(*D.SUBMISSION_COLUMNS),
        "accidents": reports.where(F.col("SubmissionID") == F.col(mark)).select(*D.ACCIDENT_COLUMNS),
        "accidents-with-duplicates": D.accident_entries(raw, rows=reports),
        "naics-codes": D.naics_codes(raw),
    }


def export_release(spark: SparkSession, raw: RawTables, release_root: str, past_root: str | None = None, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """Build and write the five outputs as one release of gzipped CSV files under ``release_root``, and with ``past_root``
    also the release of the day ``cutoff`` there. A rerun after a stop writes a fresh attempt and commits it; the
    half-written attempt is never read.

    The wide rows are sorted once and kept on disk, which leaves memory to the sorts, until the concurrent writes finish, so neither the
    largest child tables nor the outputs with a row per filing or report are shuffled again. Returns (dataset, rows)."""
    check_lookups(raw)
    past = cutoff if past_root else None
    rows = []
    for df, name in zip(release_rows(raw, past), ("submissions", "accidents")):
        rows.append(df.sortWithinPartitions(*RELEASE_ORDER[name]()).persist(StorageLevel.DISK_ONLY))
    roots = {None: release_root} | ({past: past_root} if past else {})
    attempts = {day: lake.new_attempt(root) for day, root in roots.items()}

    def write(day: str | None, name: str, df: DataFrame) -> int:
        order = RELEASE_ORDER[name]() if name in ("facilities", "naics-codes") else None
        return write_csv(df, os.path.join(attempts[day], name), order, "gzip")

    try:
        run_concurrently({str(i): df.count for i, df in enumerate(rows)})
        written = run_concurrently({(day, name): (lambda d=day, n=name, df=df: write(d, n, df))
                                    for day in roots for name, df in outputs_of(raw, *rows, day).items()})
    finally:
        for df in rows:
            df.unpersist()
    for day, root in roots.items():
        counts = {name: n for (d, name), n in written.items() if d == day}
        lake.commit(spark, root, attempts[day], counts)
    return spark.createDataFrame([(name, n) for (day, name), n in written.items() if day is None], "dataset string, rows long")


def export_release_as_of(spark: SparkSession, raw: RawTables, releases_root: str,
                         cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """The release as it stood at ``cutoff`` (filings received before it, prior code table),
    written under ``<releases_root>/as-of-<cutoff>``. Returns (dataset, rows)."""
    raw = raw.as_of(cutoff)
    # Joins make these tables, and marks, lists and counts all start from them. The past filings are only a filter on a scan.
    with on_disk(raw.processes, raw.accidents, raw.accident_chemicals):
        return export_release(spark, raw, os.path.join(releases_root, f"as-of-{cutoff}"))


def read_release(spark: SparkSession, release_root: str) -> dict[str, DataFrame]:
    """The five outputs of a committed (or plain) release folder, as all-text tables."""
    base = lake.resolve(spark, release_root)
    return {name: read_csv_text(spark, os.path.join(base, name)) for name in RELEASE_KEYS}


def release_changes(spark: SparkSession, old_release: str, new_release: str, out_root: str | None) -> DataFrame:
    """Compare two CSV releases by key and write one change set per output, as gzipped JSON lines, under
    ``out_root``. Returns (dataset, added, removed, changed, columns_added, columns_removed)."""
    if not out_root:
        raise ValueError("release_changes needs an output location")
    old, new = read_release(spark, old_release), read_release(spark, new_release)
    attempt = lake.new_attempt(out_root)

    def compare(name: str, key: str) -> tuple:
        diff = keyed_diff(*without_equal_rows(old[name], new[name], key), key)
        obs = Observation(f"changes-{name}-{uuid.uuid4().hex[:8]}")
        kinds = [F.count(F.when((F.col("section") == k) & F.col("key").isNotNull(), 1)).alias(k) for k in ("added", "removed", "changed")]
        diff.change_set().observe(obs, *kinds).write.mode("errorifexists").json(os.path.join(attempt, name), compression="gzip")
        m = obs.get
        return (name, int(m["added"]), int(m["removed"]), int(m["changed"]),
                len(diff.columns_added), len(diff.columns_removed))

    results = list(run_concurrently({name: (lambda n=name, k=key: compare(n, k))
                                     for name, key in RELEASE_KEYS.items()}).values())
    lake.commit(spark, out_root, attempt, {r[0]: r[1:4] for r in results})
    return spark.createDataFrame(
        results, "dataset string, added long, removed long, changed long, columns_added long, columns_removed long")


def read_change_sets(spark: SparkSession, root: str) -> DataFrame:
    """What the committed change sets under ``root`` hold, one row per value: (dataset, section, key, column_name,
    old_value, new_value). An empty section has one row with nothing but its dataset and name."""
    base = lake.resolve(spark, root)
    null = F.lit(None).cast("string")
    parts = []
    for name in RELEASE_KEYS:
        records = spark.read.schema(RECORD).json(os.path.join(base, name))
        value = F.struct(null.alias("column_name"), null.alias("old_value"), null.alias("new_value"))
        whole = F.transform(F.map_entries("row"), lambda e: F.struct(
            e["key"].alias("column_name"), F.when(F.col("section") == "removed", e["value"]).alias("old_value"),
            F.when(F.col("section") == "added", e["value"]).alias("new_value")))
        cells = F.transform(F.map_entries("changes"), lambda e: F.struct(
            e["key"].alias("column_name"), e["value"][0].alias("old_value"), e["value"][1].alias("new_value")))
        column = F.array(F.struct(F.col("column").alias("column_name"), null.alias("old_value"), null.alias("new_value")))
        found = F.coalesce(whole, cells, column)
        full = records.where("key is not null or column is not null").select(F.lit(name).alias("dataset"), "section", "key", F.inline(found))
        empty = records.groupBy("section").agg(F.count(F.coalesce("key", "column")).alias("n")).where("n = 0") \
            .select(F.lit(name).alias("dataset"), "section", null.alias("key"), F.inline(F.array(value)))
        parts.append(full.unionByName(empty))
    return reduce(DataFrame.unionByName, parts)


def update_release(spark: SparkSession, old_release: str, change_sets: str, out_root: str) -> DataFrame:
    """Bring a CSV release up to date from its change sets alone and write the result as a release under ``out_root``.
    Nothing is committed unless all five change sets fit; the old release is only read. Returns (dataset, rows)."""
    old, base = read_release(spark, old_release), lake.resolve(spark, change_sets)
    attempt = lake.new_attempt(out_root)

    def update(name: str, key: str) -> int:
        # A broken line must not pass for a missing record.
        records = spark.read.schema(RECORD).option("mode", "FAILFAST").json(os.path.join(base, name))
        return write_csv(apply_change_set(old[name], records, key), os.path.join(attempt, name), RELEASE_ORDER[name](), "gzip")

    counts = run_concurrently({name: (lambda n=name, k=key: update(n, k)) for name, key in RELEASE_KEYS.items()})
    lake.commit(spark, out_root, attempt, counts)
    return spark.createDataFrame(list(counts.items()), "dataset string, rows long")


def release_cells(release: dict[str, DataFrame]) -> DataFrame:
    """Every cell of a release as text, NULL as '': (dataset, key, column_name, value)."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(f"`{c}`"), F.lit(""))

    parts = [df.select(F.lit(name).alias("dataset"), text(RELEASE_KEYS[name]).alias("key"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in df.columns]))) for name, df in release.items()]
    return reduce(DataFrame.unionByName, parts)


def diff_published(raw: RawTables, dataset: str, cutoff: str = DEFAULT_AS_OF) -> KeyedDiff:
    """Keyed diff of one published output between the as-of-``cutoff`` release and the current
    one, compared as release text (no files involved)."""
    old = PUBLISHED[dataset](raw.as_of(cutoff))
    new = PUBLISHED[dataset](raw)
    return keyed_diff(as_text(old), as_text(new), RELEASE_KEYS[dataset])


def release_change_column_counts(raw: RawTables, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """Per (output, column): keys present in both releases whose cell text changed. All outputs of both releases are cut
    from the same saved rows, so that Spark shuffles the child tables once for all of them."""
    rows = [saved(df, "release-rows") for df in release_rows(raw, cutoff)]
    old, new = outputs_of(raw, *rows, cutoff), outputs_of(raw, *rows)
    parts = [keyed_diff(as_text(old[name]), as_text(new[name]), key).flat().where(F.col("change_type") == "changed")
             .select(F.lit(name).alias("dataset"), "column_name") for name, key in RELEASE_KEYS.items()]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("dataset", "column_name").agg(F.count(F.lit(1)).alias("cells"))


def diff_naics_codes(raw: RawTables) -> DataFrame:
    """Industry-code changes between the prior and current code tables: one row per added,
    removed or re-described code."""
    if raw.naics_prior is None:
        raise ValueError("no prior industry-code table")
    old = raw.naics_prior.select(F.col("NAICS_CODE").alias("NAICSCode"), F.col("NAICS_DESCRIPTION").alias("old_description"))
    new = raw.naics.select(F.col("NAICS_CODE").alias("NAICSCode"), F.col("NAICS_DESCRIPTION").alias("new_description"))
    j = old.withColumn("_o", F.lit(True)).join(new.withColumn("_n", F.lit(True)), "NAICSCode", "full_outer")
    kind = (F.when(F.col("_o").isNull(), "added").when(F.col("_n").isNull(), "removed")
            .when(~F.col("old_description").eqNullSafe(F.col("new_description")), "changed"))
    return j.select(kind.alias("change_type"), "NAICSCode", "old_description", "new_description") \
        .where(F.col("change_type").isNotNull())


def write_naics_change_set(spark: SparkSession, raw: RawTables, out_root: str) -> str:
    """Write the industry-code change set as JSON lines (sections added, removed, changed,
    columns_added, columns_removed) and return the committed folder."""
    def renamed(df: DataFrame) -> DataFrame:
        return df.select(F.col("NAICS_CODE").alias("NAICSCode"), F.col("NAICS_DESCRIPTION").alias("Description"))

    diff = keyed_diff(renamed(raw.naics_prior), renamed(raw.naics), "NAICSCode")
    attempt = lake.new_attempt(out_root)
    diff.change_set().write.mode("errorifexists").json(os.path.join(attempt, "naics-codes"))
    lake.commit(spark, out_root, attempt)
    return attempt


# --------------------------------------------------------------------------- raw table landing


def ingest_raw_tables(spark: SparkSession, source_root: str, lake_root: str) -> DataFrame:
    """Land every raw table of ``source_root`` in ``lake_root``; see :func:`land_tables`."""
    return land_tables(spark, {name: read_table(spark, source_root, name) for name in RAW_SCHEMAS}, lake_root)


def land_tables(spark: SparkSession, tables: dict[str, DataFrame], lake_root: str) -> DataFrame:
    """Land raw tables as Parquet in a new attempt folder of ``lake_root`` (a rerun commits a new
    attempt, never appends). Returns (table, rows)."""
    attempt = lake.new_attempt(lake_root)

    def land(name: str) -> int:
        df = tables[name]
        obs = Observation(f"ingest-{name}-{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(os.path.join(attempt, name))
        return int(obs.get["rows"])

    counts = list(run_concurrently({name: (lambda n=name: land(n)) for name in tables}).items())
    lake.commit(spark, lake_root, attempt, dict(counts))
    return spark.createDataFrame(counts, "table string, rows long")


def _unusable(q: Column) -> Column:
    return q.isNull() | F.isnan(q) | (q >= F.lit(9.223372036854775808e18)) | (q < F.lit(-9.223372036854775808e18))


def _matched(rows: DataFrame, column: str, keys: DataFrame, mark: str) -> DataFrame:
    """``rows`` with a column ``mark`` that is NULL where ``column`` is NULL or not among ``keys`` (one column)."""
    return rows.join(keys.toDF(mark).distinct(), F.col(column) == F.col(mark), "left")


def _repeated(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().where("count > 1").select(key)


def validation_rules(raw: RawTables) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """For every raw table, its rows with what they match in other tables, and each rule as a condition that holds
    for offending rows. All rules of a table look at the same rows, so one pass over it finds all offences."""
    missing = {m: F.col(m).isNull() for m in ("_parent", "_code")}
    twice = {"duplicate_key": F.col("_twice").isNotNull()}
    filings, processes, accidents = (df.select(key) for df, key in (
        (raw.filings, "FacilityID"), (raw.processes, "ProcessID"), (raw.accidents, "AccidentHistoryID")))
    chemicals, reasons, naics = (raw.tables()[name].select(key) for name, key in LOOKUP_KEYS.items())

    def held(rows: DataFrame, parent: str, parents: DataFrame, quantity: str) -> tuple[DataFrame, dict[str, Column]]:
        return _matched(_matched(rows, parent, parents, "_parent"), "ChemicalID", chemicals, "_code"), {
            "orphan": missing["_parent"], "unknown_chemical": F.col("ChemicalID").isNotNull() & missing["_code"],
            "unusable_quantity": _unusable(F.col(quantity))}

    rules = {name: (_matched(raw.tables()[name], key, _repeated(raw.tables()[name], key), "_twice"), twice)
             for name, key in LOOKUP_KEYS.items()}
    return rules | {
        "raw_filings": (
            _matched(_matched(raw.filings, "FacilityID", _repeated(raw.filings, "FacilityID"), "_twice"),
                     "RMPSubmissionReasonCode", reasons, "_code"),
            twice | {"null_facility": F.col("EPAFacilityID").isNull(),
                     "unknown_reason": F.col("RMPSubmissionReasonCode").isNotNull() & missing["_code"]}),
        "raw_processes": (_matched(raw.processes, "FacilityID", filings, "_parent"), {"orphan": missing["_parent"]}),
        "raw_accidents": (_matched(raw.accidents, "FacilityID", filings, "_parent"),
                          {"orphan": missing["_parent"], "null_date": F.col("AccidentDate").isNull()}),
        "raw_process_chemicals": held(raw.process_chemicals, "ProcessID", processes, "Quantity"),
        "raw_accident_chemicals": held(raw.accident_chemicals, "AccidentHistoryID", accidents, "QuantityReleased"),
        "raw_process_naics": (
            _matched(_matched(raw.process_naics, "ProcessID", processes, "_parent"), "NAICSCode", naics, "_code"),
            {"orphan": missing["_parent"], "unknown_code": F.col("NAICSCode").isNotNull() & missing["_code"]}),
    }


def validate_raw_tables(spark: SparkSession, raw: RawTables, quarantine_root: str,
                        fail_on_duplicate_lookup: bool = True) -> DataFrame:
    """Count rule violations and write the offending rows, with all their columns, to ``<attempt>/<table>/rule=<rule>``;
    a row that breaks several rules is in each of their folders. Raises after writing when a code table repeats a key.
    Returns (table, rule, rows), zero counts included. See :func:`quarantined`."""
    attempt = lake.new_attempt(quarantine_root)

    def quarantine(table: str, rows: DataFrame, rules: dict[str, Column]) -> dict[str, int]:
        obs = Observation(f"{table}-{uuid.uuid4().hex[:8]}")
        broken = F.array_compact(F.array(*[F.when(holds, F.lit(rule)) for rule, holds in rules.items()]))
        rows.select(*raw.tables()[table].columns, F.explode(broken).alias("rule")) \
            .observe(obs, *[F.count_if(F.col("rule") == rule).alias(rule) for rule in rules]) \
            .write.partitionBy("rule").mode("errorifexists").parquet(os.path.join(attempt, table))
        return obs.get

    found = run_concurrently({t: (lambda t=t, rows=rows, rules=rules: quarantine(t, rows, rules))
                              for t, (rows, rules) in validation_rules(raw).items()})
    counts = [(t, rule, int(n)) for t, of_table in found.items() for rule, n in of_table.items()]
    lake.commit(spark, quarantine_root, attempt, {f"{t}/{r}": n for t, r, n in counts})
    if fail_on_duplicate_lookup:
        bad = [f"{t}: {n} rows" for t, r, n in counts if t in LOOKUP_KEYS and n]
        if bad:
            raise ValueError("code table keys repeat: " + "; ".join(bad))
    return spark.createDataFrame(counts, "table string, rule string, rows long")


def quarantined(spark: SparkSession, quarantine_root: str, table: str, rule: str) -> DataFrame:
    """The rows of ``table`` that broke ``rule`` in the newest validation."""
    schema = StructType([*RAW_SCHEMAS[table].fields, StructField("rule", StringType())])
    return spark.read.schema(schema).parquet(os.path.join(lake.resolve(spark, quarantine_root), table)) \
        .where(F.col("rule") == rule).drop("rule")


def csv_release_roundtrip(spark: SparkSession, raw: RawTables, out_root: str) -> DataFrame:
    """Write facilities and submissions as CSV, read them back as text and count rows and cells
    whose text differs from what was written (NULL equal to ''). Returns
    (dataset, rows_written, rows_read, cells_differing)."""
    attempt = lake.new_attempt(out_root)
    filings, reports = release_rows(raw)
    # The ranges of the release rows follow each other in the order of submissions, so these need no sort over all files.
    filings = filings.sortWithinPartitions(*RELEASE_ORDER["submissions"]())
    results, outputs = [], outputs_of(raw, filings, reports)
    with on_disk(filings):
        for name, order in (("facilities", RELEASE_ORDER["facilities"]()), ("submissions", None)):
            df = outputs[name]
            path = os.path.join(attempt, name)
            written = write_csv(df, path, order, "gzip")
            diff = keyed_diff(as_text(df), read_csv_text(spark, path), RELEASE_KEYS[name])
            read, cells = diff.keys.agg(F.count("in_new"), F.sum("cells_differing")).first()
            results.append((name, written, read, int(cells or 0)))
    lake.commit(spark, out_root, attempt)
    return spark.createDataFrame(results, "dataset string, rows_written long, rows_read long, cells_differing long")


# --------------------------------------------------------------------------- incremental refresh


def refresh_facilities(spark: SparkSession, raw: RawTables, table_root: str, new_filings: DataFrame) -> DataFrame:
    """Merge facilities touched by ``new_filings`` into the committed facilities table under
    ``table_root``: those facilities are rebuilt from all their filings (``raw`` must already hold
    the new rows), and only the buckets that hold them are written again. Rerunning after a stop
    yields the same table. Returns the committed table."""
    touched = new_filings.select(F.col("EPAFacilityID").alias("_k")).distinct()
    rebuilt = D.facilities(raw, among=new_filings)

    def merge(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            raise ValueError(f"no committed facilities table under {table_root}")
        return existing.join(touched, F.col("EPAFacilityID").eqNullSafe(F.col("_k")), "left_anti").unionByName(rebuilt)

    buckets.change(spark, table_root, ["EPAFacilityID"], new_filings, merge)
    return buckets.read(spark, table_root)


def incremental_release_refresh(spark: SparkSession, raw: RawTables, table_root: str,
                                cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """Start a facilities table from the data received before ``cutoff`` (unless one is already
    committed under ``table_root``), then merge in the facilities touched by all later filings."""
    if lake.current(spark, table_root) is None:
        # Child rows are only looked up from the latest of these filings, so they need not be cut down to them.
        old = dataclasses.replace(raw, filings=raw.filings.where(F.col("ReceiptDate") < F.lit(cutoff)))
        buckets.change(spark, table_root, ["EPAFacilityID"], old.filings, lambda _: D.facilities(old))
    new_filings = raw.filings.where(~F.coalesce(F.col("ReceiptDate") < F.lit(cutoff), F.lit(False)))
    return refresh_facilities(spark, raw, table_root, new_filings)
