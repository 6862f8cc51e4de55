"""Reading the raw filing database from the lake under declared schemas."""

from __future__ import annotations

import dataclasses
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantrisk.schemas import RAW_SCHEMAS
from plantrisk.sources import lake


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table (a Parquet file or folder named ``<name>.parquet`` or ``<name>``). Spark looks for
    it, so ``root`` may be in any store that Spark reads."""
    reader = spark.read.schema(RAW_SCHEMAS[name])
    try:
        return reader.parquet(os.path.join(root, f"{name}.parquet"))
    except AnalysisException as e:
        if not lake.is_missing(e):
            raise
    return reader.parquet(os.path.join(root, name))


# (rows, ids, key) -> the rows whose key is in ids.
SemiJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


def left_semi(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return rows.join(ids, key, "left_semi")


@dataclasses.dataclass(frozen=True)
class RawTables:
    """The nine raw tables a release is built from, plus the prior industry-code list.

    Every field is a lazy DataFrame; nothing is read until an action runs, so Catalyst prunes
    each scan to the columns and rows that the requested dataset needs.
    """

    filings: DataFrame
    processes: DataFrame
    process_naics: DataFrame
    process_chemicals: DataFrame
    accidents: DataFrame
    accident_chemicals: DataFrame
    chemicals: DataFrame
    reasons: DataFrame
    naics: DataFrame
    naics_prior: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RawTables":
        """The tables in ``root``, or in its newest complete landing if tables were landed there."""
        root = lake.resolve(spark, root)
        try:
            prior = read_table(spark, root, "lkp_naics_prior")
        except AnalysisException as e:
            if not lake.is_missing(e):
                raise
            prior = None
        return cls(
            filings=read_table(spark, root, "raw_filings"),
            processes=read_table(spark, root, "raw_processes"),
            process_naics=read_table(spark, root, "raw_process_naics"),
            process_chemicals=read_table(spark, root, "raw_process_chemicals"),
            accidents=read_table(spark, root, "raw_accidents"),
            accident_chemicals=read_table(spark, root, "raw_accident_chemicals"),
            chemicals=read_table(spark, root, "lkp_chemicals"),
            reasons=read_table(spark, root, "lkp_reasons"),
            naics=read_table(spark, root, "lkp_naics"),
            naics_prior=prior,
        )

    def restricted_to(self, filings: DataFrame, semi_join: SemiJoin = left_semi) -> "RawTables":
        """The database holding only the given filings (rows of ``filings``), their processes and
        accident reports, and the child rows of those. Each step is a left-semi join, done by ``semi_join``;
        code tables are unchanged."""
        kept_ids = filings.select(F.col("FacilityID"))
        processes = semi_join(self.processes, kept_ids, "FacilityID")
        accidents = semi_join(self.accidents, kept_ids, "FacilityID")
        process_ids = processes.select("ProcessID")
        report_ids = accidents.select("AccidentHistoryID")
        return dataclasses.replace(
            self,
            filings=filings,
            processes=processes,
            accidents=accidents,
            process_naics=semi_join(self.process_naics, process_ids, "ProcessID"),
            process_chemicals=semi_join(self.process_chemicals, process_ids, "ProcessID"),
            accident_chemicals=semi_join(self.accident_chemicals, report_ids, "AccidentHistoryID"),
        )

    def as_of(self, cutoff: str, semi_join: SemiJoin = left_semi) -> "RawTables":
        """The database as it stood before ``cutoff``: filings received earlier (receipt text below
        the cut-off, NULL excluded) with their rows, and the prior code list as the code table."""
        if self.naics_prior is None:
            raise ValueError("a past release needs the prior industry-code table (lkp_naics_prior)")
        old = self.restricted_to(self.filings.where(F.col("ReceiptDate") < F.lit(cutoff)), semi_join)
        return dataclasses.replace(old, naics=self.naics_prior)

    def tables(self) -> dict[str, DataFrame]:
        """Lake name -> DataFrame, for jobs that treat every raw table alike."""
        out = {
            "raw_filings": self.filings,
            "raw_processes": self.processes,
            "raw_process_naics": self.process_naics,
            "raw_process_chemicals": self.process_chemicals,
            "raw_accidents": self.accidents,
            "raw_accident_chemicals": self.accident_chemicals,
            "lkp_chemicals": self.chemicals,
            "lkp_reasons": self.reasons,
            "lkp_naics": self.naics,
        }
        if self.naics_prior is not None:
            out["lkp_naics_prior"] = self.naics_prior
        return out
