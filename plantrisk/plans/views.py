"""Named views for SQL users: every intermediate and published dataset under its view name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantrisk.plans.datasets import NAMED_VIEWS
from plantrisk.sources.raw import RawTables


def register(spark: SparkSession, raw: RawTables) -> list[str]:
    """Register the datasets as session temporary views; returns the view names."""
    for name, build in NAMED_VIEWS.items():
        build(raw).createOrReplaceTempView(name)
    return list(NAMED_VIEWS)


def register_named_views(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Register the views and count each one's rows through SQL: (view, rows)."""
    names = register(spark, raw)
    sql = " UNION ALL ".join(f"SELECT '{n}' AS view, count(*) AS rows FROM {n}" for n in names)
    return spark.sql(sql)
