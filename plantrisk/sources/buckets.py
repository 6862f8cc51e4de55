"""Tables kept up to date by rewriting only what changes.

Rows are spread over hash buckets of their key. A change writes the buckets that it touches into a new folder and
commits where each bucket now is; all other buckets stay in the files they have. The number of buckets follows the
size of the table, so that a small change to a large table stays small. As with every table of
:mod:`plantrisk.sources.lake`, a change that stopped half-way is never read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantrisk.sources import lake

BUCKETS = 32
BUCKET_ROWS = 1_000_000


def _bucket(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def _state(spark: SparkSession, root: str) -> dict | None:
    newest = lake.newest(spark, root)
    return json.loads(newest["info"]) if newest else None


def _rows(spark: SparkSession, state: dict, only: set[str] | None = None) -> DataFrame:
    schema = StructType.fromJson(state["schema"])
    paths = [os.path.join(folder, f"bucket={b}") for b, folder in state["folders"].items() if only is None or b in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read(spark: SparkSession, root: str) -> DataFrame | None:
    """The whole table, or None when nothing is committed under ``root``."""
    state = _state(spark, root)
    return state and _rows(spark, state)


def change(spark: SparkSession, root: str, key: list[str], touched: DataFrame, merge: Callable[[DataFrame | None], DataFrame],
           buckets: int = BUCKETS, bucket_rows: int = BUCKET_ROWS) -> None:
    """Replace the buckets that hold the keys of ``touched``. ``merge`` is given their present rows (None for a new
    table) and returns what they hold from now on.

    A table starts with ``buckets``. Once they hold more than ``bucket_rows`` each on average, the next change spreads
    the whole table over at least twice as many, so each row is moved only a few times however far the table grows."""
    state = _state(spark, root)
    buckets = state["buckets"] if state else buckets
    hit = {str(r[0]) for r in touched.select(_bucket(key, buckets)).distinct().collect()}
    if state and not hit:
        return
    rows_held = sum(state.get("rows", {}).values()) if state else 0
    if rows_held > buckets * bucket_rows:
        hit = set(state["folders"])
        while rows_held > buckets * bucket_rows:
            buckets *= 2
    rows = merge(_rows(spark, state, hit) if state else None)
    schema = rows.schema.jsonValue()
    rows = rows.withColumn("bucket", _bucket(key, buckets))
    attempt = lake.new_attempt(root)
    # Rebalancing gives a small bucket one file and a large one several.
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").mode("errorifexists").parquet(attempt)
    written = {str(b): n for b, n in spark.read.schema(rows.schema).parquet(attempt).groupBy("bucket").agg(F.count(F.lit(1))).collect()}

    def updated(part: str, new: dict) -> dict:
        return {b: v for b, v in (state.get(part, {}) if state else {}).items() if b not in hit} | new

    lake.commit(spark, root, attempt, {"buckets": buckets, "schema": schema, "rows": updated("rows", written),
                                       "folders": updated("folders", dict.fromkeys(written, attempt))})
