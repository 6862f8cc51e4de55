"""Batch deduplication: ``latest_batch`` keeps whole tied batches, so it aggregates the winner per key map-side and keeps
rows by a semi join instead of ranking a hot key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_batch(df: DataFrame, keys: list[str], recency_cols: list[str], batch: str) -> DataFrame:
    """Every row of the winning batch within its key: the batch (value of ``batch``) whose row
    comes first by ``recency_cols``, each descending with NULLs last; the recency fields must be
    the same for all rows of one batch (here: a filing's validation day, receipt day and id).
    Rows with a NULL key never survive, since equality never matches NULL.

    The winner per key is a ``max(struct(...))`` aggregate, combined map-side, and the rows are
    kept by a left-semi join on (key, winning batch). A key holding a large share of the rows is
    therefore never ranked in one task; the semi join's large side is split by adaptive skew-join
    handling when one (key, batch) is hot."""
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    rows = df.where(not_null)
    winners = (rows.groupBy(*keys).agg(argmax_struct(*recency_cols).alias("_win"))
               .select(*keys, F.col(f"_win.{batch}").alias(batch)))
    return rows.join(winners, [*keys, batch], "left_semi")


def argmax_struct(*cols: str) -> Column:
    """``max(struct(cols))``: the lexicographically largest tuple, a NULL field losing to any
    value, which is descending-NULLs-last order field by field. As an aggregate it combines
    map-side, so it suits keys with heavy skew."""
    return F.max(F.struct(*[F.col(c) for c in cols]))
