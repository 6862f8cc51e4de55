"""Position, previous and next row within ordered groups, without giving one task a whole group.

A window partitioned by the group key sends every row of a group to one task, so a group that
holds a large share of all rows becomes the long pole (or spills for a long time). This operator
splits groups across tasks instead:

1. a global sort on (group, order) range-partitions the rows; the range bounds fall *inside* a
   large group, so its rows spread over several partitions ("chunks");
2. the sorted rows get their partition id and an increasing position, and are checkpointed to
   the session's shared checkpoint folder so that every later branch sees the same chunks;
3. per (group, chunk) a combinable aggregate records the row count and the first and last rows;
   a window over these summaries (a few rows even for the largest group) gives each chunk its
   offset and the neighbouring chunks' edge rows;
4. a window over (group, chunk), at most one partition of rows, gives local positions and
   neighbours; chunk edges take theirs from step 3.

Every step is a DataFrame operation; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantrisk.session import checkpoint_root


def group_sequence(df: DataFrame, group: str, order: list[Column], lag: list[str] = (),
                   lead: list[str] = (), seq: str = "seq", running: dict[str, str] | None = None) -> DataFrame:
    """``df`` with ``seq`` (1-based position within ``group`` by ``order``), ``prev_<c>`` for
    each ``c`` in ``lag`` and ``next_<c>`` for each ``c`` in ``lead`` (NULL at group edges), and for each
    (name, column) of ``running`` the column's sum from the group's first row to this one.
    NULL is a group like any other. ``order`` must be a total order within each group for positions to be deterministic."""
    lag, lead, running = list(lag), list(lead), running or {}
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(F.col(group).asc_nulls_first(), *order)
    indexed = sorted_rows.select("*", F.spark_partition_id().alias("_chunk"),
                                 F.monotonically_increasing_id().alias("_pos")).checkpoint()

    chunks = indexed.groupBy(group, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.min_by(F.col(c), F.col("_pos")).alias(f"_first_{c}") for c in lead],
        *[F.max_by(F.col(c), F.col("_pos")).alias(f"_last_{c}") for c in lag],
        *[F.sum(c).alias(f"_sum_{name}") for name, c in running.items()],
    )
    cw = Window.partitionBy(group).orderBy("_chunk")
    earlier = cw.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        group, "_chunk",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_sum_{name}") for name in running],
        *[F.lag(f"_last_{c}").over(cw).alias(f"_before_{c}") for c in lag],
        *[F.lead(f"_first_{c}").over(cw).alias(f"_after_{c}") for c in lead],
    )

    chunks = chunks.withColumnsRenamed({group: "_of", "_chunk": "_in"})
    rows = indexed.join(chunks, F.col(group).eqNullSafe(F.col("_of")) & (F.col("_chunk") == F.col("_in")))
    lw = Window.partitionBy(group, "_chunk").orderBy("_pos")
    local = F.row_number().over(lw)
    is_last = F.lead(F.lit(1)).over(lw).isNull()
    out = rows.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + local).alias(seq),
        *[F.when(local == 1, F.col(f"_before_{c}")).otherwise(F.lag(c).over(lw)).alias(f"prev_{c}") for c in lag],
        *[F.when(is_last, F.col(f"_after_{c}")).otherwise(F.lead(c).over(lw)).alias(f"next_{c}") for c in lead],
        *[(F.col(f"_sum_{name}") + F.sum(c).over(lw)).alias(name) for name, c in running.items()],
    )
    return out
