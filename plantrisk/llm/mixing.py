"""Mixing document sources to target weights by systematic sampling.

Within a source every document expects the same number of copies, the source's target divided by its
size. Documents are put in order of size, so that every stretch of the order gets its share; the expected
copies are summed up in that order from one random offset, and a document is taken once for each whole
number that the sum passes at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantrisk.operators.sequence import group_sequence

MAX_REPEAT = 2


def count_words(text: Column) -> Column:
    """The number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   max_repeat: float = MAX_REPEAT) -> DataFrame:
    """``sizes(source, source_size)``, one row per source, with a ``target`` size for each.

    Sources in code point order, null last, take ``weights`` in turn and divide ``share`` of the total size by
    them. A target stops at ``max_repeat`` times the source's size; what is above goes to the others
    by weight, until none is above. In the end every source has the lesser of its limit and its weight times
    one common level. The level follows from the sources in order of limit per weight, in which those that
    stop come first."""
    everything = Window.orderBy(F.asc_nulls_last("source"))  # one row per source, not per document
    turn = (F.row_number().over(everything) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)) \
        .withColumn("limit", F.col("source_size") * float(max_repeat))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    stopped, total = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rows = rows.withColumn("left", F.sum("source_size").over(total) * float(share)
                           - F.coalesce(F.sum("limit").over(stopped), F.lit(0.0))) \
        .withColumn("open", F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    level = F.max(F.col("left") / F.col("open")).over(total)  # at any other source this is lower
    return rows.withColumn("level", level).select(
        "source", "source_size",
        F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """``id_col``, ``size`` (words), ``source_size``, ``target`` (words wanted of the source) and ``copies``
    (how often the mix takes the document) for each row.

    Null is a source of its own. Documents without words share their source's rate; a source without any
    words takes none. The same table, seed and session give the same mix; repeated ids may swap places."""
    # Position 1 holds the source, so that null and "" stay apart and the key is never null.
    rows = docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"), count_words(docs[text_col]).alias("size")) \
        .withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null")))
    placed = group_sequence(rows, "key", [F.desc("size"), F.asc_nulls_first("id")], seq="place")
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # 20 bits, so that adding whole numbers to the offset is exact.
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    joined = placed.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))) \
        .withColumn("rate", rate).withColumn("offset", offset)
    copies = F.floor(F.col("place") * F.col("rate") + F.col("offset")) - F.floor((F.col("place") - 1) * F.col("rate") + F.col("offset"))
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.cast("int").alias("copies"))


def repeat_by_source(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it, with the same columns. Rows
    that are equal in id, source and text take their average number of copies, rounded up."""
    key = F.xxhash64(docs[id_col], docs[source_col], docs[text_col])
    taken = mix_sources(docs.select(key.alias("key"), docs[text_col].alias("text"), docs[source_col].alias("source")), "key", seed=seed)
    copies = taken.groupBy("key").agg(F.ceil(F.avg("copies")).cast("int").alias("copies")).where("copies > 0")
    joined = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key.alias("key")).join(copies, "key")
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
