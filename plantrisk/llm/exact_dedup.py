"""Exact duplicates by sorting content.

Texts are normalised by lower-casing A-Z. Spark samples splitters and range-partitions the documents
by the first bytes and the digest of the normalised text, then by descending id, and sorts each
partition, spilling to disk where needed. Equal texts are then neighbours: a pass over the sorted
rows compares each full text with the one before it and numbers the runs of equal texts. Since the id
is part of the sort key, a text with very many copies spreads over several partitions; its runs are
put together again from one summary row each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantrisk.llm.text import stored

HEAD_BYTES = 16


def _normal(text: pa.Array) -> pa.Array:
    return pc.fill_null(pc.ascii_lower(text), "")


@F.arrow_udf(T.StructType().add("head", T.BinaryType()).add("digest", T.BinaryType()))
def _sort_key(text: pa.Array) -> pa.Array:
    normal = [x.as_buffer() for x in _normal(text)]
    return pa.StructArray.from_arrays([pa.array([bytes(x[:HEAD_BYTES]) for x in normal], pa.binary()),
                                       pa.array([hashlib.sha256(x).digest() for x in normal], pa.binary())],
                                      ["head", "digest"])


def _number_runs(batches: Iterator[pa.RecordBatch], with_rows: bool) -> Iterator[pa.RecordBatch]:
    """Of sorted rows: which run of equal texts they belong to, and whether they open it."""
    part, run, last = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = _normal(batch["text"])
        opens = np.ones(len(text), bool)
        opens[0] = text[0].as_py() != last
        opens[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        number = run + np.cumsum(opens)
        run, last = int(number[-1]), text[len(text) - 1].as_py()
        out = {c: batch[c] for c in (("id", "digest", "text", "rest") if with_rows else ("id", "digest"))}
        yield pa.RecordBatch.from_pydict(out | {
            "part": pa.array(np.full(len(text), part, np.int64)), "run": pa.array(number), "opens": pa.array(opens)})


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_rows: bool = False) -> DataFrame:
    """One row per input row: ``id``, ``keep_id`` (largest id among the equal texts), ``group_size``,
    ``kept`` (true for exactly one row of each group, one with that id) and ``text_sha256`` of the
    normalised text; with ``with_rows`` also ``text`` and the input row's other columns as ``rest``.

    A null text equals an empty one. A row without id stays only when no equal text has an id, and of
    repeated rows one stays. An empty table gives an empty result."""
    others = [docs[c] for c in docs.columns if c != text_col]
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                       *([F.struct(*others).alias("rest")] if with_rows else []), _sort_key(docs[text_col]).alias("k"))
    order = [F.col("k.head"), F.col("k.digest"), F.desc_nulls_last("id")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("digest", F.col("k.digest")).drop("k")
    kept_columns = rows if with_rows else rows.drop("text")
    schema = kept_columns.withColumns({"part": F.lit(0).cast("long"), "run": F.lit(0).cast("long"), "opens": F.lit(True)}).schema
    names = ["id", "digest", *(["text", "rest"] if with_rows else []), "part", "run", "opens"]
    schema = type(schema)([schema[n] for n in names])

    marked = stored(rows.mapInArrow(lambda batches: _number_runs(batches, with_rows), schema), "copies")

    runs = marked.groupBy("part", "run").agg(
        F.first("digest").alias("digest"), F.count(F.lit(1)).alias("n"), F.max("id").alias("id"))
    texts = runs.groupBy("digest").agg(
        F.sum("n").alias("group_size"), F.max("id").alias("keep_id"), F.min("part").alias("first_part"))
    runs = runs.select("part", "run", "digest").join(texts, "digest").drop("digest")
    return marked.join(runs, ["part", "run"]).select(
        "id", "keep_id", "group_size", (F.col("opens") & (F.col("part") == F.col("first_part"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), *(["text", "rest"] if with_rows else []))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with the same columns."""
    kept = mark_copies(docs, id_col, text_col, with_rows=True).where("kept")
    return kept.select(*[F.col("text").alias(c) if c == text_col else F.col("rest").getField(c).alias(c)
                         for c in docs.columns])
