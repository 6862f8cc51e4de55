"""How the word use of sources differs, from one another and from their language as a whole.

Each language has a matrix of counts with a row for every source and a column for every common term. Counts
become smoothed probabilities in whole billionths, so that sums are exact. A source differs from another by the sum of
the differences of their probabilities over all terms.

Most sources lack most terms, and a term that two sources lack adds the same to every sum: the difference of what
the two give to unseen terms. Such areas are therefore priced in one multiplication. The rest is found by a
quadtree: the matrix is halved both ways until an area holds one count or none, and areas without counts are not
stored. For each pair of sources the tree is followed jointly through the rows of both and dropped
where both are empty. The matrix is cut into tiles of terms, which Spark works through in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantrisk.llm.text import LOWER, flat, runs, slices, stored

SCALE = 1_000_000_000
PRIOR = 5  # added to every count
TILE_COUNTS = 50_000  # of the matrix, per task
BAND = 256  # sources whose pairs one task compares
FRONTIER = 1 << 19  # pairs of areas that are followed at a time
SLICE_BYTES = 8_000_000

_IN_TERM = np.zeros(256, bool)
_IN_TERM[65:91] = _IN_TERM[97:123] = _IN_TERM[128:] = True


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a piece of the documents: how often each term occurs in each group, and in how many documents."""
    for batch in slices(batches, "text", SLICE_BYTES):
        data, offsets = flat(batch["text"])
        data = LOWER[data]
        inside = _IN_TERM[data]
        starts, ends, text = runs(inside, offsets)
        at = np.append(0, np.cumsum(ends - starts))
        letters = data[inside].tobytes()
        terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()
        groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"])
        keys = pa.array([f"{len(g['lang'])}:{g['lang']}{g['source']}" for g in groups.to_pylist()], pa.string()).dictionary_encode()
        group_of = keys.indices.to_numpy()
        member = np.unique(group_of, return_index=True)[1]

        n = max(1, len(terms.dictionary))
        in_document, times = np.unique(text * n + terms.indices.to_numpy(), return_counts=True)
        cell, place = np.unique(group_of[in_document // n].astype(np.int64) * n + in_document % n, return_inverse=True)
        of = pa.array(member[cell // n])
        yield pa.RecordBatch.from_pydict({
            "lang": batch["lang"].take(of), "source": batch["source"].take(of), "term": terms.dictionary.take(pa.array(cell % n)).cast(pa.string()),
            "times": pa.array(np.bincount(place, times, len(cell)).astype(np.int64)), "docs": pa.array(np.bincount(place, minlength=len(cell)))})


def _probability(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed probability of a term in billionths, at least 1; 0 in a language without terms. Decimals, since the product exceeds 64 bits."""
    share = F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(20,0)"),
                            (total + PRIOR * terms).cast("decimal(20,0)"))
    return F.when(terms > 0, share + 1).otherwise(0)


class QuadTree:
    """A sparse square matrix as a tree of quadrants. Each depth has four bits for every area that isn't empty, one for
    each quadrant; the set bits before a quadrant tell its place at the next depth."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, least_side: int):
        side = max(least_side, int(columns.max(initial=0)) + 1)
        self.depth = (side - 1).bit_length()
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.depth):
            code |= (columns >> bit & 1) << 2 * bit | (rows >> bit & 1) << 2 * bit + 1
        order = np.argsort(code)
        self.values, below = values[order], code[order]
        self.quadrants = []  # by depth, of each area there: the places of its quadrants, or -1
        for _ in range(self.depth):
            areas, parent = np.unique(below >> 2, return_inverse=True)
            bits = np.zeros((len(areas), 4), bool)
            bits[parent, below & 3] = True
            self.quadrants.insert(0, np.where(bits, np.cumsum(bits).reshape(bits.shape) - 1, -1))
            below = areas

    def child(self, depth: int, area: np.ndarray, quadrant: int) -> np.ndarray:
        return np.where(area >= 0, self.quadrants[depth][area, quadrant], -1)


def pair_corrections(tree: QuadTree, unseen: np.ndarray, split: int | None = None) -> np.ndarray:
    """For each pair of rows i < j, the sum over all columns of |p - q| - |p0 - q0|, where p and q are the rows' values and
    p0 and q0 what they have where the matrix is empty (``unseen``). With ``split``, only for i < split <= j."""
    n = len(unseen)
    total = np.zeros(n * n, np.int64)
    if not len(tree.values):
        return total.reshape(n, n)
    start = np.zeros(1, np.int64)
    waiting = [(0, start, start, start, start)]  # depth, areas of both, places of both among the rows
    while waiting:
        depth, x, y, i, j = waiting.pop()
        if len(x) > FRONTIER and depth < tree.depth:
            waiting += [(depth, *(a[part] for a in (x, y, i, j))) for part in (slice(None, len(x) // 2), slice(len(x) // 2, None))]
            continue
        if depth == tree.depth:
            p = np.where(x >= 0, tree.values[x], unseen[i])
            q = np.where(y >= 0, tree.values[y], unseen[j])
            # Sums of at most 8 * FRONTIER numbers below 2^31 are exact in floating point.
            total += np.bincount(i * n + j, np.abs(p - q) - np.abs(unseen[i] - unseen[j]), n * n).astype(np.int64)
            continue
        size, found = 1 << tree.depth - depth - 1, []  # rows of a quadrant
        for column in (0, 1):
            upper = [tree.child(depth, x, 2 * r + column) for r in (0, 1)]
            lower = [tree.child(depth, y, 2 * r + column) for r in (0, 1)]
            for r, s in ((0, 0), (0, 1), (1, 0), (1, 1)):
                a, b, k, m = upper[r], lower[s], 2 * i + r, 2 * j + s
                keep = ((a >= 0) | (b >= 0)) & (m * size < n) & ((k < m) if size == 1 else (k <= m))
                if split is not None:
                    keep &= (k * size < split) & ((m + 1) * size > split)
                found.append((a[keep], b[keep], k[keep], m[keep]))
        waiting.append((depth + 1, *(np.concatenate(a) for a in zip(*found, strict=True))))
    return total.reshape(n, n)


def _compare_tile(cells: pa.Table, bands: pa.Table, size: int) -> pa.Table:
    """What the counts of one tile add to the differences between the sources of one or two bands."""
    bands = bands.sort_by("band").to_pylist()
    split = len(bands[0]["unseen"]) if len(bands) > 1 else None
    unseen = np.array([p for band in bands for p in band["unseen"]], np.int64)
    first = bands[0]["band"] * size
    number = np.concatenate([band["band"] * size + np.arange(len(band["unseen"])) for band in bands])
    row = cells["number"].to_numpy().astype(np.int64)
    row = np.where(row < first + size, row - first, row - bands[-1]["band"] * size + (split or 0))
    columns = cells["term"].combine_chunks().dictionary_encode()
    # Terms that many sources have come first, so that the rest is mostly empty.
    code = columns.indices.to_numpy().astype(np.int64)
    rank = np.argsort(np.argsort(-np.bincount(code), kind="stable"))
    found = pair_corrections(QuadTree(row, rank[code], cells["p"].to_numpy(), len(unseen)), unseen, split)
    i, j = np.nonzero(found)
    lang = pa.array([bands[0]["lang"]] * len(i), pa.string())
    return pa.table({"lang": lang, "i": number[i], "j": number[j], "correction": found[i, j]})


def _pair_differences(cells: DataFrame, groups: DataFrame, band: int = BAND, tile_counts: int = TILE_COUNTS) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, from ``cells(lang, number, term, p)`` and
    ``groups(lang, source, number, terms, unseen)``."""
    tiles = cells.count() // tile_counts + 1
    bands = groups.groupBy("lang", F.expr(f"number div {band}").alias("band")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("number", "unseen"))), lambda x: x["unseen"]).alias("unseen"))
    counts = groups.groupBy("lang").agg(F.expr(f"max(number) div {band}").alias("last_band"))

    def with_partners(rows: DataFrame) -> DataFrame:
        """Each row once for every band that its own is compared with, itself included."""
        other = F.explode(F.sequence(F.lit(0).cast("long"), "last_band"))
        return rows.join(counts, "lang").withColumn("other", other) \
            .withColumns({"a": F.least("band", "other"), "b": F.greatest("band", "other")}).drop("last_band", "other")

    spread = with_partners(cells.withColumn("band", F.expr(f"number div {band}"))).withColumn("tile", F.pmod(F.xxhash64("term"), F.lit(tiles)))
    heads = with_partners(bands).withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))))
    keys = ["lang", "tile", "a", "b"]
    corrections = spread.groupBy(keys).cogroup(heads.groupBy(keys)).applyInArrow(
        lambda cells, bands: _compare_tile(cells, bands, band), "lang string, i long, j long, correction long").groupBy("lang", "i", "j").agg(F.sum("correction").alias("correction"))

    one, other = (groups.select("lang", "terms", F.col("source").alias(f"source_{s}"), F.col("number").alias(s), F.col("unseen").alias(f"unseen_{s}")) for s in "ij")
    pairs = one.join(other.drop("terms"), "lang").where("i < j").join(corrections, ["lang", "i", "j"], "left")
    value = F.col("terms") * F.abs(F.col("unseen_i") - F.col("unseen_j")) + F.coalesce("correction", F.lit(0))
    both = F.explode(F.array(F.struct(F.col("source_i").alias("source"), F.col("source_j").alias("item")),
                             F.struct(F.col("source_j").alias("source"), F.col("source_i").alias("item"))))
    return pairs.select("lang", value.alias("value"), both.alias("x")).select("lang", "x.source", "x.item", "value")


def compare_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by value descending, then item).

    Part ``pair`` ranks the other sources of the language by how much their use of terms differs from the source's. Part
    ``term`` has up to ``top_terms`` terms that the source uses more than its language does, with the difference
    of the probabilities in billionths. Terms are runs of letters (all characters beyond ASCII count as such), with A-Z in
    lower case, in at least ``min_docs`` documents of the language.

    A null text, language or source counts as empty, and repeated rows count again. Sources without any common term are
    compared too. The result has a row for every two sources of a language, so there should not be very many of them."""
    rows = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = stored(rows.mapInArrow(_count_terms, "lang string, source string, term string, times long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")), "terms")
    common = stored(counts.groupBy("lang", "term").agg(F.sum("times").alias("all_times"), F.sum("docs").alias("docs"))
                    .where(F.col("docs") >= min_docs).drop("docs"), "common-terms")
    langs = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all_times").alias("lang_total"))
    kept = counts.drop("docs").join(common, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left") \
        .fillna(0, ["total", "terms"]).withColumn("number", number.cast("long"))
    groups = stored(groups.withColumn("unseen", _probability(F.lit(0), F.col("total"), F.col("terms"))), "sources")

    cells = stored(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "term", _probability(F.col("times"), F.col("total"), F.col("terms")).alias("p"),
        _probability(F.col("all_times"), F.col("lang_total"), F.col("terms")).alias("q")), "cells")

    terms = cells.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    pairs = _pair_differences(cells.select("lang", "number", "term", "p"), groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return terms.select("*", rank).where(F.col("rank") <= top_terms).unionByName(pairs.select("*", rank))
