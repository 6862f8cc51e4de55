"""Near duplicates: SuperMinHash signatures, banding, verification and union-find.

Every shingle of a document ranks the places of the signature in an order of its own, a permutation,
and each place keeps the shingle that ranks it first (ties go to the smaller hash). Because one
shingle's ranks differ between places, signatures vary less than with independent hash functions.
Ranks are handed out level by level, so a document is finished as soon as all places are taken.

Documents with equal shingle sets form one class and go on as one. Classes that share a band of the
signature are candidates. Not every pair of a band is compared: first each class meets the most central
class of its bands, and only those that are still in different groups meet each other, where their rarest
shingles allow a link. Links are confirmed on the full shingle sets, so a wrong candidate never joins groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrisk.llm.text import DOC_BITS, mix, shingles, slices, stored
from plantrisk.operators.graph import connected_components

# A pair that is 80% alike shares no band in one of 200,000 cases.
BANDS, BAND_SIZE = 40, 6
PLACES = 241  # a prime, so that a * rank + b (mod PLACES) runs through all places


def signatures(keys: np.ndarray, n_texts: int) -> np.ndarray:
    """One row of ``PLACES`` 32-bit values per text, from ``shingles`` keys. A place's value is that of the
    shingle whose permutation reaches it first. Texts without shingles have the highest value throughout."""
    text = (keys >> np.uint64(64 - DOC_BITS)).astype(np.int64)
    element = mix(keys & np.uint64((1 << (64 - DOC_BITS)) - 1))
    step = (element % np.uint64(PLACES - 1)).astype(np.int64) + 1
    place = ((element >> np.uint64(32)) % np.uint64(PLACES)).astype(np.int64)
    values = np.full(n_texts * PLACES, 0xFFFFFFFF, np.uint32)
    taken = np.zeros(n_texts * PLACES, bool)
    for rank in range(PLACES):
        at = text * PLACES + place
        free = ~taken[at]
        at = at[free]
        np.minimum.at(values, at, (mix(element[free] + np.uint64(rank)) >> np.uint64(32)).astype(np.uint32))
        taken[at] = True
        going = ~taken.reshape(-1, PLACES).all(axis=1)[text]
        if not going.any():
            break
        text, element, step = text[going], element[going], step[going]
        place = (place[going] + step) % PLACES
    return values.reshape(n_texts, PLACES)


def _bands(signature: np.ndarray) -> np.ndarray:
    values = signature[:, :BANDS * BAND_SIZE].reshape(-1, BANDS, BAND_SIZE).astype(np.uint64)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
    for i in range(BAND_SIZE):
        total = mix(total + values[:, :, i])
    return total.view(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        keys = shingles(batch["text"], k)
        text = (keys >> np.uint64(64 - DOC_BITS)).astype(np.int64)
        counts = np.bincount(text, minlength=batch.num_rows)
        both = []
        for salt in (1, 2):  # order-free digests of the set
            total = np.append(np.uint64(0), np.cumsum(mix((keys << np.uint64(DOC_BITS)) + np.uint64(salt)), dtype=np.uint64))
            ends = np.cumsum(counts)
            both.append(pa.array((total[ends] - total[ends - counts]).view(np.int64)))
        bands = _bands(signatures(keys, batch.num_rows)).ravel()
        bands = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS), pa.array(bands))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts), *both, bands], ["id", "n_shingles", "set_a", "set_b", "bands"])


def _alike(batches: Iterator[pa.RecordBatch], k: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Of pairs with both texts, those whose full shingle sets are alike."""
    for batch in slices(batches, "text_a"):
        a, b = shingles(batch["text_a"], k), shingles(batch["text_b"], k)
        shift, n = np.uint64(64 - DOC_BITS), batch.num_rows
        size = np.bincount((a >> shift).astype(np.int64), minlength=n) + np.bincount((b >> shift).astype(np.int64), minlength=n)
        common = np.bincount((np.intersect1d(a, b, assume_unique=True) >> shift).astype(np.int64), minlength=n)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(
            pa.array((100 * common >= percent * (size - common)) & (common > 0)))


def _shingle_rows(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        keys = shingles(batch["text"], k)
        text = (keys >> np.uint64(64 - DOC_BITS)).astype(np.int64)
        size = np.bincount(text, minlength=batch.num_rows)[text]
        yield pa.RecordBatch.from_arrays([batch["class"].take(pa.array(text)), batch["root"].take(pa.array(text)), pa.array(size),
                                          pa.array((keys << np.uint64(DOC_BITS)).view(np.int64))], ["class", "root", "n", "shingle"])


def _pairs_by_rare_shingles(texts: DataFrame, apart: DataFrame, k: int, percent: int) -> DataFrame:
    """Pairs (a, b) of classes in different groups that may be alike, without losing any that are.

    Each class has its shingles in order of rarity. The first that two classes share leaves both with only so many
    to share; the pair is out if that is too few. Copies with many changes of their own start with shingles that
    nobody else has, and so meet few others, however large their group is."""
    rows = stored(texts.join(apart, F.col("id") == F.col("class")).select("class", "root", "text")
                  .mapInArrow(lambda b: _shingle_rows(b, k), "class long, root long, n long, shingle long"), "shingles")
    spread = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("classes"), (F.min("root") < F.max("root")).alias("mixed"))
    rarest = Window.partitionBy("class").orderBy("classes", "shingle")
    left = rows.join(stored(spread, "spread"), "shingle").withColumn("left", F.col("n") - F.row_number().over(rarest) + 1)
    left = stored(left.where(F.col("mixed") & (100 * F.col("left") >= percent * F.col("n"))).select("shingle", "class", "root", "n", "left"), "rare")
    x, y = left.alias("x"), left.alias("y")
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") < F.col("y.class")) & (F.col("x.root") != F.col("y.root")) & enough) \
        .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one partition: one link from each node to its smallest relative."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    pairs = [(find(x), x) for x in list(parent)]
    yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in pairs], pa.int64()), pa.array([b for _, b in pairs], pa.int64())], ["a", "b"])


def _groups(links: DataFrame) -> DataFrame:
    """(node, root): union-find within partitions, then across them."""
    return stored(connected_components(links.mapInArrow(_forest, links.schema), "a", "b"), "groups")


def group_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` (smallest id that links reach) and ``kept`` (whether the
    row has that id) for every row of ``docs``, whose ids are whole numbers.

    Two documents are linked when their sets of ``shingle_words``-word shingles share at least ``percent``
    per cent of their union. White space and the case of A-Z do not matter. A text of fewer words is one
    shingle. A null or empty text, and a row without id, is linked with nothing and kept; rows that repeat an
    id count as one document if their texts are alike."""
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    schema = "id long, n_shingles long, set_a long, set_b long, bands array<long>"
    summary = stored(rows.mapInArrow(lambda b: _summaries(b, shingle_words), schema), "signatures")
    filled = summary.where("n_shingles > 0 and id is not null")
    classes = stored(filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("class"), F.first("bands").alias("bands")), "classes")

    in_band = classes.select("class", "n_shingles", F.explode("bands").alias("band"))
    shared = stored(in_band.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bands")
    members = stored(in_band.join(shared, "band"), "members")
    central = stored(members.groupBy("class").agg(F.sum("n").alias("weight")), "central")
    texts = stored(rows.join(central.select(F.col("class").alias("id")), "id", "left_semi")
                   .groupBy("id").agg(F.min("text").alias("text")), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        with_texts = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a") \
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        return stored(with_texts.select("a", "b", "text_a", "text_b")
                      .mapInArrow(lambda b: _alike(b, shingle_words, percent), "a long, b long"), "links")

    middle = stored(members.join(central, "class").groupBy("band")
                    .agg(F.max(F.struct("weight", -F.col("class"), "n_shingles")).alias("m"))
                    .select("band", (-F.col("m.col2")).alias("middle"), F.col("m.n_shingles").alias("middle_size")), "middles")
    may_match = 100 * F.least("n_shingles", "middle_size") >= percent * F.greatest("n_shingles", "middle_size")
    tried = stored(members.join(middle, "band").where((F.col("class") != F.col("middle")) & may_match)
                   .select(F.least("class", "middle").alias("a"), F.greatest("class", "middle").alias("b")).distinct(), "pairs")
    links = confirmed(tried)
    groups = _groups(links)

    # Classes that share a band but are in different groups by now.
    roots = members.join(groups, F.col("class") == F.col("node"), "left").select("band", "class", F.coalesce("root", "class").alias("root"))
    mixed = roots.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("band")
    apart = stored(roots.join(mixed, "band", "left_semi").select("class", "root").distinct(), "apart")
    rest = _pairs_by_rare_shingles(texts, apart, shingle_words, percent).join(tried, ["a", "b"], "left_anti")
    groups = _groups(links.unionByName(confirmed(stored(rest, "pairs"))))

    of_class = stored(classes.join(groups, F.col("class") == F.col("node"), "left")
                      .select("set_a", "set_b", "n_shingles", F.coalesce("root", "class").alias("root")), "roots")
    alone = F.col("n_shingles") == 0
    return summary.join(of_class, ["set_a", "set_b", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.coalesce("root", "id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
