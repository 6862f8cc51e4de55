"""A Merkle manifest of a document table: one root digest that commits to every row.

The documents of each source, in id order, are the leaves of a tree whose nodes are digests of up to three
children; the roots of the sources are the leaves of one more such tree. A tree is cut into aligned subtrees
(blocks) of ``LEVELS`` levels. Spark builds the blocks of a tier in parallel, then treats their roots as the
leaves of the next tier, so that no task holds more than one block, however large a source is.

A block is stored as one binary value in van Emde Boas order: the upper half of its levels comes first, then each
subtree below, every part laid out in the same way. Any path from a leaf to the root then touches few cache lines
or pages, whatever their size. Construction and the retrieval of siblings use the same address arithmetic.

A document's proof lists the siblings on its way up. Whoever knows the root can check a document against it
with :func:`fold`, without reading any other document.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantrisk.llm.text import stored
from plantrisk.operators.sequence import group_sequence

ARITY = 3
LEVELS = 8  # of a block, its leaves included
BLOCK = ARITY ** (LEVELS - 1)  # leaves
DIGEST = 64  # characters
PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: of each column, ``-`` if it is null, else its length in bytes, a colon and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All siblings on a path, from the leaf up and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _size(levels: int) -> int:
    return (ARITY ** levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """The places, in a complete tree of ``levels`` levels, of the nodes ``index`` (from the left) at ``depth``
    (0 is the root)."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(top, depth, index)
    below = ARITY ** (depth - top)
    return _size(top) + index // below * _size(levels - top) + address(levels - top, depth - top, index % below)


@cache
def _addresses(levels: int) -> list[list[int]]:
    """For each depth, the places of its nodes from left to right."""
    return [address(levels, d, np.arange(ARITY ** d)).tolist() for d in range(levels)]


def _widths(leaves: int, levels: int) -> list[int]:
    """How many nodes each depth has above that many leaves."""
    widths = [leaves]
    for _ in range(levels - 1):
        widths.append(-(-widths[-1] // ARITY))
    return widths[::-1]


def _levels(leaves: int, blocks: int) -> int:
    """How many levels a block has: all, unless it is the only one of its tree."""
    if blocks > 1:
        return LEVELS
    levels = 1
    while ARITY ** (levels - 1) < leaves:
        levels += 1
    return levels


def build_block(leaves: list[str], levels: int) -> bytes:
    """The digests of a block in van Emde Boas order; places without a node hold zeros."""
    at, widths = _addresses(levels), _widths(len(leaves), levels)
    nodes = bytearray(_size(levels) * DIGEST)

    def put(depth: int, digests: list[str]) -> None:
        for i, digest in enumerate(digests):
            nodes[at[depth][i] * DIGEST:(at[depth][i] + 1) * DIGEST] = digest.encode()

    put(levels - 1, leaves)
    for depth in range(levels - 2, -1, -1):
        below = [bytes(nodes[p * DIGEST:(p + 1) * DIGEST]) for p in at[depth + 1][:widths[depth + 1]]]
        put(depth, [sha256(b"".join(below[i:i + ARITY])).hexdigest() for i in range(0, len(below), ARITY)])
    return bytes(nodes)


def block_paths(nodes: bytes, leaves: int, levels: int) -> list[list[dict]]:
    """For each leaf of a block, its siblings at every level up to the block's root."""
    at, widths = _addresses(levels), _widths(leaves, levels)
    steps = []  # by depth, of each node there
    for depth in range(levels - 1, 0, -1):
        level = [nodes[p * DIGEST:(p + 1) * DIGEST].decode() for p in at[depth][:widths[depth]]]
        steps.append([{"before": "".join(level[i - i % ARITY:i]), "after": "".join(level[i + 1:i - i % ARITY + ARITY])} for i in range(len(level))])
    return [[step[i // ARITY ** up] for up, step in enumerate(steps)] for i in range(leaves)]


def _build(table: pa.Table) -> pa.Table:
    """One block from its leaves."""
    table = table.sort_by("place")
    leaves, first = table["digest"].to_pylist(), table.slice(0, 1).to_pylist()[0]
    blocks = -(-first["n"] // BLOCK)
    levels = _levels(len(leaves), blocks)
    nodes = build_block(leaves, levels)
    return pa.table({"tree": [first["tree"]], "block": [first["place"] // BLOCK], "blocks": [blocks], "leaves": [len(leaves)],
                     "levels": [levels], "root": [nodes[:DIGEST].decode()], "nodes": [nodes]})


def build_tiers(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of every tier, lowest first, over ``leaves(tree, place, n, digest)``: the place from 0 of each
    leaf in its tree, and the tree's number of leaves. The last tier has one block for each tree."""
    tiers = []
    while True:
        blocks = stored(leaves.groupBy("tree", F.expr(f"place div {BLOCK}")).applyInArrow(
            _build, "tree string, block long, blocks long, leaves long, levels long, root string, nodes binary"), "manifest")
        tiers.append(blocks)
        if (blocks.agg(F.max("blocks")).first()[0] or 1) == 1:
            return tiers
        leaves = blocks.select("tree", F.col("block").alias("place"), F.col("blocks").alias("n"), F.col("root").alias("digest"))


def _block_leaves(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """The leaves of one block with their whole paths: inside the block, then above it."""
    rows = rows.sort_by("place")
    block = blocks.to_pylist()[0]
    inside = block_paths(block["nodes"], block["leaves"], block["levels"])
    places = (rows["place"].to_numpy() % BLOCK).tolist()
    paths = pa.array([inside[i] + block["path"] for i in places], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
    rows = rows.drop_columns(["part"]).append_column("path", paths)
    for name in ("subroot", "top"):
        rows = rows.append_column(name, pa.array([block[name]] * len(places), pa.string()))
    return rows


def _with_paths(leaves: DataFrame, tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with the siblings on their way up. ``above(tree, path, subroot, top)`` has those that follow after each
    tree's own root, and two digests that go to all of its leaves."""
    up = above.select("tree", F.lit(0).cast("long").alias("block"), "path", "subroot", "top")
    for tier, rows in zip(reversed(tiers), [*(t.select("tree", F.col("block").alias("place")) for t in reversed(tiers[:-1])), leaves], strict=True):
        part = F.expr(f"place div {BLOCK}").alias("part")
        blocks = tier.join(up, ["tree", "block"])
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", path {PATH}, subroot string, top string"
        found = rows.select("*", part).groupBy("tree", "part").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_block_leaves, schema)
        up = found if rows is leaves else found.withColumnRenamed("place", "block")
    return up


def prove_documents(docs: DataFrame, leaf: Column, id_col: str = "doc_id", source_col: str = "source",
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """``id_col``, ``leaf``, ``subroot`` (of the row's source), ``root`` (of the table) and ``path`` for every row of
    ``docs``, besides the columns named in ``carry``.

    ``leaf`` is the digest that stands for a row. Rows are ordered by id within their source, null first, and by leaf
    if ids repeat; repeated rows are leaves of their own. Sources are ordered by their bytes, and rows without a
    source form one of their own, which comes first. An empty table gives an empty result."""
    carry = carry or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))  # "-" sorts before "="
    rows = docs.select(docs[id_col].alias("id"), docs[source_col].cast("string").alias("source"), leaf.alias("digest"),
                       *[c.alias(f"carry_{name}") for name, c in carry.items()]).withColumn("tree", tree).drop("source")
    leaves = _numbered(rows, [F.asc_nulls_first("id"), F.asc("digest")])
    tiers = build_tiers(leaves)

    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest"))
    subroots = _numbered(subroots, [F.asc("of")])
    upper = build_tiers(subroots)
    top = upper[-1].select("tree", F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"), F.col("root").alias("top"))
    above = _with_paths(subroots, upper, top).select(F.col("of").alias("tree"), "path", F.col("digest").alias("subroot"), "top")
    proofs = _with_paths(leaves, tiers, stored(above, "subroots"))
    return proofs.select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", F.col("top").alias("root"), "path",
        *[F.col(f"carry_{name}").alias(name) for name in carry])


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``place`` from 0 within their ``tree`` and its number ``n`` of rows. They are stored after the
    join, so that what follows spreads them by block and not by tree."""
    placed = stored(group_sequence(rows, "tree", order, seq="place").withColumn("place", F.col("place") - 1), "places")
    return stored(placed.join(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("n")), "tree"), "leaves")
