"""Merkle proofs against a plain tree, and the layout of blocks."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantrisk.llm import manifest
from plantrisk.llm.manifest import address, block_paths, build_block, fold, leaf_digest, prove_documents


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and after it at every level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i // 3 * 3:i // 3 * 3 + 3]
            paths[leaf].append(("".join(run[:i % 3]), "".join(run[i % 3 + 1:])))
            at[leaf] = i // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 28, 82])
def test_a_block_is_a_plain_tree(leaves):
    digests = [digest(str(i)) for i in range(leaves)]
    levels = manifest._levels(leaves, 1)
    nodes = build_block(digests, levels)
    root, paths = plain_tree(digests)
    assert nodes[:manifest.DIGEST].decode() == root
    assert [[(s["before"], s["after"]) for s in path] for path in block_paths(nodes, leaves, levels)] == paths


def test_subtrees_are_contiguous():
    """Of 4 levels, the upper two come first, then each of the nine subtrees below in one piece."""
    places = [address(4, d, np.arange(3 ** d)) for d in range(4)]
    assert sorted(np.concatenate(places)) == list(range(40))
    assert sorted(np.concatenate(places[:2])) == [0, 1, 2, 3]
    for i in range(9):
        assert [places[2][i], *places[3][3 * i:3 * i + 3]] == list(range(4 + 4 * i, 8 + 4 * i))


def test_every_document_has_its_proof(spark, docs, no_docs):
    columns = ["doc_id", "source", "text"]
    rows = docs.unionByName(docs.where("doc_id < 20"))  # repeated rows
    found = prove_documents(rows, leaf_digest(*map(F.col, columns)), carry={"of": F.col("source")})
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("path"))).withColumn("other", fold(F.lit("changed"), F.col("path"))).collect()

    by_source = {}
    for r in rows.collect():
        values = [None if v is None else str(v) for v in (r.doc_id, r.source, r.text)]
        leaf = digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])
        by_source.setdefault(r.source, []).append((r.doc_id, leaf))
    sources = sorted(by_source, key=lambda s: (s is not None, s or ""))
    trees = {s: plain_tree([leaf for _, leaf in sorted(by_source[s])]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    want = sorted((i, leaf, trees[s][0], root, path + above[sources.index(s)])
                  for s in sources for (i, leaf), path in zip(sorted(by_source[s]), trees[s][1], strict=True))
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found) == want
    assert all(r.folded == r.root != r.other for r in found)
    assert {r.of for r in found} == set(sources)
    assert prove_documents(no_docs, leaf_digest(F.col("text"))).count() == 0


def test_large_sources_take_several_tiers(spark):
    """More documents than one block holds, so that block roots are leaves again."""
    n = 2 * manifest.BLOCK + 5
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("one").alias("source"))
    found = prove_documents(rows, leaf_digest(F.col("doc_id"))).collect()
    root, paths = plain_tree([digest(f"{len(str(i))}:{i}") for i in range(n)])
    assert {r.root for r in found} == {r.subroot for r in found} == {root}
    assert [[tuple(s) for s in r.path] for r in sorted(found, key=lambda r: r.doc_id)] == paths
