"""Differences between sources against sums over whole matrices."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantrisk.llm import divergence
from plantrisk.llm.divergence import QuadTree, compare_sources, pair_corrections
from tests.llm.conftest import ascii_lower


@pytest.mark.parametrize(("rows", "columns", "split"), [(8, 30, None), (8, 30, 4), (7, 5, 4), (5, 1, 4), (6, 200, 3), (1, 4, None), (3, 0, None)])
def test_quadtree_equals_the_matrix(rows, columns, split, monkeypatch):
    monkeypatch.setattr(divergence, "FRONTIER", 20)
    rng = np.random.default_rng(rows * columns)
    matrix = rng.integers(0, 100, (rows, columns)) * (rng.random((rows, columns)) < 0.3)
    unseen = rng.integers(0, 9, rows)
    at = np.nonzero(matrix)
    full = np.where(matrix > 0, matrix, unseen[:, None])
    want = np.zeros((rows, rows), int)
    for i in range(rows):
        for j in range(i + 1, rows):
            if split is None or i < split <= j:
                want[i, j] = (np.abs(full[i] - full[j]) - np.abs(unseen[i] - unseen[j])).sum()
    assert (pair_corrections(QuadTree(*at, matrix[at], rows), unseen, split) == want).all()


def plain(rows: list, min_docs: int, top: int) -> set[tuple]:
    documents, of_source, of_lang = {}, {}, {}
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(r.text))
        lang, source = r.lang or "", r.source or ""
        documents.setdefault(lang, Counter()).update(set(terms))
        of_lang.setdefault(lang, Counter()).update(terms)
        of_source.setdefault((lang, source), Counter()).update(terms)
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_docs]

        def probabilities(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q = probabilities(of_lang[lang])
        p = {s: probabilities(c) for (in_lang, s), c in of_source.items() if in_lang == lang}
        for s in p:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in p if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if of_source[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_sources_equal_plain_sums(spark, docs, no_docs):
    more = docs.withColumn("source", F.expr("if(doc_id % 13 = 0, null, concat('s', doc_id % 11))")) \
        .withColumn("lang", F.expr("if(doc_id = 5, 'rare', lang)"))
    found = compare_sources(more, min_docs=6, top_terms=7)
    assert {tuple(r) for r in found.collect()} == plain(more.collect(), 6, 7)
    assert compare_sources(no_docs).count() == 0


def test_many_sources_are_compared_in_bands(spark, docs, monkeypatch):
    monkeypatch.setattr(divergence._pair_differences, "__defaults__", (4, 50))  # sources in a band, counts in a tile
    more = docs.withColumn("source", F.expr("concat('s', doc_id % 11)"))
    assert {tuple(r) for r in compare_sources(more, min_docs=6).collect()} == plain(more.collect(), 6, 50)
