"""Exact, near and passage deduplication against plain comparisons of all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from plantrisk.llm.exact_dedup import drop_copies, mark_copies
from plantrisk.llm.near_dedup import group_near_copies
from plantrisk.llm.substring_dedup import remove_repeated_passages
from tests.llm.conftest import ascii_lower


def test_copies_keep_the_largest_id(docs, no_docs):
    groups = defaultdict(list)
    rows = docs.collect()
    for r in rows:
        groups[ascii_lower(r.text)].append(r.doc_id)
    found = {r.id: r for r in mark_copies(docs).collect()}
    assert len(found) == len(rows)
    for r in rows:
        ids = groups[ascii_lower(r.text)]
        f = found[r.doc_id]
        assert (f.keep_id, f.group_size, f.kept) == (max(ids), len(ids), r.doc_id == max(ids))
        assert f.text_sha256 == hashlib.sha256(ascii_lower(r.text).encode()).hexdigest()
    assert mark_copies(no_docs).count() == 0


def test_a_text_spread_over_partitions_is_one_group(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame([(i, "Same" if i % 3 else f"other {i}") for i in range(600)], "doc_id long, text string")
        found = mark_copies(docs).where("group_size > 1").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r.keep_id, r.group_size) for r in found} == {(599, 400)}
    assert [r.id for r in found if r.kept] == [599]


def test_drop_copies_keeps_columns_and_one_of_repeated_rows(spark, docs):
    rows = docs.unionByName(docs.limit(20)).unionByName(spark.createDataFrame([(None, "word", *[None] * 5), (None, "only here", *[None] * 5)], docs.schema))
    kept = drop_copies(rows)
    assert kept.columns == rows.columns
    texts = [ascii_lower(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({ascii_lower(r.text) for r in rows.collect()})


def shingle_set(text: str | None, k: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(rows, k: int, percent: int) -> dict[int, int]:
    sets = {r.doc_id: shingle_set(r.text, k) for r in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in sets}


def test_near_copies_match_all_pairs(docs, no_docs):
    rows = docs.collect()
    for k in (4, 5):
        want = components(rows, k, 80)
        found = {r.doc_id: r for r in group_near_copies(docs, shingle_words=k).collect()}
        assert {i: r.component_id for i, r in found.items()} == want
        assert {i: r.n_shingles for i, r in found.items()} == {r.doc_id: len(shingle_set(r.text, k)) for r in rows}
        assert all(r.kept == (i == r.component_id) for i, r in found.items())
    assert len(set(want.values())) < len(rows) - 20
    assert group_near_copies(no_docs).count() == 0


def test_chains_of_near_copies_form_one_group(spark):
    """Each text shares most shingles with the next one only, so no text is like all others."""
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(words[i * 8:i * 8 + 120])) for i in range(30)], "doc_id long, text string")
    assert {r.component_id for r in group_near_copies(docs, 4).collect()} == {0}


def test_ids_may_be_null_or_repeated(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.kept) for r in group_near_copies(docs).collect())
    assert found == [(0, True), (1, True), (2, False), (2, False), (3, True)]


def test_shared_passages_stay_in_one_document(spark, no_docs):
    passage = "One long shared passage starts here with ten words in. " * 1 + \
        "It goes on for another sentence of quite some length, too. And it ends with a third sentence that is also shared by all."
    own = [f"Only document {i} says this{i} and that{i}." for i in range(4)]
    docs = spark.createDataFrame([
        (5, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]}\n{passage.upper()}"), (9, f"{passage}\n\n{own[3]} {passage}"),
        (7, "Short. Short. Short."), (8, "Short. Short. Short."), (10, None), (11, ""), (None, passage)], "doc_id long, text string")
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert found[2].text == f"{own[2]}\n{passage.upper()}" and found[2].removed_words == 0
    assert found[5].text == f"{own[0]} {own[1]}"
    assert found[9].text.strip() == own[3] and found[9].removed_sentences == 6
    assert found[7].text == found[8].text == "Short. Short. Short."
    assert found[10].text == found[11].text == ""
    assert found[None].text == passage
    assert remove_repeated_passages(no_docs).count() == 0


def test_passages_match_plain_search(docs):
    """Every run of sentences is looked up among all documents, one by one."""
    least = 25
    rows = {r.doc_id: r.text or "" for r in docs.collect()}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(t)) for i, t in rows.items()}
    sentences = {}
    for i, words in split.items():
        ends = [0, *(j + 1 for j, w in enumerate(words) if w[-1] in ".!?" or j == len(words) - 1)]
        sentences[i] = list(zip(ends, ends[1:], strict=False))
    owner, runs = {}, defaultdict(set)
    for i in sorted(rows):
        s = sentences[i]
        for a in range(len(s)):
            b = next((b for b in range(a, len(s)) if s[b][1] - s[a][0] >= least), None)
            if b is not None:
                runs[i].add((a, b))
            c = next((c for c in range(a, -1, -1) if s[a][1] - s[c][0] >= least), None)
            if c is not None:
                runs[i].add((c, a))
        for a, b in sorted(runs[i]):
            owner.setdefault(tuple(split[i][s[a][0]:s[b][1]]), (i, a))
    want = {}
    for i in rows:
        gone = {x for a, b in runs[i] if owner[tuple(split[i][sentences[i][a][0]:sentences[i][b][1]])] != (i, a) for x in range(a, b + 1)}
        want[i] = len(gone)
    assert {r.doc_id: r.removed_sentences for r in remove_repeated_passages(docs, least).collect()} == want
    assert sum(want.values()) > 1000


def test_long_passages_cut_mid_sentence_stay_in_one_document(spark):
    passage = " ".join(f"shared{i}" for i in range(60))
    docs = spark.createDataFrame([
        (1, f"First begins {passage} and ends."), (2, f"Second opens\n{passage.upper()} then closes."), (3, passage),
        (4, " ".join(passage.split()[:49])), (5, "again " * 200)], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_words) for r in remove_repeated_passages(docs).collect()}
    assert found == {1: (f"First begins {passage} and ends.", 0), 2: ("Second opens\nthen closes.", 60), 3: ("", 60),
                     4: (" ".join(passage.split()[:49]), 0), 5: ("again " * 50, 150)}


def test_long_passages_match_plain_search(spark):
    """Texts spliced from pieces of a few others, without sentence ends; every span is looked up, one by one."""
    rng, size = random.Random(3), 12
    pool = [[f"w{rng.randrange(400)}" for _ in range(300)] for _ in range(4)] + [["a", "b"] * 150]
    split = {}
    for i in range(300):
        split[i] = []
        for _ in range(rng.randrange(5)):
            at = rng.randrange(280)
            split[i] += rng.choice(pool)[at:at + rng.randrange(1, 40)] + [f"own{rng.randrange(10**9)}"] * rng.randrange(2)
    first, want = {}, {}
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - size + 1):
            owner, place = first.setdefault(tuple(words[at:at + size]), (i, at))
            if owner != i or at >= place + size:
                gone |= set(range(at, at + size))
        want[i] = " ".join(w for j, w in enumerate(words) if j not in gone), len(gone)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in split.items()], "doc_id long, text string").repartition(3)
    found = remove_repeated_passages(docs, min_words=10_000, min_span=size).collect()
    assert {r.doc_id: (r.text.strip(), r.removed_words) for r in found} == want
    assert sum(n for _, n in want.values()) > 5000
