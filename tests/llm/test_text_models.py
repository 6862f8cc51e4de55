"""Tokenisation, fingerprints, mixing, language identification and language-model scores."""

from __future__ import annotations

import base64
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from plantrisk.llm.bpe import PerfectHash, decoder, encode
from plantrisk.llm.fingerprint import as_text, likeness, winnow
from plantrisk.llm.language_id import LanguageModel, declared_language, identify_languages, page_text, url_host
from plantrisk.llm.language_model import Questions, _packed, _packed_steps, score_documents
from plantrisk.llm.mixing import mix_sources, repeat_by_source
from plantrisk.llm.near_dedup import PLACES, signatures
from plantrisk.llm.ngram_trie import PROBABILITY, STEP, EliasFano, Trie
from plantrisk.llm.text import shingles
from tests.llm.conftest import ascii_lower

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def test_tokens_equal_those_of_a_known_encoder(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        known = tiktoken.Encoding("known", pat_str=PATTERN, special_tokens={},
                                  mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, f)})
    rng = random.Random(3)
    odd = ["".join(rng.choices("ab sstdrvelm''  \n\t 　é漢1²٣!.,-🙂́\x1c", k=rng.randrange(40))) for _ in range(3000)]
    rows = spark.createDataFrame([(i + 1000, t) for i, t in enumerate(odd)], "doc_id long, text string").unionByName(
        docs.where("length(text) < 200000 or text is null").select("doc_id", "text"))
    text = {r.doc_id: r.text or "" for r in rows.collect()}
    decode = decoder(spark, path)
    for r in encode(rows, path).withColumn("back", decode(F.col("ids"))).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text[r.doc_id])
        assert r.back.decode() == text[r.doc_id]
    assert encode(no_docs, path).count() == 0


def test_every_character_is_cut_as_by_a_known_encoder(spark, tmp_path):
    """With a token for every two bytes, the tokens of a text show where it was cut."""
    tokens = [bytes([b]) for b in range(256)] + [bytes([a, b]) for a in range(256) for b in range(256)]
    (tmp_path / "pairs").write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    known = tiktoken.Encoding("pairs", pat_str=PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(tokens)})
    text = "".join(f"a{c}1{c}!{c} {c}" for c in map(chr, range(0x110000)) if not "\ud800" <= c <= "\udfff")
    parts = [text[i:i + 500_000] for i in range(0, len(text), 500_000)]
    for r in encode(spark.createDataFrame(list(enumerate(parts)), "doc_id long, text string"), str(tmp_path / "pairs")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(parts[r.doc_id])


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(PerfectHash(keys)(keys)) == list(range(5000))


def test_fingerprints(spark, docs):
    k, window = 3, 4
    rows = docs.where("length(text) < 200000 or text is null").select("doc_id", "text", winnow(F.col("text"), k, window).alias("fp")).collect()
    hashes = {}
    for r in rows:
        w = words(r.text)
        grams = [tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))] if w else []
        for h, p in r.fp:
            assert hashes.setdefault(h, grams[p]) == grams[p]
        places = [p for _, p in r.fp]
        assert places == sorted(set(places))
        for start in range(max(1, len(grams) - window + 1) if grams else 0):  # each window has an entry
            assert any(start <= p < start + window for p in places)


def test_fingerprints_keep_the_smallest_hash_of_each_window(spark, docs):
    short = docs.where("length(text) < 20000").select(winnow(F.col("text"), 3, 1).alias("every"), winnow(F.col("text"), 3, 4).alias("kept"))
    for r in short.collect():
        every = [(h, -p) for h, p in r.every]
        want = {min(every[i:i + 4]) for i in range(max(1, len(every) - 3))} if every else set()
        assert {(h, -p) for h, p in r.kept} == want


def test_fingerprints_take_the_rightmost_of_equal_hashes(spark):
    row = spark.createDataFrame([("a a a a a a", "a a a a a a", None)], "x string, y string, z string").select(
        winnow(F.col("x"), 1, 3).alias("x"), winnow(F.col("y"), 1, 3).alias("y"), winnow(F.col("z")).alias("z"))
    first = row.select("x", likeness(F.col("x"), F.col("y")), likeness(F.col("x"), F.col("z")), likeness(F.col("z"), F.col("z")), as_text(F.col("z"))).first()
    assert [p for _, p in first[0]] == [2, 3, 4, 5]
    assert tuple(first)[1:] == (1.0, 0.0, 1.0, "")


def test_half_of_a_short_text_keeps_a_fingerprint_hash(spark):
    rows = [(" ".join(f"w{i}x{j}" for j in range(12)), " ".join(f"w{i}x{j}" if j < 6 else f"other{j}" for j in range(12))) for i in range(50)]
    alike = spark.createDataFrame(rows, "a string, b string").select(likeness(winnow(F.col("a")), winnow(F.col("b"))).alias("alike"))
    assert all(0 < r.alike < 1 for r in alike.collect())


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, share * sum(sizes.values()), set(sizes)
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not above:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(2.0 * sizes[s] for s in above)
        free -= above
    return target


def test_mix_meets_targets(spark, no_docs):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 200)), rng.choice(["a", "a", "a", "a", "b", "c", "", None])) for i in range(3000)] + [(5000, None, "a"), (5001, "", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    source = {r[0]: r[2] for r in rows}
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.size * r.copies
        assert 0 <= r.copies <= 2
    want = plain_targets(sizes)
    for r in found:
        assert math.isclose(r.target, want[source[r.doc_id]], rel_tol=1e-9, abs_tol=1e-9) and r.source_size == sizes[source[r.doc_id]]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 200
    assert sorted(map(tuple, mix_sources(docs).collect())) == sorted(map(tuple, found))
    mix = Counter()
    for r in repeat_by_source(docs).collect():
        mix[r.source] += len(words(r.text))
    assert all(abs(mix[s] - want[s]) <= 200 for s in sizes)
    assert mix_sources(no_docs).count() == 0 and repeat_by_source(no_docs).columns == no_docs.columns


def test_mix_takes_its_share_of_every_stretch_of_sizes(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(1, 50), rng.choice(["a", "a", "b", None])) for i in range(600)]
    source, taken, place = {i: s for i, _, s in rows}, Counter(), Counter()
    for r in sorted(mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect(), key=lambda r: (-r.size, r.doc_id)):
        s = source[r.doc_id]
        taken[s] += r.copies
        place[s] += 1
        assert abs(taken[s] - place[s] * r.target / r.source_size) < 1 + 1e-9


def test_signatures_estimate_similarity():
    rng = random.Random(2)
    errors = []
    for _ in range(40):
        common, own = rng.randrange(50, 300), rng.randrange(0, 100)
        a, b = ([f"c{i}" for i in range(common)] + [f"{side}{i}" for i in range(own)] for side in "ab")
        s = signatures(shingles(pa.array([" ".join(a), " ".join(b)]), 1), 2)
        errors.append((s[0] == s[1]).mean() - common / (common + 2 * own))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 1.2 * math.sqrt(0.25 / PLACES)


def test_elias_fano_and_trie():
    rng = np.random.default_rng(1)
    for n, most in ((0, 5), (1, 5), (7, 3), (1000, 50), (3000, 2**62)):
        values = np.sort(rng.integers(0, most, n)).astype(np.uint64)
        coded = EliasFano(values)
        assert not n or (coded[np.arange(n)] == values).all()
        asked = np.concatenate((rng.integers(0, most + 9, 500).astype(np.uint64), values))
        place, found = coded.successor(asked)
        assert (place == np.searchsorted(values, asked)).all() and (found == np.isin(asked, values)).all()
    counts = np.array([3, 1, 5])
    trie = Trie(np.array([10, 20], np.uint64), np.array([2, 1]), np.array([7, 9, 7]), counts)
    rests, shares = trie.look_up(np.array([20, 15, 10], np.uint64), np.array([1, 1, 2]), np.array([7, 7, 8, 9]))
    want = np.array([4.25 / 5, 0, 0, 0.25 / 4])
    assert np.allclose(PROBABILITY[shares], want, rtol=10 ** (STEP / 2) - 1)
    assert np.allclose(PROBABILITY[rests], [0.75 / 5, 1, 1.5 / 4], rtol=10 ** (STEP / 2) - 1)


def plain_scores(rows) -> dict[int, tuple]:
    sequences = {r.doc_id: [*words(r.text), "</s>"] for r in rows}
    train = [sequences[r.doc_id] for r in rows if r.train]
    one, n = Counter(itertools.chain(*train)), sum(map(len, train))
    grams, contexts, types = Counter(), Counter(), Counter()
    for s in train:
        for i, w in enumerate(s):
            for context in {("<s>", *s)[i:i + 1], ("<s>", *s)[i - 1:i + 1] if i else ("<s>",)}:
                types[context] += (context, w) not in grams
                grams[context, w] += 1
                contexts[context] += 1
    out = {}
    for i, s in sequences.items():
        base = score = known = 0
        for j, w in enumerate(s):
            p = (one[w] + 0.5) / (n + 0.5 * (len(one) + 1))
            base, known = base + math.log10(p), known + (one[w] > 0)
            for context in [("<s>", *s)[j:j + 1]] + ([("<s>", *s)[j - 1:j + 1]] if j else []):
                if total := contexts[context]:
                    p = max(0, grams[context, w] - 0.75) / total + 0.75 * types[context] / total * p
            score += math.log10(p)
        out[i] = len(s), known, n, base, score
    return out


def test_scores_match_a_plain_trigram_model(docs, no_docs):
    docs = docs.withColumn("train", F.when(F.col("doc_id") == 3, None).otherwise(F.col("doc_id") % 4 != 1))
    want = plain_scores(docs.collect())
    found = score_documents(docs).collect()
    assert len(found) == len(want)
    for r in found:
        n_tokens, known, n, base, score = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, known, n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert abs(r.score - score) < 0.04 * n_tokens  # probabilities are stored in one byte
    assert score_documents(no_docs.selectExpr("*", "true as train")).count() == 0


SAMPLES = {"en": "the house and the tree are over there with some other things that we have seen",
           "de": "das haus und der baum sind dort drüben mit einigen anderen dingen die wir gesehen haben",
           "fr": "la maison et les arbres sont là avec quelques autres choses que nous avons déjà vues"}


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(SAMPLES[lang].split(), k=30)), lang) for i, lang in enumerate(list(SAMPLES) * 100)]
    return LanguageModel.train(spark.createDataFrame([*rows, (900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string"))


def test_languages_of_held_out_texts(spark, language_model, no_docs):
    rng = random.Random(9)
    truth = {i: lang for i, lang in enumerate(list(SAMPLES) * 50)}
    rows = [(i, " ".join(rng.choices(SAMPLES[lang].split(), k=8)), None, None) for i, lang in truth.items()]
    found = identify_languages(spark.createDataFrame(rows, "id long, text string, declared string, host string"), language_model).collect()
    assert sum(r.language == truth[r.id] for r in found) >= 0.95 * len(truth)
    assert identify_languages(no_docs.selectExpr("doc_id id", "text", "lang declared", "source host"), language_model).count() == 0


def test_other_evidence_decides_where_the_text_does_not(spark, language_model):
    french = [(i, SAMPLES["fr"], None, "a.example.fr") for i in range(60)]
    german = [(i + 100, SAMPLES["de"], None, "b.example.de") for i in range(60)]
    asked = [(1000, None, "fr", None), (1001, "", None, "a.example.fr"), (1002, "12 34", None, "new.example.de"), (1003, "", None, None),
             (1004, "zzqx qqzx xzqj jjqz qzxj zxqq " * 5, None, None), (1005, SAMPLES["en"], "de", "b.example.de")]
    found = identify_languages(spark.createDataFrame(french + german + asked, "id long, text string, declared string, host string"), language_model)
    assert {r.id: r.language for r in found.where("id >= 1000").collect()} == {1000: "fr", 1001: "fr", 1002: "de", 1003: "und", 1004: "und", 1005: "en"}


def test_page_evidence(spark):
    pages = spark.createDataFrame([
        ('<!DOCTYPE html><HTML class="x" lang="fr-CA"><script>var a="</p>";</script><p>Été &amp; hiver<!-- no --></p>', "https://user@Www.Example.FR:80/a?b"),
        (None, None), ("plain", "nonsense")], "html string, url string")
    found = pages.select(page_text("html").alias("t"), declared_language(F.col("html")).alias("d"), url_host(F.col("url")).alias("h")).collect()
    assert [(r.t and r.t.split(), r.d, r.h) for r in found] == [(["Été", "&", "hiver"], "fr", "www.example.fr"), (None, None, None), (["plain"], None, None)]


def test_next_words_with_similar_hashes_stay_apart():
    """Two texts of three words differ in their last word, and there only in the lowest bit that is kept."""
    known = np.array([1, 2, 3 << 40, 4 << 40, 5 << 40, (5 << 40) + (1 << 32)], np.uint64)  # end, start, four words
    block = {"known": _packed_steps(known), "codes": _packed(np.array([2, 3, 4, 0, 2, 3, 5, 0], np.uint32)), "lengths": [4, 4], "train": [True, True]}
    asked = Questions(block, np.array([4 << 40], np.uint64))
    owner = np.repeat(np.arange(len(asked.sizes)), asked.sizes)
    assert len(set(zip(owner.tolist(), asked.next_words.tolist(), strict=True))) == len(owner)
