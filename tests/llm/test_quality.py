"""The quality classifier: the sum-of-squares identity, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from plantrisk.llm.quality import FactorisationMachine, features, score_quality, train_quality


def made_up_texts(n: int, seed: int) -> list[tuple[int, str, int, int]]:
    """(id, text, length, label): sentences, and made-up junk of symbols, capitals or one repeated word."""
    rng, out = random.Random(seed), []
    words = [f"{a}{b}" for a in ("stone", "river", "apple", "été", "wind") for b in ("", "s", "ly", "ing", "er", "est")]
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 120))]
        good = rng.random() < 0.7
        if not good:
            text = rng.choice([[w + "$$$" for w in text], [w.upper() + "!!" for w in text], text[:1] * len(text)])
        out.append((seed * 10_000 + i, " ".join(text), 0, int(good)))
    return out


def test_margins_equal_the_sum_over_pairs():
    texts = pa.array(["one two two three", "", None, "One, ONE 42\n\nfour"])
    of, bucket, value, statistics = features(texts)
    model = FactorisationMachine(np.quantile(statistics, np.arange(1, 8) / 8, axis=0).T, seed=3)
    model.weights[:] = np.random.default_rng(1).normal(size=len(model.weights))
    starts, feature, x = model.rows(of, bucket, value, statistics)
    found, ends = model.margins(starts, feature, x)[0], [*starts[1:], len(x)]
    for row, (a, b) in enumerate(zip(starts, ends, strict=True)):
        want = sum(model.weights[feature[i]] * x[i] for i in range(a, b))
        want += sum(model.vectors[feature[i]] @ model.vectors[feature[j]] * x[i] * x[j] for i in range(a, b) for j in range(i + 1, b))
        assert abs(found[row] - want) < 1e-4


def test_statistics():
    _, _, _, found = features(pa.array(["Ab ab\nAb ab\n9$", None]))
    words, length, per_line, distinct, repeated, lines, upper, digits, symbols, beyond = found[0]
    assert np.isclose(words, np.log(6)) and np.isclose(length, 2) and np.isclose(per_line, 5 / 3)
    assert np.isclose([distinct, repeated, lines], [2 / 5, 3 / 5, 1 / 3]).all()
    assert np.isclose([upper, digits, symbols, beyond], [2 / 14, 1 / 14, 1 / 14, 0]).all()
    assert (found[1] == 0).all()


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, n_chars long, quality int"
    train, test = (spark.createDataFrame(made_up_texts(n, seed), schema) for n, seed in ((1500, 1), (500, 2)))
    model = train_quality(train, train.select("doc_id", "quality"))
    found = {r.doc_id: r.score for r in score_quality(test, model).collect()}
    assert np.mean([(found[r.doc_id] >= 0.5) == r.quality for r in test.collect()]) > 0.97


def test_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(None, 1), (3, None), (10_000, 1)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    rows = docs.unionByName(docs.orderBy("doc_id").limit(3).withColumn("n_chars", F.lit(None).cast("long")))
    found = score_quality(rows, model).collect()
    assert len(found) == docs.count() + 3 and all(0 <= r.score <= 1 for r in found)
    assert train_quality(docs, labels.limit(0)) is None
    assert {r.score for r in score_quality(docs, None).collect()} == {0.5}
    assert score_quality(no_docs, model).count() == 0
