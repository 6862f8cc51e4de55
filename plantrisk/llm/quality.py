"""Text quality by a factorisation machine.

A document is a sparse vector: its words hashed into buckets, statistics of its structure (how much of it is
letters, symbols or repetition, how long its lines are) and numeric metadata, each cut into bins at the quantiles
of the training rows. The model has a weight for each feature and, for each pair of features, the product of two
short vectors, so that it also learns pairs that rarely occur together. All pairs are scored in time linear in
the number of features, since the sum over pairs is half of the squared sum minus the sum of squares.

Spark extracts the features. The model is fitted on the driver, from a bounded number of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantrisk.llm.text import LOWER, WHITE, flat, runs, slices, span_hashes

BUCKETS = 1 << 15  # for words
BINS = 8  # for each statistic
RANK = 8  # length of the vectors whose products weigh pairs
TRAINING_ROWS = 8_000
STATISTICS = ("words", "word_length", "words_per_line", "distinct_words", "repeated_words", "repeated_lines",
              "upper", "digits", "symbols", "beyond_ascii")

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_BEYOND = _BYTES >= 128
_SYMBOL = ~(WHITE | _UPPER | _DIGIT | _BEYOND | ((_BYTES >= 97) & (_BYTES <= 122)))


def _distinct(text: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The number of distinct values in each of ``n`` texts."""
    order = np.lexsort((values, text))
    t, v = text[order], values[order]
    first = np.ones(len(t), bool)
    first[1:] = (t[1:] != t[:-1]) | (v[1:] != v[:-1])
    return np.bincount(t[first], minlength=n)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, value, statistics): the word buckets of each text, ascending by text, and one row of
    ``STATISTICS`` for each text. The squares of a text's word values sum to 1. A null text counts as empty,
    and an empty one has no words and zeros as statistics."""
    data, offsets = flat(column)
    n, sizes = len(column), np.diff(offsets)
    lower = LOWER[data]
    starts, ends, text = runs(~WHITE[data], offsets)
    hashes = span_hashes(lower, starts, ends)
    counts = np.bincount(text, minlength=n)

    keys, times = np.unique(text * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    of = keys // BUCKETS
    value = np.sqrt(times / counts[of])

    line_starts, line_ends, line_text = runs(data != 10, offsets)
    lines = np.bincount(line_text, minlength=n)
    same = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])

    def share(classes: np.ndarray) -> np.ndarray:
        upto = np.append(0, np.cumsum(classes[data], dtype=np.int64))
        return np.diff(upto[offsets]) / np.maximum(sizes, 1)

    word, line = np.maximum(counts, 1), np.maximum(lines, 1)
    statistics = np.column_stack((
        np.log1p(counts), np.bincount(text, ends - starts, n) / word, counts / line, _distinct(text, hashes, n) / word,
        np.bincount(text[1:][same], minlength=n) / word,
        1 - _distinct(line_text, span_hashes(data, line_starts, line_ends), n) / line - (lines == 0),
        share(_UPPER), share(_DIGIT), share(_SYMBOL), share(_BEYOND)))
    return of, keys % BUCKETS, value, statistics


def _metadata(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Numeric metadata; a missing value, like one that isn't a number, comes below all others."""
    columns = [pc.fill_null(batch[c].cast(pa.float64()), -np.inf).to_numpy(zero_copy_only=False) for c in names]
    out = np.column_stack(columns) if columns else np.zeros((batch.num_rows, 0))
    return np.where(np.isnan(out), -np.inf, out)


class FactorisationMachine:
    """``bias``, ``weights`` and ``vectors`` of the features, and the ``cuts`` between the bins of each statistic."""

    def __init__(self, cuts: np.ndarray, seed: int = 0):
        self.cuts = cuts
        size = BUCKETS + len(cuts) * BINS
        self.bias = 0.0
        self.weights = np.zeros(size, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (size, RANK)).astype(np.float32)

    def rows(self, text: np.ndarray, bucket: np.ndarray, value: np.ndarray, statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start of each row, feature, value). Every row has one feature for each statistic, so none is empty."""
        n, k = statistics.shape
        bins = np.column_stack([np.searchsorted(self.cuts[j], statistics[:, j], "right") for j in range(k)])
        binned = BUCKETS + np.arange(k) * BINS + bins
        row = np.concatenate((text, np.repeat(np.arange(n), k)))
        order = np.argsort(row, kind="stable")
        feature = np.concatenate((bucket, binned.ravel()))[order]
        x = np.concatenate((value, np.full(n * k, k ** -0.5)))[order].astype(np.float32)
        return np.searchsorted(row[order], np.arange(n)), feature, x

    def margins(self, starts: np.ndarray, feature: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(margin, summed vectors) of each row."""
        scaled = self.vectors[feature] * x[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled ** 2).sum(1), starts)
        return self.bias + np.add.reduceat(self.weights[feature] * x, starts) + ((sums ** 2).sum(1) - squares) / 2, sums

    def fit(self, starts: np.ndarray, feature: np.ndarray, x: np.ndarray, label: np.ndarray, epochs: int = 6,
            batch: int = 64, rate: float = 0.1, decay: float = 1e-5, seed: int = 0) -> FactorisationMachine:
        """Minimises the logistic loss by gradient steps that shrink with each weight's past gradients."""
        rng, n = np.random.default_rng(seed), len(label)
        ends = np.append(starts[1:], len(x))
        past_w, past_v = np.full(self.weights.shape, 1e-6, np.float32), np.full(self.vectors.shape, 1e-6, np.float32)
        share = np.clip(label.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(epochs):
            order = rng.permutation(n)
            for rows in (order[i:i + batch] for i in range(0, n, batch)):
                sizes = ends[rows] - starts[rows]
                at = np.cumsum(sizes) - sizes
                mine = np.repeat(starts[rows] - at, sizes) + np.arange(sizes.sum())
                f, v = feature[mine], x[mine]
                margin, sums = self.margins(at, f, v)
                slope = ((1 / (1 + np.exp(-margin)) - label[rows]) / len(rows)).astype(np.float32)
                self.bias -= rate * float(slope.sum())
                touched, place = np.unique(f, return_inverse=True)
                step = np.repeat(slope, sizes) * v
                by_weight = np.bincount(place, step, len(touched)) + decay * self.weights[touched]
                pairs = step[:, None] * (np.repeat(sums, sizes, axis=0) - self.vectors[f] * v[:, None])
                by_vector = np.column_stack([np.bincount(place, pairs[:, j], len(touched)) for j in range(RANK)]) + decay * self.vectors[touched]
                past_w[touched] += by_weight ** 2
                past_v[touched] += by_vector ** 2
                self.weights[touched] -= rate * by_weight / np.sqrt(past_w[touched])
                self.vectors[touched] -= rate * by_vector / np.sqrt(past_v[touched])
        return self


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                  metadata_cols: tuple[str, ...] = ("n_chars",), max_rows: int = TRAINING_ROWS) -> FactorisationMachine | None:
    """A model of the 0/1 labels in ``labels(id_col, label_col)``, fitted on at most ``max_rows`` of them (chosen by a
    hash of the id) and their documents. Rows without an id or label are ignored, repeated ones count again. None
    if no labelled document is left."""
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna() \
        .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    names = [f"m{i}" for i in range(len(metadata_cols))]
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), *[docs[c].cast("double").alias(n) for c, n in zip(metadata_cols, names)])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, bucket, value, statistics = features(batch["text"])
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            at = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].cast(pa.string()), "label": batch["label"],
                "buckets": pa.ListArray.from_arrays(at, pa.array(bucket, pa.int32())),
                "vals": pa.ListArray.from_arrays(at, pa.array(value, pa.float32())),
                "statistics": pa.array(np.column_stack((statistics, _metadata(batch, names))).tolist(), pa.list_(pa.float64()))})

    found = rows.join(F.broadcast(chosen), "id").mapInArrow(
        extract, "id string, label double, buckets array<int>, vals array<float>, statistics array<double>").toArrow()
    if not found.num_rows:
        return None
    found = found.sort_by([("id", "ascending"), ("label", "ascending")]).combine_chunks()
    statistics = np.array(found["statistics"].to_pylist())
    cuts = np.quantile(statistics, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    model = FactorisationMachine(cuts)
    text = np.repeat(np.arange(found.num_rows), pc.list_value_length(found["buckets"]).to_numpy())
    bucket, value = (pc.list_flatten(found[c]).to_numpy() for c in ("buckets", "vals"))
    return model.fit(*model.rows(text, bucket, value, statistics), found["label"].to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine | None, id_col: str = "doc_id", text_col: str = "text",
                  metadata_cols: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``id_col`` and ``score``, the probability of label 1, for every row of ``docs``; repeated rows are scored
    each. A null text counts as empty and still gets the score of its statistics. Without a model every score is 0.5."""
    names = [f"m{i}" for i in range(len(metadata_cols))]
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), *[docs[c].cast("double").alias(n) for c, n in zip(metadata_cols, names)])
    if model is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, bucket, value, statistics = features(batch["text"])
            margin, _ = shared.value.margins(*shared.value.rows(text, bucket, value, np.column_stack((statistics, _metadata(batch, names)))))
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "score": pa.array(1 / (1 + np.exp(-margin.astype(np.float64))))})

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is in one of ``parts`` equal parts by the checksum of its id; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))
