"""Secrets in texts: fixed patterns, and strings that look random to character models.

Two first-order Markov models over the characters of credentials are trained from labelled strings,
one from random strings and one from ordinary identifiers. A long unbroken string is reported when
its log-likelihood ratio per character favours the random model by a margin.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrisk.llm.text import LOWER, flat, runs, slices

ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
KINDS = ("assign", "access", "hex", "random")
SECRET_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
MIN_VALUE, MIN_ACCESS, MIN_HEX, MIN_RANDOM = 12, 18, 16, 20

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODES = np.full(256, len(ALPHABET), np.uint8)
CODES[list(ALPHABET)] = np.arange(len(ALPHABET))
HEX = np.zeros(256, bool)
HEX[list(b"0123456789abcdef")] = True


class RandomnessModel:
    """Log-likelihood ratios of character pairs, ``random`` against ``ordinary``; the state before
    the first character is one of its own."""

    def __init__(self, ratios: np.ndarray, threshold: float):
        self.ratios, self.threshold = ratios, threshold

    @classmethod
    def train(cls, samples: DataFrame, max_samples: int = 20_000, smoothing: float = 0.5) -> RandomnessModel:
        """Fits the model to ``samples(value string, is_random boolean)``, of which it uses at most about
        ``max_samples`` of each label, chosen by hash. The threshold lies midway between the mean
        scores of both labels. A label without samples is taken as uniform."""
        labelled = samples.where("value is not null and is_random is not null").distinct()
        sizes = {r["is_random"]: r["n"] for r in labelled.groupBy("is_random").agg(F.count(F.lit(1)).alias("n")).collect()}
        share = F.when(F.col("is_random"), max_samples / max(1, sizes.get(True, 0))).otherwise(max_samples / max(1, sizes.get(False, 0)))
        chosen = labelled.where(F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < share * 1_000_000)
        n = len(ALPHABET)
        counts = np.full((2, n + 1, n + 1), smoothing)
        strings: list[list[np.ndarray]] = [[], []]
        for row in chosen.toLocalIterator():
            codes = CODES[np.frombuffer(row["value"].encode(), np.uint8)]
            strings[row["is_random"]].append(codes)
            np.add.at(counts[int(row["is_random"])], (np.append(n, codes[:-1]), codes), 1)
        logs = np.log(counts / counts.sum(axis=2, keepdims=True))
        model = cls(logs[1] - logs[0], 0.0)
        means = [np.mean([model.score(x) for x in group]) if group else 0.0 for group in strings]
        return cls(model.ratios, float(np.mean(means)))

    def score(self, codes: np.ndarray) -> float:
        """Mean log-likelihood ratio per character."""
        return float(self.ratios[np.append(len(ALPHABET), codes[:-1]), codes].mean()) if len(codes) else 0.0

    def is_random(self, value: bytes) -> bool:
        return self.score(CODES[np.frombuffer(value, np.uint8)]) > self.threshold


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_docs: int = 4_000) -> DataFrame:
    """Training samples from at most about ``max_docs`` documents, chosen by hash: values assigned to a
    password, key or token, and access keys, are random; the other long words are ordinary."""
    share = max_docs / max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64(docs[id_col]), F.lit(1_000_000)) < share * 1_000_000)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, random = [], []
            for text in batch["text"].to_pylist():
                found = {m[1] for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_VALUE}
                found |= {m[0] for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS}
                others = {w for w in re.findall(r"[A-Za-z0-9+/_=-]{8,}", text)} - found
                others = {w for w in others if not any(w in f for f in found)}
                values += [*found, *others]
                random += [True] * len(found) + [False] * len(others)
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(random, pa.bool_())], ["value", "is_random"])

    return chosen.select(docs[text_col].alias("text")).where("text is not null") \
        .mapInArrow(task, "value string, is_random boolean")


def _spans(column: pa.Array, model: RandomnessModel) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) in code points for each text, in order."""
    data, offsets = flat(column)
    raw, lower = data.tobytes(), LOWER[data].tobytes()
    points_before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]

    def texts_with(where: bytes, what: bytes) -> Iterator[int]:
        at = where.find(what)
        while at >= 0:
            i = int(np.searchsorted(offsets, at, "right")) - 1
            yield i
            at = where.find(what, int(offsets[i + 1]))

    def text(i: int) -> str:
        return raw[offsets[i]:offsets[i + 1]].decode()

    def points(i: int, start: int, end: int) -> tuple[int, int]:
        before = int(points_before[start] - points_before[offsets[i]])
        return before, before + end - start  # these spans are ASCII

    for i in sorted({i for word in SECRET_WORDS for i in texts_with(lower, word)}):
        found[i] += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text(i)) if len(m[1]) >= MIN_VALUE]
    for i in texts_with(raw, b"AKIA"):
        found[i] += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text(i)) if len(m[0]) >= MIN_ACCESS]
    for start, end, i in zip(*_long_runs(HEX[data], offsets, MIN_HEX), strict=True):
        a, b = points(i, start, end)
        found[i].append((a, 2, b))
    base = [[sorted((s, e) for s, k, e in x if k == kind) for kind in range(3)] for x in found]
    for start, end, i in zip(*_long_runs(CODES[data] < len(ALPHABET), offsets, MIN_RANDOM), strict=True):
        if model.is_random(raw[start:end]):
            a, b = points(i, start, end)
            if not any(_nested(a, b, spans) for spans in base[i]):
                found[i].append((a, 3, b))
    return [sorted(x) for x in found]


def _nested(a: int, b: int, spans: list[tuple[int, int]]) -> bool:
    """Whether one of the ascending spans, which do not overlap, contains ``a`` to ``b`` or lies within."""
    after = bisect_left(spans, (a, 0))
    return any(s <= a and b <= e or a <= s and e <= b for s, e in spans[max(0, after - 1):after + 1])


def _long_runs(inside: np.ndarray, offsets: np.ndarray, least: int) -> tuple[list[int], list[int], list[int]]:
    starts, ends, text = runs(inside, offsets)
    long = ends - starts >= least
    return starts[long].tolist(), ends[long].tolist(), text[long].tolist()


def find_secrets(docs: DataFrame, model: RandomnessModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``, an array of (kind, start, end) in code points, end exclusive, by start and
    then kind. Kinds: ``assign`` (a value given to a password, secret, token or API key), ``access`` (an
    access key id), ``hex`` (a long hexadecimal string) and ``random`` (a string that the model finds
    random, apart from those of the other kinds). A null or empty text has no spans."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in x] for x in _spans(batch["text"], model)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, kind)], ["id", "spans"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: bigint, end: bigint>>"
    return rows.mapInArrow(task, schema).withColumnRenamed("id", id_col)
