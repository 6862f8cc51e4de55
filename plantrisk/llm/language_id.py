"""Language identification by Bayesian fusion of evidence.

Text evidence is the likelihood of a text's letter trigrams under each language, with a background model for
texts that are in none of them. It is combined with the language that the document declares for itself and
with a prior for its host. Host priors come from the texts alone, by grouped aggregation, and are smoothed
step by step: a host with few documents follows its address suffix, and a rare suffix follows all documents.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plantrisk.llm.text import LOWER, flat, mix, slices, stored

UNKNOWN = "und"
BUCKETS = 1 << 14
LETTER = np.zeros(256, bool)
LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True

NOT_TEXT = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", re.IGNORECASE | re.DOTALL)


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every three neighbouring bytes, with one space for each other byte than a letter;
    those that are mostly spaces are left out."""
    data, offsets = flat(column)
    data = LOWER[data]
    data = np.where(LETTER[data], data, 32).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    good = (data[1:-1] != 32) & (text[:-2] == text[2:])
    return (mix(code[good].astype(np.uint64)) >> np.uint64(50)).astype(np.int64), text[:-2][good]


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets by language; the last language is the background."""

    languages: list[str]
    logs: np.ndarray

    @classmethod
    def train(cls, labelled: DataFrame, label_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
              per_language: int = 1_000, smoothing: float = 0.5) -> LanguageModel:
        """Fits the model to about ``per_language`` labelled texts of each language, chosen by hash. Tasks count
        trigrams; what reaches the driver is one row of ``BUCKETS`` counts for each task and language."""
        rows = labelled.select(labelled[label_col].alias("lang"), labelled[text_col].alias("text"), labelled[id_col].alias("id")) \
            .where("lang is not null and text is not null")
        sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
        share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, per_language / n)]), F.col("lang")) if sizes else F.lit(0.0)
        chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[str, np.ndarray] = {}
            for batch in slices(batches, "text"):
                bucket, text = _trigrams(batch["text"])
                names = np.array(batch["lang"].to_pylist(), object)
                for name in set(names):
                    total[name] = total.get(name, 0) + np.bincount(bucket[(names == name)[text]], minlength=BUCKETS)
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([x.astype("<i8").tobytes() for x in total.values()], pa.binary())],
                                             ["lang", "counts"])

        counts = {name: np.full(BUCKETS, smoothing) for name in sorted(sizes)}
        for row in chosen.select("lang", "text").mapInArrow(count, "lang string, counts binary").toLocalIterator():
            counts[row["lang"]] += np.frombuffer(row["counts"], "<i8")
        table = np.stack([*counts.values(), np.ones(BUCKETS)])
        return cls([*counts, UNKNOWN], np.log(table / table.sum(axis=1, keepdims=True)))

    def likelihoods(self, column: pa.Array, most: int) -> np.ndarray:
        """Log-likelihood of each text by language, relative to the background. Neighbouring trigrams overlap,
        so a text never counts for more than ``most`` independent ones."""
        bucket, text = _trigrams(column)
        n = np.bincount(text, minlength=len(column))
        gain = self.logs - self.logs[-1]
        sums = np.stack([np.bincount(text, weights=g[bucket], minlength=len(column)) for g in gain], axis=1)
        return sums * (np.minimum(n, most) / np.maximum(n, 1))[:, None]


@F.arrow_udf(StringType())
def page_text(pages: pa.Array) -> pa.Array:
    """The text of HTML pages, without scripts, styles, comments and tags."""
    return pa.array([None if p is None else html.unescape(NOT_TEXT.sub(" ", p)) for p in pages.to_pylist()], pa.string())


def declared_language(page: Column) -> Column:
    """The primary language subtag that a page's ``html`` element declares, or null."""
    found = F.lower(F.regexp_extract(page, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})\b""", 1))
    return F.when(found != "", found)


def url_host(url: Column) -> Column:
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.when(found != "", found)


def identify_languages(rows: DataFrame, model: LanguageModel, declared_trust: float = 0.9, smoothing: float = 20.0,
                       most: int = 60) -> DataFrame:
    """The language of each of ``rows(id, text, declared, host)``.

    Returns ``id``, ``language``, ``probability``, ``text_language`` (by the text alone, null without letters), ``declared`` and ``host``.
    ``declared_trust`` is the probability that a document declares its own language, ``smoothing`` the number
    of documents that a host or suffix needs to outweigh what it is smoothed towards. A null host or
    declaration gives no evidence. Without letters, a text leaves the decision to the other evidence; the
    language is ``und`` where that is missing too or the text is in none of the model's languages."""
    names, n = model.languages, len(model.languages)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = model.likelihoods(batch["text"], most)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * n), pa.array(scores.ravel()))
            found = pa.array(scores.argmax(axis=1).astype(np.int32), mask=~scores.any(axis=1))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["declared"], batch["host"], lists, found],
                                             ["id", "declared", "host", "scores", "best"])

    rows = rows.select("id", "text", "declared", "host")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, declared string, host string, scores array<double>, best int"
    scored = stored(rows.mapInArrow(score, schema), "languages")

    counts = [F.count(F.when(F.col("best") == i, 1)).cast("double").alias(f"n{i}") for i in range(n)]
    hosts = scored.where("host is not null").groupBy("host").agg(*counts).withColumn("suffix", F.substring_index("host", ".", -1))
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"n{i}").alias(f"s{i}") for i in range(n)])
    everything = scored.agg(*counts).first()
    total = sum(everything[i] for i in range(n))
    overall = [(everything[i] + 1) / (total + n) for i in range(n)]

    def smoothed(prefix: str, towards: list[Column]) -> list[Column]:
        size = sum((F.col(f"{prefix}{i}") for i in range(n)), F.lit(0.0))
        return [(F.col(f"{prefix}{i}") + smoothing * towards[i]) / (size + smoothing) for i in range(n)]

    suffixes = suffixes.select("suffix", F.array(*smoothed("s", [F.lit(p) for p in overall])).alias("of_suffix"))
    priors = stored(hosts.join(suffixes, "suffix").select(
        F.col("host").alias("of"), F.array(*smoothed("n", [F.get("of_suffix", F.lit(i)) for i in range(n)])).alias("prior")), "hosts")

    prior = F.coalesce("prior", F.array(*[F.lit(p) for p in overall]))
    known = F.col("declared").isin(names[:-1])
    miss = math.log((1 - declared_trust) / max(1, n - 1))
    logs = F.array(*[F.get("scores", F.lit(i)) + F.log(F.get(prior, F.lit(i)))
                     + F.when(known, F.when(F.col("declared") == name, math.log(declared_trust)).otherwise(miss)).otherwise(0.0)
                     for i, name in enumerate(names)])
    joined = scored.join(priors, F.col("host") == F.col("of"), "left").withColumn("logs", logs).withColumn("top", F.array_max("logs"))
    silent = ~F.exists("scores", lambda s: s != 0) & ~F.coalesce(known, F.lit(False)) & F.col("host").isNull()
    language = F.when(silent, UNKNOWN).otherwise(F.element_at(F.lit(names), F.array_position("logs", F.col("top")).cast("int")))
    weight = F.aggregate("logs", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    return joined.select("id", language.alias("language"), (1 / weight).alias("probability"),
                         F.element_at(F.lit(names), F.col("best") + 1).alias("text_language"), "declared", "host")
