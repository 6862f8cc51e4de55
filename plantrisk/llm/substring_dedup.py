"""Passages that repeat across documents, removed from all but the first.

Two kinds of passage count. One is a run of whole sentences: from every sentence on, and back from every
sentence, the shortest run that holds enough words is hashed. Both directions together cover each sentence
of a shared passage, whatever stands around it.

The other is any longer run of words, wherever it starts and ends. Each span of that many words is known by
its anchor, the smallest hash of the shorter word runs in it. Equal spans have equal anchors, so only spans
whose anchor stands in several documents are hashed and compared. They overlap, and so reach from the first
to the last word of what is shared.

The hashes of all documents meet in one grouping, and the smallest document id with a hash keeps its
passage; every other document loses what such a run or span covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrisk.llm.text import LOWER, WHITE, flat, mix, runs, slices, span_hashes, stored

SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[list(b".!?")] = True
_BASE = 0xD1342543DE82EF95


def _keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for each pair of a text and a hash."""
    return mix(hashes.view(np.uint64) + mix(text.astype(np.uint64) + np.uint64(1)))


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each key stands first."""
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return first[which]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


class Words:
    """The words of some texts, with hashes of any runs of them.

    ``start`` has the byte offset of every word, ``text`` its text."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = flat(column)
        self.lower = LOWER[self.data]
        self.start, self.stop, self.text = runs(~WHITE[self.lower], self.offsets)
        n = len(self.start)
        codes = span_hashes(self.lower, self.start, self.stop)
        power = np.full(n + 1, _BASE, np.uint64)
        inverse = np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        power[0] = inverse[0] = 1
        self._sums = np.append(np.uint64(0), np.cumsum(codes * np.cumprod(power)[:n], dtype=np.uint64))
        self._inverse = np.cumprod(inverse)

    def hashes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hashes of the runs from word ``a`` to before word ``b``."""
        return mix((self._sums[b] - self._sums[a]) * self._inverse[a] + (b - a).astype(np.uint64)).view(np.int64)


class Sentences:
    """The sentences of some texts, and their runs of at least ``min_words`` words.

    A sentence ends with a word that ends in a full stop, exclamation or question mark, with its line, or
    with its text. ``first`` and ``last`` are its words, the last exclusive."""

    def __init__(self, words: Words, min_words: int):
        text, n = words.text, len(words.text)
        lines = np.append(0, np.cumsum(words.lower == 10))
        next_word = np.append(words.start[1:], len(words.lower))
        last = SENTENCE_END[words.lower[words.stop - 1]] | (lines[next_word] > lines[words.stop])
        last |= np.append(text[1:] != text[:-1], np.ones(min(n, 1), bool))
        self.last = np.flatnonzero(last) + 1
        self.first = np.append(0, self.last)[:-1]
        self.text = text[self.first]

        # Runs as (first sentence, last sentence), by their number of words.
        at = np.arange(len(self.first))
        forth = np.searchsorted(self.last, self.first + min_words)
        back = np.searchsorted(self.first, self.last - min_words, "right") - 1
        a, b = np.concatenate((at, back)), np.concatenate((forth, at))
        inside = (a >= 0) & (b < len(at))
        a, b = a[inside], b[inside]
        same = self.text[a] == self.text[b]
        a, b = np.divmod(np.unique(a[same] * len(at) + b[same]), max(len(at), 1))
        self.run_text, self.run_first, self.run_last = self.text[a], self.first[a], self.last[b]
        self.hashes = words.hashes(self.run_first, self.run_last)
        self.keys = _keys(self.run_text, self.hashes)
        self.repeats = _firsts(self.keys) < np.arange(len(self.keys))  # an earlier run of the same text


class Spans:
    """Every span of ``size`` words within one of some texts: its first word ``at`` and its ``anchor``."""

    def __init__(self, words: Words, size: int):
        self.words, self.size = words, size
        n, short = len(words.text), (size + 1) // 2
        self.at = np.flatnonzero(words.text[:max(n - size + 1, 0)] == words.text[size - 1:])
        self.text = words.text[self.at]
        self.anchor = np.zeros(0, np.int64)
        if len(self.at):
            begin = np.arange(n - short + 1)
            # Inverted, so that an anchor never equals the hash of a run of sentences.
            self.anchor = _smallest(~words.hashes(begin, begin + short), size - short + 1)[self.at]
        # Neighbours mostly share their anchor: ``group`` numbers the stretches that do, ``heads`` has their first spans.
        fresh = np.ones(len(self.at), bool)
        fresh[1:] = (self.anchor[1:] != self.anchor[:-1]) | (self.text[1:] != self.text[:-1])
        self.heads, self.group = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        self.keys = _keys(self.text[self.heads], self.anchor[self.heads])

    def hashes(self, which: np.ndarray) -> np.ndarray:
        return ~self.words.hashes(self.at[which], self.at[which] + self.size)

    def with_anchor(self, keys: np.ndarray) -> np.ndarray:
        """The spans whose text and anchor are among ``keys``."""
        return np.flatnonzero(np.isin(self.keys, keys)[self.group])

    def repeats(self) -> np.ndarray:
        """The spans that stand earlier in their text too, without overlap."""
        _, which, n = np.unique(self.keys, return_inverse=True, return_counts=True)
        # A stretch longer than a span can repeat in itself.
        length = np.diff(np.append(self.heads, len(self.at)))
        maybe = np.flatnonzero(((n[which] > 1) | (length > self.size))[self.group])
        first = _firsts(_keys(self.text[maybe], self.hashes(maybe)))
        return maybe[self.at[maybe] >= self.at[maybe][first] + self.size]


def _listed(column: pa.Array) -> np.ndarray:
    """Keys of the hashes listed for each text."""
    owner = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()) if len(column) else [])
    return _keys(owner, column.flatten().to_numpy(zero_copy_only=False))


def _hashes(batches: Iterator[pa.RecordBatch], min_words: int, min_span: int) -> Iterator[pa.RecordBatch]:
    """Distinct runs of sentences and anchors of every text."""
    for batch in slices(batches, "text"):
        words = Words(batch["text"])
        found, spans = Sentences(words, min_words), Spans(words, min_span)
        _, first = np.unique(spans.keys, return_index=True)
        heads = spans.heads[first]
        text = np.concatenate((found.run_text[~found.repeats], spans.text[heads]))
        run = np.concatenate((found.hashes[~found.repeats], spans.anchor[heads]))
        anchor = np.arange(len(run)) >= len(run) - len(heads)
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(text)), pa.array(run), pa.array(anchor)], ["id", "run", "anchor"])


def _span_hashes(batches: Iterator[pa.RecordBatch], min_span: int) -> Iterator[pa.RecordBatch]:
    """Distinct spans of every text whose anchors are listed in ``runs``."""
    for batch in slices(batches, "text"):
        spans = Spans(Words(batch["text"]), min_span)
        which = spans.with_anchor(_listed(batch["runs"]))
        hashes = spans.hashes(which)
        _, first = np.unique(_keys(spans.text[which], hashes), return_index=True)
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(spans.text[which[first]])), pa.array(hashes[first])], ["id", "run"])


def _without_runs(batches: Iterator[pa.RecordBatch], min_words: int, min_span: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch["text"])
        found, spans = Sentences(words, min_words), Spans(words, min_span)
        gone, anchors = _listed(batch["runs"]), _listed(batch["anchors"])
        whole = found.repeats | np.isin(found.keys, gone)
        which = spans.with_anchor(anchors)
        which = which[np.isin(_keys(spans.text[which], spans.hashes(which)), gone)]
        at = spans.at[np.concatenate((which, spans.repeats()))]

        n = len(words.text)
        starts, ends = np.concatenate((found.run_first[whole], at)), np.concatenate((found.run_last[whole], at + min_span))
        dropped = np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:-1] > 0
        a, b, text = runs(dropped, np.searchsorted(words.text, np.arange(batch.num_rows + 1)))
        # Up to the next word, or to the end of the text.
        until = np.minimum(np.append(words.start, len(words.data))[b], words.offsets[words.text[a] + 1])
        size = len(words.data) + 1
        keep = np.cumsum(np.bincount(words.start[a], minlength=size) - np.bincount(until, minlength=size))[:-1] == 0
        offsets = np.append(0, np.cumsum(keep))[words.offsets]
        left = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep]))
        before = np.append(0, np.cumsum(dropped))
        empty = before[found.last] - before[found.first] == found.last - found.first
        yield pa.RecordBatch.from_arrays(
            [batch["id"], left.cast(pa.string()), pa.array(np.bincount(found.text[empty], minlength=batch.num_rows)),
             pa.array(np.bincount(words.text[dropped], minlength=batch.num_rows))],
            ["id", "text", "removed_sentences", "removed_words"])


def _keepers(found: DataFrame) -> DataFrame:
    """The smallest id of every hash that several rows have."""
    return stored(found.groupBy("run").agg(F.min("id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")


def remove_repeated_passages(docs: DataFrame, min_words: int = 25, id_col: str = "doc_id", text_col: str = "text",
                             min_span: int = 50) -> DataFrame:
    """``id_col``, ``text`` without repeated passages, ``removed_sentences`` and ``removed_words`` for every row.

    A passage repeats when it stands elsewhere too, in a document of smaller id or earlier in the same one, and is
    a run of whole sentences with ``min_words`` words or more, or any run of ``min_span`` words or more; white space
    and the case of A-Z do not matter. ``removed_sentences`` counts those of which no word is left. A null text
    becomes an empty one. A row without id loses only what it repeats itself, and rows that repeat an id count as
    one document."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.where("id is not null").mapInArrow(lambda b: _hashes(b, min_words, min_span), f"id {id_type}, run long, anchor boolean")
    # An anchor counts in the document of the smallest id too, whose spans the others are compared with.
    shared = stored(found.join(_keepers(found), "run").where("anchor or id > keeper").groupBy("id").agg(
        F.collect_set(F.expr("if(anchor, null, run)")).alias("runs"), F.collect_set(F.expr("if(anchor, run, null)")).alias("anchors")), "shared")
    spans = stored(rows.join(shared.where("size(anchors) > 0").select("id", F.col("anchors").alias("runs")), "id")
                   .mapInArrow(lambda b: _span_hashes(b, min_span), f"id {id_type}, run long"), "spans")
    longer = spans.join(_keepers(spans), "run").where("id > keeper").groupBy("id").agg(F.collect_set("run").alias("spans"))
    none = F.array().cast("array<long>")
    gone = stored(shared.join(longer, "id", "left").select(
        F.col("id").alias("of"), F.concat("runs", F.coalesce("spans", none)).alias("runs"),
        F.when(F.col("spans").isNull(), none).otherwise(F.col("anchors")).alias("anchors")), "gone")
    return rows.join(gone, F.col("id") == F.col("of"), "left") \
        .select("id", "text", F.coalesce("runs", none).alias("runs"), F.coalesce("anchors", none).alias("anchors")) \
        .mapInArrow(lambda b: _without_runs(b, min_words, min_span), f"id {id_type}, text string, removed_sentences long, removed_words long") \
        .withColumnRenamed("id", id_col)
