"""Whole documents as byte arrays: slicing, words, hashes and shingles for many texts at once.

Tasks receive documents in Arrow batches. These helpers view the texts of a batch as one byte array
with offsets, so that words are found and hashed with array operations rather than per document.
White space is the six ASCII characters space, tab, line feed, vertical tab, form feed and carriage
return; only A-Z are lower-cased. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plantrisk.session import fresh_dir

SLICE_BYTES = 2_000_000
SLICE_ROWS = 8_192  # 13 bits, which shingle keys reserve for the document
DOC_BITS = 13

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 18


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``SLICE_ROWS`` rows and about ``max_bytes`` of
    text; a longer text is a piece of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(sizes):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            to = min(to, at + SLICE_ROWS)
            yield batch.slice(at, to - at)
            at = to


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column: text i is ``bytes[offsets[i]:offsets[i + 1]]``."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text) of every longest run of True in ``inside`` that stays within one text."""
    fresh = np.zeros(len(inside) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | fresh[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    ends = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, _SEGMENT)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _SEGMENT)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ascending, non-overlapping spans ``data[start:end]``: a polynomial in
    the byte codes, taken from prefix sums. Works through ``data`` in segments, so that memory
    beside the input stays constant unless a single span is longer than a segment."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + _SEGMENT - 1, "right")))
        piece = data[first:ends[to - 1]]
        powers, inverse = _POWERS, _INVERSE
        if len(piece) >= _SEGMENT:
            powers, inverse = _powers(_BASE, len(piece) + 1), _powers(pow(_BASE, -1, 1 << 64), 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[piece] * powers[:len(piece)], out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        at = to
    return out


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every white-space separated word, lower-cased, in reading order."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, text = runs(~WHITE[data], offsets)
    return span_hashes(data, starts, ends), text


def shingles(column: pa.Array, k: int) -> np.ndarray:
    """Sorted distinct keys ``text << 51 | hash`` of every run of ``k`` words of each text; a text of
    fewer words has one shingle, its whole word sequence, and a text without words has none. Takes
    at most ``SLICE_ROWS`` texts."""
    hashes, text = words(column)
    counts = np.bincount(text, minlength=len(column))
    length = np.minimum(counts, k)[text]  # of the shingles of each word's text
    last = np.cumsum(counts)[text] if len(text) else text
    at = np.flatnonzero(np.arange(len(text)) + length <= last)
    total = np.zeros(len(at), np.uint64)
    for j in range(k):
        inside = length[at] > j
        total[inside] = total[inside] * np.uint64(_BASE) + hashes[at[inside] + j]
    keys = (text[at].astype(np.uint64) << np.uint64(64 - DOC_BITS)) | (mix(total) >> np.uint64(DOC_BITS))
    keys = np.sort(keys)
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder in the cluster's shared storage and read back. What builds on it
    does not compute it again when an executor is lost, and joins can split its large keys."""
    at = fresh_dir(df.sparkSession, label)
    df.write.parquet(at)
    return df.sparkSession.read.schema(df.schema).parquet(at)
