"""Byte-level BPE encoding and decoding.

A text is cut into pre-tokens: contractions, letters, numbers, other characters (each with a leading
space, if any) and white space. Encoding looks a pre-token up in two tiers. A minimal perfect hash
over the vocabulary resolves those that are tokens themselves. The others are merged pair by pair,
lowest rank first, with a heap over a linked list of bytes.

Cutting, hashing and the first tier work on whole batches of texts with array operations; the second
tier runs once for each distinct pre-token of a batch.
"""

from __future__ import annotations

import base64
import heapq
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from plantrisk.llm.text import flat, mix, slices, span_hashes

OTHER, LETTER, NUMBER, WHITE = range(4)
REMEMBERED = 600_000  # merged pre-tokens that a task keeps for its later batches
SLICE_BYTES = 1_000_000


@cache
def _classes() -> np.ndarray:
    """The class of every code point. The pattern engine of the ``tiktoken`` library is asked, since Python's own tables
    are of another Unicode version."""
    points = np.delete(np.arange(sys.maxunicode + 1, dtype=np.uint32), np.s_[0xD800:0xE000])  # without surrogates
    text = points.tobytes().decode("utf-32-le")
    out = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        one_byte = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        matches = bytes(one_byte.encode_ordinary(text)).decode()
        out[np.frombuffer(matches.encode("utf-32-le"), np.uint32)] = kind
    return out


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte offsets at which pre-tokens of the texts start, then the length of ``data``."""
    if not len(data):
        return np.zeros(1, np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    byte_at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    n, kind = len(points), _classes()[points]
    text_start = np.zeros(n + 1, bool)
    text_start[np.searchsorted(byte_at, offsets)] = True
    white, space = kind == WHITE, points == 32

    start = text_start.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # Of white space before other characters, the last character stands apart ...
    next_inside = ~text_start[1:]
    last_white = white & next_inside & np.append(~white[1:], False)
    start[:n] |= last_white
    # ... and joins what follows if it is a space.
    joins = np.flatnonzero(last_white & space)
    start[joins + 1] = False

    # Contractions: an apostrophe that starts a pre-token and is followed by one of these endings.
    quotes = np.flatnonzero((points == 39) & start[:n])
    room = np.append(points, [0, 0, 0])
    edge = np.append(text_start, [True, True])
    one, two = room[quotes + 1], room[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~edge[quotes + 1]
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~edge[quotes + 1] & ~edge[quotes + 2]
    start[quotes[short | long] + 1] = False
    start[quotes[short] + 2] = True
    start[quotes[long] + 3] = True
    start[n] = True
    return byte_at[start]


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys: each level gives a place to the keys that
    meet no other key there, and passes the rest on; a key's number is the rank of its place."""

    def __init__(self, keys: np.ndarray, spread: float = 2.0):
        self.levels, rank = [], 0
        while len(keys):
            size = max(8, int(len(keys) * spread))
            place = self._place(keys, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            ranks = (rank + np.cumsum(alone) - alone).astype(np.int32)
            self.levels.append((alone, ranks))
            rank += int(alone.sum())
            keys = keys[~alone[place]]
        self.size = rank

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """A number below ``size`` for each key, unique for the keys this was built from."""
        out, open_ = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (alone, ranks) in enumerate(self.levels):
            place = self._place(keys[open_], level, len(alone))
            found = alone[place]
            out[open_[found]] = ranks[place[found]]
            open_ = open_[~found]
        return out


class Vocabulary:
    """Tokens by rank, with the perfect hash that finds them."""

    def __init__(self, tokens: list[tuple[bytes, int]]):
        self.ranks = dict(tokens)
        by_id = dict((i, t) for t, i in tokens)
        self.bytes = np.frombuffer(b"".join(by_id.get(i, b"") for i in range(max(by_id) + 1)), np.uint8)
        self.ends = np.cumsum([0, *(len(by_id.get(i, b"")) for i in range(max(by_id) + 1))])
        ends = np.cumsum([0, *(len(t) for t, _ in tokens)])
        keys = span_hashes(np.frombuffer(b"".join(t for t, _ in tokens), np.uint8), ends[:-1], ends[1:])
        self.find = PerfectHash(keys)
        number = self.find(keys)
        self.keys, self.ids = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32)
        self.keys[number], self.ids[number] = keys, [i for _, i in tokens]
        self.merged: dict[int, bytes] = {}

    def merge(self, token: bytes) -> list[int]:
        """Ids of one pre-token: merges the adjacent pair of lowest rank, leftmost first, until none
        is a token."""
        ranks, n = self.ranks, len(token)
        end = list(range(1, n + 1))  # of the piece that starts at each byte; 0 when merged away
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(token[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, to = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= to or end[middle] != to:
                continue  # one of the two pieces has changed since
            end[i], end[middle] = to, 0
            if to < n:
                before[to] = i
                if (r := ranks.get(token[i:end[to]])) is not None:
                    heapq.heappush(heap, (r, i, end[to]))
            if i and (r := ranks.get(token[before[i]:to])) is not None:
                heapq.heappush(heap, (r, before[i], to))
        out, i = [], 0
        while i < n:
            out.append(ranks[token[i:end[i]]])
            i = end[i]
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text i has the ids ``ids[offsets[i]:offsets[i + 1]]``."""
        data, offsets = flat(column)
        at = pre_tokens(data, offsets)
        keys = span_hashes(data, at[:-1], at[1:])
        number = self.find(keys)
        known = self.keys[number] == keys

        missed = np.flatnonzero(~known)
        distinct, first, which = np.unique(keys[missed], return_index=True, return_inverse=True)
        raw, pieces = data.tobytes(), []
        for key, i in zip(distinct.tolist(), missed[first].tolist(), strict=True):
            if (ids := self.merged.get(key)) is None:
                ids = self.merged[key] = array("I", self.merge(raw[at[i]:at[i + 1]])).tobytes()
            pieces.append(ids)
        if len(self.merged) > REMEMBERED:
            self.merged.clear()

        size = np.ones(len(keys), np.int64)
        lengths = np.array([len(x) // 4 for x in pieces], np.int64)
        size[missed] = lengths[which]
        ends = np.cumsum(size)
        out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint32)
        out[(ends - 1)[known]] = self.ids[number[known]]
        pool = np.frombuffer(b"".join(pieces), np.uint32)
        out[expand(ends[missed] - size[missed], size[missed])] = \
            pool[expand((np.cumsum(lengths) - lengths)[which], size[missed])]
        return out, np.append(0, ends)[np.searchsorted(at, offsets)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, offsets): id i stands for ``bytes[offsets[i]:offsets[i + 1]]``."""
        size = self.ends[ids.astype(np.int64) + 1] - self.ends[ids]
        return self.bytes[expand(self.ends[ids], size)], np.append(0, np.cumsum(size))


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@cache
def _vocabulary(rank_file: bytes) -> Vocabulary:
    """Built once by each Python worker."""
    return Vocabulary([(base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, rank_file.splitlines())])


def _broadcast(spark: SparkSession, rank_path: str) -> Broadcast[bytes]:
    """The rank file's content; a vocabulary is about a megabyte, whatever the number of texts."""
    with open(rank_path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def encode(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``: the token ids of each whole text as little-endian unsigned 32-bit
    integers. ``rank_path`` names a file with a base64 token and its rank on each line. A null text
    counts as empty and has no ids. Strings of special tokens are ordinary text."""
    ranks = _broadcast(docs.sparkSession, rank_path)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, offsets = vocabulary.encode(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["id"], _binary(ids.astype("<u4").view(np.uint8), offsets * 4)], ["id", "ids"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = rows.select("id", F.lit(b"").alias("ids")).schema
    return rows.mapInArrow(task, schema).withColumnRenamed("id", id_col)


def decoder(spark: SparkSession, rank_path: str) -> Callable[[Column], Column]:
    """A function from a column of ``ids``, as :func:`encode` gives them, to the UTF-8 bytes of the text."""
    ranks = _broadcast(spark, rank_path)

    @F.arrow_udf(BinaryType())
    def decode(column: pa.Array) -> pa.Array:
        vocabulary, out = _vocabulary(ranks.value), []
        for ids in slices([pa.RecordBatch.from_arrays([column], ["ids"])], "ids", 4 * SLICE_BYTES):
            data, offsets = flat(ids["ids"])
            text, at = vocabulary.decode(np.frombuffer(data.tobytes(), "<u4"))
            out.append(_binary(text, at[offsets // 4]))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())

    return decode
