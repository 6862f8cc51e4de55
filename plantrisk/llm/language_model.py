"""Scoring documents with an n-gram language model of the whole corpus.

The model is too large for one machine, so it is cut into shards by context. A task that holds some documents
(a block) asks each shard once for its distinct n-grams, along with how often they occur in its training
documents. A shard adds up the counts of all blocks, builds an n-gram trie from them and answers every block in
the order of its questions. The blocks then score their documents.

A token's probability is interpolated: of a context's probability mass, discounted counts go to the words seen
after it, and the rest to the distribution of the context without its first word.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrisk.llm.ngram_trie import PROBABILITY, Trie
from plantrisk.llm.text import mix, slices, stored, words

BLOCK_BYTES = 6_000_000
SHARD_TOKENS = 600_000  # of the corpus, per shard
COMMON_WORDS = 1 << 18  # of the corpus, whose places in a list stand for them in messages
END, START = np.uint64(1), np.uint64(2)  # hashes of the tokens around each text
HALF, LOWER_HALF = np.uint64(32), np.uint64(0xFFFFFFFF)
PAIR = np.uint64(1 << 31)  # set in the hashes of contexts of two words, which so come after the others
FIELDS = "words", "word_counts", "contexts", "sizes", "next_words", "counts"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte, all lowest bytes first, which suits numbers that are mostly small."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    codec = zlib.compressobj(1, strategy=zlib.Z_RLE)  # a new Huffman code every few thousand bytes
    return codec.compress(planes) + codec.flush()


def _numbers(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed_steps(numbers: np.ndarray) -> bytes:
    """Numbers, most of them ascending, as the steps between them; a step down wraps around."""
    return _packed(np.diff(numbers, prepend=numbers.dtype.type(0)))


def _summed(packed: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_numbers(packed, kind), dtype=kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers into a list of their distinct word hashes, where the most frequent ones come first so
    that most numbers fit a byte."""
    part = TaskContext.get().partitionId()
    for i, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
        hashes, text = words(batch["text"])
        n = np.bincount(text, minlength=batch.num_rows) + 1
        tokens = np.full(int(n.sum()), END)
        tokens[np.arange(len(hashes)) + text] = hashes
        known, codes, times = np.unique(np.append(tokens, START), return_inverse=True, return_counts=True)
        frequent = np.argsort(-times)[:256]
        order = np.append(frequent, np.delete(np.arange(len(known)), frequent))
        known, codes = known[order], np.argsort(order)[codes]
        one = {"block": pa.array([part << 32 | i]), "n_tokens": pa.array([len(tokens)]),
               "known": pa.array([_packed_steps(known)]), "codes": pa.array([_packed(codes[:-1].astype(np.uint32))]),
               "lengths": pa.array([n.tolist()], pa.list_(pa.int64())), "train": _listed(batch["train"]), "ids": _listed(batch["id"])}
        yield pa.RecordBatch.from_pydict(one)


def _listed(column: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)


def _labels(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """32 bits for each word: the place of a common word in its list, which compresses well, else half of its hash."""
    labels = (words >> HALF).astype(np.uint32)
    labels[labels < COMMON_WORDS] |= np.uint32(COMMON_WORDS)
    if len(common):
        order = np.argsort(common)
        at = np.minimum(np.searchsorted(common, words, sorter=order), len(common) - 1)
        found = common[order[at]] == words
        labels[found] = order[at[found]]
    return labels


def _common_words(blocks: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words of all blocks, most frequent first. Scores do not depend on them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for known, codes in zip(batch["known"], batch["codes"], strict=True):
                words = _summed(known.as_py(), np.uint64)
                times = np.bincount(_numbers(codes.as_py(), np.uint32), minlength=len(words))
                yield pa.RecordBatch.from_pydict({"word": pa.array(words[times > 1].view(np.int64)), "times": pa.array(times[times > 1])})

    counts = blocks.select("known", "codes").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    found = counts.orderBy(F.desc("times"), "word").limit(COMMON_WORDS).toArrow()
    return found.sort_by([("times", "descending"), ("word", "ascending")])["word"].to_numpy().view(np.uint64)


class Questions:
    """The distinct n-grams of a block, in an order that depends on the block alone.

    ``context_of`` and ``gram_of`` tell for each token and order (2, then 3) which context and n-gram are its own, or
    -1 at the start of a text, where the longer context does not exist. ``common`` has hashes of common words."""

    def __init__(self, block: dict, common: np.ndarray):
        known = _summed(block["known"], np.uint64)
        order = np.argsort(known)
        self.known, code = known[order], np.argsort(order)[_numbers(block["codes"], np.uint32)]
        lengths = np.array(block["lengths"], np.int64)
        train = np.repeat(np.array(block["train"], bool), lengths)
        first = np.cumsum(lengths) - lengths
        self.code, self.first = code, first
        before = np.append(np.searchsorted(self.known, START), code[:-1])
        before[first] = before[0]
        n = len(self.known)
        self.word_counts = np.bincount(code[train], minlength=n)

        pairs, pair = np.unique(before * n + code, return_inverse=True)
        longer = np.append(0, pair[:-1])
        inside = np.ones(len(code), bool)
        inside[first] = False
        triples, triple = np.unique(longer[inside] * n + code[inside], return_inverse=True)

        two, two_sizes = np.unique(pairs // n, return_counts=True)
        three, three_sizes = np.unique(triples // n, return_counts=True)
        one_word, two_words = self.known[two] + np.uint64(3), self.known[pairs[three] // n] * np.uint64(5) + self.known[pairs[three] % n]
        self.contexts = np.concatenate((mix(one_word) & ~PAIR, mix(two_words) | PAIR))
        self.sizes = np.concatenate((two_sizes, three_sizes))
        next_words = _labels(self.known, common)
        self.next_words = np.concatenate((next_words[pairs % n], next_words[triples % n]))
        self.counts = np.concatenate((np.bincount(pair[train], minlength=len(pairs)), np.bincount(triple[train[inside]], minlength=len(triples))))

        owner = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.gram_of = np.full((2, len(code)), -1, np.int32)
        self.gram_of[0], self.gram_of[1, inside] = pair, triple + len(pairs)
        self.context_of = np.where(self.gram_of >= 0, owner[self.gram_of], np.int32(-1))

    def by_shard(self, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(shard, its words, its contexts, its n-grams), as places in this block's lists. The upper half of a hash
        names the shard; words and the lower halves of contexts ascend within it."""
        word, context = (((x >> HALF) * np.uint64(shards)) >> HALF for x in (self.known, self.contexts))
        order = np.argsort((context << HALF) | (self.contexts & LOWER_HALF))
        sizes = self.sizes[order]
        ends = np.cumsum(sizes)
        starts = (np.cumsum(self.sizes) - self.sizes)[order]
        gram = np.repeat(starts - (ends - sizes), sizes) + np.arange(len(self.counts))
        every = np.arange(shards + 1, dtype=np.uint64)
        words, contexts = np.searchsorted(word, every), np.searchsorted(context[order], every)
        grams = np.append(0, ends)[contexts]
        for s in range(shards):
            if words[s] < words[s + 1] or contexts[s] < contexts[s + 1]:
                yield s, np.arange(words[s], words[s + 1]), order[contexts[s]:contexts[s + 1]], gram[grams[s]:grams[s + 1]]


def _ask(batches: Iterator[pa.RecordBatch], shards: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):  # one block at a time is in memory
            block = batch.slice(i, 1).to_pylist()[0]
            q, rows = Questions(block, common), []
            for shard, word, context, gram in q.by_shard(shards):
                rows.append({"shard": shard, "block": block["block"], "words": _packed_steps(q.known[word]), "word_counts": _packed(q.word_counts[word].astype(np.uint32)),
                             "contexts": _packed_steps(q.contexts[context].astype(np.uint32)), "sizes": _packed(q.sizes[context].astype(np.uint32)),
                             "next_words": _packed(q.next_words[gram]), "counts": _packed(q.counts[gram].astype(np.uint32))})
            yield pa.RecordBatch.from_pylist(rows)


def _answer(table: pa.Table) -> pa.Table:
    """One shard: sums the counts of all blocks, builds the trie, looks up each distinct question once and answers
    each block."""
    def parts(name: str, kind: type, read: Callable = _numbers) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all blocks, and where each block's end."""
        each = [read(x.as_py(), kind) for x in table[name]]
        return np.concatenate(each), np.cumsum([len(x) for x in each])[:-1]

    def cut(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [_packed(x) for x in np.split(values, ends)]

    words, word_ends = parts("words", np.uint64, _summed)
    _, word = np.unique(words, return_inverse=True)
    totals = np.bincount(word, weights=parts("word_counts", np.uint32)[0]).astype(np.int64)

    contexts, context_ends = parts("contexts", np.uint32, _summed)
    contexts, context = np.unique(contexts, return_inverse=True)
    grams, gram_ends = parts("next_words", np.uint32)
    grams = (np.repeat(context, parts("sizes", np.uint32)[0]).astype(np.uint64) << HALF) | grams
    grams, gram = np.unique(grams, return_inverse=True)
    counts = np.bincount(gram, weights=parts("counts", np.uint32)[0]).astype(np.int64)

    of, next_words = (grams >> HALF).astype(np.int64), grams.astype(np.uint32)
    seen = counts > 0
    used, follow = np.unique(of[seen], return_counts=True)
    trie = Trie(contexts[used], follow, next_words[seen], counts[seen])
    rests, shares = trie.look_up(contexts, np.bincount(of, minlength=len(contexts)), next_words)

    first = np.arange(table.num_rows) == 0  # the shard's own sums stand in one of its rows
    return pa.table({"block": table["block"], "shard": table["shard"], "totals": cut(totals[word], word_ends),
                     "rests": cut(rests[context], context_ends), "shares": cut(shares[gram], gram_ends),
                     "distinct": np.where(first, (totals > 0).sum(), 0), "tokens": np.where(first, totals.sum(), 0)})


def _score(block: pa.Table, answers: pa.Table, shards: int, common: np.ndarray, n_train: int, n_distinct: int) -> pa.Table:
    ids, block = block["ids"].combine_chunks().flatten(), block.to_pylist()[0]
    q = Questions(block, common)
    totals, rests, shares = np.zeros(len(q.known), np.int64), np.ones(len(q.sizes), np.uint8), np.zeros(len(q.counts), np.uint8)
    answer = {row["shard"]: row for row in answers.to_pylist()}
    for shard, word, context, gram in q.by_shard(shards):
        totals[word] = _numbers(answer[shard]["totals"], np.int64)
        rests[context] = _numbers(answer[shard]["rests"], np.uint8)
        shares[gram] = _numbers(answer[shard]["shares"], np.uint8)

    count = totals[q.code]
    base = (count + 0.5) / (n_train + 0.5 * (n_distinct + 1))
    p = base
    for gram, context in zip(q.gram_of, q.context_of, strict=True):
        p = np.where(gram >= 0, PROBABILITY[shares[gram]] + PROBABILITY[rests[context]] * p, p)
    return pa.table({"id": ids, "n_tokens": block["lengths"],
                     "n_known": np.add.reduceat((count > 0).astype(np.int64), q.first),
                     "base_score": np.add.reduceat(np.log10(base), q.first), "score": np.add.reduceat(np.log10(p), q.first)})


def score_documents(docs: DataFrame, train_col: str = "train", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every row.

    The model learns from the rows where ``train_col`` is true. Tokens are the white-space separated words, with A-Z in
    lower case, and one end for each text. ``score`` is the log10 probability of the text under the trigram model,
    ``base_score`` under smoothed word frequencies, ``n_known`` the tokens that occur in training rows and
    ``train_tokens`` the number of tokens there. A null or empty text is its end alone."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.coalesce(docs[train_col], F.lit(False)).alias("train"))
    id_type = rows.schema["id"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(_blocks, f"""block long, n_tokens long, known binary, codes binary,
        lengths array<long>, train array<boolean>, ids array<{id_type}>"""), "blocks")
    shards = (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // SHARD_TOKENS + 1
    shared = docs.sparkSession.sparkContext.broadcast(_common_words(blocks))  # at most 2 MB

    questions = blocks.mapInArrow(lambda b: _ask(b, shards, shared.value), "shard long, block long, " + ", ".join(f"{f} binary" for f in FIELDS))
    answers = stored(questions.repartition(shards // 2 + 1, "shard").groupBy("shard").applyInArrow(
        _answer, "block long, shard long, totals binary, rests binary, shares binary, distinct long, tokens long"), "answers")
    sums = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("n"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("v")).first()
    n_train, n_distinct = sums["n"], sums["v"]
    scored = blocks.groupBy("block").cogroup(answers.drop("distinct", "tokens").groupBy("block")).applyInArrow(
        lambda b, a: _score(b, a, shards, shared.value, n_train, n_distinct),
        f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")
