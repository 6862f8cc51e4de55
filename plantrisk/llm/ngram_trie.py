"""A compact n-gram trie: Elias-Fano coded levels, quantised probabilities, successor search."""

from __future__ import annotations

import tempfile

import numpy as np

_POPCOUNT = np.array([bin(b).count("1") for b in range(256)], np.uint8)
_SELECT = np.array([[([i for i in range(8) if b >> i & 1] + [8] * 8)[r] for r in range(8)] for b in range(256)], np.uint8)
WORD_BITS = 32


def _mapped(array: np.ndarray) -> np.ndarray:
    """``array`` as a memory-mapped file, which vanishes with the process."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as f:
        array.tofile(f)
        f.flush()
        return np.memmap(f, array.dtype, "r", shape=array.shape)


class EliasFano:
    """A non-decreasing sequence of numbers below 2^63. The low bits of each number are packed side by side;
    the high bits are a bit vector with a one for each number and a zero for each step up."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = n = len(values)
        most = int(values[-1]) if n else 0
        self.low_bits = max(0, (most // max(1, n)).bit_length() - 1)
        bits = np.uint64(self.low_bits)
        high = (values >> bits).astype(np.int64)
        self.top = int(high[-1]) if n else 0
        line = np.zeros(n + self.top + 2, np.uint8)
        line[high + np.arange(n)] = 1
        packed = np.packbits(line, bitorder="little")
        self.high = _mapped(packed)
        ones = np.append(0, np.cumsum(_POPCOUNT[packed], dtype=np.int32)).astype(np.int32)
        self.before = {1: ones, 0: np.arange(len(ones), dtype=np.int32) * 8 - ones}  # by octet

        low = values & ((np.uint64(1) << bits) - np.uint64(1))
        words = np.zeros(n * self.low_bits // 64 + 2, np.uint64)
        if n and self.low_bits:
            at = np.arange(n, dtype=np.int64) * self.low_bits
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            words[word[first]] = np.bitwise_or.reduceat(low << shift, first)
            over = (shift + bits) > 64  # at most one number crosses into each word
            words[word[over] + 1] |= low[over] >> (np.uint64(64) - shift[over])
        self.low = _mapped(words)

    def _select(self, bit: int, k: np.ndarray) -> np.ndarray:
        """The place of the k-th (from 0) one or zero among the high bits."""
        octet = np.searchsorted(self.before[bit], k.astype(np.int32), "right") - 1
        bits = self.high[octet] if bit else ~self.high[octet]
        return octet * 8 + _SELECT[bits, k - self.before[bit][octet]]

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), np.uint64)
        at = i * self.low_bits
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        out = self.low[word] >> shift
        over = (shift + np.uint64(self.low_bits)) > 64
        out[over] |= self.low[word[over] + 1] << (np.uint64(64) - shift[over])
        return out & ((np.uint64(1) << np.uint64(self.low_bits)) - np.uint64(1))

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return ((self._select(1, i) - i).astype(np.uint64) << np.uint64(self.low_bits)) | self._low(i)

    def successor(self, x: np.ndarray, start: np.ndarray | int = 0, end: np.ndarray | int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(i, found): the first number at or after ``start`` and before ``end`` that is ``x`` or more, and
        whether it is ``x``. The zeros among the high bits bound the search to numbers with the same high bits."""
        x = x.astype(np.uint64)
        end = self.size if end is None else end
        high = np.minimum((x >> np.uint64(self.low_bits)).astype(np.int64), self.top + 1)
        lo = np.zeros(len(x), np.int64)
        some = high > 0
        lo[some] = self._select(0, high[some] - 1) - (high[some] - 1)
        hi = np.full(len(x), self.size, np.int64)
        some = high <= self.top
        hi[some] = self._select(0, high[some]) - high[some]
        lo, hi = np.maximum(lo, start), np.minimum(hi, end)
        last, low = hi.copy(), x & ((np.uint64(1) << np.uint64(self.low_bits)) - np.uint64(1))
        going = np.flatnonzero(lo < hi)
        while len(going):
            middle = (lo[going] + hi[going]) >> 1
            below = self._low(middle) < low[going]
            lo[going] = np.where(below, middle + 1, lo[going])
            hi[going] = np.where(below, hi[going], middle)
            going = going[lo[going] < hi[going]]
        found = lo < last
        found[found] = self._low(lo[found]) == low[found]
        return lo, found


STEP = 8 / 254  # in powers of ten; codes 1 to 255 reach from 1 to 10^-8


def quantise(p: np.ndarray) -> np.ndarray:
    """Probabilities as one byte each; 0 stands for 0."""
    with np.errstate(divide="ignore"):
        code = np.clip(np.rint(-np.log10(p) / STEP), 0, 254) + 1
    return np.where(p > 0, code, 0).astype(np.uint8)


PROBABILITY = np.append(0.0, 10.0 ** (-STEP * np.arange(255)))


class Trie:
    """Contexts and the words that follow them.

    ``contexts`` are ascending distinct 63-bit hashes, ``sizes`` how many words follow each, ``words`` those words'
    32-bit hashes, ascending within their context, and ``counts`` how often each follows. Probabilities are
    absolutely discounted: a word gets (count - discount) / total, and what the discounts leave goes to the
    distribution of the shorter context."""

    def __init__(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray, discount: float = 0.75):
        ends = np.cumsum(sizes)
        self.contexts = EliasFano(contexts)
        self.pointers = EliasFano(np.append(0, ends))
        number = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        self.words = EliasFano((number << np.uint64(WORD_BITS)) | words.astype(np.uint64))
        totals = np.add.reduceat(counts, ends - sizes) if len(sizes) else np.zeros(0)
        self.shares = _mapped(quantise((counts - discount) / np.repeat(totals, sizes)))
        self.rests = _mapped(quantise(discount * sizes / totals))

    def look_up(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rests, shares) as quantised: what each context leaves to the shorter one (all, if it is unknown), and
        the share of each of the ``sizes`` words asked for after it (none, if it never follows)."""
        at, known = self.contexts.successor(contexts)
        rests = np.ones(len(contexts), np.uint8)
        rests[known] = self.rests[at[known]]
        asked = np.repeat(known, sizes)
        at, times = at[known], sizes[known]
        start, end = (np.repeat(self.pointers[i].astype(np.int64), times) for i in (at, at + 1))
        relative = (np.repeat(at.astype(np.uint64), times) << np.uint64(WORD_BITS)) | words[asked].astype(np.uint64)
        place, found = self.words.successor(relative, start, end)
        shares = np.zeros(len(words), np.uint8)
        answer = np.zeros(len(place), np.uint8)
        answer[found] = self.shares[place[found]]
        shares[asked] = answer
        return rests, shares
