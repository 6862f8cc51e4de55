"""Document fingerprints by winnowing, in SQL functions alone.

Every run of ``k`` words is hashed. Of each window of ``window`` consecutive hashes the smallest is kept, the
rightmost of equals, with its position. Texts that share ``k + window - 1`` words in a row are thus sure to
share a fingerprint hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K, WINDOW = 3, 4


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def winnow(text: Column, k: int = K, window: int = WINDOW) -> Column:
    """The fingerprint of ``text``: an array of (hash, position), by position in words from 0.

    White space does not matter. A text of fewer than ``k`` words has one hash, of all its
    words; a null text or one without words has an empty fingerprint."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def grams(w: Column) -> Column:
        last = F.greatest(F.size(w) - k, F.lit(0))
        whole = F.slice(w, 1, last + 1)
        return F.transform(whole, lambda x, i: F.struct(
            F.xxhash64(x, *[F.get(w, i + j) for j in range(1, k)]).alias("hash"), (-i).alias("back")))

    def smallest(g: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(g) - window + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.array_min(F.slice(g, at, window)))

    def changes(m: Column) -> Column:
        return F.filter(m, lambda x, i: (i == 0) | (x["back"] != F.get(m, i - 1)["back"]))

    kept = _bind(_bind(_bind(words, grams), smallest), changes)
    return F.transform(F.filter(kept, lambda x: x.isNotNull()), lambda x: F.struct(x["hash"].alias("hash"), (-x["back"]).alias("position")))


def likeness(a: Column, b: Column) -> Column:
    """The share of their hashes that two fingerprints have in common, 0 to 1; 1 for two empty ones."""
    x, y = a["hash"], b["hash"]
    union = F.size(F.array_union(x, y))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(x, y)) / union)


def as_text(fingerprint: Column) -> Column:
    """``hash@position`` of each entry, with the hash in hexadecimal, comma-joined."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(F.hex(x["hash"]), F.lit("@"), x["position"].cast("string"))), ",")
