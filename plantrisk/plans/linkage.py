"""Facilities that were registered anew under another id, found by probabilistic record linkage.

Two ids are compared when they share a ZIP code and either the start of the street or the end of the name. The
comparison gives a level of agreement for name, street, location, owner and the periods in which they filed. How much
each level tells is learnt from the pairs themselves by expectation-maximisation: the pairs are a mixture of
same-site and other pairs, in each of which every level has its own frequency. No labelled pair is needed.

Only the counts of level combinations, a few hundred at most, reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantrisk.functions.dates import day
from plantrisk.functions.geo import haversine_km
from plantrisk.functions.text import address_key, zip5
from plantrisk.session import saved

# The best level is 0, a missing value -1. The frequencies are first guesses, for same-site and other pairs.
LEVELS = {
    "name": ([0.70, 0.25, 0.05], [0.05, 0.05, 0.90]),  # equal, alike, different
    "street": ([0.70, 0.25, 0.05], [0.40, 0.20, 0.40]),
    "place": ([0.80, 0.15, 0.05], [0.40, 0.10, 0.50]),  # within 1 km, 10 km, farther
    "owner": ([0.60, 0.40], [0.10, 0.90]),  # equal, different
    "period": ([0.95, 0.05], [0.30, 0.70]),  # one after the other, overlapping
}


def _text_level(a: Column, b: Column) -> Column:
    """Equal, or alike: as many edits as a tenth of the longer text, and two at least."""
    edits = F.levenshtein(a, b)
    return F.when(a.isNull() | b.isNull(), -1).when(a == b, 0).when(edits <= F.greatest(F.lit(2), F.greatest(F.length(a), F.length(b)) / 10), 1).otherwise(2)


def _profiles(filings: DataFrame) -> DataFrame:
    """Each id with its earliest and latest filing: what it looked like when it began and when it ended."""
    values = F.struct(day("ReceiptDate").alias("on"), F.col("FacilityID").alias("filing"), address_key("FacilityName").alias("name"), address_key("FacilityStr1").alias("street"),
                      address_key("ParentCompanyName").alias("owner"), F.col("FacilityLatDecDegs").alias("lat"), F.col("FacilityLongDecDegs").alias("lng"))
    return filings.groupBy(F.col("EPAFacilityID").alias("id")).agg(F.min(values).alias("first"), F.max(values).alias("last"))


def _candidates(filings: DataFrame) -> DataFrame:
    """Pairs of ids (a < b) that share a ZIP code and the start of a street or the end of a name in any filing."""
    name, street = address_key("FacilityName"), address_key("FacilityStr1")
    keys = F.array(F.concat(F.lit("s"), zip5("FacilityZipCode"), F.substring(street, 1, 8)), F.concat(F.lit("n"), zip5("FacilityZipCode"), F.right(name, F.lit(10))))
    blocks = saved(filings.select(F.col("EPAFacilityID").alias("id"), F.explode(keys).alias("key")).where("key is not null").distinct(), "blocks")
    return blocks.withColumnRenamed("id", "a").join(blocks.withColumnRenamed("id", "b"), "key").where("a < b").select("a", "b").distinct()


def fit_levels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a pair is one site, for each combination of levels (a row of ``patterns``) with ``counts``."""
    tables = [np.array(x) for x in LEVELS.values()]
    share = 0.5
    for _ in range(rounds):
        weight = np.log([[share], [1 - share]]) + np.zeros((2, len(patterns)))
        for column, table in enumerate(tables):
            level = patterns[:, column]
            weight += np.where(level >= 0, np.log(table[:, level]), 0)  # a missing value tells nothing
        same = 1 / (1 + np.exp(weight[1] - weight[0]))
        share = np.clip((same * counts).sum() / max(1, counts.sum()), 0.01, 0.99)
        for column, (table, guess) in enumerate(zip(tables, LEVELS.values(), strict=True)):
            for side, part in enumerate((same, 1 - same)):
                known = patterns[:, column] >= 0
                seen = np.bincount(patterns[known, column], (part * counts)[known], table.shape[1]) + 2 * np.array(guess[side])
                table[side] = seen / seen.sum()
    return same


def relinked_facilities(filings: DataFrame, least: float = 0.5) -> DataFrame:
    """(old_id, new_id, probability) of every two ids that are one site with a probability of ``least`` or more. The new id
    is the one that began to file later. Ids are never compared as text."""
    filings = filings.where(F.col("EPAFacilityID").isNotNull())
    profiles = saved(_profiles(filings), "profiles")
    a, b = (profiles.select(F.col("id").alias(s), F.struct("first", "last", "id").alias(f"of_{s}")) for s in "ab")
    pairs = _candidates(filings).join(a, "a").join(b, "b")
    ordered = F.array_sort(F.array("of_a", "of_b"))
    pairs = pairs.select(ordered[0].alias("old"), ordered[1].alias("new"))
    before, after = F.col("old.last"), F.col("new.first")  # closest in time
    km = haversine_km(before["lat"], before["lng"], after["lat"], F.abs(after["lng"]) * F.signum(before["lng"]))  # signs get lost
    levels = {"name": _text_level(before["name"], after["name"]), "street": _text_level(before["street"], after["street"]),
              "place": F.when(km.isNull(), -1).when(km <= 1, 0).when(km <= 10, 1).otherwise(2),
              "owner": F.when(before["owner"].isNull() | after["owner"].isNull(), -1).when(before["owner"] == after["owner"], 0).otherwise(1),
              "period": F.when(before["on"].isNull() | after["on"].isNull(), -1).when(before["on"] <= after["on"], 0).otherwise(1)}
    compared = saved(pairs.select(F.col("old.id").alias("old_id"), F.col("new.id").alias("new_id"), *[c.cast("int").alias(n) for n, c in levels.items()]), "compared")

    seen = compared.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n")).toPandas()
    if seen.empty:
        return compared.select("old_id", "new_id", F.lit(0.0).alias("probability"))
    seen["probability"] = fit_levels(seen[list(LEVELS)].to_numpy(), seen["n"].to_numpy())
    found = filings.sparkSession.createDataFrame(seen[[*LEVELS, "probability"]].values.tolist(), ", ".join(f"{n} double" for n in [*LEVELS, "probability"]))
    return compared.join(F.broadcast(found), list(LEVELS)).where(F.col("probability") >= least).select("old_id", "new_id", "probability")
