"""Property test: the ordered quantity list equals a plain statement of the rule on random groups."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantrisk.functions.text import quantity_item
from plantrisk.operators.rollup import ordered_list

# Names and quantities made up for the test, including awkward ones.
NAMES = st.sampled_from(["Ammonia", "ammonia", "Chlorine", "Ölsäure", "butane", "Zinc ", None])
QTYS = st.one_of(st.none(), st.sampled_from([0.4, -0.4, 2.9, 2.1, 1e19, -1e19, 9.3e18, float("nan"),
                                             float("inf"), 3e9, 50.0]),
                 st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
GROUPS = st.lists(st.tuples(st.integers(min_value=0, max_value=3), NAMES, QTYS), min_size=1, max_size=25)


def expected(rows):
    out = {}
    for g in sorted({r[0] for r in rows}):
        items = []
        for _, name, q in rows:
            if _ != g or name is None or q is None or math.isnan(q) or not (-2.0 ** 63 <= q < 2.0 ** 63):
                continue
            items.append((q, name))
        items.sort(key=lambda t: (-t[0], t[1].encode("utf-8")))
        out[g] = " • ".join(f"{n} {{{int(q)}}}" for q, n in items) or None
    return out


@settings(max_examples=25, deadline=None)
@given(GROUPS)
def test_ordered_list_matches_rule(spark, rows):
    df = spark.createDataFrame(rows, "g int, ChemicalName string, Quantity double")
    got = df.withColumn("_item", quantity_item("ChemicalName", "Quantity")).groupBy("g").agg(
        ordered_list("_item", [("Quantity", True), ("ChemicalName", False)]).alias("l"))
    assert {r.g: r.l for r in got.collect()} == expected(rows)
