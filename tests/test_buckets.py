"""A change to a bucketed table rewrites only the buckets it touches."""

from __future__ import annotations

import tempfile

import pytest

from plantrisk.sources import buckets


def test_untouched_buckets_keep_their_files(spark):
    root = tempfile.mkdtemp(prefix="buckets-")
    first = spark.createDataFrame([(str(i) if i else None, 0) for i in range(100)], "k string, v int")
    assert buckets.read(spark, root) is None
    buckets.change(spark, root, ["k"], first, lambda old: first, buckets=16)
    before = set(buckets.read(spark, root).inputFiles())

    new = spark.createDataFrame([("7", 1), (None, 1)], "k string, v int")
    put = lambda old: old.where("k is not null and k <> '7'").unionByName(new)
    for _ in range(2):  # the second time as after a stop
        buckets.change(spark, root, ["k"], new, put)
        table = buckets.read(spark, root)
        assert {r.k: r.v for r in table.collect()} == {str(i) if i else None: int(i in (0, 7)) for i in range(100)}
        assert len(before & set(table.inputFiles())) >= 14


def test_stopped_change_and_emptied_buckets(spark):
    root = tempfile.mkdtemp(prefix="buckets-")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    buckets.change(spark, root, ["k"], rows, lambda old: rows)
    with pytest.raises(Exception, match="made to fail"):
        buckets.change(spark, root, ["k"], rows, lambda old: old.selectExpr("k", "cast(raise_error('made to fail') as int) v"))
    assert buckets.read(spark, root).count() == 2
    buckets.change(spark, root, ["k"], rows, lambda old: old.where("false"))
    assert buckets.read(spark, root).columns == ["k", "v"] and buckets.read(spark, root).count() == 0
    buckets.change(spark, root, ["k"], rows.where("false"), lambda old: old)
    assert buckets.read(spark, root).count() == 0


def test_a_growing_table_gets_more_buckets(spark):
    root, want = tempfile.mkdtemp(prefix="buckets-"), {}

    def put(first: int, last: int) -> int:
        """Adds or replaces the keys of a range, and returns how many files of the table stay."""
        value = len(want)
        new = spark.range(first, last).selectExpr("cast(id as string) k", f"{value} v")
        want.update(dict.fromkeys(map(str, range(first, last)), value))
        before = set(buckets.read(spark, root).inputFiles()) if buckets.read(spark, root) else set()
        buckets.change(spark, root, ["k"], new, lambda old: new if old is None else old.join(new, "k", "left_anti").unionByName(new),
                       buckets=2, bucket_rows=10)
        table = buckets.read(spark, root)
        assert {r.k: r.v for r in table.collect()} == want and table.count() == len(want)
        return len(before & set(table.inputFiles()))

    put(0, 200)
    assert put(199, 201) == 0  # spread anew, over 32 buckets
    assert put(200, 202) >= 20
