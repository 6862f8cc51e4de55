"""Hot spots and near areas on made-up places, compared with every pair of points."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from plantrisk.operators import spatial
from plantrisk.operators.spatial import area, in_cubes_around, near_areas, nearest_in_group, pairs_within


def distance(a: tuple, b: tuple) -> float:
    (p, l), (q, m) = ([math.radians(x) for x in at] for at in (a, b))
    return 2 * 6371.0088 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2))


def test_near_areas_are_those_with_near_points(spark):
    rng = random.Random(3)
    # Crowded places at the corners of a coarse grid, some of them a little under or over 10 km apart.
    places = [(50 + i * 0.0899 + rng.random() / 200, 179.9 + j * 0.14 + rng.random() / 200) for i in range(4) for j in range(3) for _ in range(60)]
    rows = [(i, lat, lng if lng <= 180 else lng - 360) for i, (lat, lng) in enumerate(places)]
    points = spark.createDataFrame(rows, "id long, lat double, lng double").withColumn("area", F.to_json(area(F.col("lat"), F.col("lng"), 10)))
    located = [(r.area, (r.lat, r.lng)) for r in points.collect()]
    near = {(a, b) for a, p in located for b, q in located if a < b and distance(p, q) <= 10}
    assert all(distance(p, q) <= 10 for a, p in located for b, q in located if a == b)
    found = [tuple(r) for r in near_areas(points, 10).collect()]
    assert set(found) == near and len(found) == len(near)
    pairs = {(r.a, r.b) for r in pairs_within(points, 10, points.where("id < 100")).collect()}
    assert pairs == {(i, j) for i, p in enumerate(located[:100]) for j, q in enumerate(located) if i != j and distance(p[1], q[1]) <= 10}


def test_copies_for_the_cubes_around_are_not_broadcast(spark, capsys):
    points = spark.range(10).selectExpr("id", "id / 10D as lat", "2D as lng")
    pairs_within(points, 10).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_nearest_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    places = [(rng.gauss(40, 3), rng.gauss(-100, 5)) for _ in range(250)] + [(-80.0, 179.99), (-80.0, -179.99), (40.0, -100.0), (40.0, -100.0)]
    rows = [(g, f"{i:03}", *at) for g, places in ((1, places), (2, places[:9]), (3, places[:1])) for i, at in enumerate(places)]
    want = {(g, i, rank, j) for g, i, *at in rows
            for rank, (_, j) in enumerate(sorted((distance(at, to), j) for h, j, *to in rows if h == g and j != i)[:3], 1)}
    found = nearest_in_group(spark.createDataFrame(rows, "grp long, id string, lat double, lng double"), 3)
    found = [(r.grp, r.id, r.rank, r.neighbour) for r in found.collect()]
    assert set(found) == want and len(found) == len(want)


def test_wider_searches_look_no_further_than_known_neighbours(spark, monkeypatch):
    asked, ranked = [], spatial._ranked

    def rank(asking, points, width, k):
        if width is not None:
            asked.append(asking)
        return ranked(asking, points, width, k)

    monkeypatch.setattr(spatial, "_ranked", rank)
    rng = random.Random(8)
    # A crowd, others far from each other, and a point of the crowd that is there twice.
    rows = [(1, f"{i:03}", rng.gauss(40, 1), rng.gauss(-100, 1)) for i in range(60)] + [(1, f"{i}", rng.uniform(-60, 60), rng.uniform(-180, 180)) for i in range(100, 140)]
    points = spark.createDataFrame([*rows, rows[0], (1, None, 40.0, -100.0), (None, "x", 40.0, -100.0)], "grp long, id string, lat double, lng double")
    found = {(r.id, r.rank, r.neighbour) for r in nearest_in_group(points, 3).collect() if "000" not in (r.id, r.neighbour)}
    want = {(i, rank, j) for _, i, *at in rows for rank, (_, j) in enumerate(sorted((distance(at, to), j) for _, j, *to in rows if j != i)[:3], 1)}
    twice = {i for i, _, j in want if "000" in (i, j)}
    assert {x for x in found if x[0] not in twice} == {x for x in want if x[0] not in twice}
    assert any(asking.where("reach is not null").count() for asking in asked[1:])


def test_near_neighbours_need_few_cubes(spark):
    points = spark.range(1000).selectExpr("id", "40 + id / 1000D as lat", "-100 + (id * 7 % 1000) / 1000D as lng")
    copies = [in_cubes_around(points, "lat", "lng", F.lit(10.0), F.lit(reach).cast("double")).count() for reach in (0.5, None)]
    assert copies[0] < 1500 and copies[1] == 8000
