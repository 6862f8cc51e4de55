"""Joins by distance on the Earth's surface, without comparing all points with all others.

Points are placed in cubes of a grid in Earth-centred coordinates. Two points within some distance of each other along
the surface are also within it on each axis, which leaves few cubes to search. Poles and the date line need no special case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantrisk.functions.geo import EARTH_RADIUS_KM, haversine_km
from plantrisk.session import saved

SPREAD_KM = 5000  # over the square root of a group's size: cubes that hold a few of its points
CUBE_DIAGONAL = 1.74  # in cube widths, with room for the curve of the surface
SMALL_GROUP = 50  # points that are compared with each other at once


def is_location(lat: Column, lng: Column) -> Column:
    """Whether both are usable coordinates in degrees; (0, 0) stands for none."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lng) <= 180) & ~((lat == 0) & (lng == 0)), F.lit(False))


def _position(lat: Column, lng: Column, width_km: Column | float) -> dict[str, Column]:
    """Where a point is, in cube widths from the Earth's centre."""
    phi, lam, r = F.radians(lat), F.radians(lng), F.lit(EARTH_RADIUS_KM) / width_km
    return {"x": r * F.cos(phi) * F.cos(lam), "y": r * F.cos(phi) * F.sin(lam), "z": r * F.sin(phi)}


def cube(lat: Column, lng: Column, width_km: Column | float) -> Column:
    """The cube (x, y, z) that holds a point."""
    return F.struct(*[F.floor(c).alias(n) for n, c in _position(lat, lng, width_km).items()])


def in_cubes_around(points: DataFrame, lat: str, lng: str, km: Column | float, reach: Column | None = None) -> DataFrame:
    """``points`` once for each ``cube`` of twice that width with places up to ``km`` away: two on each axis, so eight.
    With ``reach``, which may be NULL, only for cubes with places up to that many km away."""
    width, ends = 2 * km, (-0.5, 0.5)
    if reach is not None:
        # A millimetre more, so that rounding loses no place.
        part = F.coalesce(F.least(F.lit(1.0), (reach + 1e-6) / km), F.lit(1.0))
        here = _position(F.col(lat), F.col(lng), width)
        on_axis = {n: F.array_distinct(F.array(*[F.floor(c + end * part) for end in ends])) for n, c in here.items()}
        for n, cubes in on_axis.items():
            points = points.withColumn(f"_{n}", F.explode(cubes))
        return points.withColumn("cube", F.struct(*[F.col(f"_{n}").alias(n) for n in "xyz"])).drop("_x", "_y", "_z").hint("merge")
    steps = F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip((x, y, z), "xyz")]) for x in ends for y in ends for z in ends])
    here = _position(F.col(lat), F.col(lng), width)
    # Spark takes the copies for as small as ``points``; they must not be sent whole to every executor.
    return points.withColumn("_step", F.explode(steps)).withColumn(
        "cube", F.struct(*[F.floor(here[n] + F.col("_step")[n]).alias(n) for n in "xyz"])).drop("_step").hint("merge")


def pairs_within(points: DataFrame, km: float, asking: DataFrame | None = None) -> DataFrame:
    """(a, b, km) for every two different ids of ``points(id, lat, lng)`` at most ``km`` apart, in both orders. With
    ``asking``, of the same columns, ``a`` is one of those."""
    a = in_cubes_around((points if asking is None else asking).select(F.col("id").alias("a"), F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a")), "lat_a", "lng_a", km)
    b = points.select(F.col("id").alias("b"), F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"), cube(F.col("lat"), F.col("lng"), 2 * km).alias("cube"))
    return a.join(b, "cube").where("a != b").select("a", "b", _distance("lat_a", "lng_a", "lat_b", "lng_b").alias("km")).where(F.col("km") <= km)


def _distance(*at: str) -> Column:
    return haversine_km(*[F.col(c) for c in at])


def area(lat: Column, lng: Column, km: float) -> Column:
    """A cube so small that all points in it are at most ``km`` apart."""
    return cube(lat, lng, km / CUBE_DIAGONAL)


def near_areas(points: DataFrame, km: float) -> DataFrame:
    """(a, b) for every two areas of ``points(area, lat, lng)`` with points at most ``km`` apart, a < b. All points of an
    area must be at most ``km`` apart themselves.

    Crowded areas are not compared point by point. Each part of an area is first represented by one of its points. If
    those of two parts are near each other, so are the areas. If they are further apart than ``km`` and the size of both
    parts, these hold no near points. What stays open is cut into finer parts, and in the end into places."""
    def parts(coarse: Column, fine: Column, size: float) -> DataFrame:
        at = F.struct("lat", "lng")
        return points.groupBy("area", coarse.alias("coarse"), fine.alias("fine")).agg(F.min(at).alias("at"), F.max(at).alias("_other")).select(
            "area", "coarse", "fine", "at.lat", "at.lng", F.when(F.col("at") == F.col("_other"), 0.0).otherwise(size).alias("size"))

    def side(df: DataFrame, x: str) -> DataFrame:
        return df.select(F.col("area").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("coarse", "fine", "lat", "lng", "size")])

    lat, lng, one = F.col("lat"), F.col("lng"), F.lit("")
    whole = saved(parts(one, one, km), "areas")
    pairs = pairs_within(whole.withColumnRenamed("area", "id"), 3 * km).where("a < b") \
        .join(whole.select(F.col("area").alias("a"), F.col("size").alias("size_a")), "a") \
        .join(whole.select(F.col("area").alias("b"), F.col("size").alias("size_b")), "b") \
        .select("a", "b", one.alias("fine_a"), one.alias("fine_b"), "km", F.expr("size_a + size_b").alias("size"))
    found, coarse, size = [], one, km
    while True:
        pairs = saved(pairs, "parts")
        found.append(pairs.where(F.col("km") <= km).select("a", "b").distinct())
        left = pairs.where((F.col("km") > km) & (F.col("km") <= km + F.col("size")) & (F.col("size") > 0)).join(found[-1], ["a", "b"], "left_anti")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        size /= 4
        fine = F.to_json(cube(lat, lng, size / CUBE_DIAGONAL) if size > km / 100 else F.struct("lat", "lng"))
        finer = parts(coarse, fine, size)
        left = left.select("a", "b", F.col("fine_a").alias("coarse_a"), F.col("fine_b").alias("coarse_b"))
        pairs = left.join(side(finer, "a"), ["a", "coarse_a"]).join(side(finer, "b"), ["b", "coarse_b"]) \
            .select("a", "b", "fine_a", "fine_b", _distance("lat_a", "lng_a", "lat_b", "lng_b").alias("km"), F.expr("size_a + size_b").alias("size")) \
            .where(F.col("km") <= km + F.col("size"))
        coarse = fine


def _with_reach(points: DataFrame, width_km: Column, k: int) -> DataFrame:
    """``points`` with ``reach``: how far away the ``k``-th nearest of the group is in the point's own cube (NULL with
    fewer there). Nothing further away can be among the ``k`` nearest."""
    points = points.withColumn("cube", cube(F.col("lat"), F.col("lng"), 2 * width_km))
    others = points.select("grp", "cube", F.col("id").alias("neighbour"), F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"))
    near = points.join(others, ["grp", "cube"]).withColumn("km", F.when(F.col("id") != F.col("neighbour"), _distance("lat", "lng", "lat_b", "lng_b")))
    own = [c for c in points.columns if c != "cube"]
    rank = F.row_number().over(Window.partitionBy("cube", *own).orderBy(F.col("km").asc_nulls_last()))
    return near.withColumn("_rank", rank).groupBy("cube", *own).agg(F.min(F.when(F.col("_rank") == k, F.col("km"))).alias("reach")).drop("cube")


def _ranked(asking: DataFrame, points: DataFrame, width_km: Column | None, k: int) -> DataFrame:
    """The ``k`` nearest points of the same group in the cubes around each asking one, or anywhere without a width. A
    column ``reach`` of ``asking`` says how far away they can be."""
    reach = F.col("reach") if "reach" in asking.columns else F.lit(None).cast("double")
    distance = haversine_km(F.col("lat_a"), F.col("lng_a"), F.col("lat"), F.col("lng"))
    keys = ["grp"]
    if width_km is not None:
        keys.append("cube")
        asking = in_cubes_around(asking, "lat", "lng", width_km, reach)
        points = points.withColumn("cube", cube(F.col("lat"), F.col("lng"), 2 * width_km))
    asking = asking.select(*keys, "id", F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"), reach.alias("reach"))
    points = points.select(*keys, F.col("id").alias("neighbour"), "lat", "lng")
    near = asking.join(points, keys).where("id != neighbour").withColumn("km", distance) \
        .where(F.col("reach").isNull() | (F.col("km") <= F.col("reach"))).select("grp", "id", "neighbour", "km")
    rank = F.row_number().over(Window.partitionBy("grp", "id").orderBy("km", "neighbour"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_in_group(points: DataFrame, k: int) -> DataFrame:
    """(grp, id, neighbour, km, rank): the ``k`` nearest other points of the same group for each row of
    ``points(grp, id, lat, lng)``, however far away. Equal distances rank by id.

    Small groups are compared as a whole. In the others, the search starts in cubes that hold a few points of the group
    on average. A point is done once its ``k``-th neighbour is closer than the cubes are wide, since all closer ones must
    have been seen by then. Points with ``k`` others in their own cube look no further than these are. The rest goes on with cubes three times as wide, so that only remote points look far."""
    sizes = points.groupBy("grp").agg(F.count(F.lit(1)).alias("size"))
    sizes = saved(sizes, "sizes")
    points = saved(points.join(sizes, "grp"), "points")
    small, large = points.where(F.col("size") <= SMALL_GROUP), points.where(F.col("size") > SMALL_GROUP)
    found, left = [_ranked(small, small, None, k)], large.withColumn("reach", F.lit(None).cast("double"))
    most, wider = large.agg(F.max("size")).first()[0] or 1, 1
    while wider * SPREAD_KM / most ** 0.5 < 2 * EARTH_RADIUS_KM and not left.isEmpty():
        width = wider * SPREAD_KM / F.sqrt("size")
        ranked = saved(_ranked(_with_reach(large, width, k) if wider == 1 else left, large, width, k), "nearest")
        last = ranked.where(F.col("rank") == k).select("grp", "id", F.col("km").alias("_last"))
        done = last.join(sizes, "grp").where(F.col("_last") <= width).select("grp", "id")
        found.append(ranked.join(done, ["grp", "id"], "left_semi"))
        left = left.join(last, ["grp", "id"], "left").where(F.col("_last").isNull() | (F.col("_last") > width))
        left = saved(left.withColumn("reach", F.coalesce("_last", "reach")).drop("_last"), "remote")
        wider *= 3
    return reduce(DataFrame.unionByName, [*found, _ranked(left, large, None, k)])
