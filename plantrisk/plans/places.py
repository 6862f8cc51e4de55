"""Where facilities lie: partners close by that hold the same chemical, and areas with many accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrisk.operators.graph import connected_components
from plantrisk.operators.spatial import area, is_location, near_areas, nearest_in_group, pairs_within
from plantrisk.plans import datasets as D
from plantrisk.plans.analytics import held_by_filing, latest_filings
from plantrisk.session import saved
from plantrisk.sources.raw import RawTables


def located_facilities(raw: RawTables) -> DataFrame:
    """(FacilityID, id, lat, lng): each facility with usable coordinates in its latest filing, and that filing."""
    lat, lng = F.col("FacilityLatDecDegs"), F.col("FacilityLongDecDegs")
    return latest_filings(raw).where(is_location(lat, lng)).select("FacilityID", F.col("EPAFacilityID").alias("id"), lat.alias("lat"), lng.alias("lng"))


def nearest_same_chemical_facilities(raw: RawTables, k: int = 3) -> DataFrame:
    """For each facility and chemical it holds by its latest filing, the ``k`` nearest other holders, which could help
    in an emergency with what they have in store for the same chemical."""
    holders = held_by_filing(raw, located_facilities(raw)).select(F.col("ChemicalID").alias("grp"), "id", "lat", "lng").distinct()
    return nearest_in_group(holders, k).select(
        F.col("id").alias("EPAFacilityID"), F.col("grp").alias("ChemicalID"), F.col("rank").cast("int").alias("rank"), "neighbour",
        F.col("km").alias("distance_km"))


def accident_hot_spots(raw: RawTables, km: float = 10.0, least_accidents: int = 5) -> DataFrame:
    """Facilities with accidents that lie in a hot spot, by density.

    A facility is *core* if it and those within ``km`` of it had ``least_accidents`` together. Core facilities near each
    other share a hot spot, named after the smallest id. Any other facility near a core one belongs to the hot spot of
    the nearest. Re-reported accidents count once."""
    accidents = D.surviving_reports(raw).where("EPAFacilityID is not null and AccidentDate is not null") \
        .groupBy(F.col("EPAFacilityID").alias("id")).agg(F.count(F.lit(1)).alias("accidents"))
    points = located_facilities(raw).join(accidents, "id").select("id", "lat", "lng", "accidents", area(F.col("lat"), F.col("lng"), km).alias("area"))
    points = saved(points, "points")
    points = saved(points.join(points.groupBy("area").agg(F.sum("accidents").alias("in_area")), "area"), "areas")
    # All facilities of an area are near each other. Where they have enough accidents together, all are core; the other
    # areas have few facilities, and only these need to look around.
    near = saved(pairs_within(points, km, points.where(F.col("in_area") < least_accidents)), "near")
    around = near.join(points.select(F.col("id").alias("b"), "accidents"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("accidents").alias("around"))
    enough = F.greatest("in_area", F.col("accidents") + F.coalesce("around", F.lit(0))) >= least_accidents
    points = saved(points.join(around, "id", "left").withColumn("core", enough).drop("around", "in_area"), "density")

    core = points.where("core")
    names = core.groupBy("area").agg(F.min("id").alias("name"))
    core = saved(core.join(names, "area").select("id", "lat", "lng", F.col("name").alias("area"), "accidents"), "core")
    roots = connected_components(near_areas(core, km), "a", "b")
    spots = saved(core.join(roots, F.col("area") == F.col("node"), "left").select("id", F.coalesce("root", "area").alias("hot_spot"), "accidents"), "spots")
    edge = near.join(points.where("not core").select(F.col("id").alias("a"), "accidents"), "a").join(spots.select(F.col("id").alias("b"), "hot_spot"), "b") \
        .groupBy(F.col("a").alias("id")).agg(F.min(F.struct("km", "b", "hot_spot"))["hot_spot"].alias("hot_spot"), F.first("accidents").alias("accidents"))
    return spots.withColumn("core", F.lit(True)).unionByName(edge.withColumn("core", F.lit(False))).select(
        F.col("id").alias("EPAFacilityID"), "hot_spot", "core", "accidents")
