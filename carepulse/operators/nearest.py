"""Nearest neighbour on the globe, without comparing everything with everything."""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
HALFWAY_KM = pi * EARTH_RADIUS_KM  # nothing is farther away
FEW_PAIRS = 100_000  # so few are compared at once, however many they are for each place


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance along the surface between two places given in degrees."""
    north, east = F.radians(other_latitude - latitude), F.radians(other_longitude - longitude)
    half = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * F.pow(
        F.sin(east / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def pairs_within(origins: DataFrame, targets: DataFrame, reach_km: float) -> DataFrame:
    """(id, target_id, distance_km) of every origin and target no farther apart than ``reach_km``.

    Both inputs have ``id``, ``latitude`` and ``longitude`` in degrees; rows with a NULL among them are left out.  Space
    is cut into cubes as long as the reach, so that neither the date line nor the poles are borders.  What is near
    enough lies in the origin's cube or one next to it, which is a join on the cube.
    """
    everywhere = reach_km >= HALFWAY_KM
    edge = _edge(reach_km)
    here = _cube(F.col("latitude"), F.col("longitude"), edge)
    around = F.explode(F.flatten(F.flatten(F.transform(_beside(here[0]), lambda x: F.transform(
        _beside(here[1]), lambda y: F.transform(_beside(here[2]), lambda z: F.struct(
            x.alias("x"), y.alias("y"), z.alias("z"))))))))
    there = F.struct(*(axis.alias(name) for axis, name in zip(
        _cube(F.col("latitude"), F.col("longitude"), edge), "xyz")))
    placed = targets.select("id", "latitude", "longitude").dropna().select(
        F.col("id").alias("target_id"), F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"),
        there.alias("_cube"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    pairs = origins.select("id", "latitude", "longitude").dropna().withColumn("_cube", around).join(placed, "_cube").select(
        "id", "target_id", distance.alias("distance_km"))
    # The edge of a cube is rounded, so what lies right at the reach is left for a longer one.
    return pairs if everywhere else pairs.where(F.col("distance_km") <= reach_km * (1 - 1e-9))


def next_reach(origins: DataFrame, targets: DataFrame, last_km: float = 0.0, pairs_each: int = 16) -> float:
    """How far to search next, at least about twice ``last_km``: as far as the places are thin enough on the ground.

    Tried are halvings of the longest distance.  The one chosen is the longest with about ``pairs_each`` pairs for each
    place, so that the pairs grow with the places and not with their square, in cities and in the country alike.  Eager:
    counts the places in each cube of each reach, in one job.
    """
    reaches = [HALFWAY_KM / 2**halvings for halvings in range(18)]
    reaches = [reach for reach in reaches if reach > 1.5 * last_km] or reaches[:1]
    cubes = F.explode(F.array(*(
        F.struct(F.lit(reach).alias("reach"), *(axis.alias(name) for axis, name in zip(
            _cube(F.col("latitude"), F.col("longitude"), _edge(reach)), "xyz"))) for reach in reaches)))
    places = origins.select("latitude", "longitude", F.lit(1).alias("origin")).unionByName(
        targets.select("latitude", "longitude", F.lit(0).alias("origin"))).dropna()
    counted = (
        places.select(cubes.alias("cube"), "origin").groupBy("cube")
        .agg(F.sum("origin").alias("here"), F.sum(1 - F.col("origin")).alias("there"))
        .groupBy("cube.reach").agg(F.sum(F.col("here") * F.col("there").cast("double")).alias("pairs"),
                                   F.sum(F.col("here") + F.col("there")).alias("places"))
        .collect()
    )
    # On the ground, a cube has eight others beside it.
    few = [row.reach for row in counted if 9 * row.pairs <= max(pairs_each * row.places, FEW_PAIRS)]
    return max(few, default=min(reaches)) if counted else HALFWAY_KM


def nearest(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """(id, target_id, distance_km) of each origin's nearest target; ties go to the smallest target id.

    Inputs are those of :func:`pairs_within`; without targets the result is empty.  Origins that find no target within
    the first reach look farther, and so on.  Eager: one join for each reach that some origin still needs.
    """
    left, targets = origins.dropna(subset=["id", "latitude", "longitude"]).checkpoint(), targets.checkpoint()
    found, reach = None, 0.0
    while True:
        reach = next_reach(left, targets, reach)
        best = pairs_within(left, targets, reach).groupBy("id").agg(
            F.min(F.struct("distance_km", "target_id")).alias("_best"),
        ).select("id", "_best.target_id", "_best.distance_km").checkpoint()
        found = best if found is None else found.unionByName(best)
        left = left.join(best, "id", "left_anti").checkpoint()
        if reach >= HALFWAY_KM or left.isEmpty():
            return found


def _edge(reach_km: float) -> float:
    """Length of cubes for a reach, with the globe's radius as unit."""
    return 2.0 if reach_km >= HALFWAY_KM else 2 * sin(reach_km / EARTH_RADIUS_KM / 2)


def _cube(latitude: Column, longitude: Column, edge: float) -> list[Column]:
    """Numbers of the cube that holds a place, with the globe's radius as unit."""
    north, east = F.radians(latitude), F.radians(longitude)
    axes = (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))
    return [F.floor(axis / edge) for axis in axes]


def _beside(number: Column) -> Column:
    return F.array(number - 1, number, number + 1)
