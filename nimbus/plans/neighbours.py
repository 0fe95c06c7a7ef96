"""Comparing places with those around them.

Places are points on a sphere, sorted into cubes as wide as the greatest
distance. Neighbours lie in the same cube or one next to it, also across
longitude 180 and around the poles, so only such places are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.session import write_and_read

EARTH_KM = 6371.0


def neighbours(places: DataFrame, km: float) -> DataFrame:
    """Pairs (``location_key``, ``neighbour``) of places at most ``km`` apart, in both orders."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = places.select(
        "location_key",
        (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_KM * F.sin(lat)).alias("z"),
    )
    cube = {axis: F.floor(F.col(axis) / km) for axis in "xyz"}
    here = points.select("*", *(cube[a].alias(f"c{a}") for a in "xyz"))
    around = points.select(
        F.col("location_key").alias("neighbour"), *(F.col(a).alias(f"n{a}") for a in "xyz"),
        *(cube[a].alias(f"_{a}") for a in "xyz"),
    )
    for a in "xyz":
        around = around.withColumn(f"c{a}", F.explode(F.sequence(F.col(f"_{a}") - 1, F.col(f"_{a}") + 1)))
    straight = F.sqrt(sum((F.col(a) - F.col(f"n{a}")) ** 2 for a in "xyz"))
    distance = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), straight / (2 * EARTH_KM)))
    pairs = here.join(around, [f"c{a}" for a in "xyz"]).where("location_key <> neighbour")
    return pairs.where(distance <= km).select("location_key", "neighbour")


def compare_with_neighbours(daily: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Each place's daily maximum temperature against the exact median of the places around it."""
    pairs = write_and_read(neighbours(places, km), "neighbours")
    known = daily.where("max_temp_celsius IS NOT NULL AND NOT isnan(max_temp_celsius) AND observation_date IS NOT NULL")
    known = write_and_read(known.select("location_key", "observation_date", "max_temp_celsius"), "maxima")
    theirs = known.select(F.col("location_key").alias("neighbour"), "observation_date", F.col("max_temp_celsius").alias("t"))
    medians = pairs.join(theirs, "neighbour").groupBy("location_key", "observation_date").agg(
        F.count("*").alias("neighbours"), F.median("t").alias("neighbour_median")
    )
    return known.join(medians, ["location_key", "observation_date"]).withColumn(
        "deviation", F.col("max_temp_celsius") - F.col("neighbour_median")
    )
