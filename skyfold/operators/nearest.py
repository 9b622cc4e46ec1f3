"""The nearest of many places on a sphere, for many positions at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.session import new_run_dir
from skyfold.sources.storage import materialize

EARTH_RADIUS_KM = 6371.0
_AXES = ("x", "y", "z")
_POSITION = ["latitude", "longitude"]


def known_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether a position can be true: finite, in range, and not the 0, 0 that stands for none."""
    lat, lon = F.col(latitude), F.col(longitude)
    inside = lat.between(-90, 90) & lon.between(-180, 180)
    return F.coalesce(inside & ((lat != 0) | (lon != 0)), F.lit(False))


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance of two positions given in degrees."""
    def half_sine(a: str, b: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), F.lit(2))

    share = half_sine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_sine(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _located(df: DataFrame, depth: int) -> DataFrame:
    """``df`` with its place on the unit sphere and its cell among ``2 ** depth`` cells an axis."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    df = df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    cells = 1 << depth
    return df.withColumns({f"cell_{a}": F.least(F.floor((F.col(a) + 1) / 2 * cells), F.lit(cells - 1)).cast("int") for a in _AXES})


def _one_name(df: DataFrame) -> DataFrame:
    """Positions under one pair of coordinates: a pole has any longitude, the 180th meridian two."""
    lon = F.when(F.abs("latitude") == 90, F.lit(0.0)).when(F.col("longitude") == -180, F.lit(180.0)).otherwise(F.col("longitude"))
    return df.withColumn("longitude", lon + F.lit(0.0))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest of ``places`` (``name``, ``latitude``, ``longitude``) for every row of ``points``.

    Adds ``nearest`` (the place's name) and ``distance_km`` to the rows of ``points`` with a known
    position, ties going to the smallest name; without places the result is empty. Both positions
    must be known, see :func:`known_position`.

    The sphere lies in a cube that is halved along each axis again and again. Each position starts with the
    whole cube, and at each level goes on with those cells that hold places and may hold the nearest one:
    none is farther than a cell's diagonal beyond the nearest cell. So a position meets a few cells a
    level, however many places there are and however far the nearest one is.
    """
    spark = points.sparkSession
    spots = _one_name(places).groupBy(*_POSITION).agg(F.min("name").alias("name"))
    spots = materialize(spots, new_run_dir(spark, "places"))
    depth = max(1, math.ceil(math.log(spots.count() + 1, 4)) + 1)
    spots = _located(spots, depth)
    found = _located(_one_name(points.select(*_POSITION)).distinct(), depth).select(*_POSITION, *_AXES, *[F.lit(0).alias(f"in_{a}") for a in _AXES])
    for level in range(1, depth + 1):
        cell = [F.shiftright(f"cell_{a}", depth - level).alias(f"at_{a}") for a in _AXES]
        parent = [F.shiftright(f"cell_{a}", depth - level + 1).alias(f"in_{a}") for a in _AXES]
        cells = spots.select(*cell, *parent).distinct()
        if level <= 5:  # a sphere touches fewer than 8 * 4 ** 5 such cells
            cells = F.broadcast(cells)
        size = 2.0 ** (1 - level)
        centre = F.sqrt(sum(F.pow(F.col(a) - ((F.col(f"at_{a}") + 0.5) * size - 1), F.lit(2)) for a in _AXES))
        found = found.join(cells, [f"in_{a}" for a in _AXES]).withColumn("far", centre)
        closest = F.min("far").over(Window.partitionBy(*_POSITION))
        found = found.withColumn("closest", closest).where(F.col("far") <= F.col("closest") + size * math.sqrt(3) * 1.000001)
        found = found.select(*_POSITION, *_AXES, *[F.col(f"at_{a}").alias(f"in_{a}") for a in _AXES])
    spots = spots.select("name", F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"), *[F.col(f"cell_{a}").alias(f"in_{a}") for a in _AXES])
    choice = F.min(F.struct(distance_km("latitude", "longitude", "to_lat", "to_lon").alias("distance_km"), "name")).alias("choice")
    best = found.join(spots, [f"in_{a}" for a in _AXES]).groupBy(*_POSITION).agg(choice)
    best = best.select(F.col("latitude").alias("at_lat"), F.col("longitude").alias("at_lon"), F.col("choice.name").alias("nearest"), "choice.distance_km")
    at = _one_name(points.select("*", F.col("longitude").alias("own_longitude"))).withColumnRenamed("longitude", "at_lon")
    joined = at.join(best.withColumnRenamed("at_lat", "latitude"), ["latitude", "at_lon"]).withColumnRenamed("own_longitude", "longitude")
    return joined.select(*points.columns, "nearest", "distance_km")
