"""Midpoints and radius of gyration of weighted geographic points.

Points are ``uid, lat, lon, weight`` in degrees.  Repeated points of a user
are first collapsed into one row per distinct position with its summed weight
and row count; midpoints, spreads and radii are then computed from those
positions.  A subscriber seen millions of times at a handful of base stations
thus reaches the per-user stage as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrace.functions import geo as g
from geotrace.operators.joins import join_lookup

BOX_LON = (120.0, 120.5)
BOX_LAT = (30.0, 30.5)


def with_unit_vectors(points: DataFrame) -> DataFrame:
    """Adds ``x, y, z``: the unit-sphere vector of each point."""
    x, y, z = g.unit_vector("lat", "lon")
    return points.withColumn("x", x).withColumn("y", y).withColumn("z", z)


def with_distance(
    df: DataFrame, from_cols: tuple[str, str] = ("lat", "lon"), to_cols: tuple[str, str] = ("mid_lat", "mid_lon"), name: str = "distance_m"
) -> DataFrame:
    """Adds ``name``: great-circle metres between two (lat, lon) column pairs."""
    return df.withColumn(name, g.haversine_m(from_cols[0], from_cols[1], to_cols[0], to_cols[1]))


def positions(points: DataFrame) -> DataFrame:
    """``uid, lat, lon, weight, n``: one row per distinct position of a user."""
    w = F.col("weight") if "weight" in points.columns else F.lit(1.0)
    return points.groupBy("uid", "lat", "lon").agg(
        F.sum(w).alias("weight"), F.count(F.lit(1)).alias("n")
    )


def _with_user_vector(pos: DataFrame) -> DataFrame:
    x, y, z = g.unit_vector("lat", "lon")
    user = Window.partitionBy("uid")
    return (
        pos.withColumn("_sx", F.sum(x * F.col("weight")).over(user))
        .withColumn("_sy", F.sum(y * F.col("weight")).over(user))
        .withColumn("_sz", F.sum(z * F.col("weight")).over(user))
        .withColumn("_sw", F.sum("weight").over(user))
    )


# A summed vector shorter than this share of the total weight is rounding error.
ZERO_SHARE = 1e-12


def _midpoint_columns(sx: str, sy: str, sz: str, weight: str):
    length = F.hypot(F.hypot(F.col(sx), F.col(sy)), F.col(sz))
    zero = length <= F.abs(F.col(weight)) * ZERO_SHARE
    lat = F.when(~zero, g.vector_lat(sx, sy, sz))
    lon = F.when(~zero, g.vector_lon(sx, sy))
    return lat, lon


def midpoint_spherical(points: DataFrame) -> DataFrame:
    """``uid, lat, lon``: weighted centre of gravity on the sphere; null when the
    summed vector is zero."""
    x, y, z = g.unit_vector("lat", "lon")
    w = F.col("weight") if "weight" in points.columns else F.lit(1.0)
    sums = points.groupBy("uid").agg(
        F.sum(x * w).alias("_sx"), F.sum(y * w).alias("_sy"), F.sum(z * w).alias("_sz"), F.sum(w).alias("_sw")
    )
    lat, lon = _midpoint_columns("_sx", "_sy", "_sz", "_sw")
    return sums.select("uid", lat.alias("lat"), lon.alias("lon"))


def midpoint_planar(points: DataFrame) -> DataFrame:
    """``uid, lat, lon``: weighted mean latitude, and a mean longitude taken
    around the spherical midpoint's longitude so it stays right across the date
    line (179 and -177 give -179)."""
    pos = _with_user_vector(positions(points))
    m = g.vector_lon("_sx", "_sy")
    rel = g.wrap_longitude(F.col("lon") - m)
    return (
        pos.withColumn("_m", m)
        .groupBy("uid")
        .agg(
            (F.sum(F.col("lat") * F.col("weight")) / F.sum("weight")).alias("lat"),
            F.first("_m").alias("_m"),
            (F.sum(rel * F.col("weight")) / F.sum("weight")).alias("_rel"),
        )
        .select("uid", "lat", g.wrap_longitude(F.col("_m") + F.col("_rel")).alias("lon"))
    )


def radius_of_gyration(points: DataFrame) -> DataFrame:
    """``uid, radius_m``: root-mean-square great-circle distance of a user's
    points from their spherical midpoint.

    The midpoint is weighted; the mean of squares counts every point once,
    repeats included.  A user seen at one position has radius 0; a user whose
    summed vector is zero has no midpoint and a null radius.
    """
    pos = _with_user_vector(positions(points))
    mlat, mlon = _midpoint_columns("_sx", "_sy", "_sz", "_sw")
    d = g.haversine_m("lat", "lon", "_mlat", "_mlon")
    return (
        pos.withColumn("_mlat", mlat)
        .withColumn("_mlon", mlon)
        .withColumn("_d2n", F.pow(d, 2) * F.col("n"))
        .groupBy("uid")
        .agg(F.sum("_d2n").alias("_s"), F.sum("n").alias("_n"), F.max(F.col("_mlat").isNull().cast("int")).alias("_nomid"))
        .select("uid", F.when(F.col("_nomid") == 0, F.sqrt(F.col("_s") / F.col("_n"))).alias("radius_m"))
    )


def attach_midpoint(points: DataFrame) -> DataFrame:
    """Every point with its user's spherical midpoint and the distance to it:
    ``uid, lat, lon, mid_lat, mid_lon, distance_m``.  Users without a midpoint
    give no rows."""
    mid = midpoint_spherical(points).filter(F.col("lat").isNotNull()).select(
        "uid", F.col("lat").alias("mid_lat"), F.col("lon").alias("mid_lon")
    )
    return join_lookup(points, mid, ["uid"], ["lat", "lon"]).select(
        "uid",
        "lat",
        "lon",
        "mid_lat",
        "mid_lon",
        g.haversine_m("lat", "lon", "mid_lat", "mid_lon").alias("distance_m"),
    )
