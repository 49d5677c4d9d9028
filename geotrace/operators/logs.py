"""Web-log row operators: id repair, coordinate checks, the city box and the
projections to movement and points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.functions import geo as g
from geotrace.functions import text as tx
from geotrace.operators.geo import BOX_LAT, BOX_LON


def repair_user_ids(logs: DataFrame, column: str = "imsi") -> DataFrame:
    """Cuts each subscriber id at its first comma and drops rows whose id is then
    null or empty.  Nothing is trimmed or case-folded."""
    return logs.withColumn(column, tx.cut_at_comma(F.col(column))).filter(F.length(F.col(column)) > 0)


def mask_invalid_coordinates(logs: DataFrame) -> DataFrame:
    """Nulls a longitude outside [-180, 180] and a latitude outside [-90, 90],
    each on its own; every row is kept."""
    return logs.withColumn("lon", F.when(g.valid_lon("lon"), F.col("lon"))).withColumn(
        "lat", F.when(g.valid_lat("lat"), F.col("lat"))
    )


def filter_bbox(df: DataFrame, lon: tuple[float, float] = BOX_LON, lat: tuple[float, float] = BOX_LAT) -> DataFrame:
    """Rows whose position lies in the box, all four edges included."""
    return df.filter(F.col("lon").between(lon[0], lon[1]) & F.col("lat").between(lat[0], lat[1]))


def logs_to_points(logs: DataFrame) -> DataFrame:
    """``uid, lat, lon, weight``: one weight-1 point per row with an id and both
    coordinates; ids are not repaired and ranges are not checked."""
    return logs.filter(
        F.col("imsi").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    ).select(F.col("imsi").alias("uid"), "lat", "lon", F.lit(1.0).alias("weight"))


def valid_points(logs: DataFrame) -> DataFrame:
    """:func:`logs_to_points` restricted to possible coordinates."""
    return logs_to_points(logs).filter(g.valid_lon("lon") & g.valid_lat("lat"))


def logs_to_movement(logs: DataFrame, with_coords: bool = False) -> DataFrame:
    """``uid, time, location`` from typed logs whose ids were already repaired.

    The location is the base station id as text, or with ``with_coords`` the
    text ``bs,lon,lat`` so that a station reported at two positions counts as
    two places.  (Raw lines keep their field text exactly; see
    :func:`geotrace.sources.readers.web_log_lines_to_movement`.)
    """
    if with_coords:
        location = F.concat_ws(",", *[F.col(c).cast("string") for c in ("bs", "lon", "lat")])
    else:
        location = F.col("bs").cast("string")
    return logs.select(F.col("imsi").alias("uid"), F.col("ttime").alias("time"), location.alias("location"))


def cell_position_conflicts(logs: DataFrame) -> DataFrame:
    """``bs, n_positions, n_rows``: base stations reported at two or more distinct
    valid positions, with their number of such rows."""
    valid = logs.filter(g.valid_lon("lon") & g.valid_lat("lat"))
    per_position = valid.groupBy("bs", "lon", "lat").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_position.groupBy("bs")
        .agg(F.count(F.lit(1)).alias("n_positions"), F.sum("_n").cast("bigint").alias("n_rows"))
        .filter(F.col("n_positions") >= 2)
    )
