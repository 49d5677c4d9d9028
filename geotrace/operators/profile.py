"""Size and extent profiles of raw and typed data sets.

Each profile is one aggregate over the whole input.  Distinct counts use
Spark's distinct aggregation, which de-duplicates map-side; the approximate
variant uses HyperLogLog++ sketches for dumps too large to count exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from geotrace.functions import geo as g
from geotrace.sources import readers as rd


def count_lines(lines: DataFrame) -> DataFrame:
    """``n_lines``: every row, blank and malformed ones included."""
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def _extent(lon: Column, lat: Column) -> list[Column]:
    vlon = F.when(g.valid_lon(lon), lon)
    vlat = F.when(g.valid_lat(lat), lat)
    return [
        F.min(vlon).alias("lon_min"),
        F.max(vlon).alias("lon_max"),
        F.min(vlat).alias("lat_min"),
        F.max(vlat).alias("lat_max"),
    ]


def profile_web_logs(logs: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """``n_records, lon_min, lon_max, lat_min, lat_max, n_users, n_cells``.

    Coordinates outside their ranges are ignored each on its own; ids are
    counted as stored.  With ``approximate=True`` the two distinct counts are
    HyperLogLog++ estimates with relative standard deviation ``rsd``.
    """
    if approximate:
        users = F.approx_count_distinct("imsi", rsd)
        cells = F.approx_count_distinct("bs", rsd)
    else:
        users = F.count_distinct("imsi")
        cells = F.count_distinct("bs")
    return logs.agg(
        F.count(F.lit(1)).alias("n_records"),
        *_extent(F.col("lon"), F.col("lat")),
        users.cast("bigint").alias("n_users"),
        cells.cast("bigint").alias("n_cells"),
    )


def profile_web_log_lines(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The web-log profile over the well-formed lines of a raw dump; ids and
    stations are counted by their field text, verbatim."""
    split = rd.with_web_log_fields(lines, observation).filter("_ok")
    f = F.col("_f")
    return split.select(
        F.get(f, 0).alias("_t"),
        F.get(f, 2).alias("_bs"),
        F.get(f, 3).alias("_imsi"),
        F.get(f, 25).try_cast("double").alias("_lon"),
        F.get(f, 26).try_cast("double").alias("_lat"),
    ).agg(
        F.count(F.lit(1)).alias("n_records"),
        *_extent(F.col("_lon"), F.col("_lat")),
        F.count_distinct("_imsi").alias("n_users"),
        F.count_distinct("_bs").alias("n_cells"),
    )


def profile_call_records(records: DataFrame, tz_offset_hours: float = 0.0) -> DataFrame:
    """``n_records, n_users, n_sites, n_bad, first_time, last_time`` of raw call
    records; ``n_bad`` counts rows with an unreadable time or no site."""
    timed = rd.with_call_record_time(records, tz_offset_hours)
    bad = F.col("time").isNull() | F.col("site").isNull()
    return timed.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("uid").alias("n_users"),
        F.count_distinct("site").alias("n_sites"),
        F.count_if(bad).alias("n_bad"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def profile_lines_text(profile: DataFrame) -> DataFrame:
    """The five labelled text lines of a profile: ``(Records:,n)``, ``(LON:,min,max)``,
    ``(LAT:,min,max)``, ``(TotalUsers:,n)``, ``(TotalBS:,n)``."""
    def num(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    return profile.select(
        F.explode(
            F.array(
                F.concat(F.lit("(Records:,"), num("n_records"), F.lit(")")),
                F.concat(F.lit("(LON:,"), num("lon_min"), F.lit(","), num("lon_max"), F.lit(")")),
                F.concat(F.lit("(LAT:,"), num("lat_min"), F.lit(","), num("lat_max"), F.lit(")")),
                F.concat(F.lit("(TotalUsers:,"), num("n_users"), F.lit(")")),
                F.concat(F.lit("(TotalBS:,"), num("n_cells"), F.lit(")")),
            )
        ).alias("value")
    )
