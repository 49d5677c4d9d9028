"""Positions of base stations over time, and the way subscribers travel between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrace.functions import geo as g
from geotrace.functions import timecols as tc
from geotrace.operators import sequence as sq
from geotrace.operators.logs import repair_user_ids


def position_history(logs: DataFrame, chunk_seconds: float = sq.CHUNK_SECONDS) -> DataFrame:
    """``bs, first_time, last_time, lon, lat, n_rows``: the periods in which a station
    was reported at one position.

    Rows with an impossible or missing coordinate are left out and end no period.  The
    others are read by time, then longitude and latitude; a period starts wherever the position
    differs from that of the row before, so a return to an old position is a new period.
    Rows are cut into chunks of time, so a busy station is spread over many tasks.
    """
    placed = logs.where(g.valid_lon("lon") & g.valid_lat("lat")).select("bs", F.col("ttime").alias("time"), F.struct("lon", "lat").alias("location"))

    def opens(pt, pl, t, position):
        return pl != position

    runs = sq.runs(placed, ["bs"], [F.col("time"), F.col("location")], opens, chunk_seconds=chunk_seconds)
    periods = runs.groupBy("bs", "segment").agg(
        F.min("head.t").alias("first_time"), F.max("tail.t").alias("last_time"), F.first("head.l").alias("at"), F.sum("n").alias("n_rows")
    )
    return periods.select("bs", "first_time", "last_time", "at.lon", "at.lat", "n_rows")


def daily_travel(logs: DataFrame, tz_offset: int = 8, slot: int = tc.SLOT_SECONDS) -> DataFrame:
    """``uid, day, n_slots, distance_m``: how far each subscriber moved on each local day.

    In every slot a subscriber stands where most of the rows are (ties to the smaller latitude,
    then longitude), which hides the ping-pong between neighbouring stations.  The distance is the
    sum over successive slots of the same day; moves across midnight don't count.
    """
    placed = repair_user_ids(logs.where(g.valid_lon("lon") & g.valid_lat("lat")))
    cells = placed.groupBy(F.col("imsi").alias("uid"), tc.slot_of("ttime", slot).alias("slot"), "lat", "lon").agg(F.count("*").alias("n"))
    main = F.min_by(F.struct("lat", "lon"), F.struct(-F.col("n"), F.col("lat"), F.col("lon")))
    day = F.floor((F.col("slot") * slot + tz_offset * tc.HOUR_SECONDS) / tc.DAY_SECONDS)
    slots = cells.groupBy("uid", "slot").agg(main.alias("at")).withColumn("day", day)
    before = F.lag("at").over(Window.partitionBy("uid", "day").orderBy("slot"))
    steps = slots.withColumn("before", before).withColumn("step", g.haversine_m("before.lat", "before.lon", "at.lat", "at.lon"))
    return steps.groupBy("uid", "day").agg(F.count("*").alias("n_slots"), F.coalesce(F.sum("step"), F.lit(0.0)).alias("distance_m"))
