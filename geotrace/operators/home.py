"""Home detection from night-time presence, and synthetic at-home rows.

Each distinct (user, location, hour) seen at local night (22:00 to 07:59) is
one visit.  A visit weighs ``exp(-(h - 3)^2 / 32)``: a Gaussian with mean 03:00
and standard deviation 4 hours scaled to peak at 1.  By default the hour ``h``
is the local hour of day, so 22:00 and 23:00 sit 19 and 20 hours from the peak
and weigh almost nothing.  With
``circular=True`` they count as -2 and -1, just before midnight.

A user's home is the location with the highest summed weight; scores are
compared after rounding to 9 decimals (sums of doubles depend on order) and
ties go to the smaller location text.  Visits are de-duplicated before any
per-user step, so a heavy user reaches the per-user stage as a few hundred
rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.functions import timecols as tc
from geotrace.operators.joins import USER_PARTS, join_lookup

# Local hours of day that count as night.
NIGHT_HOURS = [22, 23, 0, 1, 2, 3, 4, 5, 6, 7]
PEAK_HOUR = 3
# Twice the variance of the night-presence Gaussian: 2 * 4^2.
TWO_SIGMA_SQUARED = 32.0


def night_rows(movement: DataFrame, tz_offset: int = 8) -> DataFrame:
    """``uid, location, hour, hod`` of every row at local night, repeats included."""
    return movement.select(
        "uid",
        "location",
        tc.hour_of("time").alias("hour"),
        tc.local_hour_of_day("time", tz_offset).alias("hod"),
    ).filter(F.col("hod").isin(NIGHT_HOURS))


def night_visits(movement: DataFrame, tz_offset: int = 8) -> DataFrame:
    """``uid, location, hour, hod``: distinct hours spent at each location at night."""
    return night_rows(movement, tz_offset).distinct()


def _hour_position(circular: bool):
    hod = F.col("hod")
    if circular:
        return F.when(hod >= 22, hod - 24).otherwise(hod)
    return hod


def location_scores(movement: DataFrame, tz_offset: int = 8, circular: bool = False) -> DataFrame:
    """``uid, location, score, mean_hour``: summed night weight per location."""
    return _scores(night_visits(movement, tz_offset), circular)


def _scores(visits: DataFrame, circular: bool) -> DataFrame:
    h = _hour_position(circular)
    w = F.exp(-F.pow(h - F.lit(PEAK_HOUR), 2) / F.lit(TWO_SIGMA_SQUARED))
    return (
        visits.select("uid", "location", h.alias("_h"), w.alias("_w"))
        .groupBy("uid", "location")
        .agg(F.sum("_w").alias("score"), F.sum(F.col("_h") * F.col("_w")).alias("_hw"))
        .select("uid", "location", "score", (F.col("_hw") / F.col("score")).alias("mean_hour"))
    )


def night_scores(movement: DataFrame, tz_offset: int = 8, circular: bool = False) -> DataFrame:
    """``uid, location, score, mean_hour, prob``; ``prob`` is the score over the user's total."""
    scores = location_scores(movement, tz_offset, circular)
    totals = scores.groupBy("uid").agg(F.sum("score").alias("_total"))
    return scores.join(totals, "uid", "inner").select(
        "uid", "location", "score", "mean_hour", (F.col("score") / F.col("_total")).alias("prob")
    )


def detect_home(movement: DataFrame, tz_offset: int = 8, circular: bool = False) -> DataFrame:
    """``uid, home, prob``: one row per user with at least one night visit."""
    return homes_of_visits(night_visits(movement, tz_offset), circular)


def homes_of_visits(visits: DataFrame, circular: bool = False) -> DataFrame:
    """:func:`detect_home` from distinct night visits (``uid, location, hour, hod``)."""
    scores = _scores(visits, circular)
    rank = F.struct(-F.round("score", 9), F.col("location"))
    best = F.min_by(F.struct(F.col("location").alias("home"), F.col("score").alias("score")), rank)
    return (
        scores.groupBy("uid")
        .agg(best.alias("_best"), F.sum("score").alias("_total"))
        .select("uid", F.col("_best.home").alias("home"), (F.col("_best.score") / F.col("_total")).alias("prob"))
    )


def homes_per_location(homes: DataFrame) -> DataFrame:
    """``location, n_users``: how many users have their home at each location."""
    return homes.groupBy(F.col("home").alias("location")).agg(F.count(F.lit(1)).alias("n_users"))


def home_anchors(
    movement: DataFrame, tz_offset: int = 8, hour: int = PEAK_HOUR, homes: DataFrame | None = None
) -> DataFrame:
    """``uid, time, location``: at-home rows at ``hour`` local time on each local
    day the user is active and on the day after, distinct per user and time.

    Anchors are added even where the user was seen elsewhere at that hour.
    Users without a home get none.
    """
    if homes is None:
        homes = detect_home(movement, tz_offset)
    days = movement.select("uid", tc.local_day_of("time", tz_offset).alias("_d")).distinct()
    anchor_days = days.select("uid", F.explode(F.array(F.col("_d"), F.col("_d") + 1)).alias("_d")).distinct()
    return anchor_days.join(homes.select("uid", "home"), "uid", "inner").select(
        "uid",
        ((F.col("_d") * 24 + F.lit(hour - tz_offset)) * F.lit(tc.HOUR_SECONDS)).cast("double").alias("time"),
        F.col("home").alias("location"),
    )


def add_home_states(movement: DataFrame, tz_offset: int = 8, hour: int = PEAK_HOUR) -> DataFrame:
    """Rows of users who have a home, flagged ``anchor=false``, plus their anchors
    flagged ``anchor=true``.  Users without a home are dropped; anchors are not
    de-duplicated against real rows."""
    homes = detect_home(movement, tz_offset)
    real = (
        join_lookup(movement, homes.select("uid").dropna(), ["uid"], ["time"], "left_semi", USER_PARTS)
        .select("uid", "time", "location")
        .withColumn("anchor", F.lit(False))
    )
    anchors = home_anchors(movement, tz_offset, hour, homes).withColumn("anchor", F.lit(True))
    return real.unionByName(anchors)
