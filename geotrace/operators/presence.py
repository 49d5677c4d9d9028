"""Where people are over the day: hourly presence, and home-to-work commuting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.functions import timecols as tc
from geotrace.operators import home as hm


def hourly_presence(stays: DataFrame) -> DataFrame:
    """``location, hour, n_users``: users with a stay that covers the hour, also
    where they have no row in it."""
    hours = F.sequence(tc.hour_of("start_time"), tc.hour_of("end_time"))
    covered = stays.select("uid", "location", F.explode(hours).alias("hour")).distinct()
    return covered.groupBy("location", "hour").agg(F.count("uid").alias("n_users"))


def workplaces(movement: DataFrame, tz_offset: int = 8, first_hour: int = 9, last_hour: int = 16) -> DataFrame:
    """``uid, work``: the location where a user spent most distinct working hours
    (Monday to Friday, local time); of equals the first as text."""
    weekday = F.pmod(tc.local_day_of("time", tz_offset) + 3, F.lit(7)) <= 4
    hours = (
        movement.filter(tc.local_hour_of_day("time", tz_offset).between(first_hour, last_hour) & weekday)
        .select("uid", "location", tc.hour_of("time").alias("hour"))
        .distinct()
    )
    counts = hours.groupBy("uid", "location").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("uid").agg(F.min_by("location", F.struct(-F.col("n"), F.col("location"))).alias("work"))


def commuting_matrix(movement: DataFrame, tz_offset: int = 8) -> DataFrame:
    """``home, work, n_users``: users by where they live and where they work; users
    without either place are left out."""
    homes = hm.detect_home(movement, tz_offset).select("uid", "home")
    return homes.join(workplaces(movement, tz_offset), "uid").groupBy("home", "work").agg(F.count(F.lit(1)).alias("n_users"))
