"""Time columns added to whole DataFrames: buckets, epoch times, readable
local times and day labels.  Each is a thin ``withColumn`` over the
expressions in :mod:`geotrace.functions.timecols`, usable with
``DataFrame.transform``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.functions import timecols as tc


def with_time_buckets(movement: DataFrame, tz_offset: int = 0, interval: float = 3600, time: str = "time") -> DataFrame:
    """Adds ``slot`` (half hour), ``day`` (UTC), ``hour``, ``hod`` (local hour of
    day), ``local_day`` and ``bucket`` (``floor(time / interval)``)."""
    t = F.col(time)
    return movement.select(
        "*",
        tc.slot_of(t).alias("slot"),
        tc.day_of(t).alias("day"),
        tc.hour_of(t).alias("hour"),
        tc.local_hour_of_day(t, tz_offset).alias("hod"),
        tc.local_day_of(t, tz_offset).alias("local_day"),
        tc.index_of(t, interval).alias("bucket"),
    )


def with_epoch_time(df: DataFrame, column: str, tz_offset_hours: float = 0.0, name: str = "time") -> DataFrame:
    """Adds ``name``: epoch seconds of a strict ``yyyy-MM-dd HH:mm:ss`` wall-time
    column read at the offset; null where the text is not such a time."""
    return df.withColumn(name, tc.parse_wall_time(F.col(column), tz_offset_hours))


def with_local_time(df: DataFrame, tz_offset_hours: float = 0.0, time: str = "time", name: str = "local_time") -> DataFrame:
    """Adds ``name``: ``yyyy-MM-dd HH:mm:ss`` wall time of ``floor(time)`` at the offset."""
    return df.withColumn(name, tc.wall_time_text(F.col(time), tz_offset_hours))


def with_day_label(
    df: DataFrame, tz_offset_hours: float = 8.0, pattern: str = "MMdd", time: str = "ttime", name: str = "day"
) -> DataFrame:
    """Adds ``name``: ``SET`` plus the local date in ``pattern`` (``MMdd`` by
    default; ``yyyyMMdd`` adds the year) of the time rounded to the millisecond."""
    return df.withColumn(name, tc.day_label(F.col(time), tz_offset_hours, pattern=pattern))
