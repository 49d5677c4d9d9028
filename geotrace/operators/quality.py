"""Activity figures and the rules that keep well-observed users and days.

All figures count rows with repeats included.  Days are UTC day indices.
Per-user figures are built from per-(user, day) aggregates, which Spark
combines map-side, so a heavy user never ships its raw rows to one task; the
final filters are semi-joins against one row per passing user or user-day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.functions import timecols as tc
from geotrace.operators import home as hm
from geotrace.operators.joins import USER_PARTS, join_lookup


def daily_activity(movement: DataFrame, slot: float = tc.SLOT_SECONDS) -> DataFrame:
    """``uid, day, n_obs, n_slots``: rows and distinct slots per user and UTC day."""
    return (
        movement.select("uid", tc.day_of("time").alias("day"), tc.index_of("time", slot).alias("slot"))
        .groupBy("uid", "day")
        .agg(F.count(F.lit(1)).alias("n_obs"), F.count_distinct("slot").alias("n_slots"))
    )


def _activity_cells(movement: DataFrame, slot: float) -> DataFrame:
    """Rows per (user, day, hour, slot, location): the one pre-aggregate of the
    raw rows from which every per-user figure is derived, so the raw table is
    read once and combined map-side before anything is shuffled."""
    return movement.groupBy(
        "uid",
        tc.day_of("time").alias("day"),
        tc.hour_of("time").alias("hour"),
        tc.index_of("time", slot).alias("slot"),
        "location",
    ).agg(F.count(F.lit(1)).alias("_n"))


def _user_activity_from(cells: DataFrame) -> DataFrame:
    per_user = (
        cells.groupBy("uid", "day")
        .agg(F.sum("_n").alias("n_obs"), F.count_distinct("slot").alias("n_slots"))
        .groupBy("uid")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum("n_obs").alias("_rows"),
            F.sum("n_slots").alias("_slots"),
        )
    )
    # Every branch reads the cells with their counts (here: locations with at
    # least one row, which all are), so the branches share one shuffle of them.
    locations = (
        cells.groupBy("uid", "location")
        .agg(F.sum("_n").alias("_rows_here"))
        .groupBy("uid")
        .agg(F.count_if(F.col("_rows_here") > 0).alias("n_locations"))
    )
    return per_user.join(locations, "uid", "inner").select(
        "uid",
        "n_days",
        F.floor(F.col("_rows") / F.col("n_days")).cast("bigint").alias("obs_per_day"),
        F.floor(F.col("_slots") / F.col("n_days")).cast("bigint").alias("slots_per_day"),
        "n_locations",
    )


def user_activity(movement: DataFrame, slot: float = tc.SLOT_SECONDS) -> DataFrame:
    """``uid, n_days, obs_per_day, slots_per_day, n_locations``.

    The daily averages are integer divisions of the totals by the number of
    active days.
    """
    return _user_activity_from(_activity_cells(movement, slot))


def quality_users(
    movement: DataFrame,
    min_days: float = 1,
    min_locations: int = 2,
    min_daily_obs: int = 5,
    min_daily_slots: int = 6,
    slot_rule: str = "slots",
    slot: float = tc.SLOT_SECONDS,
) -> DataFrame:
    """``uid`` of every user meeting all four thresholds (inclusive).

    ``slot_rule="slots"`` tests distinct half-hour slots per day.
    ``slot_rule="observations"`` is the compatibility mode whose slot figure
    is the observation figure again, so it tests observations per day against
    the larger of the two thresholds.
    """
    if slot_rule not in ("slots", "observations"):
        raise ValueError(f"slot_rule must be 'slots' or 'observations', not {slot_rule!r}")
    return _passing(_user_activity_from(_activity_cells(movement, slot)), min_days, min_locations, min_daily_obs, min_daily_slots, slot_rule)


def _passing(stats: DataFrame, min_days, min_locations, min_daily_obs, min_daily_slots, slot_rule) -> DataFrame:
    cond = (F.col("n_days") >= F.lit(min_days)) & (F.col("n_locations") >= min_locations)
    if slot_rule == "slots":
        cond = cond & (F.col("obs_per_day") >= min_daily_obs) & (F.col("slots_per_day") >= min_daily_slots)
    else:
        cond = cond & (F.col("obs_per_day") >= max(min_daily_obs, min_daily_slots))
    return stats.filter(cond).select("uid")


def rows_of_users(rows: DataFrame, users: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """The rows whose ``keys`` are in ``users``; null ids match nothing.  Each
    user's rows are spread over several tasks by their time."""
    return join_lookup(rows, users.dropna(subset=list(keys)), list(keys), ["time"], "left_semi", USER_PARTS)


def keep_quality_users(movement: DataFrame, **thresholds) -> DataFrame:
    """Every row, unchanged, of users that pass :func:`quality_users`."""
    return rows_of_users(movement, quality_users(movement, **thresholds))


def keep_dense_days(
    movement: DataFrame, min_slots: int = 6, min_obs: int = 5, slot: float = tc.SLOT_SECONDS
) -> DataFrame:
    """Rows of user-days with at least ``min_slots`` distinct slots and ``min_obs`` rows.

    ``slot=10800`` reads the rule as six distinct three-hour intervals.
    """
    dense = daily_activity(movement, slot).filter(
        (F.col("n_slots") >= min_slots) & (F.col("n_obs") >= min_obs)
    ).select("uid", "day")
    return (
        rows_of_users(movement.withColumn("_day", tc.day_of("time")), dense.withColumnRenamed("day", "_day"), ["uid", "_day"])
        .drop("_day")
    )


def keep_full_weeks(movement: DataFrame, min_days: int = 7) -> DataFrame:
    """Drops a user's rows in any Monday-based week with fewer than ``min_days`` active days."""
    day = tc.day_of("time")
    # Day 0 (1970-01-01) was a Thursday, so adding 3 makes weeks start on Monday.
    week = F.floor((day + F.lit(3)) / F.lit(7)).cast("bigint")
    rows = movement.withColumn("_day", day).withColumn("_week", week)
    full = (
        rows.select("uid", "_week", "_day")
        .distinct()
        .groupBy("uid", "_week")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= min_days)
        .select("uid", "_week")
    )
    return rows_of_users(rows, full, ["uid", "_week"]).drop("_day", "_week")


def dense_day_share(
    movement: DataFrame, min_slots: int = 6, min_obs: int = 5, slot: float = tc.SLOT_SECONDS
) -> DataFrame:
    """One row: user-days, and the shares passing the slot rule, the observation rule and both."""
    d = daily_activity(movement, slot)
    s = F.col("n_slots") >= min_slots
    o = F.col("n_obs") >= min_obs
    n = F.count(F.lit(1))
    return d.agg(
        n.alias("n_user_days"),
        (F.count_if(s) / n).alias("share_slots"),
        (F.count_if(o) / n).alias("share_obs"),
        (F.count_if(s & o) / n).alias("share_both"),
    )


def sample_users(
    movement: DataFrame,
    period_days: float = 21,
    min_share: float = 0.75,
    tz_offset: int = 8,
    min_locations: int = 2,
    min_daily_obs: int = 5,
    min_daily_slots: int = 6,
) -> DataFrame:
    """Unmodified rows of users seen on at least ``min_share`` of the period's days,
    with enough daily activity and at least one row at local night.

    This is a rule-based selection of well-observed residents, not a random
    sample.
    """
    cells = _activity_cells(movement, tc.SLOT_SECONDS)
    passing = _passing(
        _user_activity_from(cells), period_days * min_share, min_locations, min_daily_obs, min_daily_slots, "slots"
    )
    hod = F.pmod(F.col("hour") + F.lit(int(tz_offset)), F.lit(24))
    # Phrased through the row count so the filter stays above the shared
    # pre-aggregate instead of being pushed into a second scan.
    night_rows = F.when(hod.isin(hm.NIGHT_HOURS), F.col("_n")).otherwise(F.lit(0))
    night = cells.filter(night_rows > 0).select("uid").distinct()
    sampled = passing.join(night, "uid", "left_semi")
    return rows_of_users(movement, sampled)


def sampled_profile(sample: DataFrame) -> DataFrame:
    """One row: rows, users and distinct locations of a sample."""
    return sample.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("uid").alias("n_users"),
        F.count_distinct("location").alias("n_locations"),
    )
