"""The cleansing chain and the tidy jobs built on it.

``cleanse`` judges user quality on the raw rows, then smooths ping-pong
switches, drops in-slot repeats, and (optionally) infers each user's home from
the cleaned rows and adds nightly at-home anchor rows.  The tidy plans put a
reader in front of it and, for web logs, pseudonymise users and locations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from geotrace.functions import text as tx
from geotrace.functions import timecols as tc
from geotrace.operators import home as hm
from geotrace.operators import logs as lg
from geotrace.operators import pseudonyms as ps
from geotrace.operators import quality as qa
from geotrace.operators import trajectory as tj
from geotrace.operators.sequence import PIECE_SECONDS
from geotrace.session import materialize
from geotrace.sources import readers as rd

# Thresholds the tidy jobs apply: 10.5 active days (so 11) over the period.
TIDY_MIN_DAYS = 10.5
WEB_LOG_TZ_OFFSET = 8
CALL_RECORD_TZ_OFFSET = 0


def cleanse(
    movement: DataFrame,
    min_days: float = 1,
    min_locations: int = 2,
    min_daily_obs: int = 5,
    min_daily_slots: int = 6,
    slot_rule: str = "slots",
    tz_offset: int = 0,
    add_home: bool = True,
    slot: float = tc.SLOT_SECONDS,
    min_switches: int = 3,
    merge_ties: bool = False,
    checkpoint: bool = True,
    split_seconds: float | None = PIECE_SECONDS,
) -> DataFrame:
    """``uid, time, location, anchor``: cleansed trajectories of quality users.

    Quality is judged on the raw rows; smoothing and repeat removal follow; the
    home is inferred from the cleaned rows.  With ``add_home`` users without a
    home are dropped and their anchor rows are added (``anchor`` true).
    ``split_seconds`` spreads each user's slot over several tasks (see
    :func:`geotrace.operators.sequence.with_previous`) for very dense users.
    With ``checkpoint`` the rows of quality users and the cleaned rows are
    written as tables under the shared checkpoint folder, because smoothing
    and the home step each read their input several times.
    """
    kept = qa.keep_quality_users(
        movement,
        min_days=min_days,
        min_locations=min_locations,
        min_daily_obs=min_daily_obs,
        min_daily_slots=min_daily_slots,
        slot_rule=slot_rule,
        slot=slot,
    )
    if checkpoint:
        # Smoothing reads the kept rows three ways (rows, and per-location
        # counts for both ends of each switch).
        kept = materialize(kept, "quality-users")
    cleaned = tj.smooth_and_drop_repeats(
        kept, slot=slot, min_switches=min_switches, merge_ties=merge_ties, split_seconds=split_seconds
    ).select(
        "uid", "time", "location"
    )
    if add_home:
        if checkpoint:
            cleaned = materialize(cleaned, "cleansed")
        return hm.add_home_states(cleaned, tz_offset)
    return cleaned.withColumn("anchor", F.lit(False))


def sort_movement(movement: DataFrame, uid: str = "uid", location: str = "location") -> DataFrame:
    """Global order: user id as text (so "10" before "2"), then time, then location text."""
    return movement.orderBy(F.col(uid).cast("string"), F.col("time"), F.col(location).cast("string"))


class Tidy(NamedTuple):
    movement: DataFrame
    dictionary: DataFrame | None
    rejected: DataFrame


def tidy_web_log_lines(
    lines: DataFrame,
    salt: str,
    min_days: float = TIDY_MIN_DAYS,
    tz_offset: int = WEB_LOG_TZ_OFFSET,
    observation: Observation | None = None,
    box: rd.Box | None = None,
) -> Tidy:
    """Raw web-log lines (only those in ``box``, if given) to cleansed, pseudonymised
    ``uid, time, location`` rows (codes as text) sorted by user and time, plus the
    code-to-cell dictionary whose location text is ``bs,lon,lat``."""
    parsed = rd.web_log_lines_to_movement(lines, observation, box)
    # Cleansing reads its input several times; parse the raw text only once.
    rows = materialize(parsed.rows, "parsed-web-logs")
    cleaned = materialize(
        cleanse(rows, min_days=min_days, tz_offset=tz_offset).select("uid", "time", "location"), "cleansed-web-logs"
    )
    users = ps.dense_codes(cleaned, "uid", salt, code="uid_code")
    places = ps.dense_codes(cleaned, "location", salt, code="location_code")
    movement = sort_movement(
        cleaned.join(users, "uid", "inner")
        .join(places, "location", "inner")
        .select(
            F.col("uid_code").cast("string").alias("uid"), "time", F.col("location_code").cast("string").alias("location")
        )
    )
    dictionary = places.select(F.col("location_code").alias("code"), "location")
    return Tidy(movement, dictionary, parsed.rejected)


def tidy_call_records(
    records: DataFrame,
    min_days: float = TIDY_MIN_DAYS,
    tz_offset: int = CALL_RECORD_TZ_OFFSET,
    observation: Observation | None = None,
) -> Tidy:
    """Raw call records to cleansed ``uid, time, location`` rows with home anchors,
    caller ids kept as they are, sorted by user and time."""
    parsed = rd.parse_call_records(records, observation=observation)
    # Cleansing reads its input several times; parse the raw text only once.
    rows = materialize(parsed.rows, "parsed-call-records")
    cleaned = cleanse(rows, min_days=min_days, tz_offset=tz_offset).select("uid", "time", "location")
    return Tidy(sort_movement(cleaned), None, parsed.rejected)


def lines_in_box(lines: DataFrame, lon=lg.BOX_LON, lat=lg.BOX_LAT, observation: Observation | None = None) -> rd.Parsed:
    """Well-formed raw web-log lines whose position lies in the box (edges
    included), unchanged; malformed lines come back as ``rejected``."""
    split = rd.with_web_log_fields(lines, observation)
    rows = split.filter(F.col("_ok") & rd.in_box(F.col("_f"), (lon, lat))).select("value")
    return rd.Parsed(rows, split.filter(~F.col("_ok")).select("value"))


def city_workflow(
    lines: DataFrame, salt: str, lon=lg.BOX_LON, lat=lg.BOX_LAT, observation: Observation | None = None
) -> Tidy:
    """Tidies the raw lines inside the city box as one plan, which splits each line once."""
    return tidy_web_log_lines(lines, salt, observation=observation, box=(lon, lat))


def sample_city_users(
    lines: DataFrame, period_days: float = 14, lon=lg.BOX_LON, lat=lg.BOX_LAT, observation: Observation | None = None
) -> DataFrame:
    """Movement of the city's well-observed subscribers, straight from raw web-log lines.

    Rows inside the box are kept whose subscriber was seen there on 75% of
    ``period_days``, often enough each day, at two locations or more and at night
    (:func:`geotrace.operators.quality.sample_users`).
    """
    # Sampling reads its input twice; parse the raw text only once.
    rows = materialize(rd.web_log_lines_to_movement(lines, observation, (lon, lat)).rows, "city-movement")
    return qa.sample_users(rows, period_days=period_days, tz_offset=WEB_LOG_TZ_OFFSET)


def lines_by_day(
    lines: DataFrame, tz_offset_hours: float = 8.0, pattern: str = "MMdd", observation: Observation | None = None
) -> rd.Parsed:
    """``day, value``: raw lines labelled ``SET<MMdd>`` by their local request day.

    Only the first field (the request time) is checked; lines without a
    readable time, or with one outside the calendar, come back as ``rejected``.
    """
    first = F.substring_index(F.col("value"), "\t", 1)
    day = F.when(tx.is_decimal(first), tc.day_label(first.try_cast("double"), tz_offset_hours, pattern=pattern))
    labelled = rd.count_rejected(lines.withColumn("_day", day).withColumn("_ok", F.col("_day").isNotNull()), "_ok", observation)
    rows = labelled.filter("_ok").select(F.col("_day").alias("day"), "value")
    return rd.Parsed(rows, labelled.filter(~F.col("_ok")).select("value"))
