"""Time-bucket and calendar expressions.

Event times are epoch seconds held as doubles.  Every bucket is an integer
index counted from the epoch, computed with ``floor`` so the result does not
depend on the session time zone.  Zones are whole-hour offsets from UTC with no
daylight saving, as in the source data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 1800
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Wall-clock text form used by call records and readable exports.
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATETIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

# Epoch seconds from year 2 to year 9998, which every offset keeps in the calendar.
CALENDAR_SECONDS = (-62104060800.0, 253370764800.0)

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def index_of(time, width: float) -> Column:
    """Zero-based index of the ``width``-second interval holding ``time``."""
    return F.floor(_col(time) / F.lit(float(width))).cast("bigint")


def slot_of(time, width: float = SLOT_SECONDS) -> Column:
    return index_of(time, width)


def day_of(time) -> Column:
    """UTC day index."""
    return index_of(time, DAY_SECONDS)


def hour_of(time) -> Column:
    return index_of(time, HOUR_SECONDS)


def local_hour_of_day(time, tz_offset: int) -> Column:
    """Hour of the local day, 0 to 23, for a whole-hour UTC offset."""
    return F.pmod(hour_of(time) + F.lit(int(tz_offset)), F.lit(24)).cast("int")


def local_day_of(time, tz_offset: int) -> Column:
    """Local calendar-day index for a whole-hour UTC offset."""
    return F.floor((hour_of(time) + F.lit(int(tz_offset))) / F.lit(24)).cast("bigint")


def parse_wall_time(text, tz_offset_hours: float = 0.0) -> Column:
    """Epoch seconds of a strict ``yyyy-MM-dd HH:mm:ss`` wall time at a UTC offset.

    Text that does not match the pattern exactly, or names an impossible date or
    time, gives null.  The arithmetic runs on a zone-free timestamp, so the
    session time zone plays no part.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    y, mo, d, h, mi, sec = part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    valid = t.rlike(DATETIME_REGEX) & F.try_make_timestamp_ntz(y, mo, d, h, mi, sec).isNotNull()
    # make_date only runs on rows already known to name a real date.
    seconds = F.unix_date(F.make_date(y, mo, d)).cast("double") * DAY_SECONDS + h * HOUR_SECONDS + mi * 60 + sec
    return F.when(valid, seconds - F.lit(float(tz_offset_hours) * HOUR_SECONDS))


def wall_time_text(time, tz_offset_hours: float = 0.0) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall time of ``floor(time)`` at a UTC offset."""
    secs = F.floor(_col(time)).cast("bigint") + F.lit(int(round(tz_offset_hours * HOUR_SECONDS)))
    ntz = F.expr(_NTZ_EPOCH)
    stamp = F.timestamp_add("SECOND", secs, ntz)
    return F.date_format(stamp, DATETIME_PATTERN)


def day_label(time, tz_offset_hours: float = 8.0, prefix: str = "SET", pattern: str = "MMdd") -> Column:
    """Label such as ``SET0501`` for the local calendar day of ``time``.

    The time is first rounded to the nearest millisecond, then read as wall
    time at the given offset.  Times outside the years 1 to 9998 give null.
    """
    millis = F.round(_col(time) * F.lit(1000.0)).try_cast("bigint") + F.lit(
        int(round(tz_offset_hours * HOUR_SECONDS * 1000))
    )
    ntz = F.expr(_NTZ_EPOCH)
    stamp = F.timestamp_add("MILLISECOND", millis, ntz)
    return F.when(_col(time).between(*CALENDAR_SECONDS), F.concat(F.lit(prefix), F.date_format(stamp, pattern)))
