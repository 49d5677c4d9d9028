"""Readers for raw text dumps and typed tables.

Raw web-log lines are split by position into the 27 typed columns of
:data:`geotrace.schemas.WEB_LOG_FIELDS`.  A line is well-formed when it has at
least 27 tab-separated fields and its time, longitude and latitude are plain
decimal numbers that a double can hold; any other field that does not read as its type becomes null
without rejecting the line.  Malformed lines are either set aside with their
text, dropped, or made to fail the job, as the caller chooses.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrace import schemas
from geotrace.functions import text as tx
from geotrace.functions import timecols as tc

N_WEB_LOG_FIELDS = len(schemas.WEB_LOG_FIELDS)
_TIME, _BS, _IMSI, _LON, _LAT = 0, 2, 3, 25, 26

# A well-formed web-log line: at least 27 tab-separated fields, of which the
# first (time) and the 26th and 27th (longitude, latitude) are decimal numbers.
# One anchored pattern decides it without splitting the line.
WELL_FORMED_LINE_REGEX = (
    "(?s)^" + tx.DECIMAL + "\t(?:[^\t]*\t){24}" + tx.DECIMAL + "\t" + tx.DECIMAL + r"(?:\t.*)?\z"
)


class Parsed(NamedTuple):
    """Rows that read cleanly, and the input rows that did not."""

    rows: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text file, folder or glob as one ``value`` row, blank lines included."""
    return spark.read.text(path)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def count_rejected(df: DataFrame, ok: str, observation: Observation | None) -> DataFrame:
    """Attaches ``observation`` (if given) so that the action that consumes ``df``
    also reports ``rows`` seen and ``rejected`` rows, without a second pass."""
    if observation is None:
        return df
    return df.observe(
        observation, F.count(F.lit(1)).alias("rows"), F.count_if(~F.col(ok)).alias("rejected")
    )


def with_web_log_fields(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Adds ``_f`` (the tab-separated fields) and ``_ok`` (the line is well-formed)."""
    out = lines.withColumn("_f", F.split(F.col("value"), "\t", -1))
    # Decimal text can still spell a number beyond the range of a double.
    size = F.greatest(*[F.abs(_field(F.col("_f"), i).try_cast("double")) for i in (_TIME, _LON, _LAT)])
    ok = F.col("value").rlike(WELL_FORMED_LINE_REGEX) & (size < float("inf"))
    out = out.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return count_rejected(out, "_ok", observation)


def _typed_field(fields: Column, i: int, name: str, dtype: T.DataType) -> Column:
    raw = _field(fields, i)
    if i in (_TIME, _LON, _LAT):
        # Already checked to be decimal text on every well-formed line.
        value = raw.try_cast("double")
    elif isinstance(dtype, T.DoubleType):
        value = tx.decimal_or_null(raw)
    elif isinstance(dtype, T.LongType):
        value = tx.integer_or_null(raw, "bigint")
    elif isinstance(dtype, T.IntegerType):
        value = tx.integer_or_null(raw, "int")
    else:
        value = tx.text_or_null(raw)
    return value.cast(dtype).alias(name)


def typed_web_log_columns(fields: Column) -> list[Column]:
    return [
        _typed_field(fields, i, name, dtype)
        for i, (name, dtype) in enumerate(schemas.WEB_LOG_FIELDS)
    ]


def _check_on_bad(on_bad: str) -> None:
    if on_bad not in ("quarantine", "drop", "fail"):
        raise ValueError(f"on_bad must be 'quarantine', 'drop' or 'fail', not {on_bad!r}")


def _fail_on(bad: Column, message: Column) -> Column:
    return F.when(bad, F.raise_error(message))


def parse_web_log_lines(lines: DataFrame, on_bad: str = "quarantine", observation: Observation | None = None) -> Parsed:
    """Typed web-log rows from raw lines (column ``value``).

    ``on_bad="quarantine"`` returns malformed lines as ``rejected`` (column
    ``value``); ``"drop"`` returns them too but callers may ignore them;
    ``"fail"`` makes the job fail on the first malformed line it meets.
    """
    _check_on_bad(on_bad)
    split = with_web_log_fields(lines, observation)
    good = split
    if on_bad == "fail":
        good = split.withColumn(
            "_ok", F.coalesce(_fail_on(~F.col("_ok"), F.concat(F.lit("malformed web-log line: "), F.coalesce(F.col("value"), F.lit("")))).cast("boolean"), F.col("_ok"))
        )
    rows = good.filter("_ok").select(*typed_web_log_columns(F.col("_f")))
    rejected = split.filter(~F.col("_ok")).select("value")
    return Parsed(rows, rejected)


Box = tuple[tuple[float, float], tuple[float, float]]


def in_box(fields: Column, box: Box) -> Column:
    """Whether a well-formed line's position lies in the box (longitudes, latitudes),
    edges included."""
    (west, east), (south, north) = box
    lon, lat = (_field(fields, i).try_cast("double") for i in (_LON, _LAT))
    return lon.between(west, east) & lat.between(south, north)


def web_log_lines_to_movement(lines: DataFrame, observation: Observation | None = None, box: Box | None = None) -> Parsed:
    """Movement rows straight from raw web-log lines, or from those in a ``box``.

    ``uid`` is the subscriber field cut before its first comma (lines whose
    cut id is empty are dropped); ``time`` is the request time; ``location``
    is the raw text of the station, longitude and latitude fields joined with
    commas, so one station reported at two positions is two locations.
    """
    split = with_web_log_fields(lines, observation)
    f = F.col("_f")
    uid = tx.cut_at_comma(_field(f, _IMSI))
    rows = (
        split.filter(F.col("_ok") & in_box(f, box) if box else F.col("_ok"))
        .select(
            uid.alias("uid"),
            _field(f, _TIME).try_cast("double").alias("time"),
            F.concat_ws(",", _field(f, _BS), _field(f, _LON), _field(f, _LAT)).alias("location"),
        )
        .filter(F.length("uid") > 0)
    )
    return Parsed(rows, split.filter(~F.col("_ok")).select("value"))


def web_log_lines_to_points(lines: DataFrame, observation: Observation | None = None) -> Parsed:
    """Weighted points from raw web-log lines: every well-formed line is one point.

    ``uid`` is the subscriber field text verbatim (empty text is a user of its
    own); no coordinate range check is applied.
    """
    split = with_web_log_fields(lines, observation)
    f = F.col("_f")
    rows = split.filter("_ok").select(
        F.coalesce(_field(f, _IMSI), F.lit("")).alias("uid"),
        _field(f, _LAT).try_cast("double").alias("lat"),
        _field(f, _LON).try_cast("double").alias("lon"),
        F.lit(1.0).alias("weight"),
    )
    return Parsed(rows, split.filter(~F.col("_ok")).select("value"))


def with_call_record_time(records: DataFrame, tz_offset_hours: float = 0.0) -> DataFrame:
    """Adds ``time``: epoch seconds of ``local_time`` read as wall time at the offset."""
    return records.withColumn("time", tc.parse_wall_time(F.col("local_time"), tz_offset_hours))


def parse_call_records(
    records: DataFrame, tz_offset_hours: float = 0.0, on_bad: str = "quarantine", observation: Observation | None = None
) -> Parsed:
    """Movement rows from call records (``uid``, ``local_time``, ``site``).

    A record is readable when ``local_time`` is exactly ``yyyy-MM-dd HH:mm:ss``
    and names a real instant, and ``site`` is present.  Ids and sites stay
    verbatim text.  Unreadable records come back as ``rejected``.
    """
    _check_on_bad(on_bad)
    timed = with_call_record_time(records, tz_offset_hours)
    ok = F.col("time").isNotNull() & F.col("site").isNotNull()
    timed = count_rejected(timed.withColumn("_ok", ok), "_ok", observation).drop("_ok")
    good = timed
    if on_bad == "fail":
        good = timed.withColumn(
            "time",
            F.coalesce(_fail_on(~ok, F.concat(F.lit("unreadable call record: "), F.coalesce(F.col("local_time"), F.lit("")))).cast("double"), F.col("time")),
        )
    rows = good.filter(ok).select("uid", "time", F.col("site").alias("location"))
    rejected = timed.filter(~ok).select("uid", "local_time", "site")
    return Parsed(rows, rejected)


def read_call_record_text(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated ``uid,datetime,site`` text with no header or quoting."""
    return spark.read.csv(path, schema=schemas.CALL_RECORD_SCHEMA, quote="", header=False)


def read_movement_text(
    spark: SparkSession, path: str, on_bad: str = "drop", observation: Observation | None = None
) -> DataFrame:
    """``uid,time,location`` text as written by :func:`geotrace.sources.sinks.write_movement`.

    Extra fields after the third are ignored.  A line without three fields or with a
    time that is no number fails the job with ``on_bad="fail"``; otherwise it is
    skipped, and ``observation`` counts it as ``rejected``.
    """
    _check_on_bad(on_bad)
    f = F.split(F.col("value"), ",", -1)
    fields = spark.read.text(path).select(
        "value", F.get(f, 0).alias("uid"), tx.decimal_or_null(F.get(f, 1)).alias("time"), F.get(f, 2).alias("location")
    )
    read = count_rejected(fields.withColumn("_ok", F.col("time").isNotNull() & F.col("location").isNotNull()), "_ok", observation)
    if on_bad == "fail":
        bad = _fail_on(~F.col("_ok"), F.concat(F.lit("malformed movement line: "), F.col("value")))
        read = read.withColumn("_ok", F.coalesce(bad.cast("boolean"), F.col("_ok")))
    return read.filter("_ok").select("uid", "time", "location")


def read_movement_json(spark: SparkSession, path: str) -> DataFrame:
    """``uid, time, location`` as written by :func:`geotrace.sources.sinks.write_movement_json`."""
    return spark.read.schema(schemas.MOVEMENT_SCHEMA).json(path)
