"""Reports over the typed ``web_logs`` table and the raw ``log_lines`` dump.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame; DuckDB SQL for the same rows sits beside it where
the result is fully determined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrace import schemas
from geotrace.operators import flows as fl
from geotrace.operators import geo as geo
from geotrace.operators import home as hm
from geotrace.operators import logs as lg
from geotrace.operators import profile as pf
from geotrace.operators import stations
from geotrace.operators import trajectory as tj
from geotrace.plans import cleansing as cl
from geotrace.plans import jobs
from geotrace.plans.movement_reports import DEFAULT_SALT, TZ_OFFSET
from geotrace.plans.tables import LOG_LINES, WEB_LOGS, load
from geotrace.session import new_run_dir
from geotrace.sources import readers as rd


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, WEB_LOGS)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, LOG_LINES).select("value")


_ALL_COLUMNS = ", ".join(schemas.WEB_LOG_COLUMNS)
_VALID_POINTS_SQL = """
WITH p AS (
  SELECT imsi AS uid, lat, lon FROM web_logs
  WHERE imsi IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
), v AS (
  SELECT uid, lat, lon,
         cos(radians(lat)) * cos(radians(lon)) AS x,
         cos(radians(lat)) * sin(radians(lon)) AS y,
         sin(radians(lat)) AS z
  FROM p
), s AS (
  SELECT uid, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz FROM v GROUP BY uid
), mid AS (
  SELECT uid,
         CASE WHEN NOT (sx = 0 AND sy = 0 AND sz = 0) THEN degrees(atan2(sz, sqrt(sx * sx + sy * sy))) END AS lat,
         CASE WHEN NOT (sx = 0 AND sy = 0 AND sz = 0) THEN degrees(atan2(sy, sx)) END AS lon
  FROM s
), d AS (
  SELECT p.uid, p.lat, p.lon, mid.lat AS mid_lat, mid.lon AS mid_lon,
         2 * 6378137.0 * asin(sqrt(least(1.0,
           pow(sin((radians(mid.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(mid.lat)) * pow(sin((radians(mid.lon) - radians(p.lon)) / 2), 2)
         ))) AS distance_m
  FROM p JOIN mid ON p.uid = mid.uid WHERE mid.lat IS NOT NULL
)
"""


# ------------------------------------------------------------- row operators

def repair_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web-log rows with ids cut before the first comma; empty ids dropped."""
    return lg.repair_user_ids(_logs(spark, data_dir))


REPAIR_USER_IDS_SQL = f"""
SELECT * REPLACE (split_part(imsi, ',', 1) AS imsi) FROM web_logs
WHERE length(split_part(imsi, ',', 1)) > 0
"""


def mask_invalid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible coordinates blanked out, each on its own; all rows kept."""
    return lg.mask_invalid_coordinates(_logs(spark, data_dir)).select("ttime", "imsi", "bs", "lon", "lat")


MASK_INVALID_COORDINATES_SQL = """
SELECT ttime, imsi, bs,
       CASE WHEN lon BETWEEN -180 AND 180 THEN lon END AS lon,
       CASE WHEN lat BETWEEN -90 AND 90 THEN lat END AS lat
FROM web_logs
"""


def filter_web_logs_to_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web-log rows inside the city box, edges included."""
    return lg.filter_bbox(_logs(spark, data_dir))


FILTER_WEB_LOGS_TO_BOX_SQL = """
SELECT * FROM web_logs WHERE lon BETWEEN 120 AND 120.5 AND lat BETWEEN 30 AND 30.5
"""


def web_logs_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight-1 points of rows with an id and both coordinates."""
    return lg.logs_to_points(_logs(spark, data_dir))


WEB_LOGS_TO_POINTS_SQL = """
SELECT imsi AS uid, lat, lon, 1.0::DOUBLE AS weight FROM web_logs
WHERE imsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
"""


def cell_position_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base stations reported at more than one valid position."""
    return lg.cell_position_conflicts(_logs(spark, data_dir))


CELL_POSITION_CONFLICTS_SQL = """
SELECT bs, count(DISTINCT (lon, lat)) AS n_positions, count(*) AS n_rows FROM web_logs
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
GROUP BY bs HAVING count(DISTINCT (lon, lat)) >= 2
"""


# ------------------------------------------------------------------- geometry

def unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-sphere vectors of valid web-log points."""
    return geo.with_unit_vectors(lg.valid_points(_logs(spark, data_dir))).select("uid", "lat", "lon", "x", "y", "z")


UNIT_VECTORS_SQL = _VALID_POINTS_SQL + "SELECT uid, lat, lon, x, y, z FROM v"


def midpoint_spherical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre of gravity on the sphere of each subscriber's valid points."""
    return geo.midpoint_spherical(lg.valid_points(_logs(spark, data_dir)))


MIDPOINT_SPHERICAL_SQL = _VALID_POINTS_SQL + "SELECT uid, lat, lon FROM mid"


def midpoint_planar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latitude and date-line-safe mean longitude of each subscriber's points."""
    return geo.midpoint_planar(lg.valid_points(_logs(spark, data_dir)))


MIDPOINT_PLANAR_SQL = _VALID_POINTS_SQL + """
, w AS (
  SELECT p.uid, p.lat, mid.lon AS m,
         CASE WHEN p.lon - mid.lon > 180 THEN p.lon - mid.lon - 360
              WHEN p.lon - mid.lon < -180 THEN p.lon - mid.lon + 360
              ELSE p.lon - mid.lon END AS rel
  FROM p JOIN (SELECT uid, degrees(atan2(sy, sx)) AS lon FROM s) mid ON p.uid = mid.uid
), a AS (
  SELECT uid, avg(lat) AS lat, any_value(m) + avg(rel) AS lon FROM w GROUP BY uid
)
SELECT uid, lat, CASE WHEN lon > 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END AS lon FROM a
"""


def radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-mean-square distance of each subscriber's valid points from their midpoint."""
    return geo.radius_of_gyration(lg.valid_points(_logs(spark, data_dir)))


RADIUS_OF_GYRATION_SQL = _VALID_POINTS_SQL + """
SELECT s.uid, r.radius_m FROM s LEFT JOIN (
  SELECT uid, sqrt(avg(distance_m * distance_m)) AS radius_m FROM d GROUP BY uid
) r ON s.uid = r.uid
"""


def attach_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point with its subscriber's midpoint and the distance to it."""
    return geo.attach_midpoint(lg.valid_points(_logs(spark, data_dir)))


ATTACH_MIDPOINT_SQL = _VALID_POINTS_SQL + "SELECT uid, lat, lon, mid_lat, mid_lon, distance_m FROM d"


# ------------------------------------------------------------------- profiles

_PROFILE_COLUMNS = """
       count(*) AS n_records,
       min(CASE WHEN lon BETWEEN -180 AND 180 THEN lon END) AS lon_min,
       max(CASE WHEN lon BETWEEN -180 AND 180 THEN lon END) AS lon_max,
       min(CASE WHEN lat BETWEEN -90 AND 90 THEN lat END) AS lat_min,
       max(CASE WHEN lat BETWEEN -90 AND 90 THEN lat END) AS lat_max,
       count(DISTINCT imsi) AS n_users,
       count(DISTINCT bs) AS n_cells
"""


def profile_web_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, coordinate extent, subscribers and base stations of the typed logs."""
    return pf.profile_web_logs(_logs(spark, data_dir))


PROFILE_WEB_LOGS_SQL = f"SELECT {_PROFILE_COLUMNS} FROM web_logs"


def approx_profile_web_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web-log profile with sketch-based distinct counts (1% relative error)."""
    return pf.profile_web_logs(_logs(spark, data_dir), approximate=True)


# ---------------------------------------------------------------- raw lines

_DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_LINES_SQL = f"""
WITH sp AS (SELECT value, string_split(value, chr(9)) AS f FROM log_lines),
ok AS (
  SELECT * FROM sp
  WHERE len(f) >= 27 AND regexp_full_match(f[1], '{_DECIMAL_RE}')
    AND regexp_full_match(f[26], '{_DECIMAL_RE}') AND regexp_full_match(f[27], '{_DECIMAL_RE}')
)
"""


def _typed_sql(i: int, name: str, kind: str) -> str:
    field = f"f[{i + 1}]"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({field}, '{_DECIMAL_RE}') THEN TRY_CAST({field} AS DOUBLE) END AS {name}"
    if kind in ("bigint", "int"):
        target = "BIGINT" if kind == "bigint" else "INTEGER"
        return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS {target}) END AS {name}"
    return f"NULLIF({field}, '') AS {name}"


def _kind(dtype) -> str:
    return {"DoubleType": "double", "LongType": "bigint", "IntegerType": "int"}.get(type(dtype).__name__, "string")


def count_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the raw dump, blank and malformed ones included."""
    return pf.count_lines(_lines(spark, data_dir))


COUNT_LOG_LINES_SQL = "SELECT count(*) AS n_lines FROM log_lines"


def parse_web_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed raw lines as the 27 typed web-log columns."""
    return rd.parse_web_log_lines(_lines(spark, data_dir)).rows


PARSE_WEB_LOG_LINES_SQL = _LINES_SQL + "SELECT " + ",\n       ".join(
    _typed_sql(i, name, _kind(dtype)) for i, (name, dtype) in enumerate(schemas.WEB_LOG_FIELDS)
) + "\nFROM ok"


def web_log_lines_to_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement rows from raw lines, keyed by repaired id and station-with-position text."""
    return rd.web_log_lines_to_movement(_lines(spark, data_dir)).rows


WEB_LOG_LINES_TO_MOVEMENT_SQL = _LINES_SQL + """
SELECT split_part(f[4], ',', 1) AS uid, f[1]::DOUBLE AS time, f[3] || ',' || f[26] || ',' || f[27] AS location
FROM ok WHERE length(split_part(f[4], ',', 1)) > 0
"""


def filter_log_lines_to_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed raw lines inside the city box, unchanged."""
    return cl.lines_in_box(_lines(spark, data_dir)).rows


FILTER_LOG_LINES_TO_BOX_SQL = _LINES_SQL + """
SELECT value FROM ok
WHERE f[26]::DOUBLE BETWEEN 120 AND 120.5 AND f[27]::DOUBLE BETWEEN 30 AND 30.5
"""


def sample_city_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of the city's well-observed subscribers, written as text by the sampling
    job and read back."""
    out = new_run_dir(spark, "city-sample")
    jobs.sample_city_users(_lines(spark, data_dir), out)
    return rd.read_movement_json(spark, out)


SAMPLE_CITY_USERS_SQL = _LINES_SQL + """
, m AS (
  SELECT split_part(f[4], ',', 1) AS uid, f[1]::DOUBLE AS time, concat_ws(',', f[3], f[26], f[27]) AS location FROM ok
  WHERE f[26]::DOUBLE BETWEEN 120 AND 120.5 AND f[27]::DOUBLE BETWEEN 30 AND 30.5 AND split_part(f[4], ',', 1) <> ''
), d AS (
  SELECT uid, floor(time / 86400) AS day, count(*) AS n, count(DISTINCT floor(time / 1800)) AS slots FROM m GROUP BY uid, day
), a AS (
  SELECT uid FROM d GROUP BY uid HAVING count(*) >= 10.5 AND sum(n) // count(*) >= 5 AND sum(slots) // count(*) >= 6
)
SELECT * FROM m WHERE uid IN (SELECT uid FROM a)
  AND uid IN (SELECT uid FROM m GROUP BY uid HAVING count(DISTINCT location) >= 2)
  AND uid IN (SELECT uid FROM m WHERE (floor(time / 3600)::BIGINT + 8) % 24 IN (22, 23, 0, 1, 2, 3, 4, 5, 6, 7))
"""


def profile_web_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, coordinate extent, users and stations of the well-formed raw lines."""
    return pf.profile_web_log_lines(_lines(spark, data_dir))


PROFILE_WEB_LOG_LINES_SQL = _LINES_SQL + """
, t AS (SELECT f[26]::DOUBLE AS lon, f[27]::DOUBLE AS lat, f[4] AS imsi, f[3] AS bs FROM ok)
SELECT """ + _PROFILE_COLUMNS + " FROM t"


def gyration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radius of gyration per subscriber straight from raw lines, every line a point."""
    return geo.radius_of_gyration(rd.web_log_lines_to_points(_lines(spark, data_dir)).rows)


GYRATION_REPORT_SQL = _LINES_SQL + """
, p AS (SELECT f[4] AS uid, f[27]::DOUBLE AS lat, f[26]::DOUBLE AS lon FROM ok),
v AS (
  SELECT uid, lat, lon, cos(radians(lat)) * cos(radians(lon)) AS x,
         cos(radians(lat)) * sin(radians(lon)) AS y, sin(radians(lat)) AS z FROM p
), s AS (SELECT uid, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz FROM v GROUP BY uid),
mid AS (
  SELECT uid,
         CASE WHEN NOT (sx = 0 AND sy = 0 AND sz = 0) THEN degrees(atan2(sz, sqrt(sx * sx + sy * sy))) END AS lat,
         CASE WHEN NOT (sx = 0 AND sy = 0 AND sz = 0) THEN degrees(atan2(sy, sx)) END AS lon
  FROM s
), d AS (
  SELECT p.uid, 2 * 6378137.0 * asin(sqrt(least(1.0,
           pow(sin((radians(mid.lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(mid.lat)) * pow(sin((radians(mid.lon) - radians(p.lon)) / 2), 2)
         ))) AS dist
  FROM p JOIN mid ON p.uid = mid.uid
)
SELECT uid, sqrt(avg(dist * dist)) AS radius_m FROM d GROUP BY uid
"""


def split_logs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with a readable time, labelled ``SET<MMdd>`` by local day (UTC+8)."""
    return cl.lines_by_day(_lines(spark, data_dir), TZ_OFFSET).rows


SPLIT_LOGS_BY_DAY_SQL = f"""
WITH t AS (
  SELECT value, split_part(value, chr(9), 1) AS first FROM log_lines
)
SELECT 'SET' || strftime(make_timestamp((round(first::DOUBLE * 1000)::BIGINT + 8 * 3600 * 1000) * 1000), '%m%d') AS day, value
FROM t WHERE regexp_full_match(first, '{_DECIMAL_RE}')
"""


# ------------------------------------------------------------------- homes, tidy

def web_log_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home base station of each repaired subscriber (UTC+8)."""
    movement = lg.repair_user_ids(_logs(spark, data_dir)).select(
        F.col("imsi").alias("uid"), F.col("ttime").alias("time"), F.col("bs").alias("location")
    )
    return hm.detect_home(movement, TZ_OFFSET)


WEB_LOG_HOMES_SQL = """
WITH movement AS (
  SELECT split_part(imsi, ',', 1) AS uid, ttime AS time, bs AS location FROM web_logs
  WHERE length(split_part(imsi, ',', 1)) > 0
), v AS (
  SELECT DISTINCT uid, location, floor(time / 3600)::BIGINT AS hour,
         ((floor(time / 3600)::BIGINT + 8) % 24)::INTEGER AS hod
  FROM movement
), sc AS (
  SELECT uid, location, sum(exp(-((hod - 3) * (hod - 3)) / 32.0)) AS score
  FROM v WHERE hod IN (22, 23, 0, 1, 2, 3, 4, 5, 6, 7) GROUP BY uid, location
), rk AS (
  SELECT *, sum(score) OVER (PARTITION BY uid) AS total,
         row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, location) AS k
  FROM sc
)
SELECT uid, location AS home, score / total AS prob FROM rk WHERE k = 1
"""


def tidy_web_logs(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Raw lines to cleansed, pseudonymised, sorted ``uid, time, location`` rows."""
    return cl.tidy_web_log_lines(_lines(spark, data_dir), salt).movement


def city_workflow(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Raw lines inside the city box, tidied and pseudonymised as one plan."""
    return cl.city_workflow(_lines(spark, data_dir), salt).movement


def city_flow_report(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Six-hour flows made by at least five subscribers over the box-filtered,
    tidied and pseudonymised web logs: raw text to flows in one plan."""
    return fl.flow_report(cl.city_workflow(_lines(spark, data_dir), salt).movement, 21600, 5, "users")


def web_log_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of each repaired subscriber at each base station, split at
    silences of six hours or more (``uid, start_time, end_time, location``
    with the station id as text)."""
    return tj.stays(lg.logs_to_movement(lg.repair_user_ids(_logs(spark, data_dir))), 21600)


WEB_LOG_STAYS_SQL = """
WITH movement AS (
  SELECT split_part(imsi, ',', 1) AS uid, ttime AS time, CAST(bs AS VARCHAR) AS location FROM web_logs
  WHERE length(split_part(imsi, ',', 1)) > 0
), o AS (
  SELECT uid, time, location,
         lag(time) OVER (PARTITION BY uid ORDER BY time, location) AS pt,
         lag(location) OVER (PARTITION BY uid ORDER BY time, location) AS pl
  FROM movement
), g AS (
  SELECT *, sum(CASE WHEN pt IS NULL OR pl <> location OR time - pt >= 21600 THEN 1 ELSE 0 END)
            OVER (PARTITION BY uid ORDER BY time, location ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT uid, min(time) AS start_time, max(time) AS end_time, min(location) AS location FROM g GROUP BY uid, sid
"""


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each base station stood and when; a return to an old position is a new period."""
    return stations.position_history(_logs(spark, data_dir))


_PLACED_SQL = "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"

STATION_POSITION_HISTORY_SQL = f"""
WITH r AS (
  SELECT bs, ttime, lon, lat, row_number() OVER w AS k,
         coalesce(lon <> lag(lon) OVER w OR lat <> lag(lat) OVER w, true) AS opens
  FROM web_logs WHERE {_PLACED_SQL} WINDOW w AS (PARTITION BY bs ORDER BY ttime, lon, lat)
), s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY bs ORDER BY k) AS period FROM r)
SELECT bs, min(ttime) AS first_time, max(ttime) AS last_time, any_value(lon) AS lon, any_value(lat) AS lat, count(*) AS n_rows
FROM s GROUP BY bs, period
"""


def daily_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres each subscriber travels per local day, without station ping-pong."""
    return stations.daily_travel(_logs(spark, data_dir), TZ_OFFSET)


DAILY_TRAVEL_SQL = f"""
WITH c AS (
  SELECT split_part(imsi, ',', 1) AS uid, floor(ttime / 1800)::BIGINT AS slot, lat, lon, count(*) AS n
  FROM web_logs WHERE {_PLACED_SQL} GROUP BY ALL
), s AS (
  SELECT *, floor((slot + 16) / 48.0)::BIGINT AS day FROM c WHERE uid <> ''
  QUALIFY row_number() OVER (PARTITION BY uid, slot ORDER BY n DESC, lat, lon) = 1
), d AS (
  SELECT uid, day, radians(lat) AS lat, radians(lon) AS lon, radians(lag(lat) OVER w) AS lat0, radians(lag(lon) OVER w) AS lon0
  FROM s WINDOW w AS (PARTITION BY uid, day ORDER BY slot)
)
SELECT uid, day, count(*) AS n_slots,
       coalesce(sum(2 * 6378137.0 * asin(sqrt(least(1.0, pow(sin((lat - lat0) / 2), 2) + cos(lat0) * cos(lat) * pow(sin((lon - lon0) / 2), 2)))))
                FILTER (lat0 IS NOT NULL), 0) AS distance_m
FROM d GROUP BY uid, day
"""
