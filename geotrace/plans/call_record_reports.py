"""Reports over the raw ``call_records`` table (``uid, local_time, site``).

Call records are read as: uid verbatim; time = ``local_time`` when it is
exactly ``yyyy-MM-dd HH:mm:ss`` and a real date-time, read as UTC epoch
seconds; location = site.  Other rows and rows without a site are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrace.operators import flows as fl
from geotrace.operators import home as hm
from geotrace.operators import profile as pf
from geotrace.operators import quality as qa
from geotrace.operators import trajectory as tj
from geotrace.plans import cleansing as cl
from geotrace.plans.tables import CALL_RECORDS, load
from geotrace.sources import readers as rd


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CALL_RECORDS).select("uid", "local_time", "site")


def _movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.parse_call_records(_records(spark, data_dir)).rows


_READ_SQL = """
WITH movement AS (
  SELECT uid, epoch(try_strptime(local_time, '%Y-%m-%d %H:%M:%S'))::DOUBLE AS time, site AS location
  FROM call_records
  WHERE regexp_full_match(local_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(local_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND site IS NOT NULL
)
"""


def parse_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable call records as ``uid, time, location``."""
    return _movement(spark, data_dir)


PARSE_CALL_RECORDS_SQL = _READ_SQL + "SELECT uid, time, location FROM movement"


def profile_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, callers, sites, unreadable rows and the period covered."""
    return pf.profile_call_records(_records(spark, data_dir))


PROFILE_CALL_RECORDS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(local_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN epoch(try_strptime(local_time, '%Y-%m-%d %H:%M:%S'))::DOUBLE END AS time
  FROM call_records
)
SELECT count(*) AS n_records, count(DISTINCT uid) AS n_users, count(DISTINCT site) AS n_sites,
       count(*) FILTER (WHERE time IS NULL OR site IS NULL) AS n_bad,
       min(time) AS first_time, max(time) AS last_time
FROM t
"""


def call_record_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-hour flows between sites made by at least five callers."""
    return fl.flow_report(_movement(spark, data_dir), 21600, 5, "users")


CALL_RECORD_FLOWS_SQL = _READ_SQL + """
, r AS (SELECT uid, floor(time / 21600)::BIGINT AS bucket, time, location FROM movement),
t AS (
  SELECT uid, bucket, location AS destination,
         lag(location) OVER (PARTITION BY uid, bucket ORDER BY time, location) AS origin
  FROM r
)
SELECT bucket, origin, destination, count(DISTINCT uid) AS n_users, count(*) AS n_trips
FROM t WHERE origin IS NOT NULL AND origin <> destination
GROUP BY bucket, origin, destination HAVING count(DISTINCT uid) >= 5
"""


def call_record_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of each caller at each site, split at six-hour silences."""
    return tj.stays(_movement(spark, data_dir), 21600)


CALL_RECORD_STAYS_SQL = _READ_SQL + """
, o AS (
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


def call_record_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home site of each caller, night judged in UTC."""
    return hm.detect_home(_movement(spark, data_dir), tz_offset=0)


CALL_RECORD_HOMES_SQL = _READ_SQL + """
, v AS (
  SELECT DISTINCT uid, location, floor(time / 3600)::BIGINT AS hour,
         (floor(time / 3600)::BIGINT % 24)::INTEGER AS hod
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

_DAILY_SQL = _READ_SQL + """
, d AS (
  SELECT uid, floor(time / 86400)::BIGINT AS day, count(*) AS n_obs,
         count(DISTINCT floor(time / {slot})::BIGINT) AS n_slots
  FROM movement GROUP BY uid, day
)
"""


def keep_dense_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller rows on days with at least six half-hour slots and five records."""
    return qa.keep_dense_days(_movement(spark, data_dir), 6, 5, 1800)


KEEP_DENSE_DAYS_SQL = _DAILY_SQL.replace("{slot}", "1800") + """
SELECT m.uid, m.time, m.location FROM movement m
JOIN d ON m.uid = d.uid AND floor(m.time / 86400)::BIGINT = d.day
WHERE d.n_slots >= 6 AND d.n_obs >= 5
"""


def keep_dense_days_three_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller rows on days with at least six three-hour slots and five records."""
    return qa.keep_dense_days(_movement(spark, data_dir), 6, 5, 10800)


KEEP_DENSE_DAYS_THREE_HOUR_SQL = _DAILY_SQL.replace("{slot}", "10800") + """
SELECT m.uid, m.time, m.location FROM movement m
JOIN d ON m.uid = d.uid AND floor(m.time / 86400)::BIGINT = d.day
WHERE d.n_slots >= 6 AND d.n_obs >= 5
"""


def dense_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of caller-days passing the slot rule, the record rule and both."""
    return qa.dense_day_share(_movement(spark, data_dir))


DENSE_DAY_SHARE_SQL = _DAILY_SQL.replace("{slot}", "1800") + """
SELECT count(*) AS n_user_days,
       count(*) FILTER (WHERE n_slots >= 6) / count(*) AS share_slots,
       count(*) FILTER (WHERE n_obs >= 5) / count(*) AS share_obs,
       count(*) FILTER (WHERE n_slots >= 6 AND n_obs >= 5) / count(*) AS share_both
FROM d
"""


def keep_full_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller rows in Monday-based weeks with all seven days active."""
    return qa.keep_full_weeks(_movement(spark, data_dir))


KEEP_FULL_WEEKS_SQL = _READ_SQL + """
, w AS (
  SELECT uid, floor((floor(time / 86400) + 3) / 7)::BIGINT AS week
  FROM movement GROUP BY uid, week HAVING count(DISTINCT floor(time / 86400)) >= 7
)
SELECT m.uid, m.time, m.location FROM movement m
JOIN w ON m.uid = w.uid AND floor((floor(m.time / 86400) + 3) / 7)::BIGINT = w.week
"""


def tidy_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw call records to cleansed rows with home anchors, ids kept, sorted."""
    return cl.tidy_call_records(_records(spark, data_dir)).movement


def tidy_call_record_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-hour flows made by at least five callers over the cleansed call
    records (quality users, smoothed, de-duplicated, with home anchors)."""
    return fl.flow_report(cl.tidy_call_records(_records(spark, data_dir)).movement, 21600, 5, "users")
