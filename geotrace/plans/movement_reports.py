"""Reports over the ``movement`` table (``uid, time, location``).

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame.  Where the result is fully determined, a DuckDB SQL
statement that computes the same rows sits beside the function; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrace.operators import flows as fl
from geotrace.operators import home as hm
from geotrace.operators import presence as pr
from geotrace.operators import privacy
from geotrace.operators import pseudonyms as ps
from geotrace.operators import quality as qa
from geotrace.operators import regions
from geotrace.operators import timeops
from geotrace.operators import trajectory as tj
from geotrace.plans import cleansing as cl
from geotrace.plans.tables import MOVEMENT, load
from geotrace.sources import sinks

TZ_OFFSET = 8
DEFAULT_SALT = "geotrace"


def _movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, MOVEMENT).select("uid", "time", "location")


# ---------------------------------------------------------------- time buckets

def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its half-hour slot, UTC day, hour, local hour of day and
    local day at UTC+8, and hourly flow bucket."""
    return timeops.with_time_buckets(_movement(spark, data_dir), TZ_OFFSET, 3600)


TIME_BUCKETS_SQL = """
SELECT uid, time, location,
       floor(time / 1800)::BIGINT AS slot,
       floor(time / 86400)::BIGINT AS day,
       floor(time / 3600)::BIGINT AS hour,
       ((floor(time / 3600)::BIGINT + 8) % 24)::INTEGER AS hod,
       floor((floor(time / 3600) + 8) / 24)::BIGINT AS local_day,
       floor(time / 3600)::BIGINT AS bucket
FROM movement
"""


def local_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its wall-clock time at UTC+8 as ``yyyy-MM-dd HH:mm:ss``."""
    return timeops.with_local_time(_movement(spark, data_dir), TZ_OFFSET)


LOCAL_TIME_LABELS_SQL = """
SELECT uid, time, location,
       strftime(make_timestamp((floor(time)::BIGINT + 8 * 3600) * 1000000), '%Y-%m-%d %H:%M:%S') AS local_time
FROM movement
"""


def export_movement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``uid,time,location`` text lines with three-decimal times, ordered by user
    id as text, then time, then location."""
    m = cl.sort_movement(_movement(spark, data_dir))
    return sinks.movement_lines(m)


EXPORT_MOVEMENT_LINES_SQL = """
SELECT uid || ',' || printf('%.3f', time) || ',' || location AS value FROM movement
"""


# ----------------------------------------------------------------------- flows

_TRIPS_SQL = """
WITH r AS (
  SELECT uid, floor(time / {interval})::BIGINT AS bucket, time, location FROM movement
), t AS (
  SELECT uid, bucket, location AS destination,
         lag(location) OVER (PARTITION BY uid, bucket ORDER BY time, location) AS origin
  FROM r
)
"""


def _flows_sql(interval: int, having: str = "") -> str:
    return _TRIPS_SQL.format(interval=interval) + f"""
SELECT bucket, origin, destination, count(DISTINCT uid) AS n_users, count(*) AS n_trips
FROM t WHERE origin IS NOT NULL AND origin <> destination
GROUP BY bucket, origin, destination {having}
"""


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location changes of each user inside hourly buckets."""
    return fl.transitions(_movement(spark, data_dir), 3600)


TRANSITIONS_SQL = _TRIPS_SQL.format(interval=3600) + """
SELECT uid, bucket, origin, destination FROM t
WHERE origin IS NOT NULL AND origin <> destination
"""


def flow_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and distinct users per hourly bucket and directed location pair."""
    return fl.flow_counts(_movement(spark, data_dir), 3600)


FLOW_COUNTS_HOURLY_SQL = _flows_sql(3600)


def flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-hour flows made by at least five distinct users, sorted."""
    return fl.flow_report(_movement(spark, data_dir), 21600, 5, "users")


FLOW_REPORT_SQL = _flows_sql(21600, "HAVING count(DISTINCT uid) >= 5")


def flow_report_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-hour flows with at least five trips (thresholded on trips, not users)."""
    return fl.flow_report(_movement(spark, data_dir), 21600, 5, "trips")


FLOW_REPORT_BY_TRIPS_SQL = _flows_sql(21600, "HAVING count(*) >= 5")


def nodal_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations grouped around the centres that their main flows lead to."""
    return regions.nodal_regions(_movement(spark, data_dir))


NODAL_REGIONS_SQL = _TRIPS_SQL.format(interval=21600).replace("WITH", "WITH RECURSIVE", 1) + """
, e AS (
  SELECT origin, destination, count(*) AS n FROM t WHERE origin IS NOT NULL AND origin <> destination GROUP BY ALL
), i AS (
  SELECT l.location, coalesce(sum(n), 0)::BIGINT AS inflow
  FROM (SELECT DISTINCT location FROM movement) l LEFT JOIN e ON e.destination = l.location GROUP BY l.location
), m AS (
  SELECT origin, destination, inflow FROM e JOIN i ON i.location = e.destination
  QUALIFY row_number() OVER (PARTITION BY origin ORDER BY n DESC, inflow DESC, destination) = 1
), p AS (
  SELECT i.location, i.inflow, CASE WHEN m.inflow > i.inflow THEN destination END AS parent
  FROM i LEFT JOIN m ON m.origin = i.location
), c AS (
  SELECT location, location AS centre FROM p WHERE parent IS NULL
  UNION ALL SELECT p.location, c.centre FROM p JOIN c ON p.parent = c.location
)
SELECT location, parent, centre, inflow FROM p JOIN c USING (location)
"""


# --------------------------------------------------------------------- quality

_DAILY_SQL = """
WITH d AS (
  SELECT uid, floor(time / 86400)::BIGINT AS day, count(*) AS n_obs,
         count(DISTINCT floor(time / 1800)::BIGINT) AS n_slots
  FROM movement GROUP BY uid, day
), u AS (
  SELECT uid, count(*) AS n_days, sum(n_obs) AS n_rows, sum(n_slots) AS n_slot_sum FROM d GROUP BY uid
), l AS (
  SELECT uid, count(DISTINCT location) AS n_locations FROM movement GROUP BY uid
), a AS (
  SELECT u.uid, n_days, (n_rows // n_days)::BIGINT AS obs_per_day,
         (n_slot_sum // n_days)::BIGINT AS slots_per_day, n_locations
  FROM u JOIN l USING (uid)
)
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct half-hour slots per user and UTC day."""
    return qa.daily_activity(_movement(spark, data_dir))


DAILY_ACTIVITY_SQL = _DAILY_SQL + "SELECT uid, day, n_obs, n_slots FROM d"


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days, integer daily averages and distinct locations per user."""
    return qa.user_activity(_movement(spark, data_dir))


USER_ACTIVITY_SQL = _DAILY_SQL + "SELECT uid, n_days, obs_per_day, slots_per_day, n_locations FROM a"


def keep_quality_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of users with at least 1 day, 2 locations, 5 rows and 6 slots per day."""
    return qa.keep_quality_users(_movement(spark, data_dir))


KEEP_QUALITY_USERS_SQL = _DAILY_SQL + """
SELECT uid, time, location FROM movement
WHERE uid IN (SELECT uid FROM a WHERE n_days >= 1 AND n_locations >= 2 AND obs_per_day >= 5 AND slots_per_day >= 6)
"""


def keep_quality_users_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality filter in its observation mode: the slot figure is the observation figure."""
    return qa.keep_quality_users(_movement(spark, data_dir), slot_rule="observations")


KEEP_QUALITY_USERS_AS_CODED_SQL = _DAILY_SQL + """
SELECT uid, time, location FROM movement
WHERE uid IN (SELECT uid FROM a WHERE n_days >= 1 AND n_locations >= 2 AND obs_per_day >= 6)
"""

_SAMPLE_SQL = _DAILY_SQL + """
, s AS (
  SELECT uid, time, location FROM movement
  WHERE uid IN (SELECT uid FROM a WHERE n_days >= 15.75 AND n_locations >= 2 AND obs_per_day >= 5 AND slots_per_day >= 6)
    AND uid IN (SELECT uid FROM movement WHERE (floor(time / 3600)::BIGINT + 8) % 24 IN (22, 23, 0, 1, 2, 3, 4, 5, 6, 7))
)
"""


def sample_quality_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of users seen on 75% of a 21-day period with enough daily activity
    and a night row at UTC+8."""
    return qa.sample_users(_movement(spark, data_dir), period_days=21, min_share=0.75, tz_offset=TZ_OFFSET)


SAMPLE_QUALITY_USERS_SQL = _SAMPLE_SQL + "SELECT * FROM s"


def sampled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users and distinct locations left after the quality sample."""
    return qa.sampled_profile(qa.sample_users(_movement(spark, data_dir), 21, 0.75, TZ_OFFSET))


SAMPLED_PROFILE_SQL = _SAMPLE_SQL + """
SELECT count(*) AS n_records, count(DISTINCT uid) AS n_users, count(DISTINCT location) AS n_locations FROM s
"""


# ------------------------------------------------------------------ trajectory

def reidentification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users their one, two or three most visited places would single out."""
    return privacy.reidentification_report(_movement(spark, data_dir))


def location_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each user's rows at each location."""
    return tj.location_share(_movement(spark, data_dir))


REIDENTIFICATION_REPORT_SQL = """
WITH c AS (
  SELECT uid, location, row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, location) AS k FROM movement GROUP BY uid, location
), s AS (
  SELECT top_n, uid, list(location ORDER BY location) AS places
  FROM c JOIN (SELECT unnest([1, 2, 3]) AS top_n) ON k <= top_n GROUP BY top_n, uid HAVING count(*) = top_n
), g AS (SELECT top_n, places, count(*) AS n FROM s GROUP BY top_n, places)
SELECT t.top_n, coalesce(sum(n), 0)::BIGINT AS n_users, coalesce(sum(n) FILTER (n = 1), 0)::BIGINT AS n_unique,
       coalesce(sum(n) FILTER (n < 5), 0)::BIGINT AS n_small
FROM (SELECT unnest([1, 2, 3]) AS top_n) t LEFT JOIN g USING (top_n) GROUP BY t.top_n
"""

LOCATION_SHARE_SQL = """
SELECT uid, location, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY uid) AS share
FROM movement GROUP BY uid, location
"""

_SWITCH_SQL = """
WITH c AS (SELECT uid, location, count(*) AS n FROM movement GROUP BY uid, location),
r AS (
  SELECT m.uid, floor(m.time / 1800)::BIGINT AS slot, m.time, m.location, c.n
  FROM movement m JOIN c ON m.uid = c.uid AND m.location = c.location
),
s AS (
  SELECT uid, slot, time, location, n,
         lag(location) OVER (PARTITION BY uid, slot ORDER BY time, location) AS p,
         lag(n) OVER (PARTITION BY uid, slot ORDER BY time, location) AS pn
  FROM r
),
sw AS (
  SELECT uid, slot,
         CASE WHEN {p_minor} THEN p ELSE location END AS minor,
         CASE WHEN {p_minor} THEN location ELSE p END AS major,
         CASE WHEN {p_minor} THEN n ELSE pn END AS major_n
  FROM s WHERE p IS NOT NULL AND p <> location
),
pr AS (
  SELECT uid, slot, minor, major, major_n, count(*) AS n FROM sw
  GROUP BY uid, slot, minor, major, major_n HAVING count(*) >= 3
),
ru AS (
  SELECT uid, slot, minor, major FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, slot, minor ORDER BY n DESC, major_n DESC, major) AS k FROM pr
  ) WHERE k = 1
),
nl AS (
  SELECT s.uid, s.slot, s.time, s.location AS original_location, coalesce(ru.major, s.location) AS location
  FROM s LEFT JOIN ru ON s.uid = ru.uid AND s.slot = ru.slot AND s.location = ru.minor
)
"""
_P_MINOR = "pn <= n"
_P_MINOR_MERGED = "(CASE WHEN pn = n THEN p > location ELSE pn < n END)"


def oscillating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location pairs a user switches between at least three times in one half-hour slot."""
    return tj.oscillating_pairs(_movement(spark, data_dir))


OSCILLATING_PAIRS_SQL = _SWITCH_SQL.format(p_minor=_P_MINOR) + "SELECT uid, slot, minor, major, n FROM pr"


def oscillating_pairs_merged_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oscillating pairs with equally common locations counted as one pair."""
    return tj.oscillating_pairs(_movement(spark, data_dir), merge_ties=True)


OSCILLATING_PAIRS_MERGED_TIES_SQL = _SWITCH_SQL.format(p_minor=_P_MINOR_MERGED) + "SELECT uid, slot, minor, major, n FROM pr"


def smooth_oscillation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row relabelled to the commoner location of its slot's ping-pong pair."""
    return tj.smooth_oscillation(_movement(spark, data_dir))


SMOOTH_OSCILLATION_SQL = _SWITCH_SQL.format(p_minor=_P_MINOR) + "SELECT uid, time, location, original_location FROM nl"


def smooth_and_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ping-pong relabelling, then removal of same-label repeats in each slot."""
    return tj.smooth_and_drop_repeats(_movement(spark, data_dir))


SMOOTH_AND_DROP_REPEATS_SQL = _SWITCH_SQL.format(p_minor=_P_MINOR) + """
SELECT uid, time, location FROM (
  SELECT *, lag(location) OVER (PARTITION BY uid, slot ORDER BY time, original_location) AS prev FROM nl
) WHERE prev IS NULL OR prev <> location
"""


def drop_repeats_in_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row of each same-location run, restarting in every half-hour slot."""
    return tj.drop_repeats_in_slot(_movement(spark, data_dir))


DROP_REPEATS_IN_SLOT_SQL = """
SELECT uid, time, location FROM (
  SELECT *, lag(location) OVER (PARTITION BY uid, floor(time / 1800) ORDER BY time, location) AS prev FROM movement
) WHERE prev IS NULL OR prev <> location
"""


def drop_repeats_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats removed inside 60-second windows that each start at a data row."""
    return tj.drop_repeats_anchored(_movement(spark, data_dir), 60)


DROP_REPEATS_ANCHORED_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT uid, time FROM movement
), nx AS (
  SELECT uid, time,
         min(time) OVER (PARTITION BY uid ORDER BY time RANGE BETWEEN 60 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
  FROM t
), starts(uid, s) AS (
  SELECT uid, min(time) FROM movement GROUP BY uid
  UNION ALL
  SELECT nx.uid, nx.nxt FROM starts JOIN nx ON starts.uid = nx.uid AND starts.s = nx.time
  WHERE nx.nxt IS NOT NULL
), o AS (
  SELECT uid, time, location,
         lag(time) OVER (PARTITION BY uid ORDER BY time, location) AS pt,
         lag(location) OVER (PARTITION BY uid ORDER BY time, location) AS pl
  FROM movement
)
SELECT o.uid, o.time, o.location FROM o LEFT JOIN starts ON o.uid = starts.uid AND o.time = starts.s
WHERE (starts.s IS NOT NULL AND (o.pt IS NULL OR o.pt <> o.time)) OR o.pl IS NULL OR o.pl <> o.location
"""

_STAYS_SQL = """
WITH o AS (
  SELECT uid, time, location,
         lag(time) OVER (PARTITION BY uid ORDER BY time, location) AS pt,
         lag(location) OVER (PARTITION BY uid ORDER BY time, location) AS pl
  FROM movement
), f AS (
  SELECT *, CASE WHEN pt IS NULL OR pl <> location OR time - pt >= 21600 THEN 1 ELSE 0 END AS b FROM o
), g AS (
  SELECT *, sum(b) OVER (PARTITION BY uid ORDER BY time, location ROWS UNBOUNDED PRECEDING) AS sid FROM f
), st AS (
  SELECT uid, sid, min(time) AS start_time, max(time) AS end_time, min(location) AS location,
         max(sid) OVER (PARTITION BY uid) AS last_sid
  FROM g GROUP BY uid, sid
)
"""


def stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-location runs of each user, split at silences of six hours or more."""
    return tj.stays(_movement(spark, data_dir), 21600)


STAYS_SQL = _STAYS_SQL + "SELECT uid, start_time, end_time, location FROM st"


def stays_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays without each user's final stay (the compatibility mode of ``stays``)."""
    return tj.stays(_movement(spark, data_dir), 21600, keep_last=False)


STAYS_AS_CODED_SQL = _STAYS_SQL + "SELECT uid, start_time, end_time, location FROM st WHERE sid < last_sid"


def dwell_time_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stay time, stays and distinct users per location (stays split at
    six-hour silences)."""
    return tj.dwell_time_per_location(tj.stays(_movement(spark, data_dir), 21600))


DWELL_TIME_PER_LOCATION_SQL = _STAYS_SQL + """
SELECT location, count(*) AS n_stays, count(DISTINCT uid) AS n_users, sum(end_time - start_time) AS dwell_seconds
FROM st GROUP BY location
"""


def hourly_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users at each location in each hour, hours inside a stay without rows included."""
    return pr.hourly_presence(tj.stays(_movement(spark, data_dir), 21600))


HOURLY_PRESENCE_SQL = _STAYS_SQL + """
SELECT location, hour, count(DISTINCT uid) AS n_users
FROM (SELECT uid, location, unnest(range(floor(start_time / 3600)::BIGINT, floor(end_time / 3600)::BIGINT + 1)) AS hour FROM st)
GROUP BY location, hour
"""


# ------------------------------------------------------------------------ home

_NIGHT_SQL = """
WITH v AS (
  SELECT DISTINCT uid, location, floor(time / 3600)::BIGINT AS hour,
         ((floor(time / 3600)::BIGINT + 8) % 24)::INTEGER AS hod
  FROM movement
), nv AS (
  SELECT *, CASE WHEN {circular} AND hod >= 22 THEN hod - 24 ELSE hod END AS h
  FROM v WHERE hod IN (22, 23, 0, 1, 2, 3, 4, 5, 6, 7)
), sc AS (
  SELECT uid, location, sum(exp(-((h - 3) * (h - 3)) / 32.0)) AS score,
         sum(h * exp(-((h - 3) * (h - 3)) / 32.0)) AS hw
  FROM nv GROUP BY uid, location
), rk AS (
  SELECT *, sum(score) OVER (PARTITION BY uid) AS total,
         row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, location) AS k
  FROM sc
), homes AS (
  SELECT uid, location AS home, score / total AS prob FROM rk WHERE k = 1
)
"""
_NIGHT = _NIGHT_SQL.format(circular="false")
_NIGHT_CIRCULAR = _NIGHT_SQL.format(circular="true")


def night_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hours each user spent at each location during local night (UTC+8)."""
    return hm.night_visits(_movement(spark, data_dir), TZ_OFFSET)


NIGHT_VISITS_SQL = _NIGHT + "SELECT uid, location, hour, hod FROM nv"


def night_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-weighted night presence per user and location at UTC+8."""
    return hm.night_scores(_movement(spark, data_dir), TZ_OFFSET)


NIGHT_SCORES_SQL = _NIGHT + "SELECT uid, location, score, hw / score AS mean_hour, score / total AS prob FROM rk"


def night_scores_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night presence with 22:00 and 23:00 placed just before midnight."""
    return hm.night_scores(_movement(spark, data_dir), TZ_OFFSET, circular=True)


NIGHT_SCORES_CIRCULAR_SQL = _NIGHT_CIRCULAR + "SELECT uid, location, score, hw / score AS mean_hour, score / total AS prob FROM rk"


def detect_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's home at UTC+8 and its share of the user's night score."""
    return hm.detect_home(_movement(spark, data_dir), TZ_OFFSET)


DETECT_HOME_SQL = _NIGHT + "SELECT uid, home, prob FROM homes"


def detect_home_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home detection with late-evening hours weighted as just before midnight."""
    return hm.detect_home(_movement(spark, data_dir), TZ_OFFSET, circular=True)


DETECT_HOME_CIRCULAR_SQL = _NIGHT_CIRCULAR + "SELECT uid, home, prob FROM homes"


def homes_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users whose home is each location."""
    return hm.homes_per_location(hm.detect_home(_movement(spark, data_dir), TZ_OFFSET))


HOMES_PER_LOCATION_SQL = _NIGHT + "SELECT home AS location, count(*) AS n_users FROM homes GROUP BY home"


def commuting_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by their home and the place of their weekday working hours (UTC+8)."""
    return pr.commuting_matrix(_movement(spark, data_dir), TZ_OFFSET)


COMMUTING_MATRIX_SQL = _NIGHT + """, worked AS (
  SELECT uid, location, count(DISTINCT floor(time / 3600)) AS n_hours FROM movement
  WHERE (floor(time / 3600)::BIGINT + 8) % 24 BETWEEN 9 AND 16 AND (floor((floor(time / 3600) + 8) / 24)::BIGINT + 3) % 7 <= 4
  GROUP BY uid, location
), works AS (
  SELECT uid, location AS work FROM worked
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY n_hours DESC, location) = 1
)
SELECT home, work, count(*) AS n_users FROM homes JOIN works USING (uid) GROUP BY home, work
"""

_ANCHORS_SQL = _NIGHT + """
, days AS (
  SELECT DISTINCT uid, floor((floor(time / 3600) + 8) / 24)::BIGINT AS d FROM movement
), ad AS (
  SELECT uid, d FROM days UNION SELECT uid, d + 1 FROM days
), anchors AS (
  SELECT ad.uid, ((ad.d * 24 + 3 - 8) * 3600)::DOUBLE AS time, homes.home AS location
  FROM ad JOIN homes ON ad.uid = homes.uid
)
"""


def home_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-home rows at 03:00 local on each active local day and the day after."""
    return hm.home_anchors(_movement(spark, data_dir), TZ_OFFSET)


HOME_ANCHORS_SQL = _ANCHORS_SQL + "SELECT uid, time, location FROM anchors"


def add_home_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of users with a home plus their anchor rows; other users dropped."""
    return hm.add_home_states(_movement(spark, data_dir), TZ_OFFSET)


ADD_HOME_STATES_SQL = _ANCHORS_SQL + """
SELECT uid, time, location, false AS anchor FROM movement WHERE uid IN (SELECT uid FROM homes)
UNION ALL
SELECT uid, time, location, true AS anchor FROM anchors
"""


# ------------------------------------------------------- pseudonyms, cleansing

def pseudonymize_users(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Movement with user ids replaced by dense integer codes."""
    return ps.pseudonymize_users(_movement(spark, data_dir), salt)


def pseudonymize_locations(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Movement with locations replaced by dense integer codes (``uid, time, location_code``)."""
    return ps.pseudonymize_locations(_movement(spark, data_dir), salt).movement


def cleanse_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality users' trajectories, smoothed, de-duplicated, with home anchors (UTC+8)."""
    return cl.cleanse(_movement(spark, data_dir), tz_offset=TZ_OFFSET, add_home=True)


def cleanse_movement_no_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality users' trajectories, smoothed and de-duplicated, without home rows."""
    return cl.cleanse(_movement(spark, data_dir), tz_offset=TZ_OFFSET, add_home=False).drop("anchor")
