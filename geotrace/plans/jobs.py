"""Batch jobs: read an input, run a plan, write its files and report counts.

Each job is a function of DataFrames and output paths.  Counts of rows set
aside are gathered with :class:`pyspark.sql.Observation` during the same pass
that writes the output, so reporting them costs no extra scan.  Every writer
replaces what is at its path, so reruns are safe.
"""

from __future__ import annotations

import functools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from geotrace.operators import flows as fl
from geotrace.operators import geo
from geotrace.operators import profile as pf
from geotrace.operators import pseudonyms as ps
from geotrace.operators import quality as qa
from geotrace.plans import cleansing as cl
from geotrace.session import remove_work_tables, work_tables
from geotrace.sources import readers as rd
from geotrace.sources import sinks

log = logging.getLogger("geotrace")


@dataclass
class JobReport:
    """What a job wrote and what it set aside."""

    output: str
    rejected: int = 0
    rows_read: int | None = None
    extra: dict | None = None


def _metrics(obs: Observation) -> tuple[int | None, int]:
    got = obs.get
    return got.get("rows"), int(got.get("rejected") or 0)


def _report(output: str, obs: Observation | None, what: str, **extra) -> JobReport:
    rows, rejected = _metrics(obs) if obs is not None else (None, 0)
    if rejected:
        log.warning("%s: %d %s set aside", output, rejected, what)
    return JobReport(output, rejected, rows, extra or None)


def _leaving_no_tables(job):
    """Deletes the intermediate tables a job wrote (they hold real ids) when it ends
    or fails."""

    @functools.wraps(job)
    def run(rows: DataFrame, *args, **kwargs) -> JobReport:
        before = work_tables()
        try:
            return job(rows, *args, **kwargs)
        finally:
            remove_work_tables(rows.sparkSession, [t for t in work_tables() if t not in before])

    return run


def count_logs(lines: DataFrame) -> int:
    """Counts every line, blank and malformed ones included, and prints ``Total logs: n``."""
    n = pf.count_lines(lines).collect()[0].n_lines
    print(f"Total logs: {n}")
    return n


def filter_lines_to_box(lines: DataFrame, out: str, lon=cl.lg.BOX_LON, lat=cl.lg.BOX_LAT) -> JobReport:
    """Writes the well-formed lines inside the box unchanged; counts malformed lines."""
    obs = Observation("filter_lines_to_box")
    sinks.write_lines(cl.lines_in_box(lines, lon, lat, obs).rows, out)
    return _report(out, obs, "malformed lines")


def split_lines_by_day(lines: DataFrame, out: str, tz_offset_hours: float = 8.0, quarantine: str | None = None) -> JobReport:
    """Writes each line with a readable time under ``out/day=SET<MMdd>/`` and,
    if ``quarantine`` is given, the other lines there."""
    obs = Observation("split_lines_by_day")
    parsed = cl.lines_by_day(lines, tz_offset_hours, observation=obs)
    sinks.write_by_day(parsed.rows, out)
    report = _report(out, obs, "lines without a readable time")
    if quarantine:
        sinks.write_lines(parsed.rejected, quarantine)
    return report


def parse_lines(lines: DataFrame, out: str, quarantine: str | None = None, on_bad: str = "quarantine") -> JobReport:
    """Writes typed rows as Parquet and, if ``quarantine`` is given, malformed
    lines with their text; ``on_bad="fail"`` stops at the first malformed line."""
    obs = Observation("parse_lines")
    parsed = rd.parse_web_log_lines(lines, on_bad=on_bad, observation=obs)
    parsed.rows.write.mode("overwrite").parquet(out)
    report = _report(out, obs, "malformed lines")
    if quarantine and on_bad == "quarantine":
        sinks.write_lines(parsed.rejected, quarantine)
    return report


def parse_call_record_rows(records: DataFrame, out: str, quarantine: str | None = None) -> JobReport:
    """Writes readable call records as Parquet movement and the others aside."""
    obs = Observation("parse_call_records")
    parsed = rd.parse_call_records(records, observation=obs)
    parsed.rows.write.mode("overwrite").parquet(out)
    report = _report(out, obs, "unreadable call records")
    if quarantine:
        parsed.rejected.write.mode("overwrite").parquet(quarantine)
    return report


def profile_lines(lines: DataFrame, out: str) -> JobReport:
    """Writes the five profile lines of a raw dump; counts malformed lines."""
    obs = Observation("profile_lines")
    profile = pf.profile_web_log_lines(lines, obs)
    sinks.write_profile(profile, out)
    return _report(out, obs, "malformed lines")


def profile_logs(logs: DataFrame, out: str, approximate: bool = False) -> JobReport:
    """Writes the five profile lines of typed web logs (exact or sketch-based
    distinct counts)."""
    sinks.write_profile(pf.profile_web_logs(logs, approximate=approximate), out)
    return JobReport(out)


@_leaving_no_tables
def tidy_web_logs(lines: DataFrame, out: str, salt: str) -> JobReport:
    """Writes sorted ``uid,time,location`` lines of cleansed, pseudonymised users,
    and the ``code,bs,lon,lat`` dictionary at ``out + ".bm"``."""
    obs = Observation("tidy_web_logs")
    tidy = cl.tidy_web_log_lines(lines, salt, observation=obs)
    report = _report(out, obs, "malformed lines")
    sinks.write_dictionary(tidy.dictionary, out + ".bm")
    sinks.write_movement(tidy.movement, out)
    return report


@_leaving_no_tables
def city_workflow(lines: DataFrame, out: str, salt: str) -> JobReport:
    """Box filter, then :func:`tidy_web_logs`, in one plan."""
    obs = Observation("city_workflow")
    tidy = cl.city_workflow(lines, salt, observation=obs)
    report = _report(out, obs, "malformed lines")
    sinks.write_dictionary(tidy.dictionary, out + ".bm")
    sinks.write_movement(tidy.movement, out)
    return report


@_leaving_no_tables
def tidy_call_records(records: DataFrame, out: str) -> JobReport:
    """Writes sorted cleansed ``uid,time,location`` lines with home anchors."""
    obs = Observation("tidy_call_records")
    tidy = cl.tidy_call_records(records, observation=obs)
    sinks.write_movement(tidy.movement, out)
    return _report(out, obs, "unreadable call records")


@_leaving_no_tables
def sample_city_users(lines: DataFrame, out: str) -> JobReport:
    """Writes the movement of the city's well-observed subscribers as JSON lines, and
    reports its rows, users and locations and the malformed lines skipped."""
    obs = Observation("sample_city_users")
    sinks.write_movement_json(cl.sample_city_users(lines, observation=obs), out)
    written = qa.sampled_profile(rd.read_movement_json(lines.sparkSession, out)).first().asDict()
    log.info("%s: %s", out, written)
    return _report(out, obs, "malformed lines", **written)


def sample_users(movement: DataFrame, out: str) -> JobReport:
    """Writes the rows of well-observed users as sorted ``uid,time,location`` lines."""
    sinks.write_movement(cl.sort_movement(qa.sample_users(movement)), out)
    return JobReport(out)


def export_movement(movement: DataFrame, out: str) -> JobReport:
    """Writes movement as ``uid,time,location`` lines sorted by user text, time, location."""
    sinks.write_movement(cl.sort_movement(movement), out)
    return JobReport(out)


def pseudonymize_locations(movement: DataFrame, out: str, salt: str) -> JobReport:
    """Writes coded movement as Parquet and the ``code,location`` dictionary at ``out + ".bm"``."""
    coded = ps.pseudonymize_locations(movement, salt)
    sinks.write_dictionary(coded.dictionary, out + ".bm")
    coded.movement.write.mode("overwrite").parquet(out)
    return JobReport(out)


def flow_report(movement: DataFrame, out: str, interval: float = 21600, min_count: int = 5, by: str = "users") -> JobReport:
    """Writes ``bucket,origin,destination,n_users,n_trips`` lines sorted by bucket,
    origin and destination."""
    sinks.write_flows(fl.flow_report(movement, interval, min_count, by), out)
    return JobReport(out)


def gyration_report(lines: DataFrame, out: str) -> JobReport:
    """Writes ``uid<TAB>metres`` per subscriber from raw lines; counts malformed lines."""
    obs = Observation("gyration_report")
    pts = rd.web_log_lines_to_points(lines, obs).rows
    sinks.write_gyration(geo.radius_of_gyration(pts), out)
    return _report(out, obs, "malformed lines")


def lines_to_movement(lines: DataFrame, out: str) -> JobReport:
    """Writes movement rows from raw lines (repaired ids, ``bs,lon,lat`` text
    locations) as Parquet; counts malformed lines."""
    obs = Observation("lines_to_movement")
    rd.web_log_lines_to_movement(lines, obs).rows.write.mode("overwrite").parquet(out)
    return _report(out, obs, "malformed lines")
