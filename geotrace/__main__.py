"""Command-line runner: ``python -m geotrace JOB INPUT OUTPUT [options]``.

INPUT is a text file, folder or glob, or a Parquet table when it ends in
``.parquet``.  Jobs:

  count-logs        INPUT                   print "Total logs: n"
  profile-logs      INPUT OUTPUT            five profile lines of a raw dump
  profile-typed     INPUT OUTPUT            five profile lines of typed logs (Parquet)
  filter-box        INPUT OUTPUT            raw lines inside the city box
  split-by-day      INPUT OUTPUT            raw lines in day=SET<MMdd>/ folders
  parse-logs        INPUT OUTPUT            typed Parquet rows (+ --quarantine)
  tidy-web-logs     INPUT OUTPUT            cleansed, pseudonymised movement + .bm
  city-workflow     INPUT OUTPUT            box filter, then tidy-web-logs
  tidy-calls        INPUT OUTPUT            cleansed call-record movement
  flow-report       INPUT OUTPUT            thresholded six-hour flows
  gyration          INPUT OUTPUT            radius of gyration per subscriber
  lines-to-movement INPUT OUTPUT            movement rows (Parquet) from raw lines
  parse-calls       INPUT OUTPUT            call records as movement (+ --quarantine)
  sample-users      INPUT OUTPUT            sorted rows of well-observed users
  sample-city       INPUT OUTPUT            raw lines to JSON movement of the city's well-observed users
  export-movement   INPUT OUTPUT            sorted uid,time,location lines
  code-locations    INPUT OUTPUT            coded movement + code,location dictionary

Streams (INPUT is a folder that receives Parquet files; --once processes what
is there and stops, otherwise the stream runs until stopped):

  stream-split-by-day INPUT OUTPUT          lines appended under OUTPUT/days/day=SET<MMdd>/
  stream-parse-logs   INPUT OUTPUT          typed rows appended to OUTPUT/rows
  stream-flows        INPUT OUTPUT          hourly flow counts, published in OUTPUT
  stream-homes        INPUT OUTPUT          each user's home, published in OUTPUT
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from geotrace.plans import jobs
from geotrace.sources import readers as rd
from geotrace.streaming import flows as sflows
from geotrace.streaming import homes as shomes
from geotrace.streaming import logs as slogs


SALTED = ("tidy-web-logs", "city-workflow", "code-locations")


def _await(queries):
    for q in queries:
        q.awaitTermination()
    return [q.id for q in queries]


def _load_lines(spark, path):
    return spark.read.parquet(path).select("value") if path.endswith(".parquet") else rd.read_lines(spark, path)


def _load_calls(spark, path):
    return spark.read.parquet(path) if path.endswith(".parquet") else rd.read_call_record_text(spark, path)


def _load_movement(spark, path):
    return spark.read.parquet(path) if path.endswith(".parquet") else rd.read_movement_text(spark, path)


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="geotrace", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job")
    p.add_argument("input")
    p.add_argument("output", nargs="?")
    p.add_argument("--salt", help="secret that the codes of users and locations depend on")
    p.add_argument("--interval", type=float, default=21600)
    p.add_argument("--min-count", type=int, default=5)
    p.add_argument("--by", default="users", choices=["users", "trips"])
    p.add_argument("--quarantine")
    p.add_argument("--once", action="store_true")
    a = p.parse_args(argv)
    if a.job in SALTED and not a.salt:
        p.error(f"{a.job} needs --salt: whoever knows it can rebuild the codes from a list of ids")
    spark = SparkSession.builder.appName(f"geotrace {a.job}").getOrCreate()
    runners = {
        "count-logs": lambda: jobs.count_logs(_load_lines(spark, a.input)),
        "profile-logs": lambda: jobs.profile_lines(_load_lines(spark, a.input), a.output),
        "profile-typed": lambda: jobs.profile_logs(spark.read.parquet(a.input), a.output),
        "filter-box": lambda: jobs.filter_lines_to_box(_load_lines(spark, a.input), a.output),
        "split-by-day": lambda: jobs.split_lines_by_day(_load_lines(spark, a.input), a.output, quarantine=a.quarantine),
        "parse-logs": lambda: jobs.parse_lines(_load_lines(spark, a.input), a.output, a.quarantine),
        "tidy-web-logs": lambda: jobs.tidy_web_logs(_load_lines(spark, a.input), a.output, a.salt),
        "city-workflow": lambda: jobs.city_workflow(_load_lines(spark, a.input), a.output, a.salt),
        "tidy-calls": lambda: jobs.tidy_call_records(_load_calls(spark, a.input), a.output),
        "flow-report": lambda: jobs.flow_report(_load_movement(spark, a.input), a.output, a.interval, a.min_count, a.by),
        "gyration": lambda: jobs.gyration_report(_load_lines(spark, a.input), a.output),
        "lines-to-movement": lambda: jobs.lines_to_movement(_load_lines(spark, a.input), a.output),
        "parse-calls": lambda: jobs.parse_call_record_rows(_load_calls(spark, a.input), a.output, a.quarantine),
        "sample-city": lambda: jobs.sample_city_users(_load_lines(spark, a.input), a.output),
        "sample-users": lambda: jobs.sample_users(_load_movement(spark, a.input), a.output),
        "export-movement": lambda: jobs.export_movement(_load_movement(spark, a.input), a.output),
        "code-locations": lambda: jobs.pseudonymize_locations(_load_movement(spark, a.input), a.output, a.salt),
        "stream-split-by-day": lambda: _await(slogs.start_split_by_day(spark, a.input, a.output, available_now=a.once)),
        "stream-parse-logs": lambda: _await(slogs.start_parse_lines(spark, a.input, a.output, available_now=a.once)),
        "stream-homes": lambda: _await([shomes.start_detect_home(spark, a.input, a.output, available_now=a.once)]),
        "stream-flows": lambda: _await([sflows.start_flow_counts(spark, a.input, a.output, available_now=a.once)]),
    }
    if a.job not in runners:
        p.error(f"unknown job {a.job!r}")
    result = runners[a.job]()
    print(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
