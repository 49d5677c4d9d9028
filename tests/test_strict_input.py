"""Input that only looks valid, and results at the edge of what exists.  All rows are made up."""

import os
import tempfile

import pytest

from geotrace import __main__ as cli
from geotrace import session
from geotrace.functions import text as tx
from geotrace.functions import timecols as tc
from geotrace.operators import geo
from geotrace.plans import cleansing as cl
from geotrace.plans import jobs
from geotrace.sources import readers as rd
from geotrace.sources import sinks
from geotrace.streaming import flows as sflows


def _values(spark, rows, column):
    return [r[0] for r in spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "k int, v string").orderBy("k").select(column).collect()]


def test_times_need_a_real_second_and_no_line_break(spark):
    rows = ["2023-01-02 10:59:59", "2023-01-02 10:59:60", "2023-01-02 10:59:59\n", "2023-01-02 10:59:59\r"]
    assert _values(spark, rows, tc.parse_wall_time("v")) == [1672657199.0, None, None, None]


def test_numbers_end_where_the_text_ends(spark):
    assert _values(spark, ["30.25", "30.25\n", "30.25\r", "1e400"], tx.decimal_or_null("v")) == [30.25, None, None, None]


def test_coordinates_with_a_line_break_are_malformed(spark):
    line = "\t".join(["1682870400.5", *["1"] * 24, "120.1", "30.1"])
    rows = spark.createDataFrame([(line,), (line + "\r",), (line + "\n",), (line + "\tmore",)], "value string")
    assert rd.parse_web_log_lines(rows).rows.count() == 2


def test_far_times_are_set_aside(spark):
    rows = spark.createDataFrame([(f"{t}\tx",) for t in ("1e30", "1e14", "-1e14", "1682899200", "1e400", "x")], "value string")
    parsed = cl.lines_by_day(rows)
    assert [tuple(r) for r in parsed.rows.collect()] == [("SET0501", "1682899200\tx")]
    assert parsed.rejected.count() == 5


def test_flows_between_any_locations_survive_their_file(spark):
    flows = [(1, "9,120.1,30.1", "9,120.2,30.1", 5, 6), (2, "", 'a "b"', 5, 5), (3, "7", "8", 5, 9)]
    path = f"{session.new_run_dir(spark, 'flows')}/out"
    sinks.write_flows(spark.createDataFrame(flows, "bucket long, origin string, destination string, n_users long, n_trips long"), path)
    text = [r.value for r in spark.read.text(path).collect()]
    assert "3,7,8,5,9" in text and not any("\0" in t for t in text)
    back = spark.read.csv(path, schema="bucket long, origin string, destination string, n_users long, n_trips long", escape='"')
    assert sorted((r.bucket, r.origin or "", r.destination, r.n_users, r.n_trips) for r in back.collect()) == flows


def test_opposite_points_have_no_midpoint(spark):
    points = spark.createDataFrame([("a", 0.0, 0.0), ("a", 0.0, 180.0), ("b", 10.0, 20.0)], "uid string, lat double, lon double")
    middle = {r.uid: r.lat for r in geo.midpoint_spherical(points).collect()}
    assert middle["a"] is None and middle["b"] == pytest.approx(10)
    assert {r.uid: r.radius_m for r in geo.radius_of_gyration(points).collect()} == {"a": None, "b": pytest.approx(0, abs=1e-3)}


def test_flow_counts_before_the_first_trip(spark):
    source, state = tempfile.mkdtemp(), session.new_run_dir(spark, "no-trips")
    spark.createDataFrame([("u", 1.0, "a")], "uid string, time double, location string").write.mode("overwrite").parquet(source)
    sflows.start_flow_counts(spark, source, state).awaitTermination()
    assert sflows.read_flow_counts(spark, state).collect() == []


def test_jobs_leave_no_tables_behind(spark, sf01):
    before = session.work_tables()
    folder = session.shared_dir(spark).removeprefix("file:")
    others = set(os.listdir(folder)) if os.path.isdir(folder) else set()  # of earlier runs
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet")
    jobs.tidy_web_logs(lines, tempfile.mkdtemp() + "/out", "made-up salt")
    with pytest.raises(Exception):
        jobs.tidy_web_logs(lines, "no-such-scheme://x", "made-up salt")
    assert session.work_tables() == before
    left = [d for d in os.listdir(folder) if d not in others]
    assert not [d for d in left if d.startswith(("parsed-web-logs", "cleansed"))]


def test_coding_jobs_need_a_salt(capsys):
    with pytest.raises(SystemExit):
        cli.main(["tidy-web-logs", "in", "out"])
    assert "--salt" in capsys.readouterr().err
