"""Readers and writers: malformed input, strict times, and file round trips.

Every line and record here is made up for the tests, including the
deliberately broken ones.
"""

import os
import tempfile

import pytest

from geotrace.operators import profile as pf
from geotrace.plans import cleansing as cl
from geotrace.sources import readers as rd
from geotrace.sources import sinks


def line(**over):
    fields = ["1683000000.123", "1683000001.5", "22101000001", "460001,x", "QX-9", "3221226106", "80", "1", "",
              "82", "www.portal.example", "742", "0", "12", "200", "77167", "text/html", "ab", "1", "0", "1", "1",
              "视频", "/a", "Android", "120.25", "30.25"]
    for k, v in over.items():
        fields[int(k[1:])] = v
    return "\t".join(fields)


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_web_log_line_parsing_sets_malformed_lines_aside(spark):
    values = [
        line(),
        line(f2="bs?", f6="99999999999", f14="", f1="NULL"),
        line(f0="NULL"),
        line(f25="120,25"),
        line(f26="N/A"),
        line(f0="-"),
        "",
        "1683000000.1\tshort",
        line() + "\textra\tfields",
        line(f25="999"),
    ]
    parsed = rd.parse_web_log_lines(lines_df(spark, values))
    rows = parsed.rows.collect()
    assert len(rows) == 4
    odd = [r for r in rows if r.bs is None][0]
    assert odd.dest_port is None and odd.status_code is None and odd.dtime is None
    assert odd.imsi == "460001,x" and odd.failure_cause is None and odd.sc == "视频"
    assert sorted(r.lon for r in rows) == [120.25, 120.25, 120.25, 999.0]
    assert parsed.rejected.count() == 6


def test_failing_mode_stops_on_a_malformed_line(spark):
    parsed = rd.parse_web_log_lines(lines_df(spark, [line(), ""]), on_bad="fail")
    with pytest.raises(Exception):
        parsed.rows.collect()


def test_lines_to_movement_keep_raw_position_text(spark):
    values = [line(), line(f3=",x"), line(f3="", f25="120.250")]
    rows = rd.web_log_lines_to_movement(lines_df(spark, values)).rows.collect()
    assert [(r.uid, r.location) for r in rows] == [("460001", "22101000001,120.25,30.25")]


def test_call_record_times_are_strict(spark):
    recs = spark.createDataFrame(
        [
            ("7", "2024-03-04 09:20:00", "15"),
            ("7", "2024-02-30 09:20:00", "15"),
            ("7", "2024-03-04T09:20:00", "15"),
            ("7", "2024-03-04  09:20:00", "15"),
            ("7", "2024-03-04 09:20:99", "15"),
            ("7", "2024-03-04", "15"),
            ("7", "", "15"),
            ("7", "2024-03-04 09:30:00", None),
        ],
        "uid string, local_time string, site string",
    )
    parsed = rd.parse_call_records(recs)
    assert [(r.uid, r.time, r.location) for r in parsed.rows.collect()] == [("7", 1709544000.0, "15")]
    assert parsed.rejected.count() == 7
    prof = pf.profile_call_records(recs).collect()[0]
    assert (prof.n_records, prof.n_users, prof.n_sites, prof.n_bad) == (8, 1, 1, 7)


def test_results_do_not_depend_on_session_time_zone(spark):
    recs = spark.createDataFrame([("7", "2023-03-12 02:30:00", "1")], "uid string, local_time string, site string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        t = rd.parse_call_records(recs).rows.collect()[0].time
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert t == 1678588200.0


def test_day_labels_round_to_the_millisecond(spark):
    values = ["1682956799.9996\tx", "1682956799.9994\tx", "abc\tx", ""]
    out = cl.lines_by_day(lines_df(spark, values), 8.0)
    assert [r.day for r in out.rows.collect()] == ["SET0502", "SET0501"]
    assert out.rejected.count() == 2


def test_movement_text_round_trip(spark):
    m = spark.createDataFrame([("10", 1683000000.125, "3"), ("2", 1.5, "4,5")], "uid string, time double, location string")
    folder = tempfile.mkdtemp(prefix="geotrace-io-")
    sinks.write_movement(cl.sort_movement(m), os.path.join(folder, "m"))
    text = sorted(r.value for r in spark.read.text(os.path.join(folder, "m")).collect())
    assert text == ["10,1683000000.125,3", "2,1.500,4,5"]
    back = rd.read_movement_text(spark, os.path.join(folder, "m"))
    assert sorted(tuple(r) for r in back.collect()) == [("10", 1683000000.125, "3"), ("2", 1.5, "4")]


def test_split_by_day_writes_one_folder_per_day_and_replaces_on_rerun(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="geotrace-io-"), "days")
    values = ["1682956799.9996\tx", "1682956700.0\ty", "1682956700.0\ty"]
    for _ in range(2):
        sinks.write_by_day(cl.lines_by_day(lines_df(spark, values)).rows, folder)
    days = sorted(d for d in os.listdir(folder) if d.startswith("day="))
    assert days == ["day=SET0501", "day=SET0502"]
    assert spark.read.text(folder).count() == 3


def test_profile_text_lines(spark):
    logs = spark.createDataFrame([("u", 1, 120.0, 30.0)], "imsi string, bs bigint, lon double, lat double")
    text = [r.value for r in pf.profile_lines_text(pf.profile_web_logs(logs)).collect()]
    assert text == ["(Records:,1)", "(LON:,120.0,120.0)", "(LAT:,30.0,30.0)", "(TotalUsers:,1)", "(TotalBS:,1)"]


def _write_text(lines):
    folder = tempfile.mkdtemp(prefix="geotrace-text-")
    path = os.path.join(folder, "part.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_text_readers_keep_blank_lines_and_ignore_quotes(spark):
    from geotrace.plans import jobs

    lines = rd.read_lines(spark, _write_text([line(), "", line(f3='"quoted'), "\t\t"]))
    assert jobs.count_logs(lines) == 4
    parsed = rd.parse_web_log_lines(lines)
    assert [r.imsi for r in parsed.rows.collect()] == ["460001,x", '"quoted']
    calls = rd.read_call_record_text(spark, _write_text(['7,2024-03-04 09:20:00,15', '"8,2024-03-04 09:30:00,16', "9,bad,17"]))
    got = sorted((r.uid, r.time, r.location) for r in rd.parse_call_records(calls).rows.collect())
    assert got == [('"8', 1709544600.0, "16"), ("7", 1709544000.0, "15")]
    movement = rd.read_movement_text(spark, _write_text(["10,1683000000.125,3,extra", "bad", "2,abc,4"]))
    assert [tuple(r) for r in movement.collect()] == [("10", 1683000000.125, "3")]


def test_call_records_can_fail_fast(spark):
    recs = spark.createDataFrame([("7", "2024-03-04 09:20:00", "15"), ("7", "nope", "15")], "uid string, local_time string, site string")
    with pytest.raises(Exception):
        rd.parse_call_records(recs, on_bad="fail").rows.collect()
