"""Batch jobs write their files and report what they set aside."""

import os
import tempfile

from geotrace.plans import jobs
from geotrace.plans.tables import load


def _out(name):
    return os.path.join(tempfile.mkdtemp(prefix="geotrace-job-"), name)


def test_count_logs_prints_total(spark, sf001, capsys):
    n = jobs.count_logs(load(spark, sf001, "log_lines"))
    assert capsys.readouterr().out.strip() == f"Total logs: {n}"
    assert n == load(spark, sf001, "log_lines").count()


def test_filter_and_split_report_rejected_lines(spark, sf01):
    lines = load(spark, sf01, "log_lines")
    boxed = jobs.filter_lines_to_box(lines, _out("box"))
    assert boxed.rejected > 0 and boxed.rows_read == lines.count()
    days = jobs.split_lines_by_day(lines, _out("days"), quarantine=_out("bad"))
    assert days.rejected > 0
    assert any(d.startswith("day=SET05") for d in os.listdir(days.output))


def test_flow_report_and_gyration_files(spark, sf01):
    flows = jobs.flow_report(load(spark, sf01, "movement"), _out("flows"))
    text = [r.value for r in spark.read.text(flows.output).collect()]
    assert text and all(len(t.split(",")) == 5 for t in text)
    gyr = jobs.gyration_report(load(spark, sf01, "log_lines"), _out("gyr"))
    assert all("\t" in r.value for r in spark.read.text(gyr.output).collect())
    assert gyr.rejected > 0


def test_tidy_web_logs_writes_movement_and_dictionary(spark, sf01):
    report = jobs.tidy_web_logs(load(spark, sf01, "log_lines"), _out("tidy"), "salt")
    movement = [r.value.split(",") for r in spark.read.text(report.output).collect()]
    dictionary = [r.value.split(",") for r in spark.read.text(report.output + ".bm").collect()]
    assert movement and all(len(m) == 3 for m in movement)
    codes = {d[0] for d in dictionary}
    assert {m[2] for m in movement} <= codes and all(len(d) == 4 for d in dictionary)


def test_profile_lines_five_tuples(spark, sf001):
    report = jobs.profile_lines(load(spark, sf001, "log_lines"), _out("profile"))
    text = [r.value for r in spark.read.text(report.output).collect()]
    assert [t.split(",")[0] for t in text] == ["(Records:", "(LON:", "(LAT:", "(TotalUsers:", "(TotalBS:"]


def test_work_tables_are_removed_on_request(spark):
    from geotrace import session

    df = spark.createDataFrame([(1,)], "x int")
    kept = session.materialize(df, "probe")
    assert kept.count() == 1
    path = session._CREATED[-1]
    local = path[len("file:"):] if path.startswith("file:") else path
    assert os.path.isdir(local)
    assert session.remove_work_tables(spark) >= 1
    assert not os.path.exists(local)


def test_command_line_runner(spark, sf001, capsys):
    from geotrace.__main__ import main

    src = os.path.join(sf001, "log_lines.parquet")
    assert main(["count-logs", src]) == 0
    assert "Total logs:" in capsys.readouterr().out
    out = _out("movement")
    assert main(["lines-to-movement", src, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_typed_profile_job(spark, sf001):
    report = jobs.profile_logs(load(spark, sf001, "web_logs"), _out("typed-profile"))
    text = [r.value for r in spark.read.text(report.output).collect()]
    assert len(text) == 5 and text[0].startswith("(Records:,")
