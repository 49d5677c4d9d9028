"""Physical plans stay JVM-side, push work into the scan and shuffle little."""

import inspect

import pytest

from geotrace.plans import call_record_reports, movement_reports, web_log_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
SKIP = {"tidy_web_logs", "city_workflow", "tidy_call_records", "cleanse_movement", "city_flow_report", "tidy_call_record_flows"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _reports():
    out = []
    for module in (movement_reports, web_log_reports, call_record_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in SKIP:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("fn", _reports())
def test_no_python_evaluation_and_no_pairing_of_all_rows(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIR_NODES), plan


def test_box_filter_reaches_the_scan(spark, sf001):
    plan = _plan(web_log_reports.filter_web_logs_to_box(spark, sf001))
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat), GreaterThanOrEqual(lon,120.0)" in plan


def test_projection_reads_only_needed_columns(spark, sf001):
    plan = _plan(web_log_reports.mask_invalid_coordinates(spark, sf001))
    assert "ReadSchema: struct<ttime:double,bs:bigint,imsi:string,lon:double,lat:double>" in plan


def test_flow_counts_shuffle_all_rows_once_and_join_none(spark, sf001):
    df = movement_reports.flow_counts_hourly(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 4, plan  # all rows; ends of pieces; trips per user; trips per edge
    assert sum("_piece" in line.split("]")[0].split("ENSURE")[0] for line in shuffles) == 1 and "Join" not in plan, plan
