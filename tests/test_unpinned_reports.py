"""Reports without a single fixed answer, checked by brute force, exact round
trips, error bounds and runs over the odd tables."""

import hashlib
import inspect
import os

import pytest
from pyspark.sql import functions as F

from geotrace.operators import pseudonyms as ps
from geotrace.plans import call_record_reports, cleansing, movement_reports, web_log_reports
from geotrace.plans.tables import load
from geotrace.sources import readers as rd


def test_dense_codes_equal_brute_force_ranking(spark, sf01):
    m = load(spark, sf01, "movement")
    got = {r.uid: r.code for r in ps.dense_codes(m, "uid", "pepper").collect()}
    uids = sorted({r.uid for r in m.select("uid").distinct().collect()},
                  key=lambda u: (hashlib.sha256(("pepper" + u).encode()).hexdigest(), u))
    assert got == {u: i for i, u in enumerate(uids)}


def test_pseudonymized_movement_keeps_every_row(spark, sf01):
    m = load(spark, sf01, "movement")
    users = movement_reports.pseudonymize_users(spark, sf01)
    locs = movement_reports.pseudonymize_locations(spark, sf01)
    assert users.count() == m.count() == locs.count()
    pairs = users.join(m.withColumnRenamed("location", "l"), "time").filter("l = location")
    assert pairs.select("uid", "uid_code").distinct().groupBy("uid").count().filter("count > 1").count() == 0


def test_tidy_web_logs_decodes_to_the_cleansed_rows(spark, sf01):
    lines = load(spark, sf01, "log_lines")
    tidy = cleansing.tidy_web_log_lines(lines, "pepper")
    decoded = tidy.movement.join(
        tidy.dictionary.select(F.col("code").cast("string").alias("location"), F.col("location").alias("place")),
        "location",
    )
    expected = cleansing.cleanse(rd.web_log_lines_to_movement(lines).rows, min_days=10.5, tz_offset=8)

    def trajectories(df, place):
        rows = df.select("uid", "time", place).collect()
        by_user = {}
        for r in rows:
            by_user.setdefault(r.uid, []).append((r.time, r[place]))
        return sorted(tuple(sorted(v)) for v in by_user.values())

    assert trajectories(decoded, "place") == trajectories(expected, "location")
    assert decoded.count() == tidy.movement.count() > 0


def test_tidy_output_is_sorted_by_user_text_then_time(spark, sf01):
    rows = call_record_reports.tidy_call_records(spark, sf01).collect()
    keys = [(r.uid, r.time) for r in rows]
    assert keys == sorted(keys) and len(keys) > 0


def test_export_lines_are_in_user_text_time_order(spark, sf01):
    lines = [r.value.split(",") for r in movement_reports.export_movement_lines(spark, sf01).collect()]
    keys = [(u, float(t), loc) for u, t, loc in lines]
    assert keys == sorted(keys)
    assert all(len(t.split(".")[1]) == 3 for _, t, _ in lines)


def test_approximate_profile_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        d = os.path.join(data_root, folder)
        exact = web_log_reports.profile_web_logs(spark, d).collect()[0]
        approx = web_log_reports.approx_profile_web_logs(spark, d).collect()[0]
        for c in ("n_users", "n_cells"):
            assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
        for c in ("n_records", "lon_min", "lon_max", "lat_min", "lat_max"):
            assert approx[c] == exact[c]


def _all_reports():
    out = []
    for module in (movement_reports, web_log_reports, call_record_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("fn", _all_reports())
def test_every_report_runs_on_odd_tables(spark, data_root, fn):
    df = fn(spark, os.path.join(data_root, "odd"))
    assert df.count() >= 0 and df.columns
