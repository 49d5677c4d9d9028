"""Regions, station positions, travel and re-identification on small made-up rows."""

import random

import pytest
from pyspark.sql import Observation

from geotrace.operators import privacy, regions, stations
from geotrace.plans import jobs
from geotrace.sources import readers as rd
from geotrace.sources import sinks

LOGS = "bs long, imsi string, ttime double, lon double, lat double"


def test_tree_roots_follow_chains_of_any_length(spark):
    r = random.Random(4)
    parent = {f"c{k}": f"c{k + 1}" if k < 70 else None for k in range(71)}
    parent |= {f"n{k}": f"n{r.randrange(k)}" if k and r.random() < 0.9 else None for k in range(80)}
    parent |= {f"leaf{k}": "n0" for k in range(40)}
    roots = {r.node: r.root for r in regions.tree_roots(spark.createDataFrame(list(parent.items()), "node string, parent string")).collect()}
    for node in parent:
        end = node
        while parent[end]:
            end = parent[end]
        assert roots[node] == end


def test_regions_of_a_chain_with_a_tie(spark):
    # Trips: A to B once, B to C twice, D to B and to C once each, E none.
    paths = {"u1": "ABC", "u2": "BC", "u3": "DB", "u4": "DC", "u5": "EE"}
    rows = [(u, float(k), place) for u, path in paths.items() for k, place in enumerate(path)]
    got = {r.location: tuple(r)[1:] for r in regions.nodal_regions(spark.createDataFrame(rows, "uid string, time double, location string")).collect()}
    assert got == {"A": ("B", "C", 0), "B": ("C", "C", 2), "C": (None, "C", 3), "D": ("C", "C", 0), "E": (None, "E", 0)}


def test_a_station_that_returns_opens_a_new_period(spark):
    at = [(0, 1.0), (10, 1.0), (10, 1.0), (5000, 2.0), (5001, 999.0), (9000, 2.0), (20000, 1.0), (20000, 3.0), (30000, None)]
    rows = [(7, None, float(t), lon, 0.5) for t, lon in at]
    got = sorted(tuple(r) for r in stations.position_history(spark.createDataFrame(rows, LOGS)).collect())
    assert got == [(7, 0.0, 10.0, 1.0, 0.5, 3), (7, 5000.0, 9000.0, 2.0, 0.5, 2), (7, 20000.0, 20000.0, 1.0, 0.5, 1), (7, 20000.0, 20000.0, 3.0, 0.5, 1)]


def test_daily_travel_takes_the_main_position_of_a_slot(spark):
    noon = 4 * 3600.0  # at UTC+8
    rows = [
        (1, "u,460", noon, 0.0, 0.0), (2, "u", noon + 1, 1.0, 0.0), (2, "u", noon + 2, 1.0, 0.0),  # most rows at longitude 1
        (1, "u", noon + 3600, 3.0, 0.0), (1, "u", noon + 3601, 2.0, 0.0),  # a tie: the smaller longitude
        (1, "u", noon + 86400, 9.0, 0.0), (1, ",x", noon, 1.0, 0.0), (1, "u", noon, 999.0, 0.0),
    ]
    got = {r.day: (r.n_slots, round(r.distance_m)) for r in stations.daily_travel(spark.createDataFrame(rows, LOGS)).collect()}
    assert got == {0: (2, 111319), 1: (1, 0)}


def test_reidentification_ignores_order_and_names(spark):
    places = {"a": "XXXYYZ", "b": "YYYXXZ", "c": "XXY", "d": "Z"}

    def report(names):
        rows = [(names[u], float(k), place) for u, path in places.items() for k, place in enumerate(path)]
        return sorted(tuple(r) for r in privacy.reidentification_report(spark.createDataFrame(rows, "uid string, time double, location string")).collect())

    assert report({u: u for u in places}) == report(dict(zip("abcd", "4213"))) == [(1, 4, 2, 4), (2, 3, 0, 3), (3, 2, 0, 2)]
    empty = spark.createDataFrame([], "uid string, time double, location string")
    assert sorted(tuple(r) for r in privacy.reidentification_report(empty).collect()) == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0)]


def _line(time="1683000000.5", lon="120.1", lat="30.1"):
    return "\t".join([time, "", "1", "u", *[""] * 21, lon, lat])


def test_numbers_beyond_a_double_are_malformed(spark):
    lines = spark.createDataFrame([(v,) for v in [_line(), _line("1e999"), _line(lat="1e999"), _line(lon="-1e400")]], "value string")
    seen = Observation("seen")
    parsed = rd.parse_web_log_lines(lines, observation=seen)
    assert [r.lat for r in parsed.rows.collect()] == [30.1]
    assert seen.get == {"rows": 4, "rejected": 3}
    assert parsed.rejected.count() == 3


def test_city_sample_reads_back_unchanged_and_is_reported(spark, tmp_path):
    times = [1683000000.125 + day * 86400 + slot * 3600 for day in range(11) for slot in range(0, 24, 3)]
    lines = [_line(repr(t), lon=f"120.{1 + k % 2}") for k, t in enumerate(times)] + ["short", _line(lon="121.0")]
    report = jobs.sample_city_users(spark.createDataFrame([(v,) for v in lines], "value string"), str(tmp_path / "out"))
    assert report.rejected == 1 and report.extra == {"n_records": 88, "n_users": 1, "n_locations": 2}
    got = rd.read_movement_json(spark, str(tmp_path / "out")).collect()
    assert sorted(tuple(r) for r in got) == sorted(("u", t, f"1,120.{1 + k % 2},30.1") for k, t in enumerate(times))


def test_bad_movement_lines_are_counted_or_fail(spark, tmp_path):
    path = str(tmp_path / "movement")
    sinks.write_lines(spark.createDataFrame([("u,1.5,A",), ("u,x,A",), ("u,1e999,A",), ("",)], "value string"), path)
    seen = Observation("movement")
    assert [tuple(r) for r in rd.read_movement_text(spark, path, observation=seen).collect()] == [("u", 1.5, "A")]
    assert seen.get["rejected"] == 3
    with pytest.raises(Exception, match="malformed movement line"):
        rd.read_movement_text(spark, path, on_bad="fail").collect()
