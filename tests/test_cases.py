"""Small hand-built cases that pin each rule's boundaries.

All rows here are made up for the tests.
"""

import math

import pytest

from geotrace.operators import flows as fl
from geotrace.operators import geo
from geotrace.operators import home as hm
from geotrace.operators import logs as lg
from geotrace.operators import profile as pf
from geotrace.operators import quality as qa
from geotrace.operators import trajectory as tj
from geotrace.plans import cleansing as cl
from tests.test_properties import brute_anchored

T = 1704067200.0  # 2024-01-01 00:00 UTC, a multiple of every bucket width used here


def movement(spark, rows, with_seq=False):
    if with_seq:
        return spark.createDataFrame(rows, "uid string, time double, location string, seq long")
    return spark.createDataFrame(rows, "uid string, time double, location string")


def points(spark, rows):
    return spark.createDataFrame(rows, "uid string, lat double, lon double, weight double")


def triples(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _cleanse_input(spark):
    return movement(
        spark,
        [
            ("a", T - 21600, "X"),
            ("a", T + 7200, "X"),
            ("a", T + 7210, "X"),
            ("b", T + 7200, "X"),
            ("b", T + 7230, "X"),
            ("c", T + 7260, "X"),
        ],
    )


ZERO = dict(min_days=0, min_locations=0, min_daily_obs=0, min_daily_slots=0)


def test_cleanse_without_home_rows(spark):
    out = cl.cleanse(_cleanse_input(spark), tz_offset=8, add_home=False, **ZERO)
    assert triples(out, "uid", "time") == [("a", T - 21600), ("a", T + 7200), ("b", T + 7200), ("c", T + 7260)]


def test_cleanse_with_home_rows(spark):
    out = cl.cleanse(_cleanse_input(spark), tz_offset=8, add_home=True, **ZERO)
    assert triples(out, "uid", "time", "anchor") == [
        ("a", T - 21600, False),
        ("a", T - 18000, True),
        ("a", T + 7200, False),
        ("a", T + 68400, True),
    ]


def _labels(df):
    return [(r.time, r.location) for r in df.orderBy("time", "location").collect()]


def test_three_switches_collapse_to_commoner_location(spark):
    m = movement(spark, [("u", T + t, l) for t, l in [(0, "A"), (10, "B"), (20, "A"), (30, "B"), (1800, "A")]])
    assert _labels(tj.smooth_and_drop_repeats(m)) == [(T, "A"), (T + 1800, "A")]


def test_two_switches_change_nothing(spark):
    m = movement(spark, [("u", T + t, l) for t, l in [(0, "A"), (10, "B"), (20, "A")]])
    assert _labels(tj.smooth_and_drop_repeats(m)) == [(T, "A"), (T + 10, "B"), (T + 20, "A")]


def test_equal_counts_file_directions_apart(spark):
    m = movement(spark, [("u", T + t, l) for t, l in [(0, "A"), (10, "B"), (20, "A"), (30, "B")]])
    assert _labels(tj.smooth_and_drop_repeats(m)) == [(T, "A"), (T + 10, "B"), (T + 20, "A"), (T + 30, "B")]
    assert _labels(tj.smooth_and_drop_repeats(m, merge_ties=True)) == [(T, "A")]


def test_equal_counts_reaching_three_both_ways_swap_labels(spark):
    seq = ["A", "B"] * 4
    m = movement(spark, [("u", T + 10 * i, l) for i, l in enumerate(seq)])
    swapped = [(T + 10 * i, "B" if l == "A" else "A") for i, l in enumerate(seq)]
    assert _labels(tj.smooth_oscillation(m)) == swapped
    assert _labels(tj.smooth_and_drop_repeats(m, merge_ties=True)) == [(T, "A")]
    pairs = triples(tj.oscillating_pairs(m), "minor", "major", "n")
    assert pairs == [("A", "B", 4), ("B", "A", 3)]


def test_repeats_restart_in_each_slot(spark):
    m = movement(spark, [("u", T - 10, "A"), ("u", T - 0.1, "A"), ("u", T, "A"), ("u", T, "A")])
    assert _labels(tj.drop_repeats_in_slot(m)) == [(T - 10, "A"), (T, "A")]


def test_drop_repeats_in_slot_is_idempotent(spark):
    rows = [("u", T + 7 * i, "AB"[i % 3 == 0]) for i in range(40)] + [("v", T + 5, "A"), ("v", T + 5, "A")]
    once = tj.drop_repeats_in_slot(movement(spark, rows))
    twice = tj.drop_repeats_in_slot(once)
    assert triples(once, "uid", "time", "location") == triples(twice, "uid", "time", "location")


def test_anchored_windows_start_at_data_rows(spark):
    m = movement(spark, [("u", T + t, "A") for t in (0, 40, 80, 120, 140)])
    assert [t - T for t, _ in _labels(tj.drop_repeats_anchored(m))] == [0, 80, 140]


def test_anchored_windows_keep_location_changes_and_drop_exact_copies(spark):
    rows = [("u", T, "A"), ("u", T, "A"), ("u", T + 10, "B"), ("u", T + 20, "B"), ("u", T + 200, "B"), ("u", T + 230, "A")]
    assert [(t - T, l) for t, l in _labels(tj.drop_repeats_anchored(movement(spark, rows)))] == [
        (0, "A"), (10, "B"), (200, "B"), (230, "A")
    ]


def test_stays_include_last_and_split_at_gap(spark):
    m = movement(spark, [("u", T, "A"), ("u", T + 100, "A"), ("u", T + 200, "B"), ("u", T + 21800, "B")])
    full = triples(tj.stays(m), "start_time", "end_time", "location")
    assert full == [(T, T + 100, "A"), (T + 200, T + 200, "B"), (T + 21800, T + 21800, "B")]
    coded = triples(tj.stays(m, keep_last=False), "start_time", "end_time", "location")
    assert coded == full[:2]


def test_stays_cover_every_row_with_repeats_and_long_histories(spark):
    rows = [("u", T + 900 * i, "ABC"[(i // 5) % 3]) for i in range(300)] + [("u", T + 900 * 7, "B")]
    m = movement(spark, rows)
    st = tj.stays(m).collect()
    assert len(st) == 60
    assert sum(1 for r in st if r.start_time <= T + 900 * 7 <= r.end_time) == 1


def test_flow_counts_do_not_cross_buckets(spark):
    m = movement(
        spark,
        [("u1", T + t, l) for t, l in [(0, "A"), (10, "B"), (20, "A"), (30, "B"), (3600, "C")]]
        + [("u2", T, "A"), ("u2", T + 10, "B")],
    )
    flows = fl.flow_counts(m, 3600)
    b = int(T // 3600)
    assert triples(flows, "bucket", "origin", "destination", "n_users", "n_trips") == [
        (b, "A", "B", 2, 3),
        (b, "B", "A", 1, 1),
    ]
    assert fl.filter_flows(flows, 3).count() == 0
    assert triples(fl.filter_flows(flows, 3, by="trips"), "origin", "destination") == [("A", "B")]


def test_sequence_numbers_place_rows_that_share_a_time(spark):
    with_seq = movement(spark, [("u", T, "B", 1), ("u", T, "A", 2)], with_seq=True)
    assert triples(fl.transitions(with_seq), "origin", "destination") == [("B", "A")]
    without = movement(spark, [("u", T, "B"), ("u", T, "A")])
    assert triples(fl.transitions(without), "origin", "destination") == [("A", "B")]


def test_late_evening_hours_barely_count_unless_circular(spark):
    m = movement(spark, [("u", 82800.0, "A"), ("u", 169200.0, "A"), ("u", 25200.0, "B")])
    assert hm.detect_home(m, tz_offset=0).collect()[0].home == "B"
    assert hm.detect_home(m, tz_offset=0, circular=True).collect()[0].home == "A"


def test_home_ties_go_to_smaller_location(spark):
    m = movement(spark, [("u", 3 * 3600.0, "B"), ("u", 3 * 3600.0 + 86400, "A")])
    home = hm.detect_home(m, tz_offset=0).collect()[0]
    assert home.home == "A" and home.prob == pytest.approx(0.5)


def test_users_without_night_rows_have_no_home(spark):
    m = movement(spark, [("day", 12 * 3600.0, "A"), ("night", 2 * 3600.0, "A")])
    assert [r.uid for r in hm.detect_home(m, 0).collect()] == ["night"]
    assert {r.uid for r in hm.add_home_states(m, 0).collect()} == {"night"}


def test_slot_rule_separates_the_two_quality_modes(spark):
    m = movement(spark, [("u", T + 10 * i, "AB"[i % 2]) for i in range(6)])
    assert qa.keep_quality_users(m).count() == 0
    assert qa.keep_quality_users(m, slot_rule="observations").count() == 6


def test_midpoints_across_the_date_line(spark):
    p = points(spark, [("u", 0.0, 179.0, 1.0), ("u", 0.0, -177.0, 1.0)])
    s = geo.midpoint_spherical(p).collect()[0]
    m = geo.midpoint_planar(p).collect()[0]
    assert (s.lat, s.lon) == (pytest.approx(0, abs=1e-9), pytest.approx(-179))
    assert (m.lat, m.lon) == (pytest.approx(0, abs=1e-9), pytest.approx(-179))


def test_weighted_centre_and_unweighted_radius(spark):
    p = points(spark, [("u", 0.0, 0.0, 3.0), ("u", 0.0, 90.0, 1.0)])
    assert geo.midpoint_spherical(p).collect()[0].lon == pytest.approx(18.434949, abs=1e-6)
    assert geo.midpoint_planar(p).collect()[0].lon == pytest.approx(22.5)
    assert round(geo.radius_of_gyration(p).collect()[0].radius_m) == 5817125


def test_radius_is_never_nan(spark):
    p = points(
        spark,
        [("u1", 0.0, -1.0, 1.0), ("u1", 0.0, 1.0, 1.0)]
        + [("u2", 30.123456, 120.654321, 1.0)] * 3
        + [("u3", 0.0, 0.0, 1.0), ("u3", 0.0, 180.0, 1.0)],
    )
    radius = {r.uid: r.radius_m for r in geo.radius_of_gyration(p).collect()}
    assert radius["u1"] == pytest.approx(111319.49, abs=0.01)
    assert radius["u2"] == 0.0
    assert radius["u3"] is None or not math.isnan(radius["u3"])


def _logs(spark, rows):
    return spark.createDataFrame(rows, "imsi string, ttime double, bs bigint, lon double, lat double")


def test_repair_user_ids(spark):
    ids = ["u1", "u1,x", ",x", ",", "", None]
    logs = _logs(spark, [(i, T, 1, 120.0, 30.0) for i in ids])
    assert [r.imsi for r in lg.repair_user_ids(logs).collect()] == ["u1", "u1"]


def test_box_edges_are_inclusive(spark):
    logs = _logs(spark, [("u", T, 1, 120.0, 30.0), ("u", T, 1, 120.5, 30.5), ("u", T, 1, 120.5001, 30.0), ("u", T, 1, None, 30.0)])
    assert triples(lg.filter_bbox(logs), "lon", "lat") == [(120.0, 30.0), (120.5, 30.5)]


def test_profile_ignores_each_bad_coordinate_on_its_own(spark):
    logs = _logs(spark, [("u", T, 7, 999.0, 10.0), ("u", T, 7, 120.0, 99.0)])
    row = pf.profile_web_logs(logs).collect()[0]
    assert (row.n_records, row.lon_min, row.lon_max, row.lat_min, row.lat_max, row.n_users, row.n_cells) == (
        2, 120.0, 120.0, 10.0, 10.0, 1, 1
    )


def test_full_weeks_and_dense_days(spark):
    monday = 1704067200.0  # 2024-01-01 was a Monday
    rows = [("w", monday + 86400 * d + 3600, "A") for d in range(7)] + [("w", monday + 86400 * 7 + 3600, "A")]
    rows += [("d", monday + 1800 * s, "A") for s in range(6)] + [("d", monday + 86400, "A")]
    m = movement(spark, rows)
    weeks = triples(qa.keep_full_weeks(m), "uid", "time")
    assert weeks == sorted(("w", monday + 86400 * d + 3600) for d in range(7))
    dense = qa.keep_dense_days(m)
    assert triples(dense, "uid") == [("d",)] * 6
    assert qa.keep_dense_days(m, slot=10800).count() == 0


def test_anchored_windows_do_not_depend_on_the_chunks(spark, sf01):
    from geotrace.plans.tables import load

    m = load(spark, sf01, "movement")
    hourly = triples(tj.drop_repeats_anchored(m), "uid", "time", "location")
    assert hourly == triples(tj.drop_repeats_anchored(m, chunk_seconds=420), "uid", "time", "location")


def test_anchored_windows_of_a_long_dense_burst(spark):
    # 20 rows a minute for two hours: one burst spanning several chunks.
    rows = [("u", T + 3 * i, "AB"[(i // 7) % 2]) for i in range(2400)] + [("u", T + 3 * 7, "A")]
    want = sum(brute_anchored([r[:3] for r in rows], 60).values())
    for chunk in (3600, 600, 61):
        assert tj.drop_repeats_anchored(movement(spark, rows), chunk_seconds=chunk).count() == want > 120


def test_time_columns_on_whole_frames(spark):
    from geotrace.operators import timeops

    m = movement(spark, [("u", T + 3 * 3600 + 0.5, "A")])
    row = m.transform(lambda d: timeops.with_time_buckets(d, tz_offset=8)).collect()[0]
    assert (row.slot, row.day, row.hour, row.hod, row.local_day, row.bucket) == (
        int(T // 1800) + 6, int(T // 86400), int(T // 3600) + 3, 11, int(T // 86400), int(T // 3600) + 3
    )
    labelled = timeops.with_local_time(m, 8).collect()[0]
    assert labelled.local_time == "2024-01-01 11:00:00"
    text = spark.createDataFrame([("2024-01-01 08:00:00",)], "s string")
    assert timeops.with_epoch_time(text, "s", 8).collect()[0].time == T
    logs = spark.createDataFrame([(T - 0.0004,)], "ttime double")
    assert timeops.with_day_label(logs, 0.0, "yyyyMMdd").collect()[0].day == "SET20240101"


def test_distance_and_typed_movement(spark):
    p = spark.createDataFrame([(0.0, -1.0, 0.0, 1.0)], "lat double, lon double, mid_lat double, mid_lon double")
    assert geo.with_distance(p).collect()[0].distance_m == pytest.approx(222638.98, abs=0.01)
    logs = _logs(spark, [("u", T, 22101000001, 120.25, 30.5)])
    assert lg.logs_to_movement(logs).collect()[0].location == "22101000001"
    assert lg.logs_to_movement(logs, with_coords=True).collect()[0].location == "22101000001,120.25,30.5"


def test_anchored_windows_follow_sequence_numbers(spark):
    with_seq = movement(spark, [("u", T, "A", 2), ("u", T, "B", 1), ("u", T + 30, "B", 3)], with_seq=True)
    for chunk in (3600, 90):
        got = [(r.time - T, r.location) for r in tj.drop_repeats_anchored(with_seq, chunk_seconds=chunk).orderBy("seq").collect()]
        assert got == [(0, "B"), (0, "A"), (30, "B")]
    without = movement(spark, [("u", T, "A"), ("u", T, "B"), ("u", T + 30, "B")])
    assert _labels(tj.drop_repeats_anchored(without)) == [(T, "A"), (T, "B")]
