"""Invariants the reports must satisfy on real-sized tables."""

from pyspark.sql import functions as F

from geotrace.operators import trajectory as tj
from geotrace.plans import call_record_reports, movement_reports, web_log_reports
from geotrace.plans.tables import load


def test_shares_and_probabilities_sum_to_one(spark, sf01):
    for df, col in (
        (movement_reports.location_share(spark, sf01), "share"),
        (movement_reports.night_scores(spark, sf01), "prob"),
        (movement_reports.night_scores_circular(spark, sf01), "prob"),
    ):
        off = df.groupBy("uid").agg(F.sum(col).alias("s")).filter(F.abs(F.col("s") - 1) > 1e-9)
        assert off.count() == 0


def test_unit_vectors_have_norm_one(spark, sf01):
    v = web_log_reports.unit_vectors(spark, sf01)
    assert v.filter(F.abs(F.col("x") ** 2 + F.col("y") ** 2 + F.col("z") ** 2 - 1) > 1e-12).count() == 0


def test_flow_laws(spark, sf01):
    for df in (
        movement_reports.flow_counts_hourly(spark, sf01),
        movement_reports.flow_report(spark, sf01),
        call_record_reports.call_record_flows(spark, sf01),
    ):
        assert df.filter((F.col("n_users") > F.col("n_trips")) | (F.col("origin") == F.col("destination"))).count() == 0


def test_dense_day_share_law(spark, sf01):
    r = call_record_reports.dense_day_share(spark, sf01).collect()[0]
    assert r.share_both <= min(r.share_slots, r.share_obs)


def test_homes_cover_every_user_with_a_night_visit(spark, sf01):
    homes = movement_reports.homes_per_location(spark, sf01).agg(F.sum("n_users")).collect()[0][0]
    users = movement_reports.night_visits(spark, sf01).select("uid").distinct().count()
    assert homes == users


def test_drop_repeats_in_slot_is_idempotent_on_real_rows(spark, sf01):
    once = tj.drop_repeats_in_slot(load(spark, sf01, "movement"))
    twice = tj.drop_repeats_in_slot(once)
    assert once.exceptAll(twice).count() == 0 and twice.count() == once.count()
