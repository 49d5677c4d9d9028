"""Dense codes: one-to-one, 0..n-1, repeatable and independent of partitioning."""

from pyspark.sql import functions as F

from geotrace.operators import pseudonyms as ps


def test_codes_are_dense_one_to_one_and_stable(spark):
    ids = [str(i) for i in range(500)] + ["", "x", "10", "2"]
    m = spark.createDataFrame([(u, float(i), "L" + str(i % 7)) for i, u in enumerate(ids * 2)], "uid string, time double, location string")
    a = {r.uid_code for r in ps.pseudonymize_users(m, "s1").collect()}
    assert a == set(range(len(set(ids))))
    mapping = ps.dense_codes(m, "uid", "s1", code="c").collect()
    again = ps.dense_codes(m.repartition(13).orderBy(F.rand(7)), "uid", "s1", code="c").collect()
    assert {(r.uid, r.c) for r in mapping} == {(r.uid, r.c) for r in again}
    assert len({r.c for r in mapping}) == len(set(ids))


def test_location_dictionary_covers_every_location(spark):
    m = spark.createDataFrame([("u", 1.0, "a,b"), ("v", 2.0, "c"), ("w", 3.0, "a,b")], "uid string, time double, location string")
    coded = ps.pseudonymize_locations(m, "salt")
    d = {r.location: r.code for r in coded.dictionary.collect()}
    assert sorted(d.values()) == [0, 1]
    got = {(r.uid, r.location_code) for r in coded.movement.collect()}
    assert got == {("u", d["a,b"]), ("v", d["c"]), ("w", d["a,b"])}
