"""Streams resume after a stop without losing or repeating input."""

import os
import random
import tempfile

from geotrace.operators import flows as fl
from geotrace.operators import home as hm
from geotrace.streaming import flows as sflows
from geotrace.streaming import homes as shomes
from geotrace.streaming import logs as slogs
from geotrace.streaming.published import KEPT_VERSIONS, Published
from tests.frames import same_rows, spark_rows

T = 1704067200.0


def _rows(df):
    return spark_rows(df.select("bucket", "origin", "destination", "n_users", "n_trips"))[1]


def test_flow_stream_counts_late_rows_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="geotrace-stream-")
    source, state = os.path.join(base, "in"), os.path.join(base, "state")
    schema = "uid string, time double, location string"
    first = [("u1", T, "A"), ("u1", T + 10, "B"), ("u2", T + 3600, "A"), ("u2", T + 3610, "C")]
    late = [("u1", T + 5, "C"), ("u3", T + 20, "A"), ("u3", T + 30, "B")]
    spark.createDataFrame(first, schema).write.mode("append").parquet(source)
    sflows.start_flow_counts(spark, source, state).awaitTermination()
    spark.createDataFrame(late, schema).write.mode("append").parquet(source)
    sflows.start_flow_counts(spark, source, state).awaitTermination()
    sflows.start_flow_counts(spark, source, state).awaitTermination()
    got = _rows(sflows.read_flow_counts(spark, state))
    want = _rows(fl.flow_counts(spark.createDataFrame(first + late, schema)))
    assert same_rows(got, want) is None


def _arrivals(spark, source, n_files):
    """Made-up movement of a few users, written as files in random order with repeats."""
    r = random.Random(n_files)
    rows = [(f"u{r.randrange(5)}", T + r.randrange(72) * 3600.0 + r.randrange(4) * 900, r.choice("ABC")) for _ in range(150)]
    rows += r.sample(rows, 40)
    schema = "uid string, time double, location string"
    for k in range(n_files):
        spark.createDataFrame(rows[k::n_files], schema).coalesce(1).write.mode("append").parquet(source)
    return spark.createDataFrame(rows, schema)


def test_home_stream_keeps_one_home_per_user_over_merges_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="geotrace-stream-")
    source, state = os.path.join(base, "in"), os.path.join(base, "state")
    assert shomes.read_homes(spark, state).collect() == []
    seen = _arrivals(spark, source, 5)
    for more in range(2):
        shomes.start_detect_home(spark, source, state, max_files_per_trigger=1, merge_after=3).awaitTermination()
        got, want = (spark_rows(df.select("uid", "home", "prob"))[1] for df in (shomes.read_homes(spark, state), hm.detect_home(seen)))
        assert same_rows(got, want) is None
        if not more:
            seen = seen.unionByName(_arrivals(spark, source, 4))


def test_flow_stream_merges_small_files_and_keeps_its_counts(spark):
    base = tempfile.mkdtemp(prefix="geotrace-stream-")
    source, state = os.path.join(base, "in"), os.path.join(base, "state")
    seen = _arrivals(spark, source, 7)
    sflows.start_flow_counts(spark, source, state, max_files_per_trigger=1, merge_after=3).awaitTermination()
    assert same_rows(_rows(sflows.read_flow_counts(spark, state)), _rows(fl.flow_counts(seen))) is None
    parts = Published(spark, state).parts()
    assert parts and all(len(folders) < 3 for folders in parts.values())


def test_a_repeated_batch_starts_from_the_version_before_it(spark):
    table = Published(spark, tempfile.mkdtemp(prefix="geotrace-published-"))
    for batch, folder in [(0, "a"), (1, "b"), (1, "b again")]:
        parts = table.parts(before_batch=batch)
        table.publish(batch, {"rows": [*parts.get("rows", []), folder]})
        assert table.parts(before_batch=1).get("rows", []) == ["a"]
    assert table.parts()["rows"] in (["a", "b"], ["a", "b again"])


def test_old_versions_go_and_the_newest_stays(spark):
    table = Published(spark, tempfile.mkdtemp(prefix="geotrace-published-"))
    made = []
    for batch in range(KEPT_VERSIONS + 3):
        made.append(table.write(spark.range(batch + 1)))
        table.publish(batch, {"rows": [made[-1]]})
    assert [os.path.exists(f) for f in made] == [False] * 3 + [True] * KEPT_VERSIONS
    assert table.read(table.parts()["rows"], "id long").count() == KEPT_VERSIONS + 3


def test_line_streams_resume_without_duplicates(spark):
    base = tempfile.mkdtemp(prefix="geotrace-stream-")
    source, out_a, out_b = (os.path.join(base, n) for n in ("in", "days", "parsed"))
    fields = ["1683000000.5", "", "1", "u", *[""] * 21, "120.1", "30.1"]
    good = "\t".join(fields)
    batches = [[good, "", "garbage"], [good, "1683090000\tshort"]]
    for batch in batches:
        spark.createDataFrame([(v,) for v in batch], "value string").write.mode("append").parquet(source)
        for q in slogs.start_split_by_day(spark, source, out_a) + slogs.start_parse_lines(spark, source, out_b):
            q.awaitTermination()
    days = spark.read.text(os.path.join(out_a, "days")).collect()
    assert sorted(r.day for r in days) == ["SET0502", "SET0502", "SET0503"]
    assert spark.read.text(os.path.join(out_a, "rejected")).count() == 2
    assert spark.read.parquet(os.path.join(out_b, "rows")).count() == 2
    assert spark.read.text(os.path.join(out_b, "rejected")).count() == 3


def test_stream_reports_equal_batch_reports_on_odd_tables(spark, data_root):
    import os

    from geotrace.plans import movement_reports, web_log_reports

    folder = os.path.join(data_root, "odd")
    pairs = [
        (sflows.stream_flow_counts, movement_reports.flow_counts_hourly),
        (shomes.stream_detect_home, movement_reports.detect_home),
        (slogs.stream_parse_web_log_lines, web_log_reports.parse_web_log_lines),
        (slogs.stream_split_logs_by_day, web_log_reports.split_logs_by_day),
    ]
    for stream, batch in pairs:
        got, want = stream(spark, folder), batch(spark, folder)
        assert same_rows(spark_rows(got)[1], spark_rows(want.select(got.columns))[1]) is None
