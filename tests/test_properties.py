"""Sequential operators against plain-Python brute force on random small tables.

The tables are made up for the tests: a few users (ids that sort differently
as text and as numbers), many equal times, exact repeats and three locations,
shuffled into random partitions before Spark sees them.
"""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geotrace.operators import flows as fl
from geotrace.operators import trajectory as tj

T = 1704067200.0
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["u1", "2", "10"]), st.integers(0, 720).map(lambda k: T + 10.0 * k), st.sampled_from("ABC")),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def by_user(rows):
    out = defaultdict(list)
    for u, t, loc in rows:
        out[u].append((t, loc))
    return {u: sorted(v) for u, v in out.items()}


def frame(spark, rows, seed):
    return spark.createDataFrame(rows, "uid string, time double, location string").repartition(3 + seed % 4)


def bag(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def brute_stays(rows, gap, keep_last=True):
    out = []
    for u, seq in by_user(rows).items():
        stays, cur = [], None
        for t, loc in seq:
            if cur is None or loc != cur[2] or t - last >= gap:
                if cur:
                    stays.append((u, cur[0], cur[1], cur[2]))
                cur = [t, t, loc]
            cur[1] = t
            last = t
        stays.append((u, cur[0], cur[1], cur[2]))
        out.extend(stays if keep_last else stays[:-1])
    return Counter(out)


def brute_anchored(rows, span):
    out = []
    for u, seq in by_user(rows).items():
        start, prev = None, None
        for t, loc in seq:
            if start is None or t >= start + span:
                start = t
                out.append((u, t, loc))
            elif loc != prev:
                out.append((u, t, loc))
            prev = loc
    return Counter(out)


def brute_flows(rows, interval):
    trips = Counter()
    users = defaultdict(set)
    groups = defaultdict(list)
    for u, t, loc in rows:
        groups[(u, int(t // interval))].append((t, loc))
    for (u, b), seq in groups.items():
        seq.sort()
        for (_, a), (_, c) in zip(seq, seq[1:]):
            if a != c:
                trips[(b, a, c)] += 1
                users[(b, a, c)].add(u)
    return Counter({(b, a, c, len(users[(b, a, c)]), n): 1 for (b, a, c), n in trips.items()})


def brute_slot_repeats(rows, slot):
    out = []
    groups = defaultdict(list)
    for u, t, loc in rows:
        groups[(u, int(t // slot))].append((t, loc))
    for (u, _), seq in groups.items():
        seq.sort()
        prev = None
        for t, loc in seq:
            if loc != prev:
                out.append((u, t, loc))
            prev = loc
    return Counter(out)


def brute_smooth(rows, slot=1800, min_switches=3):
    counts = Counter((u, loc) for u, _, loc in rows)
    groups = defaultdict(list)
    for u, t, loc in rows:
        groups[(u, int(t // slot))].append((t, loc))
    out = []
    for (u, s), seq in groups.items():
        seq.sort()
        pairs = Counter()
        for (_, p), (_, c) in zip(seq, seq[1:]):
            if p != c:
                pair = (p, c) if counts[(u, p)] <= counts[(u, c)] else (c, p)
                pairs[pair] += 1
        rules = {}
        for (minor, major), n in pairs.items():
            if n >= min_switches:
                rank = (-n, -counts[(u, major)], major)
                if minor not in rules or rank < rules[minor][0]:
                    rules[minor] = (rank, major)
        prev = None
        for t, loc in seq:
            new = rules[loc][1] if loc in rules else loc
            if new != prev:
                out.append((u, t, new))
            prev = new
    return Counter(out)


@SETTINGS
@given(rows=rows_strategy, seed=st.integers(0, 100))
def test_stays_match_brute_force(spark, rows, seed):
    df = frame(spark, rows, seed)
    want = brute_stays(rows, 600)
    assert bag(tj.stays(df, gap=600), "uid", "start_time", "end_time", "location") == want
    assert bag(tj.stays(df, gap=600, chunk_seconds=300), "uid", "start_time", "end_time", "location") == want
    without_last = brute_stays(rows, 600, keep_last=False)
    assert bag(tj.stays(df, gap=600, keep_last=False), "uid", "start_time", "end_time", "location") == without_last


@SETTINGS
@given(rows=rows_strategy, seed=st.integers(0, 100))
def test_anchored_windows_match_brute_force(spark, rows, seed):
    df = frame(spark, rows, seed)
    want = brute_anchored(rows, 60)
    assert bag(tj.drop_repeats_anchored(df, 60), "uid", "time", "location") == want
    assert bag(tj.drop_repeats_anchored(df, 60, chunk_seconds=90), "uid", "time", "location") == want


@SETTINGS
@given(rows=rows_strategy, seed=st.integers(0, 100))
def test_flows_match_brute_force(spark, rows, seed):
    got = bag(fl.flow_counts(frame(spark, rows, seed), 1800), "bucket", "origin", "destination", "n_users", "n_trips")
    assert got == brute_flows(rows, 1800)
    split = fl.flow_counts(frame(spark, rows, seed), 1800, piece_seconds=120)
    assert bag(split, "bucket", "origin", "destination", "n_users", "n_trips") == got
    assert all(n_users <= n_trips for _, _, _, n_users, n_trips in got)


@SETTINGS
@given(rows=rows_strategy, seed=st.integers(0, 100))
def test_slot_repeats_and_smoothing_match_brute_force(spark, rows, seed):
    df = frame(spark, rows, seed)
    assert bag(tj.drop_repeats_in_slot(df, 1800), "uid", "time", "location") == brute_slot_repeats(rows, 1800)
    assert bag(tj.smooth_and_drop_repeats(df), "uid", "time", "location") == brute_smooth(rows)
    assert bag(tj.drop_repeats_in_slot(df, 1800, split_seconds=120), "uid", "time", "location") == brute_slot_repeats(rows, 1800)
    assert bag(tj.smooth_and_drop_repeats(df, split_seconds=120), "uid", "time", "location") == brute_smooth(rows)


@SETTINGS
@given(rows=rows_strategy, seed=st.integers(0, 100))
def test_whole_slots_match_brute_force(spark, rows, seed):
    df = frame(spark, rows, seed)
    assert bag(tj.drop_repeats_in_slot(df, 1800, split_seconds=None), "uid", "time", "location") == brute_slot_repeats(rows, 1800)
    assert bag(tj.smooth_and_drop_repeats(df, split_seconds=None), "uid", "time", "location") == brute_smooth(rows)
