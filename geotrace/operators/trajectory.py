"""Trajectory cleaning and compression: shares, ping-pong smoothing, repeat
removal and stays.

A user's rows are read in the order of :mod:`geotrace.functions.ordering`
(time, then ``seq`` if present, then location text).  Per-slot steps use
windows partitioned by (user, slot), cut further into pieces when a single
(user, slot) is very large; steps that need a user's whole history
(stays, anchored windows) use the chunked scans of
:mod:`geotrace.operators.sequence`, so no step needs one task per user.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrace.functions import timecols as tc
from geotrace.functions.ordering import order_columns
from geotrace.operators import sequence as sq
from geotrace.session import materialize


def location_counts(movement: DataFrame) -> DataFrame:
    """``uid, location, n``: rows per user and location, repeats counted."""
    return movement.groupBy("uid", "location").agg(F.count(F.lit(1)).alias("n"))


def location_share(movement: DataFrame) -> DataFrame:
    """``uid, location, n, share``: share of the user's rows at each location."""
    counts = location_counts(movement)
    totals = counts.groupBy("uid").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "uid", "inner").select(
        "uid", "location", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def _with_previous_in_slot(movement: DataFrame, slot: float, split_seconds) -> tuple[DataFrame, float | None]:
    """Every row with its slot (``_slot``) and the previous row's location in
    the slot (``_p``); partitioned by (user, slot), or by (user, slot, piece)
    with ``split_seconds``.  Also returns the resolved piece width."""
    rows = movement.withColumn("_slot", tc.index_of("time", slot))
    rows = sq.with_previous(rows, ["uid", "_slot"], order_columns(rows), ["location"], split_seconds)
    return rows.withColumnRenamed("prev_location", "_p"), split_seconds


def _switches(rows: DataFrame, counts: DataFrame, merge_ties: bool) -> DataFrame:
    """``uid, _slot, _minor, _major, _major_n``: one row per location change.

    Only the changes (usually a small share of all rows) meet the per-location
    counts, so the full rows are shuffled once, by (user, slot).
    """
    sw = rows.filter(F.col("_p").isNotNull() & (F.col("_p") != F.col("location"))).select(
        "uid", "_slot", "_p", "location"
    )
    sw = sq.null_safe_join(sw, counts.select("uid", F.col("location").alias("_p"), F.col("n").alias("_pn")), ["uid", "_p"])
    sw = sq.null_safe_join(sw, counts.select("uid", "location", F.col("n").alias("_n")), ["uid", "location"])
    if merge_ties:
        tie = F.col("_pn") == F.col("_n")
        p_minor = F.when(tie, F.col("_p") > F.col("location")).otherwise(F.col("_pn") < F.col("_n"))
    else:
        p_minor = F.col("_pn") <= F.col("_n")
    return sw.select(
        "uid",
        "_slot",
        F.when(p_minor, F.col("_p")).otherwise(F.col("location")).alias("_minor"),
        F.when(p_minor, F.col("location")).otherwise(F.col("_p")).alias("_major"),
        F.when(p_minor, F.col("_n")).otherwise(F.col("_pn")).alias("_major_n"),
    )


def _pairs(switches: DataFrame, min_switches: int) -> DataFrame:
    return (
        switches.groupBy("uid", "_slot", "_minor", "_major", "_major_n")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_switches)
    )


def oscillating_pairs(
    movement: DataFrame,
    slot: float = tc.SLOT_SECONDS,
    min_switches: int = 3,
    merge_ties: bool = False,
    split_seconds: float | None = sq.PIECE_SECONDS,
) -> DataFrame:
    """``uid, slot, minor, major, n``: location pairs a user switches between at
    least ``min_switches`` times inside one slot.

    A switch from ``p`` to ``c`` is filed under (rarer, commoner) by the user's
    whole-history row counts.  On equal counts it is filed as (p, c), so the two
    directions count apart (and if both reach the threshold the labels swap);
    ``merge_ties=True``
    files both directions with the smaller location text as the major.
    """
    rows, _ = _with_previous_in_slot(movement, slot, split_seconds)
    return _pairs(_switches(rows, location_counts(movement), merge_ties), min_switches).select(
        "uid",
        F.col("_slot").alias("slot"),
        F.col("_minor").alias("minor"),
        F.col("_major").alias("major"),
        "n",
    )


def _relabelled(
    movement: DataFrame, slot: float, min_switches: int, merge_ties: bool, split_seconds: float | None = sq.PIECE_SECONDS
) -> tuple[DataFrame, float | None]:
    rows, split = _with_previous_in_slot(movement, slot, split_seconds)
    rules = (
        _pairs(_switches(rows, location_counts(movement), merge_ties), min_switches)
        .groupBy("uid", "_slot", "_minor")
        .agg(F.min_by("_major", F.struct(-F.col("n"), -F.col("_major_n"), F.col("_major"))).alias("_to"))
        .groupBy("uid", "_slot")
        .agg(F.map_from_entries(F.collect_list(F.struct("_minor", "_to"))).alias("_rules"))
    )
    relabelled = rows.join(rules, ["uid", "_slot"], "left").withColumn(
        "_new", F.coalesce(F.try_element_at(F.col("_rules"), F.col("location")), F.col("location"))
    )
    return relabelled, split


def smooth_oscillation(
    movement: DataFrame,
    slot: float = tc.SLOT_SECONDS,
    min_switches: int = 3,
    merge_ties: bool = False,
    split_seconds: float | None = sq.PIECE_SECONDS,
) -> DataFrame:
    """Relabels, within each slot, the minor location of every oscillating pair
    as its major.  One minor with several majors takes the pair with the most
    switches, then the commoner major, then the smaller major text.  Rules apply
    once: with A to B and B to C, A becomes B and B becomes C.

    Returns every input row with ``location`` replaced and the input location
    kept as ``original_location``.
    """
    out, _ = _relabelled(movement, slot, min_switches, merge_ties, split_seconds)
    extra = [c for c in movement.columns if c not in ("uid", "time", "location")]
    return out.select(
        "uid", "time", F.col("_new").alias("location"), F.col("location").alias("original_location"), *extra
    )


def drop_repeats_in_slot(
    movement: DataFrame, slot: float = tc.SLOT_SECONDS, split_seconds: float | None = sq.PIECE_SECONDS
) -> DataFrame:
    """Keeps the first row of each same-location run, restarting in every slot."""
    rows = movement.withColumn("_slot", tc.index_of("time", slot))
    rows = sq.with_previous(rows, ["uid", "_slot"], order_columns(rows), ["location"], split_seconds, prefix="_prev_")
    return rows.filter(~F.col("location").eqNullSafe(F.col("_prev_location"))).drop("_slot", "_prev_location")


def smooth_and_drop_repeats(
    movement: DataFrame,
    slot: float = tc.SLOT_SECONDS,
    min_switches: int = 3,
    merge_ties: bool = False,
    split_seconds: float | None = sq.PIECE_SECONDS,
) -> DataFrame:
    """Ping-pong relabelling followed by in-slot repeat removal on the new labels.

    Both steps run in one (user, slot) partitioning: the repeat check orders the
    relabelled rows exactly as the switches were read (by original location on
    equal times).
    """
    out, split = _relabelled(movement, slot, min_switches, merge_ties, split_seconds)
    out = sq.with_previous(out, ["uid", "_slot"], order_columns(out), ["_new"], split)
    extra = [c for c in movement.columns if c not in ("uid", "time", "location")]
    return out.filter(~F.col("_new").eqNullSafe(F.col("prev__new"))).select(
        "uid", "time", F.col("_new").alias("location"), *extra
    )


def stays(movement: DataFrame, gap: float = 21600, keep_last: bool = True, chunk_seconds: float = sq.CHUNK_SECONDS) -> DataFrame:
    """``uid, start_time, end_time, location``: each user's same-location runs.

    A stay starts at the user's first row, at a location change, and after a
    silence of ``gap`` seconds or more; it spans its first to its last row.
    ``keep_last=False`` drops each user's final stay (compatibility mode).
    """
    rows = movement.select("uid", "time", "location", *(["seq"] if "seq" in movement.columns else []))

    def opens(pt, pl, t, loc):
        return (pl != loc) | (t - pt >= F.lit(float(gap)))

    runs = sq.runs(rows, ["uid"], order_columns(rows), opens, chunk_seconds=chunk_seconds)
    if not keep_last:
        runs = runs.filter(F.col("segment") < F.col("last_segment"))
    out = runs.groupBy("uid", "segment").agg(
        F.min("head.t").alias("start_time"), F.max("tail.t").alias("end_time"), F.min_by("head.l", "head.t").alias("location")
    )
    return out.select("uid", "start_time", "end_time", "location")


def dwell_time_per_location(stays_df: DataFrame) -> DataFrame:
    """``location, n_stays, n_users, dwell_seconds``: how long users stayed at each
    location in total (a one-row stay adds nothing), to rank places by presence."""
    per_user = stays_df.groupBy("location", "uid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("end_time") - F.col("start_time")).alias("_d")
    )
    return per_user.groupBy("location").agg(
        F.sum("_n").cast("bigint").alias("n_stays"),
        F.count(F.lit(1)).alias("n_users"),
        F.sum("_d").alias("dwell_seconds"),
    )


def _exits(pieces: DataFrame, span: float, chunk_seconds: float) -> DataFrame:
    """Adds ``exits``: for each time of a piece, when the next window may open after the
    piece if a window opens at that time.

    Every time points to the first one at least ``span`` later.  Each round replaces a
    pointer by that of its target, which doubles its reach; a piece has room for few
    windows, so a handful of rounds leads to the last one.
    """
    later = F.transform(
        "rows", lambda r: F.when(F.get("rows", r["reach"] - 1)["time"] >= r["time"] + F.lit(span), r["reach"] - 1).otherwise(r["reach"])
    )
    ends = pieces.withColumn("to", later).withColumn("to", F.transform("to", lambda j, i: F.when(j < F.size("to"), j).otherwise(i)))
    for _ in range(math.ceil(math.log2(chunk_seconds / span + 2))):
        ends = ends.withColumn("to", F.transform("to", lambda j: F.get("to", j)))
    return ends.withColumn("exits", F.transform("to", lambda j: F.get("rows", j)["time"] + F.lit(span))).drop("to")


def _entries(pieces: DataFrame, span: float, chunk_seconds: float) -> DataFrame:
    """``uid, segment, chunk, entry``: when the next window may open in each piece that
    goes on from the piece before it.

    A piece maps each time at which a window may open to the time at which one may open
    after it.  The maps of a burst are applied in order.  Only pieces that reach the edge
    of their chunk can have a neighbour, and only the times of their first ``span`` seconds matter.
    """
    start = F.col("chunk") * F.lit(float(chunk_seconds))
    first, last = F.element_at("rows", 1)["time"], F.element_at("rows", -1)["time"]
    at_edge = pieces.where((first < start + span) | (last >= start + F.lit(float(chunk_seconds)) - span))
    times = F.col("rows.time")
    used = F.size(F.filter(times, lambda t: t < start + span)) + 1
    maps = _exits(at_edge, span, chunk_seconds).select(
        "uid", "segment", F.struct("chunk", F.slice(F.arrays_zip(times.alias("time"), F.col("exits").alias("exit")), F.lit(1), used).alias("map")).alias("piece")
    )
    bursts = maps.groupBy("uid", "segment").agg(F.array_sort(F.collect_list("piece")).alias("pieces")).where(F.size("pieces") > 1)
    none = F.array().cast("array<struct<chunk:bigint,entry:double>>")

    def through(state, piece):
        entered = F.get(F.filter(piece["map"], lambda m: m["time"] >= state["entry"]), F.lit(0))["exit"]
        return F.struct(
            F.coalesce(entered, state["entry"]).alias("entry"),
            F.concat(state["found"], F.array(F.struct(piece["chunk"].alias("chunk"), state["entry"].alias("entry")))).alias("found"),
        )

    found = F.aggregate("pieces", F.struct(F.lit(float("-inf")).alias("entry"), none.alias("found")), through, lambda s: s["found"])
    return bursts.select("uid", "segment", F.inline(found))


def drop_repeats_anchored(movement: DataFrame, span: float = 60, chunk_seconds: float = sq.CHUNK_SECONDS) -> DataFrame:
    """Removes repeats inside ``span``-second windows that each start at a data row.

    The user's first row opens a window; the first row at least ``span``
    seconds after the current window's first row opens the next.  Each window
    keeps its first row and every row whose location differs from the previous
    row's.  Example: one location at 0, 40, 80, 120, 140 keeps 0, 80 and 140.

    A silence of ``span`` or more always opens a window, so rows are first cut
    into bursts at such gaps, and bursts into pieces at the edges of chunks.  What a
    piece must know of those before it is one time, found from small maps
    (:func:`_entries`); then each piece finds its windows in one pass over its
    distinct times.  No task holds a whole burst or user.  The rows with their bursts
    are read three times, so they are written once under the shared checkpoint folder.
    """
    span = float(span)
    base_cols = ["uid", "time", "location", *(["seq"] if "seq" in movement.columns else [])]
    rows = movement.select(*base_cols)

    def opens(pt, pl, t, loc):
        return t - pt >= F.lit(span)

    scanned = materialize(sq.segments(rows, ["uid"], order_columns(rows), opens, chunk_seconds=chunk_seconds), "bursts")
    repeat = F.coalesce(F.col("prev_location") == F.col("location"), F.lit(False))
    reach = F.expr(f"count(1) OVER (PARTITION BY uid, segment, chunk ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND {span!r}D FOLLOWING)")
    firsts = scanned.where(~F.col("time").eqNullSafe(F.col("prev_time"))).withColumn("chunk", tc.index_of("time", chunk_seconds))
    row = F.struct("time", *[c for c in base_cols if c not in ("uid", "time")], repeat.alias("repeat"), reach.cast("int").alias("reach"))
    pieces = firsts.select("uid", "segment", "chunk", row.alias("row")).groupBy("uid", "segment", "chunk").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    entered = sq.null_safe_join(pieces, _entries(pieces, span, chunk_seconds), ["uid", "segment", "chunk"], "left")
    start = F.struct(F.coalesce("entry", F.lit(float("-inf"))).alias("next"), F.slice("rows", 1, 0).alias("found"))

    def step(state, r):
        found = F.when(r["repeat"], F.concat(state["found"], F.array(r))).otherwise(state["found"])
        return F.when(r["time"] >= state["next"], F.struct((r["time"] + F.lit(span)).alias("next"), found.alias("found"))).otherwise(state)

    repeats = entered.select("uid", F.inline(F.aggregate("rows", start, step, lambda s: s["found"]))).select(*base_cols)
    return scanned.where(~repeat).select(*base_cols).unionByName(repeats)
