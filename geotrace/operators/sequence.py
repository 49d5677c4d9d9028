"""Ordered scans over a key's whole history that never put one key in one task.

Some steps read a user's rows in order across their whole history: each row
needs the previous row, and runs of rows ("segments": stays, bursts) are
numbered by counting the rows that open one.  A window partitioned by user
alone would send all of a heavy user's rows to one task.  Instead rows are cut
into time chunks and the window runs per (key, chunk).  What crosses a chunk
boundary (the last row of the previous chunk, and the number of segments
opened before the chunk) is carried by a summary with one row per (key,
chunk), whose own per-key window is small however skewed the keys are.  The
summary is joined back once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrace.functions import timecols as tc

CHUNK_SECONDS = 3600

# Width of the pieces into which one user's rows in one slot or bucket are cut.
PIECE_SECONDS = 300.0

# A rule deciding whether a row opens a new segment, given the previous row's
# time and location and this row's; the previous values are never null here.
BreakRule = Callable[[Column, Column, Column, Column], Column]


def segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    opens: BreakRule,
    time: str = "time",
    location: str = "location",
    chunk_seconds: float = CHUNK_SECONDS,
) -> DataFrame:
    """Adds ``prev_time`` and ``prev_location`` (the previous row of the same key
    in ``order``, null on the key's first row) and ``segment``: 1 plus the
    number of earlier rows of the key that open a segment by ``opens``; the
    key's first row always opens one.  ``last_segment`` is the key's number of
    segments (so ``segment == last_segment`` marks its final segment).
    """
    keys = list(keys)
    t, loc = F.col(time), F.col(location)
    rows = _numbered_in_chunks(df, keys, order, opens, t, loc, chunk_seconds)
    place = F.struct(t.alias("t"), loc.alias("l"))
    summary = _chunk_offsets(
        rows.groupBy(*keys, "_chunk").agg(
            F.min_by(place, "_pos").alias("_head"), F.max_by(place, "_pos").alias("_tail"), F.max("_icum").alias("_nib")
        ),
        keys,
        opens,
    )
    first = F.col("_pos") == 1
    return (
        null_safe_join(rows, summary, [*keys, "_chunk"])
        .withColumn("prev_time", F.when(first, F.col("_prev.t")).otherwise(F.col("_pt")))
        .withColumn("prev_location", F.when(first, F.col("_prev.l")).otherwise(F.col("_pl")))
        .withColumn("segment", (F.col("_off") + F.col("_hb") + F.col("_icum")).cast("bigint"))
        .withColumn("last_segment", F.col("_last").cast("bigint"))
        .drop("_chunk", "_pos", "_pt", "_pl", "_icum", "_prev", "_hb", "_off", "_last")
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    opens: BreakRule,
    time: str = "time",
    location: str = "location",
    chunk_seconds: float = CHUNK_SECONDS,
) -> DataFrame:
    """The segments of :func:`segments`, cut at chunk edges: one row per key, chunk
    and segment, with ``head`` and ``tail`` (``t``, ``l``: time and location of its
    first and last row), ``n`` (its rows), ``segment`` and ``last_segment``.

    Rows are reduced to runs inside their chunk, so they are shuffled once and
    only the runs meet the summary of the chunks.
    """
    keys = list(keys)
    t, loc = F.col(time), F.col(location)
    place = F.struct(t.alias("t"), loc.alias("l"))
    found = (
        _numbered_in_chunks(df, keys, order, opens, t, loc, chunk_seconds)
        .groupBy(*keys, "_chunk", "_icum")
        .agg(F.min_by(place, "_pos").alias("head"), F.max_by(place, "_pos").alias("tail"), F.count(F.lit(1)).alias("n"))
    )
    summary = _chunk_offsets(
        found.groupBy(*keys, "_chunk").agg(
            F.min_by("head", "_icum").alias("_head"), F.max_by("tail", "_icum").alias("_tail"), F.max("_icum").alias("_nib")
        ),
        keys,
        opens,
    )
    return null_safe_join(found, summary, [*keys, "_chunk"]).select(
        *keys,
        "head",
        "tail",
        "n",
        (F.col("_off") + F.col("_hb") + F.col("_icum")).cast("bigint").alias("segment"),
        F.col("_last").cast("bigint").alias("last_segment"),
    )


def _numbered_in_chunks(
    df: DataFrame, keys: list[str], order: Sequence[Column], opens: BreakRule, t: Column, loc: Column, chunk_seconds: float
) -> DataFrame:
    """Adds each row's ``_chunk``, its place there (``_pos``), the previous row there
    (``_pt``, ``_pl``) and how many segments opened there after its first row (``_icum``)."""
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        df.withColumn("_chunk", tc.index_of(t, chunk_seconds))
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("_pt", F.lag(t).over(w))
        .withColumn("_pl", F.lag(loc).over(w))
    )
    opened = F.when((F.col("_pos") > 1) & opens(F.col("_pt"), F.col("_pl"), t, loc), 1).otherwise(0)
    return rows.withColumn("_ib", opened).withColumn("_icum", F.sum("_ib").over(running)).drop("_ib")


def _chunk_offsets(summary: DataFrame, keys: list[str], opens: BreakRule) -> DataFrame:
    """For each chunk (with its ``_head``, ``_tail`` and number ``_nib`` of segments
    opened after its first row): the last row before it (``_prev``), whether its first
    row opens a segment (``_hb``), the segments opened before it (``_off``) and the
    key's number of segments (``_last``)."""
    wk = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.withColumn("_prev", F.lag("_tail").over(wk))
    head_opens = F.when(F.col("_prev").isNull(), F.lit(1)).otherwise(
        opens(F.col("_prev.t"), F.col("_prev.l"), F.col("_head.t"), F.col("_head.l")).cast("int")
    )
    return (
        summary.withColumn("_hb", F.coalesce(head_opens, F.lit(0)))
        .withColumn(
            "_off",
            F.coalesce(F.sum(F.col("_nib") + F.col("_hb")).over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_last", F.sum(F.col("_nib") + F.col("_hb")).over(Window.partitionBy(*keys)))
        .select(*keys, "_chunk", "_prev", "_hb", "_off", "_last")
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality, keeping one copy of the keys.

    A plain equi-join makes the optimizer add ``IS NOT NULL`` filters on the
    keys to each side; when ``left`` also feeds another branch of the same
    plan, that filter makes the two branches' shuffles differ and Spark runs
    both.  Null-safe equality adds no such filter, so the shuffle is reused.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c) for c in right.columns])
    on = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col("_r_" + k))
        on = cond if on is None else on & cond
    return left.join(renamed, on, how).drop(*["_r_" + k for k in keys])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    split_seconds: float | None = PIECE_SECONDS,
    time: str = "time",
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prefix + c`` for each of ``columns``: its value on the previous row
    of the same ``keys`` group in ``order`` (null on the group's first row).

    Each group is cut into ``split_seconds``-wide pieces, so that no task holds a
    whole group; the last row of each piece is handed to the next piece through a
    summary with one row per piece.  With ``split_seconds=None`` this is a plain
    ``lag`` over a window partitioned by ``keys``.  ``order`` must start with the
    time.
    """
    keys, columns = list(keys), list(columns)
    if split_seconds is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        for c in columns:
            df = df.withColumn(prefix + c, F.lag(c).over(w))
        return df
    rows = df.withColumn("_piece", tc.index_of(F.col(time), split_seconds))
    w = Window.partitionBy(*keys, "_piece").orderBy(*order)
    rows = rows.withColumn("_ppos", F.row_number().over(w))
    for c in columns:
        rows = rows.withColumn(prefix + c, F.lag(c).over(w))
    tails = rows.groupBy(*keys, "_piece").agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("_ppos")).alias("_ptail")
    )
    handed = tails.select(
        *keys, "_piece", F.lag("_ptail").over(Window.partitionBy(*keys).orderBy("_piece")).alias("_pprev")
    )
    joined = null_safe_join(rows, handed, [*keys, "_piece"])
    first = F.col("_ppos") == 1
    for c in columns:
        joined = joined.withColumn(
            prefix + c, F.when(first, F.col("_pprev").getField(c)).otherwise(F.col(prefix + c))
        )
    return joined.drop("_piece", "_ppos", "_pprev")
