"""Origin-destination flows between locations.

Rows are grouped by user and time bucket before they are paired, so a move
that crosses a bucket boundary is not a trip.  Inside a (user, bucket) group
each adjacent pair of rows at different locations is one directed trip; repeat
trips all count.  Buckets are indices, ``floor(time / interval)``.

The pairing window is partitioned by (user, bucket), so a heavy user's history
is spread over as many tasks as it has buckets, and the per-edge counts are
aggregated twice (per user and edge, then per edge) so both aggregates combine
map-side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrace.functions import timecols as tc
from geotrace.functions.ordering import order_columns
from geotrace.operators import sequence as sq


def transitions(movement: DataFrame, interval: float = 3600, piece_seconds: float = sq.PIECE_SECONDS) -> DataFrame:
    """``uid, bucket, origin, destination``: one row per location change inside a bucket.

    Rows are ordered within pieces of ``piece_seconds``, so a user's bucket of any
    size is spread over several tasks.  Changes from one piece to the next are found
    among the first and last rows of the pieces alone.
    """
    rows = movement.withColumn("bucket", tc.index_of(F.col("time"), interval)).withColumn("_piece", tc.index_of(F.col("time"), piece_seconds))
    order = order_columns(rows)
    piece = Window.partitionBy("uid", "bucket", "_piece").orderBy(*order)
    here = F.struct("location").alias("_here")
    placed = rows.select("*", here).withColumn("_before", F.lag("_here").over(piece)).withColumn("_after", F.lead("_here").over(piece))
    ends = placed.filter(F.col("_before").isNull() | F.col("_after").isNull())
    across = ends.withColumn("_across", F.lag("_here").over(Window.partitionBy("uid", "bucket").orderBy("_piece", *order)))
    steps = placed.select("uid", "bucket", F.col("_before.location").alias("origin"), F.col("location").alias("destination")).unionByName(
        across.filter(F.col("_before").isNull()).select(
            "uid", "bucket", F.col("_across.location").alias("origin"), F.col("location").alias("destination")
        )
    )
    return steps.filter(F.col("origin") != F.col("destination"))


def flow_counts(movement: DataFrame, interval: float = 3600, piece_seconds: float = sq.PIECE_SECONDS) -> DataFrame:
    """``bucket, origin, destination, n_users, n_trips`` over every edge with a trip."""
    per_user = transitions(movement, interval, piece_seconds).groupBy("bucket", "origin", "destination", "uid").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return per_user.groupBy("bucket", "origin", "destination").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("trips").cast("bigint").alias("n_trips")
    )


def filter_flows(flows: DataFrame, min_count: int = 5, by: str = "users") -> DataFrame:
    """Keeps edges with at least ``min_count`` distinct users (``by="users"``) or
    trips (``by="trips"``)."""
    if by not in ("users", "trips"):
        raise ValueError(f"by must be 'users' or 'trips', not {by!r}")
    return flows.filter(F.col("n_users" if by == "users" else "n_trips") >= min_count)


def sort_flows(flows: DataFrame) -> DataFrame:
    """Global order: bucket numerically, then origin and destination as text."""
    return flows.orderBy("bucket", "origin", "destination")


def flow_report(
    movement: DataFrame,
    interval: float = 21600,
    min_count: int = 5,
    by: str = "users",
    piece_seconds: float = sq.PIECE_SECONDS,
) -> DataFrame:
    """Thresholded, sorted flows: the six-hour origin-destination report."""
    return sort_flows(filter_flows(flow_counts(movement, interval, piece_seconds), min_count, by))
