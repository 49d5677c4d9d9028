"""How easily users of a movement data set can be told apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrace.operators.trajectory import location_counts


def reidentification_report(movement: DataFrame, places: int = 3, small_group: int = 5) -> DataFrame:
    """``top_n, n_users, n_unique, n_small`` for ``top_n`` from 1 to ``places``.

    Users with at least ``top_n`` locations are grouped by the set of their ``top_n`` most
    visited ones (by rows, ties to the smaller text; order ignored).  ``n_unique`` of
    them are alone in their group and ``n_small`` are in groups of fewer than
    ``small_group`` users.  Counts are 0 where no user has enough locations.
    """
    ranks = Window.partitionBy("uid").orderBy(F.desc("n"), "location")
    top = location_counts(movement).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= places)
    visited = top.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("rank", "location"))).alias("places"))
    sets = visited.select(F.explode(F.sequence(F.lit(1), F.size("places"))).alias("top_n"), "places").select(
        "top_n", F.array_sort(F.slice("places.location", F.lit(1), F.col("top_n"))).alias("set")
    )
    groups = sets.groupBy("top_n", "set").agg(F.count("*").alias("n")).select("top_n", "n")
    every = movement.sparkSession.range(1, places + 1).select(F.col("id").cast("int").alias("top_n"), F.lit(0).cast("long").alias("n"))

    def users(where: Column) -> Column:
        return F.sum(F.when(where, F.col("n")).otherwise(0))

    return groups.unionByName(every).groupBy("top_n").agg(
        F.sum("n").alias("n_users"), users(F.col("n") == 1).alias("n_unique"), users(F.col("n") < small_group).alias("n_small")
    )
