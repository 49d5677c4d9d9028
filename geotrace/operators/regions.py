"""Regions of locations that mainly send their trips, step by step, to one centre.

Every location points to the place that receives most of its trips, if that place draws
more trips in all than the location itself.  These pointers form a forest, and each tree is
a region around its root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.operators.flows import transitions
from geotrace.operators.joins import USER_PARTS, join_lookup
from geotrace.session import materialize, tidy


@tidy
def tree_roots(nodes: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """``node, root``: where the parents of each node end.  Nodes without a parent are
    roots; there must be no circle.

    In each round every node jumps to where its target points, so the distance covered
    doubles and a chain of a million nodes takes twenty rounds.  Many nodes may point to
    one target: its row is looked up in parts.
    """
    at = materialize(nodes.select(F.col(node).alias("node"), F.coalesce(parent, node).alias("root")), "pointers")
    while True:
        ahead = at.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = join_lookup(at, ahead, ["root"], ["node"], salts=USER_PARTS)
        at = materialize(jumped.select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "pointers")
        if at.where("moved").isEmpty():
            return at.select("node", "root")


@tidy
def nodal_regions(movement: DataFrame, interval: float = 21600) -> DataFrame:
    """``location, parent, centre, inflow``: one row per location.

    ``inflow`` counts the trips into a location, made inside buckets of ``interval``
    seconds.  ``parent`` is the main destination of its own trips (ties go to the larger
    inflow, then the smaller text) if that has the larger inflow, else null.  ``centre`` is where the
    parents end; a location without a parent is its own centre.
    """
    trips = materialize(transitions(movement, interval).groupBy("origin", "destination").agg(F.count("*").alias("n")), "trips")
    inflow = trips.groupBy("destination").agg(F.sum("n").alias("inflow"))
    main = (
        trips.join(inflow, "destination")
        .groupBy("origin")
        .agg(F.min_by(F.struct("destination", "inflow"), F.struct(-F.col("n"), -F.col("inflow"), F.col("destination"))).alias("to"))
        .select(F.col("origin").alias("location"), "to")
    )
    places = (
        movement.select("location").distinct()
        .join(inflow.withColumnRenamed("destination", "location"), "location", "left")
        .join(main, "location", "left")
        .withColumn("inflow", F.coalesce("inflow", F.lit(0).cast("long")))
        .select("location", "inflow", F.when(F.col("to.inflow") > F.col("inflow"), F.col("to.destination")).alias("parent"))
    )
    places = materialize(places, "places")
    centres = tree_roots(places, "location", "parent").select(F.col("node").alias("location"), F.col("root").alias("centre"))
    return places.join(centres, "location").select("location", "parent", "centre", "inflow")
