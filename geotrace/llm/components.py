"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.operators.joins import join_lookup
from geotrace.llm.tables import materialize
from geotrace.session import tidy


@tidy
def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``, both long).

    Two nodes get the same root exactly when a chain of links joins them.  In each
    round every node points to its smallest neighbour, links are redrawn between
    the nodes pointed to, and links inside one node vanish.  Nodes must be numbered
    at random (a hash), so that each round removes a constant share of the nodes.
    Each round's tables are written to the shared work folder; nodes with very many
    links are split over tasks.
    """
    open_links = materialize(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = None
    while not open_links.isEmpty():
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        steps = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "steps")
        if roots is None:
            roots = steps.select("node", F.col("to").alias("root"))
        else:
            moved = join_lookup(roots, steps.select(F.col("node").alias("root"), "to"), ["root"], ["node"], "left", shuffled=True)
            roots = materialize(moved.select("node", F.coalesce("to", "root").alias("root")), "roots")
        a = join_lookup(open_links, steps.select(F.col("node").alias("a"), F.col("to").alias("to_a")), ["a"], ["b"], shuffled=True)
        b = join_lookup(a, steps.select(F.col("node").alias("b"), F.col("to").alias("to_b")), ["b"], ["a"], shuffled=True)
        redrawn = b.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        open_links = materialize(redrawn.distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0) if roots is None else roots
