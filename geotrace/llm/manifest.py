"""Merkle manifest of a dataset: one hash per row, folded tree by tree into one root.

Rows of one source form a tree, and the roots of all sources form the tree above
them.  Whoever holds the root can check any single row against it with the hashes
of the row's siblings alone.

A tree grows level by level.  Nodes are numbered from 0, and the siblings of a node
are the other numbers of its run, which the node computes (by XOR where runs have two
nodes, by slot offsets otherwise) and finds with an equijoin on tree and number.  The
first node of each run then emits the parent.  Every key occurs once, so no task holds
a whole tree or source.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrace.llm.tables import materialize
from geotrace.session import tidy

ARITY = 3


def digest(*parts: Column) -> Column:
    """SHA-256 as lowercase hex of the joined parts; digests enter as hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the number of UTF-8 bytes, a
    colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to with the steps of a proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof from the leaf up, each run left to right, joined."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Replaces ``group`` by ``tree`` (a number that rises with the group, nulls first)
    and adds ``node``, the row's number in its group by ``order``, and ``width``, the
    group's number of rows.

    Rows are range-sorted, so a group of any size spans many tasks; what a task must
    know of the others is one row for each group that a task holds.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = materialize(ranged.withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    task = F.shiftright("_at", 33)
    runs = placed.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_group",
        "_task",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.min("_first").over(whole).alias("tree"),
        F.sum("_n").over(whole).alias("width"),
    )
    return (
        placed.join(runs, (task == F.col("_task")) & F.col(group).eqNullSafe(F.col("_group")))
        .withColumn("node", F.col("_at") + F.col("_shift"))
        .drop("_at", "_group", "_task", "_shift", group)
    )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Adds ``step``: the joined digests of a node's siblings on its left and right."""
    slot = F.col("node") % arity
    joined, found = nodes, [F.col("digest")]
    for shift in range(1, arity):
        at = F.col("node").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("node") - slot + (slot + shift) % arity
        other = nodes.select(F.col("tree").alias(f"_tree{shift}"), F.col("node").alias(f"_node{shift}"), F.col("digest").alias(f"_digest{shift}"))
        joined = joined.join(other, (F.col("tree") == F.col(f"_tree{shift}")) & (at == F.col(f"_node{shift}")), "left")
        found.append(F.col(f"_digest{shift}"))
    run = F.transform(F.sequence(F.lit(0), F.lit(arity - 1)), lambda s: F.get(F.array(*found), F.pmod(s - slot, F.lit(arity)).cast("int")))
    left = F.array_join(F.slice(run, F.lit(1), slot.cast("int")), "")
    right = F.array_join(F.slice(run, (slot + 2).cast("int"), F.lit(arity)), "")
    return joined.select(*nodes.columns, F.struct(left.alias("left"), right.alias("right")).alias("step"))


class _Forest(NamedTuple):
    levels: list[DataFrame]  # tree, node, step of every node that has a parent
    roots: DataFrame  # tree, level, digest


def _grow(leaves: DataFrame, arity: int) -> _Forest:
    """All trees at once, from ``tree, node, width, digest``."""
    levels, roots = [], []
    nodes = leaves.select("tree", "node", "width", "digest")
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while True:
        roots.append(nodes.where("width = 1").select("tree", F.lit(len(levels)).alias("level"), "digest"))
        if widest <= 1:
            break
        level = materialize(_with_siblings(nodes.where("width > 1"), arity), "tree-level")
        levels.append(level.select("tree", "node", "step"))
        nodes = level.where(F.col("node") % arity == 0).select(
            "tree",
            F.floor(F.col("node") / arity).alias("node"),
            F.ceil(F.col("width") / arity).alias("width"),
            digest(F.col("step.left"), F.col("digest"), F.col("step.right")).alias("digest"),
        )
        widest = -(-widest // arity)
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return _Forest(levels, materialize(every, "tree-roots"))


def _proofs(forest: _Forest, above: DataFrame, arity: int) -> DataFrame:
    """``tree, node, proof`` and the other columns of ``above`` for every leaf, where
    ``above`` holds the proof of each tree's root (``tree, proof, ...``).  Proofs pass
    from the roots down, one level at a time, so each is joined with its few children."""
    carried = [c for c in above.columns if c not in ("tree", "proof")]
    tops = forest.roots.select("tree", "level").join(above, "tree")
    proofs = None
    for level in range(len(forest.levels), -1, -1):
        here = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("node"), "proof", *carried)
        if proofs is not None:
            parents = proofs.select(F.col("tree").alias("_tree"), F.col("node").alias("_parent"), F.col("proof").alias("_proof"), *carried)
            below = forest.levels[level].join(parents, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("node") / arity) == F.col("_parent")))
            here = here.unionByName(below.select("tree", "node", F.concat(F.array("step"), "_proof").alias("proof"), *carried))
        proofs = here
    return proofs


@tidy
def build(rows: DataFrame, values: list[str], group: str = "source", order: str = "doc_id", keep: list[str] | None = None, arity: int = ARITY) -> DataFrame:
    """The manifest: for every row ``order``, ``leaf`` (the digest of its ``values``),
    ``subroot`` (of its ``group``), ``root`` (of all rows), ``proof`` and the ``keep``
    columns.

    Leaves of a group stand in the order of ``order``, groups in their own, nulls
    first.  While a tree has several nodes, every ``arity`` consecutive ones (fewer in
    the last run) become the digest of their joined digests.  ``proof`` lists the
    siblings met from leaf to root, ``left`` and ``right`` of the path: with them
    :func:`fold` leads from the leaf to the root.

    Repeated rows are leaves each.  Rows that share their ``order`` value stand in the
    order of their digests.  An empty table gives no rows.
    """
    kept = F.struct(F.col(order).alias("_order"), *[F.col(f"`{c}`") for c in keep or []])
    leaves = rows.select(F.col(group).alias("_tree"), F.col(order).alias("_by"), row_digest(*[F.col(f"`{v}`") for v in values]).alias("digest"), kept.alias("_row"))
    leaves = materialize(_numbered(materialize(leaves, "leaves"), "_tree", ["_by", "digest"]).drop("_by"), "numbered-leaves")
    trees = _grow(leaves, arity)
    subroots = materialize(_numbered(trees.roots.select(F.col("tree").alias("source_tree"), F.col("tree").alias("_by"), "digest", F.lit(0).alias("_all")), "_all", ["_by"]).drop("_by"), "subroots")
    top = _grow(subroots, arity)
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    upper = _proofs(top, top.roots.select("tree", no_steps.alias("proof"), F.col("digest").alias("root")), arity)
    above = subroots.join(upper, ["tree", "node"]).select(F.col("source_tree").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    proofs = _proofs(trees, materialize(above, "upper-proofs"), arity)
    return leaves.join(proofs, ["tree", "node"]).select(
        F.col("_row._order").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col("_row")[c].alias(c) for c in keep or []]
    )
