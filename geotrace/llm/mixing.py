"""Mixes sources to target weights by cutting each at its exact word budget."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from geotrace.llm.text import WORD
from geotrace.operators.joins import join_lookup
from geotrace.llm.tables import materialize
from geotrace.session import tidy

SEED = 20240501


def running_total(rows: DataFrame, order: list[str], value: str, into: str, group: str) -> DataFrame:
    """Adds ``into``: the sum of ``value`` over the earlier rows of the same
    ``group`` in the order of ``order`` (which starts with ``group``).

    Rows are range-partitioned by ``order``, so a group of any size is spread over
    many tasks.  Each task sums its own rows; sums of earlier partitions come from
    one row per partition and group.
    """
    ranged = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col(group).alias("_group"), F.col("_range").alias("_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        local.join(offsets, (F.col("_range") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
        .withColumn(into, F.col("_before") + F.col("_inside"))
        .drop("_range", "_of", "_group", "_before", "_inside")
    )


def targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Target words of every source (``source``, ``source_size``, one row each).

    Sources in the order of their names (null last) weigh ``weights``, repeating,
    and share all words.  None gets more than ``max_epochs`` times its size; what
    it can't take is shared among the others by weight.  With sources ordered by
    size over weight, the full ones are a prefix, so two running sums settle all
    shares at once.  One row per source is small beside the documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * max_epochs)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = weighted.withColumn("level", left / weight_left).withColumn("full", F.col("most") < F.col("level") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), F.col("level")))).over(everything)
    return shared.withColumn("share", level["level"]).select(
        "source",
        "source_size",
        F.when(F.col("full") | F.col("share").isNull(), F.col("most").cast("double")).otherwise(F.col("share") * F.col("weight")).alias("target"),
    )


@tidy
def plan_mix(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words of the text, null counts none), ``source``,
    ``source_size``, ``target`` and ``taken``, plus struct ``row`` with the
    ``keep`` columns if given.  Documents of a source are put in the order of a
    hash of their ids.  Whole rounds over the source are taken while they fit its
    target, then documents in that order, the last one cut at the exact budget.
    Any partitioning gives the same result; of repeated rows any may come first,
    as they are alike.  An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    extra = [F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")] if keep else []
    sized = docs.select(F.col("doc_id").cast("long"), "source", size.alias("size"), *extra).withColumn(
        "key", F.xxhash64("doc_id", F.lit(SEED))
    )
    placed = running_total(sized, ["source", "key", "doc_id", "size"], "size", "start", "source")
    totals = targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")))
    planned = join_lookup(placed, totals, ["source"], ["key", "doc_id"])
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - F.col("rounds") * F.col("source_size")
    last = F.least(F.col("size"), F.greatest(rest - F.col("start"), F.lit(0)))
    return planned.withColumn("rounds", rounds).select(
        "doc_id", "size", "source", "source_size", "target", (F.col("rounds") * F.col("size") + last).alias("taken"), *(["row"] if keep else [])
    )


@arrow_udf(T.StringType())
def _first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def cut(text: str | None, n: int) -> str | None:
        for k, found in enumerate(word.finditer(text or ""), 1):
            if k == n:
                return text[: found.end()]
        return text

    return pa.array([cut(t, n) for t, n in zip(texts.to_pylist(), counts.to_pylist())], pa.string())


@tidy
def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents, columns unchanged: as many rows of each as the mix
    takes whole copies, and one cut after its last taken word where a source's
    budget ends.  Documents of which nothing is taken are left out.  The plan is made
    on numbered rows without their texts, which are then shuffled once; the plan has
    a row for most documents, so it is merged with them, never broadcast."""
    rows = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "rows")
    planned = plan_mix(rows.select("row.doc_id", "row.source", "row.text", "place"), ["place"])
    planned = materialize(planned.where("taken > 0").select("row.place", "taken", "size"), "mix").hint("merge").join(rows, "place")
    whole = F.floor(F.col("taken") / F.col("size"))
    part = F.col("taken") % F.col("size")
    copies = planned.select(
        "row",
        F.explode(F.concat(F.array_repeat(F.lit(0).cast("long"), whole.cast("int")), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")))).alias("words"),
    )
    # Whole texts never leave the JVM: only those to be cut go to Python.
    cut = _first_words(F.when(F.col("words") > 0, F.col("row.text")), F.col("words"))
    text = F.when(F.col("words") > 0, cut).otherwise(F.col("row.text"))
    return copies.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
