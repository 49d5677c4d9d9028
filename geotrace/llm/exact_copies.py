"""Exact de-duplication that shuffles only texts which may have a copy.

A first pass hashes every text into a counting Bloom filter.  In the second
pass a text with any slot hit only once is certainly unique and goes straight
to the result; only the others are grouped.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from geotrace.operators.joins import join_lookup
from geotrace.llm.tables import materialize
from geotrace.session import tidy

PROBES = 2
SLOTS_PER_ROW = 16
BLOCK = 1 << 15  # slots in one 4 KB bitmap


@arrow_udf(T.StringType())
def _digest(texts: pa.Array) -> pa.Array:
    # bytes.lower() changes A-Z only.
    return pa.array([hashlib.sha256((t.as_py() or b"").lower()).hexdigest() for t in texts], pa.string())


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text with A-Z lower-cased; null counts as empty."""
    return _digest(text.cast("binary"))


def _slot(digest: str, probe: int, n_slots: int) -> Column:
    return F.pmod(F.xxhash64(F.col(digest), F.lit(probe)), F.lit(n_slots))


def repeated_slots(hashed: DataFrame, digest: str, max_filter_mb: int = 64) -> tuple[DataFrame, int]:
    """The filter: bitmaps (``block``, ``bits``) of the slots hit at least twice,
    and the number of slots.

    There are 16 to 32 slots per row up to a filter of ``max_filter_mb``, the
    bound that lets it be broadcast.  A fuller filter only lets more unique rows
    through to the grouping; the result stays the same.
    """
    rows = max(1, hashed.count())
    n_slots = min(max_filter_mb << 23, max(BLOCK, 1 << (rows * SLOTS_PER_ROW).bit_length()))
    hits = hashed.select(F.explode(F.array(*[_slot(digest, p, n_slots) for p in range(PROBES)])).alias("slot"))
    twice = hits.groupBy("slot").count().where("count > 1")
    bitmaps = twice.groupBy(F.floor(F.col("slot") / BLOCK).cast("long").alias("block")).agg(
        F.bitmap_construct_agg(F.col("slot") % BLOCK).alias("bits")
    )
    return bitmaps, n_slots


def with_doubt(hashed: DataFrame, digest: str, bitmaps: DataFrame, n_slots: int) -> DataFrame:
    """Adds ``in_doubt``: every slot of the row was hit twice or more."""
    marked, doubt = hashed, F.lit(True)
    for probe in range(PROBES):
        side = bitmaps.select(F.col("block").alias(f"_block{probe}"), F.col("bits").alias(f"_bits{probe}"))
        slot = _slot(digest, probe, n_slots)
        at = slot % BLOCK
        marked = marked.withColumn(f"_at{probe}", at.cast("int")).join(
            F.broadcast(side), F.floor(slot / BLOCK).cast("long") == F.col(f"_block{probe}"), "left"
        )
        byte = F.conv(F.hex(F.substring(F.col(f"_bits{probe}"), F.floor(F.col(f"_at{probe}") / 8).cast("int") + 1, F.lit(1))), 16, 10)
        bit = F.floor(byte.cast("int") / F.pow(F.lit(2), F.col(f"_at{probe}") % 8)).cast("int") % 2
        doubt = doubt & F.coalesce(bit == 1, F.lit(False))
    return marked.withColumn("in_doubt", doubt).select(*hashed.columns, "in_doubt")


@tidy
def label_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Documents are copies when their texts differ at most in the case of A-Z; the
    one with the largest ``doc_id`` stays, and exactly one row of it when rows are
    repeated.  Null ids rank lowest; null texts count as empty.  Only ``doc_id``
    and ``text`` are read; an empty table gives no rows.
    """
    hashed = materialize(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256")), "digests")
    marked = with_doubt(hashed, "text_sha256", *repeated_slots(hashed, "text_sha256"))
    alone = marked.where(~F.col("in_doubt")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    ids = marked.where("in_doubt").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("n_rows"))
    groups = ids.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size"))
    copies = join_lookup(ids, groups, ["text_sha256"], ["doc_id"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows")))
    )
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return alone.unionByName(copies.select("doc_id", "keep_id", "group_size", stays.alias("kept"), "text_sha256"))


@tidy
def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without their copies, columns unchanged.

    Of equal texts the row with the largest ``doc_id`` stays (the last one read if
    several have it).  Null texts count as empty; an empty table gives no rows.  Rows that may have copies are reduced to one per text
    inside each task before they are shuffled, so a text copied into a third of
    all rows costs each task one row.
    """
    place = F.struct(F.col("doc_id"), F.monotonically_increasing_id().alias("at")).alias("place")
    rows = docs.select(F.struct("*").alias("row"), place, text_digest(F.col("text")).alias("digest"))
    hashed = docs.select(text_digest(F.col("text")).alias("digest"))
    marked = with_doubt(rows, "digest", *repeated_slots(materialize(hashed, "digests"), "digest"))
    alone = marked.where(~F.col("in_doubt")).select("row")
    one_each = marked.where("in_doubt").groupBy("digest").agg(F.max_by("row", "place").alias("row")).select("row")
    return alone.unionByName(one_each).select("row.*")
