"""SimHash near-duplicates, found with pigeonring filtering.

A fingerprint is cut into five segments on a ring.  If two fingerprints differ in
at most four bits, then from some segment on every chain of consecutive segments
keeps its share of the difference: none in the first, at most one bit in the first
two, two in the first three, three in the first four.  So the first segment agrees,
and one half of the second does too.  Those bits are the key on which candidates
meet; longer chains are checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from geotrace.llm.components import components
from geotrace.operators.joins import join_lookup
from geotrace.llm.tables import materialize
from geotrace.session import tidy

MAX_BITS = 4
SEGMENTS = MAX_BITS + 1
EDGES = [round(64 * k / SEGMENTS) for k in range(SEGMENTS + 1)]
BLOCK = 2048  # fingerprints of one key that are compared in one task at most, twice


def _mask(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


def _ring() -> list[tuple[int, list[int]]]:
    """For each key its bits, and the bits of the chains of two to four segments
    that start where the key does."""
    whole = [_mask(a, b) for a, b in zip(EDGES, EDGES[1:])]
    keys = []
    for k in range(SEGMENTS):
        chain = [sum(whole[(k + j) % SEGMENTS] for j in range(n)) for n in range(2, SEGMENTS)]
        low, high = EDGES[(k + 1) % SEGMENTS], EDGES[(k + 1) % SEGMENTS + 1]
        middle = (low + high) // 2
        keys += [(whole[k] | half, chain) for half in (_mask(low, middle), _mask(middle, high))]
    return keys


RING = _ring()


def simhash(words: list[bytes], width: int = 4) -> int:
    """64-bit fingerprint: a bit is set if over half of the shingles' hashes have it."""
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:n].tolist()
    stops = (ends[min(width, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


@arrow_udf(T.LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text (as binary) as a signed 64-bit number.  A-Z are
    lower-cased; null counts as empty; a text without words has fingerprint 0."""
    found = [simhash((t.as_py() or b"").lower().split()) for t in texts]
    return pa.array(np.array(found, dtype=np.uint64).view(np.int64))


def _scatter(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the splitmix64 finaliser), which
    numbers the fingerprints at random for the component search."""
    z = values.copy()
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


@arrow_udf(T.LongType())
def _node(fingerprints: pa.Array) -> pa.Array:
    return pa.array(_scatter(fingerprints.to_numpy(zero_copy_only=False).view(np.uint64)).view(np.int64))


def _near(x: np.ndarray, chain: list[int]) -> np.ndarray:
    """Positions in ``x`` (differences from one fingerprint) that pass every chain
    of segments and the full distance."""
    at = np.arange(len(x))
    for budget, mask in enumerate(chain, 1):
        at = at[np.bitwise_count(x[at] & np.uint64(mask)) <= budget]
    return at[np.bitwise_count(x[at]) <= MAX_BITS]


def _forest(prints: np.ndarray, chain: list[int]) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints of one key as far as near ones join them;
    at most one for each, however many pairs are near."""
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            own = queue.pop()
            near = _near(rest ^ own, chain)
            if len(near):
                found = rest[near]
                yield from ((int(own), int(f)) for f in found)
                queue.extend(found)
                rest = np.delete(rest, near)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the fingerprints of each key; rows arrive sorted by key, and the
    last key of a batch waits for the next one."""
    keys, prints = np.zeros((4, 0), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        new = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("ring", "bits", "low", "high")])
        keys = np.concatenate([keys, new], axis=1)
        prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
        starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
        found: list[tuple[int, int]] = []
        for k in np.flatnonzero(np.diff(starts) > 1):
            found += _forest(prints[starts[k] : starts[k + 1]], RING[keys[0, starts[k]]][1])
        keys, prints = keys[:, starts[-1] :], prints[starts[-1] :]
        yield _link_batch(found)
    if len(prints):
        yield _link_batch(list(_forest(prints, RING[keys[0, 0]][1])))


def _link_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct ``print`` values exactly as all
    pairs within ``MAX_BITS`` bits would.

    A key with more than ``BLOCK`` fingerprints is cut into blocks by hash, and
    every two of its blocks meet in a task of their own.  A key yields fewer links
    than it has fingerprints in each task, never all pairs.
    """
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask, _ in RING]
    keyed = prints.select(
        "print",
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(mask).cast("long")) for mask in signed])).alias("ring", "bits"),
    )
    crowded = (
        keyed.groupBy("ring", "bits").count().where(F.col("count") > BLOCK)
        .select("ring", "bits", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    dealt = join_lookup(keyed, materialize(crowded, "crowded"), ["ring", "bits"], ["print"], "left", shuffled=True) if not crowded.isEmpty() else keyed.withColumn("blocks", F.lit(None).cast("int"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    met = dealt.select("print", "ring", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    grouped = met.select("ring", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    cols = ["ring", "bits", "low", "high"]
    return grouped.repartition(*cols).sortWithinPartitions(*cols).mapInArrow(_links, "a long, b long")


def least_per_group(own: DataFrame, value: str) -> DataFrame:
    """For every distinct ``print``: the least ``value`` and the number of rows
    (``group_size``) in its group of near fingerprints."""
    distinct = materialize(own.groupBy("print").agg(F.min(value).alias("least"), F.count("*").alias("n")), "distinct")
    links = near_links(distinct.select("print"))
    roots = components(links.select(_node("a").alias("a"), _node("b").alias("b")))
    rooted = distinct.withColumn("node", _node("print")).join(roots, "node", "left")
    rooted = materialize(rooted.select("print", "least", "n", F.coalesce("root", "node").alias("root")), "rooted")
    groups = rooted.groupBy("root").agg(F.min("least").alias("least"), F.sum("n").alias("group_size"))
    joined = join_lookup(rooted.select("print", "root"), groups, ["root"], ["print"], shuffled=True)
    return materialize(joined.select("print", "least", "group_size"), "groups")


@tidy
def label_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most ``MAX_BITS``
    bits; ``component_id`` is the smallest ``doc_id`` that chains of links reach
    (null only if all ids there are).  Equal fingerprints are compared once.  Null
    texts count as empty, and texts without words share fingerprint 0.  An empty
    table gives no rows.
    """
    own = materialize(docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text").cast("binary")).alias("print")), "fingerprints")
    return join_lookup(own, least_per_group(own, "doc_id"), ["print"], ["doc_id"], shuffled=True).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id")
    )


@tidy
def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near-copies, columns unchanged: that with the
    smallest ``doc_id``.  Rows are numbered when they are written with their
    fingerprints, so exactly one of repeated rows stays."""
    rows = materialize(
        docs.select(
            F.struct("*").alias("row"),
            F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.monotonically_increasing_id()).alias("place"),
            fingerprint(F.col("text").cast("binary")).alias("print"),
        ),
        "fingerprints",
    )
    groups = least_per_group(rows.select("print", "place"), "place").where("group_size > 1").select("print", "least")
    joined = join_lookup(rows, groups, ["print"], ["place"], "left", shuffled=True)
    return joined.where(F.col("least").isNull() | (F.col("place") == F.col("least"))).select("row.*")
