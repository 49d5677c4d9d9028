"""Reports over a folder of tables: each applies one operator to all documents or pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrace.llm import (
    benchmark_overlap, exact_copies, fertility, licences, main_text, mixing, near_copies, packing, personal_data, secret_spans, whitening,
)
from geotrace.plans.tables import load

DOCUMENTS = "documents"
PAGES = "pages"
EMBEDDINGS = "embeddings"
BENCHMARK = "benchmark"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packing.pack(load(spark, data_dir, DOCUMENTS)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, vocabulary measures and the quality verdict of every document."""
    rated = fertility.rate(load(spark, data_dir, DOCUMENTS), ["doc_id"])
    return rated.select("row.doc_id", *fertility.COUNTS, "base_failed", "kept", "script", *fertility.MEASURES)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text, and how many rows have it."""
    return exact_copies.label_copies(load(spark, data_dir, DOCUMENTS))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-copies of every document."""
    return near_copies.label_near_copies(load(spark, data_dir, DOCUMENTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document so that each source meets its target."""
    return mixing.plan_mix(load(spark, data_dir, DOCUMENTS)).select("doc_id", "size", "source_size", "target", "taken", "source")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:first:last``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by known format, and all spans."""
    found = personal_data.find(load(spark, data_dir, DOCUMENTS))
    known = F.filter("spans", lambda s: ~s["learned"])

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def secret_finds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, and all spans."""
    found = secret_spans.find(load(spark, data_dir, DOCUMENTS))
    known = F.filter("spans", lambda s: s["kind"] != "tagged")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ["assign", "access", "hex"])
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(load(spark, data_dir, PAGES)).withColumn("n_chars", F.length("text").cast("long"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    scanned = licences.scan(load(spark, data_dir, DOCUMENTS))
    none = F.array().cast("array<string>")
    base, own = F.coalesce(F.col("names.label"), none), F.coalesce(F.col("notices.label"), none)
    return scanned.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("names"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("names.at").alias("first_word"),
        F.array_max("names.at").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        "score",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding, one row each."""
    white = whitening.whiten(load(spark, data_dir, EMBEDDINGS))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return white.select("row.vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items."""
    found = benchmark_overlap.find(load(spark, data_dir, DOCUMENTS), load(spark, data_dir, BENCHMARK))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "row.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "spans",
    )
