"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns the ones
it keeps, with the columns of ``documents``; the last returns packed pieces.  The
result of a stage must be written before the next stage is called with the written
table; each stage first deletes the intermediate tables of those before it, except
any that its own documents still read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geotrace.llm import exact_copies, fertility, mixing, near_copies, packing
from geotrace.llm.tables import materialize, release_shuffles
from geotrace.plans.tables import load
from geotrace.session import remove_work_tables, work_tables

_finished: list[str] = []


def _stage(operator: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    remove_work_tables(docs.sparkSession, _finished, docs)
    release_shuffles(docs.sparkSession)
    before = work_tables()
    result = operator(docs)
    _finished[:] = [t for t in work_tables() if t in _finished or t not in before]
    return result


def keep_natural(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _stage(fertility.keep_natural, docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return _stage(exact_copies.drop_copies, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return _stage(near_copies.drop_near_copies, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return _stage(mixing.mix, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents placed in training sequences, with their tokens."""
    return _stage(packing.pack, docs)


STAGES = [
    ("quality rules", keep_natural),
    ("exact copies", drop_copies),
    ("near-copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written before the next
    stage reads it, so a lost executor costs a re-read, not a rerun."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
