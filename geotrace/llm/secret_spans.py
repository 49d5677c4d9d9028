"""Secrets in documents: known formats, and what a trained tagger finds beyond them."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.llm.secret_tagger import Tagger, secrets, trained
from geotrace.llm.text import slices

# Kind, pattern, least length of the last group (or the match), and characters of
# which every match has at least one.
FORMATS = [
    ("assign", re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""), 6, ":="),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20, "K"),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24, ""),
]
KINDS = [kind for kind, *_ in FORMATS] + ["tagged"]
SPAN = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())])


def spans(text: str, tagger: Tagger) -> list[dict]:
    """Spans in the order of their start, then of ``KINDS``.  What the tagger finds is
    left out where a known format already covers part of it."""
    known = [
        (m.start(), order, m.end(), kind)
        for order, (kind, pattern, least, marks) in enumerate(FORMATS)
        if not marks or any(c in text for c in marks)
        for m in pattern.finditer(text)
        if len(m[1]) >= least
    ]
    known.sort()
    firsts, reach = [first for first, *_ in known], [0, *accumulate((last for _, _, last, _ in known), max)]
    new = [(a, len(FORMATS), b, "tagged") for a, b in secrets(text, tagger) if reach[bisect_left(firsts, b)] <= a]
    return [{"kind": kind, "first": first, "last": last} for first, _, last, kind in sorted(known + new)]


def find(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``first``, ``last`` in code points, end
    exclusive) of every document.

    Whole texts are read.  Null texts count as empty; repeated rows are searched
    each; an empty table gives no rows; other columns are not read.
    """
    tagger = tagger or trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [spans(t.as_py() or "", tagger) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(SPAN))], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, first: long, last: long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
