"""Whitens embeddings: uncorrelated components of variance 1, largest variance first.

Vectors are read on a grid of whole numbers, so that repeated vectors are recognised and
sums are exact.  Mean and covariance are taken over the distinct vectors: a vector that
many rows share counts once.  Tasks add up their own vectors; what leaves a task is as
large as the matrix, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrace.llm import symmetric_eigen
from geotrace.llm.tables import materialize
from geotrace.session import tidy

COMPONENTS = 16
STEPS = 64  # grid steps per unit
ORIGIN = 1_000_000
# Components with a smaller share of all variance can't be told from rounding error.
LEAST_SHARE = 1e-10


class Whitening(NamedTuple):
    """A fitted transformation.  ``sums = floor_mean * n + remainder`` in each dimension."""

    n: int
    floor_mean: np.ndarray
    remainder: np.ndarray
    variances: np.ndarray
    axes: np.ndarray  # one unit vector per column
    total_variance: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.floor_mean) - self.remainder / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances))

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Exact squared length of ``n * x - sums``; null where it needs over 64 bits."""
        size = np.einsum("ij,ij->i", *[self.centred(x) * self.n] * 2)
        moved = self.n * (x - self.floor_mean) - self.remainder
        return pa.array(np.einsum("ij,ij->i", moved, moved), pa.int64(), mask=size > 9.2e18)


def _on_grid(vectors: pa.Array) -> pa.Array:
    """Each vector as the bytes of its 64-bit whole numbers; null unless all its entries
    are finite numbers that the grid can hold."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    entries = pc.fill_null(pc.list_flatten(vectors).cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    sound = np.abs(entries) < 2.0**52 / STEPS
    grid = (np.floor(np.where(sound, entries, 0) * STEPS).astype(np.int64) + ORIGIN).tobytes()
    unsound = np.concatenate([[0], np.cumsum(~sound)])
    good = (lengths > 0) & (unsound[ends] == unsound[ends - lengths])
    return pa.array([grid[8 * (e - n) : 8 * e] if ok else None for e, n, ok in zip(ends.tolist(), lengths.tolist(), good.tolist())], pa.binary())


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def _gridded(vectors: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """``row`` (struct of the ``keep`` columns) and ``x``, without unusable vectors."""
    chosen = vectors.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(column).cast("array<double>").alias("x"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.RecordBatch.from_arrays([batch.column("row"), _on_grid(batch.column("x"))], ["row", "x"])
            yield made.filter(made.column("x").is_valid())

    return chosen.mapInArrow(run, T.StructType([chosen.schema["row"], T.StructField("x", T.BinaryType())]))


def _summed(grid: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the matrix that ``part`` makes of some of them.

    Each task adds up its own; then each line of the matrix is summed on its own, in the
    order of the tasks, so that a rerun gives the same digits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = part(_matrix(batch.column("x")))
                total = made if total is None else total + made
        if total is not None:
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([task] * len(total), pa.int32()), pa.array(total.tolist())], ["line", "task", "part"]
            )

    def add(group: pd.DataFrame) -> pd.DataFrame:
        parts = np.stack(group.sort_values("task")["part"].to_list())
        return pd.DataFrame({"line": group["line"].iloc[:1], "total": [parts.sum(axis=0)]})

    parts = grid.mapInArrow(run, f"line int, task int, part array<{kind}>")
    lines = parts.groupBy("line").applyInPandas(add, f"line int, total array<{kind}>").collect()
    return np.array([line["total"] for line in sorted(lines, key=lambda x: x["line"])])


def _fit(fit_list: DataFrame, k: int) -> Whitening:
    n, *sums = _summed(fit_list, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])[None, :], "long")[0].tolist()
    mean = [divmod(s, n) for s in sums]
    model = Whitening(n, np.array([m[0] for m in mean]), np.array([m[1] for m in mean]), np.ones(0), np.ones((len(sums), 0)), 0.0, 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        centred = model.centred(x)
        return centred.T @ centred

    covariance = _summed(fit_list, products, "double") / n
    total = float(np.trace(covariance))
    variances, axes = symmetric_eigen.leading(covariance, k)
    real = variances > LEAST_SHARE * total
    model = model._replace(variances=variances[real], axes=axes[:, real], total_variance=total)
    if not real.any():
        return model

    def white_products(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)  # its mean is zero, as the vectors were centred
        return white.T @ white

    error = np.abs(_summed(fit_list, white_products, "double") / n - np.eye(len(model.variances))).max()
    return model._replace(identity_error=float(error))


@tidy
def whiten(vectors: DataFrame, column: str = "embedding", keep: list[str] | None = None, k: int = COMPONENTS) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns, ``vec_id`` if none are named), ``n``
    (distinct vectors), ``deviation`` (squared distance from the mean times ``n``
    squared, exact; null beyond 64 bits), ``whitened`` (up to ``k`` components),
    ``explained`` (each component's share of all variance) and ``identity_error`` (how
    far the covariance of the whitened distinct vectors is from the identity).

    Rows are left out if their vector is null or empty, holds a null, an infinity or a
    number that the grid can't hold, or is of another length than most distinct vectors
    (the longer of equally common ones).  Components without variance are left out, so
    ``whitened`` is empty if all vectors are equal.  Repeated rows are returned each;
    an empty table gives no rows.
    """
    grid = _gridded(vectors, column, keep or ["vec_id"])
    distinct = materialize(grid.select("x").distinct(), "distinct-vectors")
    size = F.octet_length("x")
    common = distinct.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    fields = ["row", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = T.StructType([grid.schema["row"], *T.StructType.fromDDL("n long, deviation long, whitened array<double>, explained array<double>, identity_error double")])
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    fitted = vectors.sparkSession.sparkContext.broadcast(_fit(distinct.where(size == common["size"]), k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fitted.value
        explained = (model.variances / (model.total_variance or 1)).tolist()
        for batch in batches:
            if not batch.num_rows:
                continue
            x, rows = _matrix(batch.column("x")), batch.num_rows
            white = pa.array(model.whiten(x).tolist(), pa.list_(pa.float64()))
            columns = [
                batch.column("row"),
                pa.array([model.n] * rows, pa.int64()),
                model.deviation(x),
                white,
                pa.array([explained] * rows, pa.list_(pa.float64())),
                pa.array([model.identity_error] * rows, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, fields)

    return grid.where(size == common["size"]).mapInArrow(run, schema)
