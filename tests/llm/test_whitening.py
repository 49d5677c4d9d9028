"""Whitening and its eigenvectors against numpy on small made-up vectors."""

import math
import random

import numpy as np
import pytest

from geotrace.llm import symmetric_eigen, whitening


def matrices():
    r = np.random.default_rng(0)
    yield from (b @ b.T for b in (r.standard_normal((d, 2 * d)) for d in (1, 2, 3, 17, 80)))
    yield from (np.eye(20), np.zeros((4, 4)), np.ones((9, 9)), np.diag([3.0, 3, 3, 1, 1, 0, 0]))
    few = r.standard_normal((30, 5))
    yield few @ few.T
    turn = np.linalg.qr(r.standard_normal((40, 40)))[0]
    yield turn @ np.diag([5] * 10 + [5 + 1e-12] * 10 + [1] * 20) @ turn.T
    yield from ((b @ b.T).astype(float) for b in (r.integers(-2, 3, (r.integers(1, 20), r.integers(1, 30))) for _ in range(60)))


def test_leading_eigenpairs():
    for a in matrices():
        values, vectors = symmetric_eigen.leading(a, 16)
        scale = max(np.abs(a).max(), 1) * len(a)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:16], rtol=0, atol=1e-13 * scale)
        assert np.abs(a @ vectors - vectors * values).max() < 1e-13 * scale
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_sturm_counts():
    a = np.diag([1.0, 2, 2, 5]) + np.diag([0.5, 0, 1], 1) + np.diag([0.5, 0, 1], -1)
    at = np.array([-9, 1.3, 2.2, 9.0])
    want = [(np.linalg.eigvalsh(a) < x).sum() for x in at]
    assert symmetric_eigen.count_below(np.diag(a), np.diag(a, 1), at).tolist() == want


@pytest.mark.parametrize("size, n, copies", [(5, 60, 200), (20, 40, 0), (6, 4, 3)])
def test_equals_numpy_over_distinct_vectors(spark, size, n, copies):
    r = random.Random(n)
    vectors = [[r.gauss(0, 1 + k) for k in range(size)] for _ in range(n)]
    vectors += [vectors[0]] * copies
    odd = [None, [], [1.0] * (size + 1), [1.0, None] + [0.0] * (size - 2), [math.nan] * size, [math.inf] + [0.0] * (size - 1), [1e300] * size]
    rows = [(k, v, "mine") for k, v in enumerate(vectors + odd)] + [(0, vectors[0], "mine"), (None, vectors[1], None)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string"), keep=["vec_id", "n"]).collect()
    used = vectors + [vectors[0], vectors[1]]
    assert len(got) == len(used)

    x = [tuple(math.floor(64 * c) + 1_000_000 for c in v) for v in used]
    fit = np.array(sorted(set(x)))
    sums = fit.sum(axis=0)
    centred = fit - sums / len(fit)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    k = min(16, size, len(fit) - 1)
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    by_place = {tuple(v): (np.array(v) - sums / len(fit)) @ axes / np.sqrt(values) for v in x}
    want = {(i, *np.round(np.abs(by_place[v]), 6)) for i, v in zip([*range(len(vectors)), 0, None], x)}
    assert {(g.row.vec_id, *np.round(np.abs(g.whitened), 6)) for g in got} == want
    first = next(g for g in got if g.row.vec_id == 2)
    assert first.n == len(fit) and first.deviation == int(((len(fit) * np.array(x[2]) - sums) ** 2).sum())
    assert np.allclose(first.explained, values / np.trace(centred.T @ centred / len(fit)))
    assert first.identity_error < 1e-9


def test_equal_vectors_and_empty_table(spark):
    rows = spark.createDataFrame([(k, [0.5, 0.5]) for k in range(3)], "vec_id long, embedding array<float>")
    assert [(g.n, g.deviation, g.whitened) for g in whitening.whiten(rows).collect()] == [(1, 0, [])] * 3
    assert whitening.whiten(rows.where("vec_id = 9")).collect() == []


def test_deviation_beyond_64_bits_is_null():
    model = whitening.Whitening(10**9, np.zeros(2, int), np.zeros(2, int), np.ones(1), np.ones((2, 1)), 1.0, 0.0)
    assert model.deviation(np.array([[3, 0], [4, 0], [0, 1]])).to_pylist() == [9 * 10**18, None, 10**18]
