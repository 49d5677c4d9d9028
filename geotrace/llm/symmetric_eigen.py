"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections.  Sturm counts
tell how many eigenvalues lie below a number, so each eigenvalue is found by bisection;
inverse iteration then gives its vector.  Vectors of eigenvalues that lie close together
are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Eigenvalues closer than this share of the matrix's size form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, beside, basis`` with matrix = basis @ tridiagonal @ basis.T."""
    a = np.array(matrix, float)
    size = len(a)
    basis = np.eye(size)
    nothing = np.abs(a).max(initial=0) * EPS**2  # shorter columns count as zero
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length <= nothing:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k:]
        rest -= 2 * np.outer(v, v @ rest)
        below = a[k:, k + 1 :]
        below -= 2 * np.outer(below @ v, v)
        turned = basis[:, k + 1 :]
        turned -= 2 * np.outer(turned @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), basis


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each of ``x``."""
    tiny = np.finfo(float).tiny / EPS
    squares = np.concatenate([[0.0], beside**2])
    pivot, count = np.ones_like(x), np.zeros(len(x), int)
    for d, b2 in zip(diagonal, squares):
        pivot = d - x - b2 / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection down to rounding error."""
    size = len(diagonal)
    around = np.concatenate([[0.0], np.abs(beside)]) + np.concatenate([np.abs(beside), [0.0]])
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    margin = EPS * max(abs(low[0]), abs(high[0])) * size
    low, high = low - margin, high + margin
    wanted = size - 1 - np.arange(k)  # so many eigenvalues lie below the i-th largest
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= EPS * np.maximum(np.abs(low), np.abs(high)))):
            return middle
        above = count_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, floor: float) -> np.ndarray:
    """Solves (tridiagonal - shift) x = right, swapping rows for the larger pivot."""
    size = len(diagonal)
    main, upper, second = diagonal - shift, np.append(beside, 0.0), np.zeros(size)
    lower, x = beside.copy(), right.copy()
    for i in range(size - 1):
        if abs(main[i]) < abs(lower[i]):
            main[i], lower[i] = lower[i], main[i]
            upper[i], main[i + 1] = main[i + 1], upper[i]
            second[i], upper[i + 1] = upper[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(main[i]) < floor:
            main[i] = floor
        factor = lower[i] / main[i]
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * second[i]
        x[i + 1] -= factor * x[i]
    if abs(main[-1]) < floor:
        main[-1] = floor
    for i in range(size - 1, -1, -1):
        if i + 1 < size:
            x[i] -= upper[i] * x[i + 1]
        if i + 2 < size:
            x[i] -= second[i] * x[i + 2]
        x[i] /= main[i]
    return x


def _apart(x: np.ndarray, near: np.ndarray) -> np.ndarray:
    """``x`` at length 1 without its parts along the columns of ``near``.  What is left
    may be short, so its rounding error is removed again."""
    for _ in range(3):
        x = x / np.linalg.norm(x)
        x = x - near @ (near.T @ x)
    return x / np.linalg.norm(x)


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit vectors as columns."""
    size = len(matrix)
    k = min(k, size)
    diagonal, beside, basis = tridiagonal(matrix)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0))
    if scale == 0:
        return np.zeros(k), np.eye(size)[:, :k]
    diagonal, beside = diagonal / scale, beside / scale
    values = leading_values(diagonal, beside, k)
    vectors = np.zeros((size, k))
    random = np.random.default_rng(size)
    start = 0
    for i in range(k):
        if i and values[i - 1] - values[i] > CLUSTER:
            start = i
        near = vectors[:, start:i]
        # Equal eigenvalues are moved apart a little, or their solves would agree.
        shift = values[i] - (i - start) * 4 * EPS
        x = random.standard_normal(size)
        for _ in range(6):
            x = _solve(diagonal, beside, shift, _apart(x, near), EPS)
        vectors[:, i] = _apart(x, near)
    return values * scale, basis @ vectors
