"""Whitening of vectors: uncorrelated leading components of unit variance.

The covariance of all vectors is summed by Spark in two passes, centred before
multiplying; its size depends on the number of dimensions only. The leading eigenvectors are
found on the driver: Householder reflections make the matrix tridiagonal, Sturm counts
bisect each eigenvalue, inverse iteration gives its vector, and vectors of eigenvalues that
lie close together are made orthogonal to each other. The components go to every task,
which projects its vectors on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.corpus import ship_package, stored

EPS = np.finfo(float).eps
CLOSE = 1e-3  # of the matrix norm: eigenvalues of one cluster
ROUNDS = 5  # of inverse iteration
WHOLE = 1 << 53  # whole numbers below it are exact as doubles
WHITENED = "vec_id long, deviation decimal(38,0), whitened array<double>"


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix."""
    a, mirrors = matrix.astype(float), []
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        v = x / size if size else x
        mirrors.append(v)
        rest = a[k + 1:, k + 1:]
        half = rest @ v
        half -= v * (v @ half)
        rest -= 2 * (np.outer(v, half) + np.outer(half, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of ``limits``: negative pivots of the Sturm sequence."""
    least = np.finfo(float).tiny / EPS * max(1.0, np.max(off ** 2, initial=0))
    pivot = diagonal[0] - limits
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - limits - e * e / pivot
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected down to double precision."""
    beside = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low = np.full(count, (diagonal - beside).min())
    high = np.full(count, (diagonal + beside).max())
    place = len(diagonal) - np.arange(count)  # so many eigenvalues lie up to the wanted one
    while True:
        middle = low + (high - low) / 2
        done = (middle <= low) | (middle >= high)
        if done.all():
            return high
        above = count_below(diagonal, off, middle) >= place
        high, low = np.where(above & ~done, middle, high), np.where(above | done, low, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges."""
    n, least = len(diagonal), EPS * (max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0)
    main, x = (diagonal - shift).tolist(), right.tolist()
    first, second = [*off.tolist(), 0.0], [0.0] * n  # above the diagonal
    for i, below in enumerate(off.tolist()):
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], main[i + 1], first[i] = below, first[i] - factor * main[i + 1], main[i + 1]
            second[i], first[i + 1] = first[i + 1], -factor * first[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = below / (main[i] or least)
            main[i + 1] -= factor * first[i]
            x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        known = sum(a * b for a, b in zip((first[i], second[i]), x[i + 1:i + 3]))
        x[i] = (x[i] - known) / (main[i] if abs(main[i]) > least else least)
    return np.array(x)


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    size = float(np.abs(covariance).max(initial=0)) or 1.0
    diagonal, off, mirrors = tridiagonal(covariance / size)
    values = leading_eigenvalues(diagonal, off, count)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    vectors, start = np.zeros((count, len(diagonal))), np.random.default_rng(1)
    cluster = 0
    for i, value in enumerate(values):
        cluster = i if i and values[i - 1] - value > CLOSE * norm else cluster
        x = start.standard_normal(len(diagonal))
        for _ in range(ROUNDS):
            x = solve_shifted(diagonal, off, value, x)
            x /= np.abs(x).max()
            for _ in range(2):  # once more for what rounding leaves
                x -= vectors[cluster:i].T @ (vectors[cluster:i] @ x)
            x /= np.linalg.norm(x)
        vectors[i] = x
    for k, v in reversed(list(enumerate(mirrors))):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ v, v)
    return values * size, vectors


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(len(column), -1)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exact: in long integers where they hold it, else in Python's own."""
    largest = max(int(np.abs(x).max(initial=0)) * n, max(map(abs, sums)))
    whole = np.int64 if largest < 1 << 61 else object
    return n * x.astype(whole) - np.array(sums, whole)


def mean_products(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], dims: int, n: int) -> np.ndarray:
    """The sum of outer products of ``centred`` vectors over ``n``; each task sends one matrix, by rows."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                c = centred(_matrix(batch.column(0), np.int64))
                total += c.T @ c
        row, column = np.triu_indices(dims)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])],
                                         names=["a", "b", "product"])

    matrix = np.zeros((dims, dims))
    for a, b, product in (vectors.select("x").mapInArrow(products, "a long, b long, product double")
                          .groupBy("a", "b").agg(F.sum("product")).collect()):  # dims x dims numbers
        matrix[a, b] = matrix[b, a] = product / n
    return matrix


@dataclass(frozen=True)
class Whitening:
    """Whitened vectors, and what holds for all of them."""

    vectors: DataFrame  # vec_id, deviation, whitened
    count: int
    explained: list[float]  # share of the total variance, by component
    identity_error: float  # of the covariance of the whitened vectors


def whiten(vectors: DataFrame, whole: Column, components: int = 8) -> Whitening:
    """``vec_id``, ``deviation`` and ``whitened``, the vector's leading components over their deviation.

    ``whole`` is the vector as an array of long. ``deviation`` is the sum over dimensions of
    (n x - S)^2, exact, where S are the sums of all n vectors. Components stand by falling
    variance; those without variance (fewer vectors than components, or constant ones) are
    left out. One row for each row of ``vectors``, repeated rows too, but none for null or empty vectors,
    those with null parts, and those of another length than most (equally many: the shorter).
    No vectors give no rows. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x")).filter(
        F.col("x").isNotNull() & (F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull()))
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").limit(1).collect()
    if not lengths:
        return Whitening(vectors.sparkSession.createDataFrame([], WHITENED), 0, [], 0.0)
    dims, n = lengths[0]
    rows = stored(rows.filter(F.size("x") == dims))
    sums = [int(s) for _, s in sorted(rows.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(
        F.sum(F.col("c").cast("decimal(38,0)"))).collect())]

    def centred(x: np.ndarray) -> np.ndarray:
        return (_deviations(x, n, sums) / n).astype(float)

    covariance = mean_products(rows, centred, dims, n)
    values, axes = leading_components(covariance, min(components, dims))
    total = float(np.trace(covariance))
    real = values > 1e-12 * total
    values, axes = values[real], axes[real]
    scaled = (axes / np.sqrt(values)[:, None]).T
    measured = mean_products(rows, lambda x: centred(x) @ scaled, len(values), n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                off = _deviations(_matrix(batch.column("x"), np.int64), n, sums)
                largest = int(np.abs(off).max())
                squares = off.astype(np.int64 if dims * largest ** 2 < 1 << 63 else object) ** 2
                projected = (off / n).astype(float) @ scaled
                ends = np.arange(len(off) + 1, dtype=np.int32) * len(values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([int(s) for s in squares.sum(1)], pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(ends, projected.ravel())], names=["vec_id", "deviation", "whitened"])

    return Whitening(rows.mapInArrow(project, WHITENED), n, (values / total).tolist(),
                     float(np.abs(measured - np.eye(len(values))).max(initial=0)))
