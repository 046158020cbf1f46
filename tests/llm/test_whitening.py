"""Whitening against numpy's own eigenvalues and exact sums."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.llm import queries
from arrears.llm.whitening import leading_components, whiten


def symmetric(values: list[float], seed: int = 3) -> np.ndarray:
    axes = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return axes * values @ axes.T


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 2, 1, 0.5, 0.1], [5, 5, 5, 1, 1, 1, 0, 0], [4, 4 - 1e-9, 4 - 2e-9, 1, 1e-3, 1e-6], [1] * 6, [3], [2, 1], [0, 0, 0],
    [*np.linspace(1, 2, 90)], [1e12, 1e6, 1, 1e-6]])
def test_components_of_known_matrices(values):
    matrix = symmetric(values)
    count = min(8, len(values))
    found, axes = leading_components(matrix, count)
    scale = max(map(abs, values)) or 1
    assert np.allclose(found, sorted(values, reverse=True)[:count], rtol=0, atol=1e-13 * scale * len(values))
    assert np.allclose(axes @ axes.T, np.eye(count), atol=1e-12)
    assert np.abs(matrix @ axes.T - axes.T * found).max() <= 1e-12 * scale


def test_components_of_a_diagonal_matrix():
    found, axes = leading_components(np.diag([1.0, 4, 2, 3]), 2)
    assert np.allclose(found, [4, 3]) and np.allclose(np.abs(axes), np.eye(4)[[1, 3]])


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = queries.whitened_embeddings(spark, folder).toPandas().sort_values(["vec_id", "component"])
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).toPandas().sort_values("vec_id")
    x = np.floor(1024 * np.stack(table.embedding).astype(float)).astype(np.int64) + 100000
    n = len(x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    whitened = rows.whitened.to_numpy().reshape(n, 8)
    expected = (x - x.mean(0)) @ axes / np.sqrt(values)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-7)
    assert (rows.deviation.to_numpy()[::8] == ((n * x - x.sum(0)) ** 2).sum(1)).all()
    assert np.allclose(rows.explained[:8], values / np.trace(np.cov(x.T, bias=True)))
    assert (rows.n == n).all() and rows.identity_error.nunique() == 1 and rows.identity_error.max() < 1e-9


def test_odd_vectors(spark):
    vectors = [(1, [1, 2, 3]), (2, [3, 2, 1]), (2, [3, 2, 1]), (3, None), (4, []), (5, [1, None, 2]), (6, [1, 2]), (None, [5, 5, 5])]
    found = whiten(spark.createDataFrame(vectors, "vec_id long, x array<long>").withColumn("whitened", F.lit(1)), F.col("x"))
    rows = found.vectors.collect()
    assert found.count == 4 and sorted(r.vec_id or 0 for r in rows) == [0, 1, 2, 2]
    assert all(len(r.whitened) == len(found.explained) == 2 for r in rows) and found.identity_error < 1e-12


def test_vectors_without_variance_and_no_vectors(spark):
    same = whiten(spark.createDataFrame([(1, [7, 8]), (2, [7, 8])], "vec_id long, x array<long>"), F.col("x"))
    assert [(r.deviation, r.whitened) for r in same.vectors.collect()] == [(0, []), (0, [])]
    none = whiten(spark.createDataFrame([], "vec_id long, x array<long>"), F.col("x"))
    assert none.count == 0 and none.vectors.count() == 0


def test_large_numbers_stay_exact(spark):
    big = 1 << 60
    found = whiten(spark.createDataFrame([(1, [big]), (2, [0]), (3, [5])], "vec_id long, x array<long>"), F.col("x"))
    assert {r.vec_id: int(r.deviation) for r in found.vectors.collect()} == {
        i: (3 * x - big - 5) ** 2 for i, x in ((1, big), (2, 0), (3, 5))}
