"""Whitening against a full eigendecomposition, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm.whitening import fit_whitening, leading_eigenpairs, usable_vectors, whitened


def frame(spark, vectors, kind="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], f"vec_id long, embedding array<{kind}>")


@pytest.mark.parametrize("size, count", [(5, 32), (40, 8), (400, 12)])
def test_eigenpairs_match_a_full_decomposition(size, count):
    pick = np.random.default_rng(size)
    a = pick.standard_normal((size, size)) * np.linspace(1, 3, size)
    matrix = a.T @ a
    values, vectors = leading_eigenpairs(lambda x: matrix @ x, size, count)
    want = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * want[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_vectors_have_unit_covariance(spark):
    pick = np.random.default_rng(3)
    x = pick.standard_normal((3_000, 12)) @ pick.standard_normal((12, 12)) + 1e6
    df = frame(spark, x.tolist()).repartition(5)
    model = fit_whitening(df, count=7)
    got = np.array([r.w for r in df.select("vec_id", whitened(F.col("embedding"), model).alias("w")).orderBy("vec_id").collect()])
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ vectors[:, ::-1][:, :7] / np.sqrt(values[::-1][:7])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-7
    assert np.abs(np.cov(got.T, bias=True) - np.eye(7)).max() < 1e-10 and model.identity_error < 1e-10
    assert model.n == 3_000 and np.isclose(model.total, values.sum())


def test_odd_vectors(spark):
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    good = [[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]]
    df = usable_vectors(frame(spark, odd + good, "float"), "embedding")
    assert sorted(r.vec_id for r in df.collect()) == [6, 7, 8]
    model = fit_whitening(df)
    assert model.components.shape == (2, 1) and np.isclose(abs(model.components[0, 0]), 1)  # the second entry never differs
    same = frame(spark, [[5.0, 5.0]] * 3)
    assert [r.w for r in same.select(whitened(F.col("embedding"), fit_whitening(same)).alias("w")).collect()] == [[], [], []]
    assert fit_whitening(usable_vectors(frame(spark, odd[:1]), "embedding")) is None
