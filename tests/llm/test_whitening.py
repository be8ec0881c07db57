"""Whitened embeddings against a dense eigendecomposition, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from retentia.llm.whitening import _deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n string, rows string"


def frame(spark, vectors, ids=None):
    rows = [(i, vector, "a", "b", "c") for i, vector in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def dense(vectors: list[list[float]], components: int = 8):
    """n, exact deviations, whitened vectors and explained shares, by eigendecomposition of the whole covariance."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    differences = len(x) * x - x.sum(axis=0)
    centred = differences / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(components, int((values > 1e-9 * values[0]).sum()))
    return (differences ** 2).sum(axis=1), centred @ directions[:, :kept] / np.sqrt(values[:kept]), values[:kept] / values.sum()


@pytest.mark.parametrize("rows, size", [(300, 40), (12, 30), (50, 5), (2, 20)])
def test_equals_a_dense_decomposition(spark, rows, size):
    rng = np.random.default_rng(rows)
    vectors = (rng.standard_normal((rows, size)) * np.linspace(2, 0.2, size)).tolist()
    odd = [None, [], [None] * size, [float("nan")] * size, [*vectors[0][1:], float("-inf")]]
    deviations, whitened, explained = dense(vectors)
    got = whiten(frame(spark, vectors + odd)).toPandas().sort_values(["vec_id", "component"])
    assert got["vec_id"].tolist() == np.repeat(np.arange(rows), len(explained)).tolist()
    assert got["component"].tolist() == list(range(1, len(explained) + 1)) * rows
    assert (got["n"] == rows).all() and got["deviation"].tolist() == np.repeat(deviations, len(explained)).tolist()
    values = got["whitened"].to_numpy().reshape(rows, -1)
    sign = np.sign((values * whitened).sum(axis=0))
    np.testing.assert_allclose(values, whitened * sign, atol=1e-8)
    np.testing.assert_allclose(got["explained"], np.tile(explained, rows), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9
    np.testing.assert_allclose(values.T @ values / rows, np.eye(len(explained)), atol=1e-9)


def test_tied_variances_still_give_whitened_vectors(spark):
    vectors = (np.concatenate([np.eye(24), -np.eye(24)]) * 3).tolist()
    got = whiten(frame(spark, vectors)).toPandas().sort_values(["vec_id", "component"])
    values = got["whitened"].to_numpy().reshape(48, 8)
    np.testing.assert_allclose(values.T @ values / 48, np.eye(8), atol=1e-9)
    np.testing.assert_allclose(got["explained"], 1 / 24, rtol=1e-9)


def test_nothing_to_whiten(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, [None, [float("nan")]])).count() == 0
    assert whiten(frame(spark, [[0.5, 1.0]])).count() == 0
    assert whiten(frame(spark, [[0.5, 1.0]] * 4)).count() == 0


def test_repeated_and_missing_ids_keep_their_rows(spark):
    got = whiten(frame(spark, [[0.0, 1.0], [0.0, 1.0], [2.0, 1.0], [1.0, 5.0]], [7, 7, None, None])).toPandas()
    assert len(got) == 8 and (got["vec_id"] == 7).sum() == 4 and got["vec_id"].isna().sum() == 4


def test_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="different lengths"):
        whiten(frame(spark, [[0.0, 1.0], [1.0]]))


def test_deviations_beyond_a_long_are_null():
    differences = np.array([[3_000_000_000, 400_000_000], [3_100_000_000, 100], [5_000_000_000, 1], [0, 0]])
    assert _deviations(differences).to_pylist() == [9_160_000_000_000_000_000, None, None, 0]
