"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlake.llm import whitening

ROWS = "vec_id bigint, embedding array<float>, n int, component int"


def dense(vectors, most):
    x = np.floor(64 * np.array(vectors, np.float32).astype(np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = (n * fit - total) / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    variance, directions = variance[::-1][:most], directions[:, ::-1][:, :most]
    return n, ((n * x - total) ** 2).sum(1), (n * x - total) / n @ directions / np.sqrt(variance), variance / centred.var(0).sum()


@pytest.mark.parametrize(("width", "most", "packed"), [(30, 4, 1 << 20), (30, 4, 300), (5, 16, 1 << 20)])
def test_equals_the_dense_decomposition(spark, monkeypatch, width, most, packed):
    monkeypatch.setattr(whitening, "PACKED", packed)
    draw = np.random.default_rng(width)
    vectors = (draw.normal(size=(300, width)) * np.linspace(3, 1, width)).tolist()
    vectors += vectors[:50]  # copies count once in the covariance
    odd = [None, [None] * width, [float("inf")] * width, [1e30] * width]
    table = spark.createDataFrame([(n, v, 1, 1) for n, v in enumerate([*vectors, *odd])], ROWS)
    got = whitening.whiten(table.repartition(5), most).toPandas().sort_values(["vec_id", "component"])
    n, deviation, whitened, explained = dense(vectors, most)
    count = min(most, width)
    mine = got["whitened"].to_numpy().reshape(-1, count)
    assert got["vec_id"].tolist() == np.repeat(np.arange(350), count).tolist()
    assert set(got["n"]) == {n} == {300}
    assert [int(d) for d in got["deviation"][::count]] == deviation.tolist()
    assert np.allclose(mine * np.sign((mine * whitened).sum(0)), whitened, atol=1e-9)
    assert np.allclose(got["explained"][:count], explained, rtol=1e-9)
    assert got["identity_error"].max() < 1e-9


def test_few_vectors_and_flat_directions(spark):
    def rows(*vectors):
        return whitening.whiten(spark.createDataFrame([(n, v, 1, 1) for n, v in enumerate(vectors)], ROWS)).collect()

    assert rows() == rows(None) == rows([1.0, 2.0]) == rows([1.0], [1.0]) == []
    assert rows([], []) == []
    line = rows([0.0, 1.0], [1.0, 1.0], [3.0, 1.0], [3.0])  # the last ends with a zero
    assert {r.component for r in line} == {1, 2}
    assert {r.component for r in rows([0.0, 1.0], [1.0, 1.0], [3.0, 1.0])} == {1}  # nothing varies in the other direction


def test_deviation_stays_exact_beyond_a_bigint():
    centre = whitening.Centre(3_000_000_001, np.array([3_000_000_001 * 1_000_000 + 7, 5]))
    x = np.array([[1_000_900, 40_000]])
    assert int(centre.deviations(x)[0]) == sum((centre.n * int(v) - int(s)) ** 2 for v, s in zip(x[0], [3_000_000_001 * 1_000_000 + 7, 5], strict=True)) > 2**63
