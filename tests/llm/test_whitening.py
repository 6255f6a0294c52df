"""Whitened vectors against NumPy's covariance, with exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from atelier.llm.whitening import Centre, covariances, pair_squares, whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


def found_matrix(rows, n_components):
    by_id: dict[int, dict[int, float]] = {}
    for r in rows:
        by_id.setdefault(r["vec_id"], {})[r["component"]] = r["whitened"]
    return np.array([[by_id[i][c] for c in range(1, n_components + 1)] for i in sorted(by_id)])


def test_equals_numpy(spark):
    rng = np.random.default_rng(11)
    values = rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) + 7
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values.tolist())], SCHEMA).repartition(5)
    rows = whiten(table, components=4, offset=100000).collect()
    x = np.floor(1024 * values).astype(np.int64) + 100000
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    found = found_matrix(rows, 4)
    signs = np.sign((found * expected).sum(0))
    assert np.allclose(found * signs, expected, atol=1e-8)
    exact = {i: sum((300 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for i, row in enumerate(x)}
    assert all(int(r["deviation"]) == exact[r["vec_id"]] and r["n"] == 300 for r in rows)
    assert np.allclose(sorted({r["explained"] for r in rows}, reverse=True), variances[::-1][:4] / variances.sum())
    assert len({r["identity_error"] for r in rows}) == 1 and rows[0]["identity_error"] < 1e-9


def test_covariances_of_huge_values_are_exact():
    values = np.array([[1 << 40, -(1 << 45)], [-(1 << 40), 1 << 45], [3, 5]], np.int64)
    sums = values.astype(object).sum(0)
    middle = np.array([(2 * s + 3) // 6 for s in sums], np.int64)
    matrix = covariances(pair_squares(values - middle), Centre(3, middle, sums - 3 * middle.astype(object)))
    assert np.allclose(matrix, np.cov(values.T.astype(float), bias=True), rtol=1e-12)


def test_rows_that_take_no_part(spark):
    good = [[0.5, 0.0], [0.0, 1.0], [-0.25, 0.5], [-0.25, 0.5]]
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [1.0, float("-inf")], [1e300, 0.0], [1.0, 2.0, 3.0], [1.0]]
    rows = [(i, v, None) for i, v in enumerate(good + odd)] + [(None, [0.5, 0.5], None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted({str(r["vec_id"]) for r in found}) == ["0", "1", "2", "3", "None"]
    assert {r["n"] for r in found} == {5} and {r["component"] for r in found} == {1, 2}


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [1.0, 2.0], "x")], [(1, [1.0, 2.0], "x")] * 3])
def test_without_variance_nothing_is_returned(spark, rows):
    found = whiten(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 0 and found.columns[-1] == "identity_error"
