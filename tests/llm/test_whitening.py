import numpy as np
import pytest

from tallyrank.llm import whitening


def covariance(values, seed=1):
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (axes * values) @ axes.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 3, 40), [1e6, 50.0, 50.0, 50.0, 3.0, 1e-3, 0.0, 0.0], np.ones(12), [2.0], np.geomspace(1e-6, 1e6, 30),
    [5.0] * 20 + [1.0] * 20, [7.0, 7.0 - 1e-7, 7.0 - 2e-7, 1.0],
])
def test_main_directions_equal_a_full_decomposition(values):
    matrix = covariance(np.array(values, float))
    found, axes = whitening.main_directions(matrix, 16)
    wanted = np.array(sorted((v for v in values if v > 0), reverse=True)[:16])
    scale = max(values)
    assert len(found) == len(wanted) and np.allclose(found, wanted, rtol=1e-9, atol=1e-13 * scale * len(values))
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12 * scale * len(values)


def test_pivots_count_the_eigenvalues_above_a_shift():
    matrix = covariance(np.arange(1.0, 31.0))
    assert [whitening.count_above(matrix, s) for s in (0.5, 10.5, 29.5, 31.0)] == [30, 20, 1, 0]
    assert whitening.count_above(np.diag([1.0, 2.0, 3.0]), 2.0) in (1, 2)


def test_vectors_are_whitened_whatever_is_repeated(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50 + 1_000_000).astype(int).tolist()
    rows = [(i, v, "clash") for i, v in enumerate([*vectors, *([vectors[0]] * 300)])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(5)
    model = whitening.fit(table, "vector", 4)
    x = np.unique(np.array(vectors, float), axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == len(x) and model.totals.tolist() == x.sum(axis=0).tolist() and model.identity_error < 1e-12
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    got = {r.vec_id: r.whitened for r in whitening.whiten(table, "vector", model).collect()}
    assert len(got) == len(rows)
    wanted = (np.array([v for _, v, _ in rows]) - x.mean(axis=0)) @ (axes / np.sqrt(values))[:, ::-1][:, :4]
    found = np.array([got[i] for i in range(len(rows))])
    assert np.allclose(np.abs(found), np.abs(wanted), atol=1e-9)


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [float("inf"), 1.0]), (6, []), (7, [3.0, 5.0]), (8, [1.0, 2.0, 3.0]), (None, [1.0, 2.0]), (9, [1e300, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    model = whitening.fit(table, "vector")
    assert model.n == 2 and len(model.variances) == 1 and np.isclose(model.explained[0], 1)
    got = [(r.vec_id, r.whitened and [abs(round(x, 9)) for x in r.whitened]) for r in whitening.whiten(table, "vector", model).collect()]
    assert sorted(got, key=repr) == sorted([(1, [1.0]), (2, None), (3, None), (4, None), (5, None), (6, None), (7, [1.0]), (8, None), (None, [1.0]), (9, None)], key=repr)
    same = whitening.fit(table.where("vec_id = 1"), "vector")
    assert [r.whitened for r in whitening.whiten(table.where("vec_id = 7"), "vector", same).collect()] == [[]]
    empty = whitening.fit(table.limit(0), "vector")
    assert empty.n == 0 and [r.whitened for r in whitening.whiten(table.limit(2), "vector", empty).collect()] == [None, None]
