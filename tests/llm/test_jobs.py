"""The jobs' digests, against plain Python over small tables."""

import numpy as np

from tallyrank.llm import jobs


def test_whitened_embeddings_in_fixed_point(spark, scratch):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=5).astype(np.float32).tolist() for _ in range(40)]
    rows = [*enumerate([*vectors, vectors[0], vectors[0]]), (90, None), (91, [1.0, None, 1.0, 1.0, 1.0]), (92, [float("nan")] * 5)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, scratch).collect()
    x = np.floor(64 * np.array([v for _, v in rows[:42]])).astype(int) + 1_000_000
    once = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(once.T, bias=True))
    assert sorted((r.vec_id, r.component) for r in found) == [(i, k) for i in range(42) for k in range(1, 6)]
    for r in found:
        assert r.n == len(once) == 40 and r.deviation == ((40 * x[r.vec_id] - once.sum(axis=0)) ** 2).sum()
        assert np.isclose(r.explained, values[-r.component] / values.sum()) and r.identity_error < 1e-9
        assert np.isclose(abs(r.whitened), abs((x[r.vec_id] - once.mean(axis=0)) @ axes[:, -r.component]) / values[-r.component] ** 0.5)
