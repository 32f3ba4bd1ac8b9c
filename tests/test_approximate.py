"""Approximate distinct counts stay within 5% of the exact counts on the data folders."""

import os

import pytest

from tallyrank.plans import integer_files, integer_stream


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_approx_distinct_count(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    exact = integer_files.distinct_count(spark, folder).first()["n_distinct"]
    estimate = integer_files.approx_distinct_count(spark, folder).first()["estimate"]
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_stream_approx_distinct(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    exact = {r["batch_id"]: r["n_distinct"] for r in integer_stream.stream_exact_distinct_count(spark, folder).collect()}
    approx = {r["batch_id"]: r["estimate"] for r in integer_stream.stream_approx_distinct(spark, folder).collect()}
    assert set(approx) == set(exact)
    for batch_id, n in exact.items():
        assert abs(approx[batch_id] - n) <= 0.05 * n
