"""Consistency checks between jobs that must agree, on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from tallyrank.operators import centrality, graph, linalg
from tallyrank.plans import integer_files, integer_stream, link_graph
from tallyrank.sources.vectors import vector


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_sparse_product_is_dense_without_zeros(spark, folder):
    cells = link_graph.cells(spark, folder)
    x = vector(link_graph.entries(spark, folder), "delta")
    sparse = {r["row_id"]: r["value"] for r in linalg.matvec(cells, x, drop_zeros=True).collect()}
    dense = {r["row_id"]: r["value"] for r in linalg.matvec(cells, x, dense=True).collect() if r["value"] != 0.0}
    assert sparse.keys() == dense.keys()
    assert all(sparse[k] == pytest.approx(dense[k], abs=1e-12) for k in sparse)


def test_norms_rank_alike(spark, folder):
    g = centrality.prepare_graph(link_graph.adjacency(spark, folder))
    l2 = centrality.power_iteration(g, 3, norm="l2", track_winners=True)
    sumsq = centrality.power_iteration(g, 3, norm="sumsq", track_winners=True)
    assert [r.winner for r in l2] == [r.winner for r in sumsq]


def test_first_round_ranks_by_out_degree(spark, folder):
    adj = link_graph.adjacency(spark, folder)
    g = centrality.prepare_graph(adj)
    first = centrality.power_iteration(g, 1, track_winners=True)[0]
    degrees = graph.out_degree(adj)
    top = degrees.agg(F.max("out_links").alias("m")).first()["m"]
    best = degrees.where(F.col("out_links") == top).agg(F.min("node_id")).first()[0]
    assert first.winner == best


def test_last_running_values_equal_whole_stream(spark, folder):
    rows = integer_stream.running_stats_job(spark, folder).orderBy(F.desc("batch_id")).first()
    table = spark.read.parquet(f"{folder}/int_stream.parquet")
    whole = table.agg(F.max("value").alias("m"), F.count("value").alias("c"), F.count(F.lit(1)).alias("n")).first()
    assert rows["running_max"] == whole["m"]
    assert rows["running_values"] == whole["c"] and rows["running_rows"] == whole["n"]


def test_file_report_agrees_with_single_statistics(spark, folder):
    report = integer_files.integer_file_report(spark, folder).first()
    assert report["max_value"] == integer_files.max_value(spark, folder).first()["max_value"]
    assert report["n_distinct"] == integer_files.distinct_count(spark, folder).first()["n_distinct"]
    assert report["mean_value"] == pytest.approx(integer_files.mean_value(spark, folder).first()["mean_value"], rel=1e-15)
