"""Work per task of the node and degree statistics, as seen in their plans."""

import re

import pytest

from tallyrank.operators import graph
from tallyrank.plans import link_graph
from tallyrank.sources.adjacency import valid_adjacency


@pytest.fixture
def folder(spark, tmp_path):
    lines = [(1, "s", "0 1 2 2"), (2, "s", "1 2"), (3, "s", "5")]
    spark.createDataFrame(lines, "line_id long, shard string, line string").write.parquet(f"{tmp_path}/link_lines.parquet")
    spark.createDataFrame([(1, "size", 2, 4.0)], "entry_id long, vector_name string, node_id long, v double").write.parquet(
        f"{tmp_path}/vector_entries.parquet"
    )
    return str(tmp_path)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_graph_nodes_are_found_without_counting_pairs(spark, folder):
    nodes = link_graph.graph_nodes(spark, folder)
    assert {tuple(r) for r in nodes.collect()} == {(0, True, True), (1, True, True), (2, False, False), (5, True, False)}
    assert plan(nodes).count("Aggregate [") == 1


def test_in_degree_gets_more_tasks_for_more_lines(spark, folder, monkeypatch):
    monkeypatch.setattr(graph, "LINES_PER_PART", 0.01)
    degrees = link_graph.in_degree(spark, folder)
    assert re.search(r"RepartitionByExpression \[src.*\], 300", plan(degrees))
    assert {tuple(r) for r in degrees.collect()} == {(0, 0, 0), (1, 1, 1), (2, 3, 2), (5, 0, 0)}


def test_out_degree_gets_more_tasks_for_more_lines(spark, folder, monkeypatch):
    monkeypatch.setattr(graph, "LINES_PER_PART", 0.01)
    degrees = link_graph.out_degree(spark, folder)
    assert re.search(r"RepartitionByExpression \[src.*\], 300", plan(degrees))
    assert {tuple(r) for r in degrees.collect()} == {(0, 3, 2), (1, 1, 1), (2, 0, 0), (5, 0, 0)}


def test_densify_vector_finds_nodes_without_counting_pairs(spark, folder):
    dense = link_graph.densify_vector(spark, folder)
    assert {tuple(r) for r in dense.collect()} == {(0, 0.0), (1, 0.0), (2, 4.0), (5, 0.0)}
    assert "src" not in plan(dense).split("Aggregate [")[1].split("]")[0] and "count(1)" not in plan(dense)


def test_node_count_finds_nodes_without_counting_pairs(spark, folder):
    count = link_graph.node_count(spark, folder)
    assert tuple(count.first()) == (6, 4)
    assert plan(count).count("Aggregate [") == 2


def test_uniform_vector_finds_nodes_without_counting_pairs(spark, folder):
    assert {tuple(r) for r in link_graph.uniform_vector(spark, folder).collect()} == {(i, 0.25) for i in (0, 1, 2, 5)}
    lines = link_graph.link_lines(spark, folder)
    assert plan(graph.node_ids(valid_adjacency(lines))).count("Aggregate [") == 1
