"""Text sources and sinks: round trips, CRLF lines, several shards, lone ids."""

import os

import pytest
from pyspark.sql import functions as F

from tallyrank.operators import graph
from tallyrank.sources import (
    integer_quarantine,
    read_adjacency_text,
    read_integer_text,
    read_vector_text,
    valid_adjacency,
    valid_integers,
    write_cells,
    write_key_values,
    write_lines,
)


def write_file(path, text):
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_integer_text_files_with_crlf(spark, scratch):
    os.makedirs(f"{scratch}/ints")
    write_file(f"{scratch}/ints/a.txt", "1\r\n2\r\n 3\r\n")
    write_file(f"{scratch}/ints/b.txt", "4\nx\n\n5")
    lines = read_integer_text(spark, f"{scratch}/ints")
    values = sorted(r["value"] for r in valid_integers(lines).collect())
    assert values == [1, 2, 3, 4, 5]
    bad = sorted(r["line"] for r in integer_quarantine(lines).collect())
    assert bad == ["", "x"]
    files = {os.path.basename(r["file_name"]) for r in lines.collect()}
    assert files == {"a.txt", "b.txt"}


def test_adjacency_shards(spark, scratch):
    os.makedirs(f"{scratch}/graph")
    write_file(f"{scratch}/graph/tags-1.txt", "0 1 2\r\n1  2\n")
    write_file(f"{scratch}/graph/tags-2.txt", "2\t0 1 3\n3\n0 4\n")
    lines = read_adjacency_text(spark, [f"{scratch}/graph/tags-1.txt", f"{scratch}/graph/tags-2.txt"])
    adj = valid_adjacency(lines, keep=())
    edges = sorted((r["src"], r["dst"]) for r in graph.edges(adj.withColumn("line_id", F.lit(0))).collect())
    assert edges == [(0, 1), (0, 2), (0, 4), (1, 2), (2, 0), (2, 1), (2, 3)]
    lone = graph.graph_nodes(adj).where("NOT has_out_links").collect()
    assert sorted(r["node_id"] for r in lone) == [3, 4]


def test_vector_file_and_failure(spark, scratch):
    write_file(f"{scratch}/vec.txt", "0\t0.25\n1\t0.5\n")
    assert {r["node_id"]: r["v"] for r in read_vector_text(spark, f"{scratch}/vec.txt").collect()} == {0: 0.25, 1: 0.5}
    write_file(f"{scratch}/vec_space.txt", "0 1.5\n")
    assert read_vector_text(spark, f"{scratch}/vec_space.txt", sep=" ").first()["v"] == 1.5
    write_file(f"{scratch}/bad.txt", "0\tnot-a-number\n")
    with pytest.raises(Exception):
        read_vector_text(spark, f"{scratch}/bad.txt").collect()


def test_key_value_round_trip_and_refusal(spark, scratch):
    df = spark.createDataFrame([(1, 0.1), (2, -3.25), (3, 1e-20)], "node_id bigint, score double")
    out = f"{scratch}/kv"
    write_key_values(df, out, "node_id", "score")
    back = spark.read.csv(out, sep="\t", schema="node_id bigint, score double")
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        write_key_values(df, out, "node_id", "score", mode="errorifexists")
    write_key_values(df.limit(1), out, "node_id", "score", mode="overwrite")
    assert spark.read.text(out).count() == 1


def test_cells_and_lines(spark, scratch):
    df = spark.createDataFrame([(7, 2.0), (9, 5.5)], "row_id bigint, value double")
    write_cells(df, f"{scratch}/cells")
    assert sorted(r["value"] for r in spark.read.text(f"{scratch}/cells").collect()) == ["7,0\t2.0", "9,0\t5.5"]
    write_lines(df, f"{scratch}/lines", "row_id")
    assert sorted(r["value"] for r in spark.read.text(f"{scratch}/lines").collect()) == ["7", "9"]
