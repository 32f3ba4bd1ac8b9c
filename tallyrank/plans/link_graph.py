"""Jobs over the directed link graph (``link_lines``) and score vectors (``vector_entries``).

``link_lines`` rows are ``line_id, shard, line`` with ``line = "src dst1 dst2 ..."``.
The matrix of the graph has ``A[i][j] = 1`` when some link ``i → j`` occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import components, graph, linalg
from tallyrank.session import cut_lineage, output_target, scratch_path
from tallyrank.sources.adjacency import VALID, parse_adjacency
from tallyrank.sources.sinks import replace_output, write_cells, write_key_values
from tallyrank.sources.tables import read_table
from tallyrank.sources.vectors import latest_entries, vector

# Shape of the clipped matrix of ``clip_to_shape``.
CLIP_ROWS = 1000
CLIP_COLS = 1000


def link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_lines").select("line_id", "shard", "line")


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_adjacency(link_lines(spark, data_dir))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, src, neighbors)`` for every valid line."""
    return parsed_lines(spark, data_dir).where(F.col("status") == VALID).select("line_id", "src", "neighbors")


def line_count(spark: SparkSession, data_dir: str) -> int:
    """How many lines there are, valid or not; Parquet files tell without being read."""
    return link_lines(spark, data_dir).count()


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_entries").select("entry_id", "vector_name", "node_id", "v")


def load_adjacency(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse every line once; write the adjacency and the quarantine in one pass; read back the adjacency."""
    out = output_dir or scratch_path(spark, "adjacency_load")
    parsed = parsed_lines(spark, data_dir).where(F.col("status") != "blank")
    valid = F.col("status") == VALID
    parsed.select(
        "line_id",
        F.when(valid, F.col("src")).alias("src"),
        F.when(valid, F.col("neighbors")).alias("neighbors"),
        F.when(~valid, F.col("shard")).alias("shard"),
        F.when(~valid, F.col("line")).alias("line"),
        "status",
    ).write.mode("errorifexists").partitionBy("status").parquet(out)
    return spark.read.parquet(out).where(F.col("status") == VALID).select("line_id", "src", "neighbors")


def adjacency_line_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the lines that are neither blank nor parseable, as stored, to a table of their own."""
    path, mode = output_target(spark, output_dir, "adjacency_quarantine")
    invalid = parsed_lines(spark, data_dir).where(F.col("status") == "invalid")
    invalid.select("line_id", "shard", "line").write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges(adjacency(spark, data_dir))


def dedupe_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edge_multiset(adjacency(spark, data_dir), line_count(spark, data_dir))


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_nodes(adjacency(spark, data_dir))


def node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.node_count(adjacency(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.out_degree(adjacency(spark, data_dir), line_count(spark, data_dir))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.in_degree(adjacency(spark, data_dir), line_count(spark, data_dir))


def dangling_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.dangling_nodes(adjacency(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_summary(parsed_lines(spark, data_dir), line_count(spark, data_dir))


def shard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and edge counts per shard file, to find broken shards."""
    return graph.shard_summary(parsed_lines(spark, data_dir))


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst, w=1.0)``: the 0/1 link matrix, repeated links once."""
    return linalg.distinct_cells(graph.edge_multiset(adjacency(spark, data_dir), line_count(spark, data_dir)))


def clip_to_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    clipped = linalg.clip_to_shape(cells(spark, data_dir), CLIP_ROWS, CLIP_COLS)
    return clipped.select(F.col("src").alias("row_id"), F.col("dst").alias("col_id"), "w")


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return linalg.two_hop_paths(cells(spark, data_dir))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(node_id, component_id)``: pages that can all reach each other, named after the lowest; only they hold a lasting score."""
    adj = adjacency(spark, data_dir)
    return components.strongly_connected_components(graph.edges(adj).select("src", "dst"), graph.node_ids(adj))


def uniform_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(node_id, v = 1/|N|)`` over every node seen."""
    nodes = cut_lineage(graph.node_ids(adjacency(spark, data_dir)))
    n = nodes.count()
    return nodes.select("node_id", F.lit(1.0 / n if n else 0.0).alias("v"))


def densify_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = graph.node_ids(adjacency(spark, data_dir))
    return linalg.densify(nodes, vector(entries(spark, data_dir), "size"))


def edge_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst, n_links, contribution = n_links * start[dst])`` for pairs whose ``dst`` has a start entry."""
    pairs = graph.edge_multiset(adjacency(spark, data_dir), line_count(spark, data_dir))
    start = vector(entries(spark, data_dir), "start")
    joined = linalg.join_on_column(pairs, start)
    return joined.select("src", "dst", "n_links", (F.col("n_links") * F.col("v")).alias("contribution"))


def sum_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unnormalised step ``y = A·start`` with repeated links counted each time; a row per source."""
    pairs = graph.edge_multiset(adjacency(spark, data_dir), line_count(spark, data_dir))
    weighted = pairs.select("src", "dst", F.col("n_links").cast("double").alias("w"))
    start = vector(entries(spark, data_dir), "start")
    y = linalg.matvec(weighted, start, all_sources=True)
    return y.select(F.col("row_id").alias("node_id"), F.col("value").alias("y"))


def matvec_sparse(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """``A · size`` without zero rows; cells written as ``i,0<TAB>value``.

    A folder that the caller names is replaced if an earlier run wrote it.
    """
    x = vector(entries(spark, data_dir), "size")
    product = cut_lineage(linalg.matvec(cells(spark, data_dir), x, drop_zeros=True))
    replace_output(spark, output_dir or scratch_path(spark, "matvec_sparse"), lambda path: write_cells(product, path))
    return product


def matvec_dense(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """``A · delta`` with a row for every source and every vector index; written as ``id<TAB>value``.

    A folder that the caller names is replaced if an earlier run wrote it.
    """
    x = vector(entries(spark, data_dir), "delta")
    product = cut_lineage(linalg.matvec(cells(spark, data_dir), x, dense=True))
    output = output_dir or scratch_path(spark, "matvec_dense")
    replace_output(spark, output, lambda path: write_key_values(product, path, "row_id", "value"))
    return product


def matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """``A · B`` where the columns of ``B`` are the named vectors."""
    b = latest_entries(entries(spark, data_dir)).select("node_id", F.col("vector_name").alias("col"), "v")
    product = linalg.matmul(cells(spark, data_dir), b)
    return product.select("row_id", F.col("col").alias("vector_name"), "value")


# Reference SQL (DuckDB dialect) over views ``link_lines`` and ``vector_entries``.
# Tests run it on the same tables and compare it with the Spark results.
LINK_EDGES_SQL = """
WITH lines AS (
    SELECT line_id, shard, line, trim(line, ' ' || chr(9) || chr(13)) AS s FROM link_lines),
toks AS (
    SELECT line_id, unnest(string_split_regex(s, '[ \\t\\r]+')) AS tok,
           generate_subscripts(string_split_regex(s, '[ \\t\\r]+'), 1) AS pos
    FROM lines WHERE s <> ''),
bad AS (
    SELECT DISTINCT line_id FROM toks
    WHERE NOT regexp_full_match(tok, '[0-9]+') OR TRY_CAST(tok AS BIGINT) IS NULL),
good AS (
    SELECT line_id, pos, CAST(tok AS BIGINT) AS id FROM toks
    WHERE line_id NOT IN (SELECT line_id FROM bad)),
srcs AS (SELECT line_id, id AS src FROM good WHERE pos = 1),
edges AS (
    SELECT g.line_id, CAST(g.pos - 1 AS INTEGER) AS pos, s.src, g.id AS dst
    FROM good g JOIN srcs s USING (line_id) WHERE g.pos > 1),
nodes AS (SELECT src AS node_id FROM srcs UNION SELECT dst FROM edges),
pairs AS (SELECT src, dst, count(*) AS n_links FROM edges GROUP BY src, dst),
entries AS (
    SELECT vector_name, node_id, arg_max(v, entry_id) AS v FROM vector_entries GROUP BY vector_name, node_id)
"""

LOAD_ADJACENCY_SQL = LINK_EDGES_SQL + """
SELECT s.line_id, s.src, coalesce(list(e.dst ORDER BY e.pos) FILTER (WHERE e.dst IS NOT NULL), []) AS neighbors
FROM srcs s LEFT JOIN edges e USING (line_id) GROUP BY s.line_id, s.src"""
ADJACENCY_LINE_QUARANTINE_SQL = LINK_EDGES_SQL + """
SELECT line_id, shard, line FROM link_lines WHERE line_id IN (SELECT line_id FROM bad)"""
ADJACENCY_TO_EDGES_SQL = LINK_EDGES_SQL + "SELECT line_id, pos, src, dst, 1.0::DOUBLE AS w FROM edges"
DEDUPE_EDGES_SQL = LINK_EDGES_SQL + "SELECT src, dst, n_links FROM pairs"
GRAPH_NODES_SQL = LINK_EDGES_SQL + """
SELECT n.node_id, n.node_id IN (SELECT src FROM srcs) AS has_line,
       n.node_id IN (SELECT src FROM edges) AS has_out_links
FROM nodes n"""
NODE_COUNT_SQL = LINK_EDGES_SQL + """
SELECT coalesce(max(node_id) + 1, 0) AS n_domain, count(*) AS n_seen FROM nodes"""
OUT_DEGREE_SQL = LINK_EDGES_SQL + """
SELECT n.node_id, coalesce(sum(p.n_links), 0)::BIGINT AS out_links, count(p.dst) AS distinct_out
FROM nodes n LEFT JOIN pairs p ON p.src = n.node_id GROUP BY n.node_id"""
IN_DEGREE_SQL = LINK_EDGES_SQL + """
SELECT n.node_id, coalesce(sum(p.n_links), 0)::BIGINT AS in_links, count(p.src) AS distinct_in
FROM nodes n LEFT JOIN pairs p ON p.dst = n.node_id GROUP BY n.node_id"""
DANGLING_NODES_SQL = LINK_EDGES_SQL + """
SELECT n.node_id, (SELECT count(*) FROM edges e WHERE e.dst = n.node_id) AS in_links
FROM nodes n WHERE n.node_id NOT IN (SELECT src FROM edges)"""
GRAPH_SUMMARY_SQL = LINK_EDGES_SQL + """
SELECT (SELECT count(*) FROM link_lines) AS n_lines,
       (SELECT count(*) FROM lines WHERE s = '') AS n_empty,
       (SELECT count(*) FROM bad) AS n_invalid,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM pairs) AS n_distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_links,
       (SELECT count(*) FROM nodes) AS n_nodes,
       (SELECT count(DISTINCT src) FROM edges) AS n_with_out_links"""
SHARD_SUMMARY_SQL = LINK_EDGES_SQL + """
SELECT l.shard, count(*) AS n_lines, count(*) FILTER (WHERE l.s = '') AS n_empty,
       count(*) FILTER (WHERE l.line_id IN (SELECT line_id FROM bad)) AS n_invalid,
       count(*) FILTER (WHERE l.s <> '' AND l.line_id NOT IN (SELECT line_id FROM bad)) AS n_valid,
       CAST(coalesce(sum(e.k), 0) AS BIGINT) AS n_edges
FROM lines l LEFT JOIN (SELECT line_id, count(*) AS k FROM edges GROUP BY line_id) e USING (line_id)
GROUP BY l.shard"""
CLIP_TO_SHAPE_SQL = LINK_EDGES_SQL + """
SELECT src AS row_id, dst AS col_id, 1.0::DOUBLE AS w FROM pairs
WHERE src >= 0 AND src < 1000 AND dst >= 0 AND dst < 1000"""
TWO_HOP_PATHS_SQL = LINK_EDGES_SQL + """
SELECT a.src, b.dst, count(*) AS n_paths FROM pairs a JOIN pairs b ON a.dst = b.src GROUP BY a.src, b.dst"""
UNIFORM_VECTOR_SQL = LINK_EDGES_SQL + "SELECT node_id, 1.0 / (SELECT count(*) FROM nodes) AS v FROM nodes"
DENSIFY_VECTOR_SQL = LINK_EDGES_SQL + """
SELECT n.node_id, coalesce(e.v, 0.0) AS v FROM nodes n
LEFT JOIN entries e ON e.node_id = n.node_id AND e.vector_name = 'size'"""
EDGE_CONTRIBUTIONS_SQL = LINK_EDGES_SQL + """
SELECT p.src, p.dst, p.n_links, p.n_links * e.v AS contribution
FROM pairs p JOIN entries e ON e.node_id = p.dst AND e.vector_name = 'start'"""
SUM_BY_ROW_SQL = LINK_EDGES_SQL + """
SELECT p.src AS node_id, sum(p.n_links * coalesce(e.v, 0.0)) AS y
FROM pairs p LEFT JOIN entries e ON e.node_id = p.dst AND e.vector_name = 'start' GROUP BY p.src"""
MATVEC_SPARSE_SQL = LINK_EDGES_SQL + """
SELECT * FROM (
    SELECT p.src AS row_id, sum(e.v) AS value
    FROM pairs p JOIN entries e ON e.node_id = p.dst AND e.vector_name = 'size' GROUP BY p.src)
WHERE value <> 0"""
MATVEC_DENSE_SQL = LINK_EDGES_SQL + """
SELECT r.row_id, coalesce(sum(e.v), 0.0) AS value
FROM (SELECT src AS row_id FROM pairs UNION SELECT node_id FROM entries WHERE vector_name = 'delta') r
LEFT JOIN pairs p ON p.src = r.row_id
LEFT JOIN entries e ON e.node_id = p.dst AND e.vector_name = 'delta'
GROUP BY r.row_id"""
MATMUL_SQL = LINK_EDGES_SQL + """
SELECT p.src AS row_id, e.vector_name, sum(e.v) AS value
FROM pairs p JOIN entries e ON e.node_id = p.dst GROUP BY p.src, e.vector_name"""
