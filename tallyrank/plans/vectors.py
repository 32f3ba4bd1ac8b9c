"""Jobs over the named score vectors of ``vector_entries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import linalg
from tallyrank.plans.link_graph import entries
from tallyrank.session import output_target
from tallyrank.sources.vectors import latest_entries, vector


def load_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, stored: str | None = None
) -> DataFrame:
    """Merge the entries (later ``entry_id`` wins) into a vector table keyed by name and node.

    ``stored`` is the table of an earlier load, which the new entries are merged with.
    The result is a new table, so that readers of the earlier one aren't disturbed.
    """
    out, mode = output_target(spark, output_dir, "vectors")
    rows = entries(spark, data_dir)
    if stored is not None:
        rows = rows.unionByName(spark.read.parquet(stored))
    latest = rows.groupBy("vector_name", "node_id").agg(F.max("entry_id").alias("entry_id"), F.max_by("v", "entry_id").alias("v"))
    latest.write.mode(mode).parquet(out)
    return spark.read.parquet(out).select("vector_name", "node_id", "v")


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_entries(entries(spark, data_dir))


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return linalg.vector_norms(merged(spark, data_dir))


def normalize_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    return linalg.normalize(merged(spark, data_dir), "l2")


def normalize_sumsq(spark: SparkSession, data_dir: str) -> DataFrame:
    return linalg.normalize(merged(spark, data_dir), "sumsq")


def vector_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return linalg.vector_argmax(merged(spark, data_dir))


def nonzero_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return linalg.nonzero_entries(vector(entries(spark, data_dir), "delta")).select("node_id", "v")


# Reference SQL (DuckDB dialect) over a view ``vector_entries``.
MERGED_VECTORS_SQL = """
WITH entries AS (
    SELECT vector_name, node_id, arg_max(v, entry_id) AS v FROM vector_entries GROUP BY vector_name, node_id),
norms AS (SELECT vector_name, sum(v * v) AS sum_sq, count(*) AS n_entries FROM entries GROUP BY vector_name)
"""
LOAD_VECTORS_SQL = MERGED_VECTORS_SQL + "SELECT vector_name, node_id, v FROM entries"
VECTOR_NORMS_SQL = MERGED_VECTORS_SQL + "SELECT vector_name, sum_sq, sqrt(sum_sq) AS l2, n_entries FROM norms"
NORMALIZE_L2_SQL = MERGED_VECTORS_SQL + """
SELECT e.vector_name, e.node_id, CASE WHEN n.sum_sq = 0 THEN 0.0 ELSE e.v / sqrt(n.sum_sq) END AS v
FROM entries e JOIN norms n USING (vector_name)"""
NORMALIZE_SUMSQ_SQL = MERGED_VECTORS_SQL + """
SELECT e.vector_name, e.node_id, CASE WHEN n.sum_sq = 0 THEN 0.0 ELSE e.v / n.sum_sq END AS v
FROM entries e JOIN norms n USING (vector_name)"""
VECTOR_ARGMAX_SQL = MERGED_VECTORS_SQL + """
SELECT vector_name, node_id, v FROM (
    SELECT *, row_number() OVER (PARTITION BY vector_name ORDER BY v DESC, node_id) AS rn FROM entries)
WHERE rn = 1"""
NONZERO_ENTRIES_SQL = MERGED_VECTORS_SQL + """
SELECT node_id, v FROM entries WHERE vector_name = 'delta' AND v <> 0.0"""
