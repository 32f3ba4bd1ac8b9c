"""Named score vectors stored as entries ``(entry_id, vector_name, node_id, v)``.

An entry written later (higher ``entry_id``) for the same vector and node
replaces the earlier one. The merge is a single ``groupBy`` with ``max_by``,
which Spark pre-aggregates on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_entries(entries: DataFrame) -> DataFrame:
    """One row per ``(vector_name, node_id)``: the value of the highest ``entry_id``."""
    return entries.groupBy("vector_name", "node_id").agg(F.max_by("v", "entry_id").alias("v"))


def vector(entries: DataFrame, name: str) -> DataFrame:
    """The merged vector called ``name`` as ``(node_id, v)``.

    The name filter is applied before the merge so it reaches the Parquet scan.
    """
    merged = latest_entries(entries.where(F.col("vector_name") == F.lit(name)))
    return merged.select("node_id", "v")


def read_vector_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read ``index<sep>value`` lines as ``(node_id, v)``; malformed lines fail the read."""
    return spark.read.csv(path, sep=sep, schema="node_id long, v double", mode="FAILFAST")
