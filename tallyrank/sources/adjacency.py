"""Adjacency lines ``src dst1 dst2 ...`` of a directed link graph.

Each line is trimmed of space, tab and CR and split on runs of them. A blank
line is skipped; a line with any token that is not ASCII digits fitting a
signed 64-bit integer is quarantined; any other line gives a source and its
ordered neighbours (possibly none, for a node without out-links).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.parsing import adjacency_validity

VALID = "valid"
BLANK = "blank"
INVALID = "invalid"


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` (valid, blank, invalid), ``src`` and ``neighbors`` to each line.

    ``src`` and ``neighbors`` are meaningful only where ``status`` is valid.
    A narrow projection: no shuffle. The status is decided by regular
    expressions on the line, so a filter on it (which Spark pushes below the
    projection) stays cheap, and the line is split and cast only once, after
    the filter.
    """
    is_blank, is_valid, ids = adjacency_validity(F.col(line_col))
    status = F.when(is_blank, F.lit(BLANK)).when(is_valid, F.lit(VALID)).otherwise(F.lit(INVALID))
    return lines.withColumn("status", status).withColumn("src", ids[0]).withColumn(
        "neighbors", F.slice(ids, 2, F.size(ids))
    )


def valid_adjacency(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """``(keep..., src, neighbors)`` for every valid line; lines of one source stay separate."""
    parsed = parse_adjacency(lines, line_col)
    cols = [c for c in keep if c in lines.columns]
    return parsed.where(F.col("status") == VALID).select(*cols, "src", "neighbors")


def adjacency_quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are neither blank nor valid, with their original columns."""
    parsed = parse_adjacency(lines, line_col)
    return parsed.where(F.col("status") == INVALID).select(*lines.columns)


def read_adjacency_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read adjacency text shards as ``(shard, line)`` rows; any number of shards."""
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.text(list(paths), lineSep="\n")
    return df.select(F.col("_metadata.file_path").alias("shard"), F.col("value").alias("line"))
