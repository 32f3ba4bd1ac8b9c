"""Integer text lines: strict parsing with a quarantine for malformed lines.

Input rows carry at least a ``line`` string column; any other columns
(``line_id``, ``file_name``, ``line_no`` for the uploaded-file table) are kept.
Parsing is a pure projection, so it pipelines with the scan and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.parsing import parse_int64

VALID = "valid"
REJECTED = "rejected"


def parse_integer_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``value`` (bigint, null when the line is not an integer) and ``status``."""
    value = parse_int64(F.col(line_col))
    return lines.withColumn("value", value).withColumn(
        "status", F.when(F.col("value").isNull(), F.lit(REJECTED)).otherwise(F.lit(VALID))
    )


def valid_integers(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows whose line is a valid integer, with ``value`` instead of the raw line."""
    parsed = parse_integer_lines(lines, line_col)
    keep = [c for c in lines.columns if c != line_col] + ["value"]
    return parsed.where(F.col("value").isNotNull()).select(*keep)


def integer_quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows whose line is not a valid integer (blank lines included), exactly as stored."""
    parsed = parse_integer_lines(lines, line_col)
    return parsed.where(F.col("value").isNull()).select(*lines.columns)


def read_integer_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files of one integer per line as ``(file_name, line)`` rows.

    Lines keep a trailing carriage return, as the text reader splits on LF only;
    the parser trims it. Use ``valid_integers`` / ``integer_quarantine`` next.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.text(list(paths), lineSep="\n")
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
