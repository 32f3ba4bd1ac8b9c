"""Text sinks: ``key<TAB>value`` lines, product cells and plain lines.

Each writer is one distributed ``write.text``; nothing passes through the
driver. ``mode`` is Spark's save mode: ``errorifexists`` refuses to write into
an existing folder, ``overwrite`` replaces it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


MARKER = "_tallyrank_output"


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder, then put it in the place of ``path``.

    The new folder gets a marker file. A folder that exists at ``path`` without one isn't
    an earlier output, and is refused before anything is written. An earlier output stays
    readable until the new one is complete; it is then renamed to ``<path>.replaced-<id>``
    beside it, for its owner to remove. If a run dies between the two renames, both folders
    are left whole and the next run fills ``path`` again.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target, run = path.rstrip("/"), uuid.uuid4().hex
    place = hadoop.Path(target)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and not files.exists(hadoop.Path(target, MARKER)):
        raise FileExistsError(f"{target} holds no earlier output of this library")
    new = hadoop.Path(f"{target}.new-{run}")
    write(new.toString())
    files.create(hadoop.Path(new, MARKER)).close()
    for old, name in [(place, hadoop.Path(f"{target}.replaced-{run}"))] * files.exists(place) + [(new, place)]:
        if not files.rename(old, name):
            raise OSError(f"could not rename {old.toString()} to {name.toString()}")


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def write_lines(df: DataFrame, path: str, line: Column | str, mode: str = "errorifexists") -> None:
    """Write one text line per row, built by the expression ``line``."""
    df.select(_text(line).alias("value")).write.mode(mode).text(path)


def write_key_values(df: DataFrame, path: str, key: str, value: str, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines."""
    write_lines(df, path, F.concat_ws("\t", _text(key), _text(value)), mode)


def write_cells(
    df: DataFrame, path: str, row: str = "row_id", col: Column | str | int = 0, value: str = "value", mode: str = "overwrite"
) -> None:
    """Write product cells as ``i,k<TAB>value`` lines, with no leading tab."""
    col_expr = F.lit(col) if isinstance(col, int) else (F.col(col) if isinstance(col, str) else col)
    cell = F.concat_ws(",", _text(row), _text(col_expr))
    write_lines(df, path, F.concat_ws("\t", cell, _text(value)), mode)
