"""Jobs over uploaded integer text files (table ``int_lines``).

``int_lines`` holds one row per line: ``line_id, file_name, line_no, line``.
A line is a value when, trimmed of space/tab/CR/LF, it is an optional sign and
ASCII digits fitting a signed 64-bit integer; other lines are quarantined.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.sketches import CLASSIC_PHI, PROJECT_PHI
from tallyrank.operators import sketches, stats
from tallyrank.operators.quantiles import exact_quantiles
from tallyrank.session import cut_lineage, output_target, scratch_path
from tallyrank.sources.integers import REJECTED, VALID, parse_integer_lines, read_integer_text, valid_integers
from tallyrank.sources.sinks import write_key_values, write_lines
from tallyrank.sources.tables import read_table

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]
PERCENTS = (0, 1, 5, 25, 50, 75, 95, 99, 100)

log = logging.getLogger(__name__)


def integer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "int_lines").select(*LINE_COLUMNS)


def integer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, file_name, line_no, value)`` for every valid line."""
    return valid_integers(integer_lines(spark, data_dir))


@dataclass
class LoadResult:
    values: DataFrame  # line_id, file_name, line_no, value
    quarantine: DataFrame  # line_id, file_name, line_no, line
    n_valid: int
    n_rejected: int
    path: str


def load_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> LoadResult:
    """Parse every line once and write values and rejected lines in a single pass.

    The output table is partitioned by ``status`` (``valid``/``rejected``):
    typed values in one partition, rejected lines as stored in the other. The
    returned frames read that table back, and the counts come from one
    aggregation over it.
    """
    out = output_dir or scratch_path(spark, "integer_load")
    parsed = parse_integer_lines(integer_lines(spark, data_dir)).select(
        "line_id", "file_name", "line_no", "value", F.when(F.col("status") == REJECTED, F.col("line")).alias("line"),
        "status",
    )
    parsed.write.mode("errorifexists").partitionBy("status").parquet(out)
    table = spark.read.parquet(out)
    counts = table.groupBy("status").count().collect()  # at most two rows
    by_status = {r["status"]: r["count"] for r in counts}
    values = table.where(F.col("status") == VALID).select("line_id", "file_name", "line_no", "value")
    quarantine = table.where(F.col("status") == REJECTED).select("line_id", "file_name", "line_no", "line")
    result = LoadResult(values, quarantine, by_status.get(VALID, 0), by_status.get(REJECTED, 0), out)
    log.info("integer load into %s: %d valid lines, %d rejected", out, result.n_valid, result.n_rejected)
    return result


def load_integer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values with their file and line, after the validating load."""
    return load_job(spark, data_dir).values


def integer_line_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the lines that are not integers, blank ones included, as stored, to a table of their own."""
    path, mode = output_target(spark, output_dir, "integer_quarantine")
    rejected = parse_integer_lines(integer_lines(spark, data_dir)).where(F.col("status") == REJECTED)
    rejected.select(*LINE_COLUMNS).write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def integer_file_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """``n_values, max_value, mean_value, n_distinct``; also written as ``key<TAB>value`` lines.

    The output folder must not exist yet: the write refuses to overwrite.
    """
    report = cut_lineage(stats.column_report(integer_values(spark, data_dir)))
    lines = report.select(
        F.expr(
            "stack(4, 'n_values', cast(n_values as string), 'max_value', cast(max_value as string), "
            "'mean_value', cast(mean_value as string), 'n_distinct', cast(n_distinct as string)) as (key, value)"
        )
    )
    write_key_values(lines, output_dir or scratch_path(spark, "integer_report"), "key", "value", mode="errorifexists")
    return report


def duplicate_integer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, original_name, n_lines)`` of files that repeat an earlier one line by line.

    Files are compared by their line count and two independent 64-bit hashes of
    every numbered line, summed, so a file's lines are never brought together.
    """
    numbered = [F.col("line_no"), F.col("line").isNull(), F.col("line")]
    content = [
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.xxhash64(*numbered).cast("decimal(38,0)")).alias("hash"),
        F.sum(F.xxhash64(F.lit("second"), *numbered).cast("decimal(38,0)")).alias("second_hash"),
    ]
    files = integer_lines(spark, data_dir).groupBy("file_name").agg(F.min("line_id").alias("first_line"), *content)
    same = ["n_lines", "hash", "second_hash"]
    files = cut_lineage(files)
    originals = files.groupBy(*same).agg(F.min_by("file_name", "first_line").alias("original_name"), F.count(F.lit(1)).alias("copies"))
    copies = files.join(originals.where(F.col("copies") > 1), same)
    return copies.where(~F.col("file_name").eqNullSafe(F.col("original_name"))).select("file_name", "original_name", "n_lines")


def text_quantiles(spark: SparkSession, paths: str | Sequence[str], percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Exact percentiles of all integers in text files of one integer a line; other lines are skipped."""
    return exact_quantiles(valid_integers(read_integer_text(spark, paths)), percents)


def max_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.max_value(integer_values(spark, data_dir))


def mean_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mean_value(integer_values(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each different value once; written one per text line to a new folder, then read back."""
    out = output_dir or scratch_path(spark, "distinct_values")
    write_lines(stats.distinct_values(integer_values(spark, data_dir)), out, "value", mode="errorifexists")
    return spark.read.text(out).select(F.col("value").cast("bigint").alias("value"))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.distinct_count(integer_values(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_integer_lines(integer_lines(spark, data_dir))
    return stats.line_counts(parsed)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.value_counts(integer_values(spark, data_dir))


def per_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_integer_lines(integer_lines(spark, data_dir))
    return stats.per_group_report(parsed, "file_name")


def fm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.fm_histogram(integer_values(spark, data_dir))


def fm_distinct_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.fm_distinct(integer_values(spark, data_dir), phi=PROJECT_PHI)


def fm_distinct_estimate_classic_phi(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.fm_distinct(integer_values(spark, data_dir), phi=CLASSIC_PHI)


def approx_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct(integer_values(spark, data_dir))


# Reference SQL (DuckDB dialect) for the jobs above, over a view ``int_lines``.
# Tests run it on the same tables and compare it with the Spark results.
INTEGER_VALUES_SQL = """
WITH lines AS (
    SELECT line_id, file_name, line_no, line,
           trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s
    FROM int_lines),
parsed AS (
    SELECT line_id, file_name, line_no, line,
           CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS value
    FROM lines),
vals AS (SELECT * FROM parsed WHERE value IS NOT NULL),
buckets AS (
    SELECT CASE WHEN h = 0 THEN 6 ELSE bit_count((abs(h) & -abs(h)) - 1) END AS bucket
    FROM (SELECT CAST((3::HUGEINT * value + 5) % 128 AS BIGINT) AS h FROM vals))
"""

LOAD_INTEGER_FILES_SQL = INTEGER_VALUES_SQL + "SELECT line_id, file_name, line_no, value FROM vals"
INTEGER_LINE_QUARANTINE_SQL = INTEGER_VALUES_SQL + "SELECT line_id, file_name, line_no, line FROM parsed WHERE value IS NULL"
INTEGER_FILE_REPORT_SQL = INTEGER_VALUES_SQL + """
SELECT count(*) AS n_values, max(value) AS max_value,
       CAST(sum(value::HUGEINT) AS DOUBLE) / count(*) AS mean_value,
       count(DISTINCT value) AS n_distinct
FROM vals"""
MAX_VALUE_SQL = INTEGER_VALUES_SQL + "SELECT max(value) AS max_value FROM vals"
MEAN_VALUE_SQL = INTEGER_VALUES_SQL + "SELECT CAST(sum(value::HUGEINT) AS DOUBLE) / count(*) AS mean_value FROM vals"
DISTINCT_VALUES_SQL = INTEGER_VALUES_SQL + "SELECT DISTINCT value FROM vals"
DISTINCT_COUNT_SQL = INTEGER_VALUES_SQL + "SELECT count(DISTINCT value) AS n_distinct FROM vals"
ROW_COUNT_SQL = INTEGER_VALUES_SQL + "SELECT count(*) AS n_lines, count(value) AS n_values FROM parsed"
VALUE_COUNTS_SQL = INTEGER_VALUES_SQL + "SELECT value, count(*) AS n FROM vals GROUP BY value"
PER_FILE_SUMMARY_SQL = INTEGER_VALUES_SQL + """
SELECT file_name, count(*) AS n_lines, count(*) - count(value) AS n_invalid, count(value) AS n_values,
       max(value) AS max_value, CAST(sum(value::HUGEINT) AS DOUBLE) / count(value) AS mean_value,
       count(DISTINCT value) AS n_distinct
FROM parsed GROUP BY file_name"""
FM_HISTOGRAM_SQL = INTEGER_VALUES_SQL + """
SELECT CAST(r.range AS INTEGER) AS bucket, count(b.bucket) AS n
FROM range(7) r LEFT JOIN buckets b ON b.bucket = r.range
GROUP BY r.range"""
FM_DISTINCT_ESTIMATE_SQL = INTEGER_VALUES_SQL + """
SELECT CAST(r AS INTEGER) AS r, CAST(floor(pow(2, r) / 0.73351) AS BIGINT) AS estimate
FROM (SELECT coalesce(min(range), 7) AS r FROM range(7) WHERE range NOT IN (SELECT bucket FROM buckets))"""
FM_DISTINCT_ESTIMATE_CLASSIC_PHI_SQL = INTEGER_VALUES_SQL + """
SELECT CAST(r AS INTEGER) AS r, CAST(floor(pow(2, r) / 0.77351) AS BIGINT) AS estimate
FROM (SELECT coalesce(min(range), 7) AS r FROM range(7) WHERE range NOT IN (SELECT bucket FROM buckets))"""
DUPLICATE_INTEGER_FILES_SQL = """
WITH files AS (
    SELECT file_name, min(line_id) AS first_line, count(*) AS n_lines,
           list({'no': line_no, 'line': line} ORDER BY line_no, line) AS content
    FROM int_lines GROUP BY file_name),
originals AS (SELECT content, arg_min(file_name, first_line) AS original_name FROM files GROUP BY content)
SELECT f.file_name, o.original_name, f.n_lines
FROM files f JOIN originals o USING (content) WHERE f.file_name IS DISTINCT FROM o.original_name"""
