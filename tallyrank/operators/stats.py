"""Exact column statistics of a bag of integers.

Every statistic is one aggregation that Spark runs as partial (map-side) plus
final aggregation, so a hot value or file only ever contributes one partial
row per task to the shuffle. Sums are taken as ``decimal(38,0)`` so they can
neither wrap at 32 or 64 bits nor lose precision before the final division.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_sum(column: Column | str) -> Column:
    """Sum of a bigint column without overflow (``decimal(38,0)`` accumulator)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.sum(c.cast("decimal(38,0)"))


def exact_mean(column: Column | str) -> Column:
    """Sum / count of the non-null values as a double; null when there are none."""
    c = F.col(column) if isinstance(column, str) else column
    return F.try_divide(exact_sum(c).cast("double"), F.count(c).cast("double"))


def max_value(values: DataFrame, column: str = "value") -> DataFrame:
    """``max_value``: the largest value; null for no rows; right for all-negative input."""
    return values.agg(F.max(column).alias("max_value"))


def mean_value(values: DataFrame, column: str = "value") -> DataFrame:
    """``mean_value``: sum / count as a double, repeats included."""
    return values.agg(exact_mean(column).alias("mean_value"))


def distinct_values(values: DataFrame, column: str = "value") -> DataFrame:
    """Each different value once, as column ``value``."""
    return values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()


def distinct_count(values: DataFrame, column: str = "value") -> DataFrame:
    """``n_distinct``: the exact number of different non-null values."""
    return values.agg(F.count_distinct(column).alias("n_distinct"))


def value_counts(values: DataFrame, column: str = "value") -> DataFrame:
    """``(value, n)``: how often each non-null value occurs."""
    return (
        values.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def column_report(values: DataFrame, column: str = "value") -> DataFrame:
    """``n_values, max_value, mean_value, n_distinct`` in one aggregation."""
    return values.agg(
        F.count(column).alias("n_values"),
        F.max(column).alias("max_value"),
        exact_mean(column).alias("mean_value"),
        F.count_distinct(column).alias("n_distinct"),
    )


def line_counts(parsed: DataFrame) -> DataFrame:
    """``n_lines, n_values``: all lines, and lines that hold a valid integer."""
    return parsed.agg(F.count(F.lit(1)).alias("n_lines"), F.count("value").alias("n_values"))


def per_group_report(parsed: DataFrame, group: str) -> DataFrame:
    """Line counts and value statistics per group (for example per file).

    ``parsed`` has one row per line and a nullable ``value`` (null for a line
    that is not an integer).
    """
    return parsed.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("value").isNull()).alias("n_invalid"),
        F.count("value").alias("n_values"),
        F.max("value").alias("max_value"),
        exact_mean("value").alias("mean_value"),
        F.count_distinct("value").alias("n_distinct"),
    )
