"""Distinct-count sketches over a bag of integers.

The Flajolet-Martin histogram and estimate use the project's 7-bucket hash
(see ``tallyrank.functions.sketches``); their state is at most seven counters
or one 7-bit bitmap, merged by partial aggregation. ``approx_distinct`` is the
bounded-memory HyperLogLog++ estimate for real cardinalities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.sketches import N_BUCKETS, PROJECT_PHI, fm_bit, fm_bucket, fm_estimate, fm_first_empty

# Relative standard deviation of the HyperLogLog++ sketch: 1% (16K registers).
DEFAULT_RSD = 0.01


def fm_histogram(values: DataFrame, column: str = "value") -> DataFrame:
    """``(bucket, n)`` for buckets 0..6; empty buckets give 0."""
    counts = (
        values.where(F.col(column).isNotNull())
        .groupBy(fm_bucket(column).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    buckets = values.sparkSession.range(N_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    # Both sides hold at most seven rows.
    return buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")
    )


def fm_bitmap(column: str = "value"):
    """Aggregate expression: the OR of ``1 << bucket`` over non-null values (0 if none)."""
    return F.coalesce(F.bit_or(fm_bit(column)), F.lit(0).cast("bigint"))


def fm_distinct(values: DataFrame, column: str = "value", phi: float = PROJECT_PHI) -> DataFrame:
    """``(r, estimate)``: first empty bucket and ``floor(2**r / phi)``.

    The estimate can only be 1, 2, 5, 10, 21, 43, 87 or 174 (with the default
    ``phi``): the hash has 128 values. Use ``approx_distinct`` for real counts.
    """
    bitmap = values.agg(fm_bitmap(column).alias("bitmap"))
    r = fm_first_empty(F.col("bitmap"))
    return bitmap.select(r.alias("r")).select("r", fm_estimate(F.col("r"), phi).alias("estimate"))


def approx_distinct(values: DataFrame, column: str = "value", rsd: float = DEFAULT_RSD) -> DataFrame:
    """``estimate``: HyperLogLog++ distinct count; memory is fixed by ``rsd``."""
    return values.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("estimate"))
