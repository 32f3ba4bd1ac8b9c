"""Flajolet-Martin expressions with the project's fixed hash.

The hash is ``h = (3*value + 5) mod 128`` with the remainder taking the sign of
the dividend; a value falls in bucket ``trailing_zeros(|h|)``, or 6 when
``h = 0``. The estimate is ``floor(2**R / phi)`` where ``R`` is the first empty
bucket (7 when all seven are filled). Because the hash has only 128 values the
estimate is one of 1, 2, 5, 10, 21, 43, 87 or 174 whatever the real
cardinality; use ``approx_count_distinct`` for real cardinalities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisor used by the project's estimate.
PROJECT_PHI = 0.73351
# Correction constant published by Flajolet and Martin (1985).
CLASSIC_PHI = 0.77351
# Number of buckets: trailing-zero counts 0..6 of a 7-bit hash.
N_BUCKETS = 7


def fm_bucket(value: Column | str) -> Column:
    """Bucket 0..6 of a bigint value; null for a null value.

    ``|h|`` equals ``(3*(value mod 128) + 5) mod 128`` or its negation modulo
    128, and negation modulo a power of two keeps the trailing zeros, so the
    positive remainder gives the same bucket without any overflow of
    ``3*value`` for large values.
    """
    v = F.col(value) if isinstance(value, str) else value
    h = F.pmod(F.pmod(v, F.lit(128)) * 3 + 5, F.lit(128))
    trailing = F.bit_count(h.bitwiseAND(-h) - 1).cast("int")
    return F.when(v.isNull(), None).when(h == 0, F.lit(6)).otherwise(trailing)


def fm_bit(value: Column | str) -> Column:
    """``1 << bucket`` as a bigint, to be combined with ``bit_or``."""
    return F.pow(F.lit(2.0), fm_bucket(value)).cast("bigint")


def fm_first_empty(bitmap: Column) -> Column:
    """``R``: the lowest bucket whose bit is unset in a 7-bit bitmap (7 when full)."""
    b = F.coalesce(bitmap, F.lit(0).cast("bigint"))
    return (F.bit_count(b.bitwiseXOR(b + 1)) - 1).cast("int")


def fm_estimate(r: Column, phi: float = PROJECT_PHI) -> Column:
    """``floor(2**r / phi)`` as a bigint."""
    return F.floor(F.pow(F.lit(2.0), r) / F.lit(phi)).cast("bigint")
