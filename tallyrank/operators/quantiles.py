"""Exact quantiles of integers by narrowing their ranges: no sort and no shuffle of the values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGIT_BITS = 16


def exact_quantiles(values: DataFrame, percents: Sequence[int], column: str = "value") -> DataFrame:
    """``(percent, value)``: for each percent the smallest value that at least so many percent of all values don't exceed.

    0 gives the minimum. Nulls are left out; without values every ``value`` is null.
    Values are read as four digits of 16 bits. Each pass counts the next digit among the
    values that begin like a wanted one, and so fixes a digit of each wanted value. A
    task sends one row for each digit it finds, whatever the number of values, and the driver
    gets at most 65,536 counts for each percent.
    """
    spark = values.sparkSession
    # With the sign turned round, the order of 64-bit integers is that of their unsigned bits.
    bits = values.where(F.col(column).isNotNull()).select(F.col(column).bitwiseXOR(F.lit(-(2**63))).alias("bits"))
    wanted: dict[int, list[int]] = {percent: [0, 0] for percent in percents}  # digits so far, rank among values with them
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        rows = bits
        if shift < 64 - DIGIT_BITS:
            rows = rows.where(F.shiftrightunsigned("bits", shift + DIGIT_BITS).isin(sorted({begin for begin, _ in wanted.values()})))
        counts = {r[0] % 2**64: r[1] for r in rows.groupBy(F.shiftrightunsigned("bits", shift)).count().collect()}
        if not counts:
            return spark.createDataFrame([(percent, None) for percent in percents], "percent int, value bigint")
        if shift == 64 - DIGIT_BITS:
            total = sum(counts.values())
            wanted = {percent: [0, max(1, -(-percent * total // 100))] for percent in percents}
        for place in wanted.values():
            for begin in sorted(b for b in counts if b >> DIGIT_BITS == place[0]):
                if place[1] <= counts[begin]:
                    place[0] = begin
                    break
                place[1] -= counts[begin]
    return spark.createDataFrame([(percent, begin - 2**63) for percent, (begin, _) in wanted.items()], "percent int, value bigint")
