"""Integer parsing, column statistics and Flajolet-Martin sketches on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from tallyrank.functions.sketches import CLASSIC_PHI
from tallyrank.operators import sketches, stats
from tallyrank.sources.integers import integer_quarantine, parse_integer_lines, valid_integers


def lines_df(spark, lines):
    rows = [(i + 1, "f.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def values_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value bigint")


def test_parse_accepts_padding_signs_and_zeros(spark):
    lines = ["7", " +7", "007\r", "\t-3 ", "-0", "+0009223372036854775807", "-9223372036854775808"]
    got = [r["value"] for r in valid_integers(lines_df(spark, lines)).orderBy("line_id").collect()]
    assert got == [7, 7, 7, -3, 0, 9223372036854775807, -9223372036854775808]


def test_parse_rejects_everything_else(spark):
    # Odd lines: other digit scripts, separators, decimals, overflow, blanks.
    lines = ["", "   ", "x", "1,000", "3.0", "1e3", "７", "٧", "9223372036854775808", "+", "- 5", "12x", "\x0b7"]
    df = lines_df(spark, lines)
    assert valid_integers(df).count() == 0
    quarantined = integer_quarantine(df).orderBy("line_id").collect()
    assert [r["line"] for r in quarantined] == lines


def test_statistics(spark):
    df = values_df(spark, [1, 2, 3, 4, 5])
    assert stats.max_value(df).first()["max_value"] == 5
    assert stats.mean_value(df).first()["mean_value"] == 3.0
    assert stats.distinct_count(df).first()["n_distinct"] == 5


def test_all_negative_max(spark):
    df = values_df(spark, [-7, -3, -3])
    assert stats.max_value(df).first()["max_value"] == -3
    assert stats.distinct_count(df).first()["n_distinct"] == 2
    assert sorted(r["n"] for r in stats.value_counts(df).collect()) == [1, 2]


def test_mean_does_not_overflow(spark):
    big = 9_000_000_000_000_000_000
    df = values_df(spark, [2147483647, 2147483647])
    assert stats.mean_value(df).first()["mean_value"] == 2147483647.0
    df = values_df(spark, [big, big, big])
    assert stats.mean_value(df).first()["mean_value"] == pytest.approx(9e18)


def test_empty_input(spark):
    df = values_df(spark, [])
    row = stats.column_report(df).first()
    assert (row["n_values"], row["max_value"], row["mean_value"], row["n_distinct"]) == (0, None, None, 0)
    fm = sketches.fm_distinct(df).first()
    assert (fm["r"], fm["estimate"]) == (0, 1)
    assert sketches.approx_distinct(df).first()["estimate"] == 0
    assert [r["n"] for r in sketches.fm_histogram(df).orderBy("bucket").collect()] == [0] * 7


def test_fm_small_cases(spark):
    fm = sketches.fm_distinct(values_df(spark, [1, 2, 3, 4, 5])).first()
    assert (fm["r"], fm["estimate"]) == (4, 21)
    hundred = values_df(spark, list(range(1, 101)))
    assert sketches.fm_distinct(hundred).first()["estimate"] == 174
    assert sketches.fm_distinct(hundred, phi=CLASSIC_PHI).first()["estimate"] == 165
    hist = [r["n"] for r in sketches.fm_histogram(hundred).orderBy("bucket").collect()]
    assert hist == [50, 25, 12, 7, 3, 2, 1]
    assert sketches.fm_distinct(values_df(spark, list(range(100_000)))).first()["r"] == 7


def test_fm_bucket_of_extreme_values(spark):
    # Brute force with Python's exact integers; remainder takes the dividend's sign.
    values = [0, 1, -1, -2, 41, -43, 2**62, -(2**63), 2**63 - 1, 10**12, -(10**12) - 7]

    def bucket(v):
        h = abs(3 * v + 5) % 128  # |truncated remainder| = |x| mod 128
        if h == 0:
            return 6
        return (h & -h).bit_length() - 1

    from tallyrank.functions.sketches import fm_bucket

    got = values_df(spark, values).select("value", fm_bucket("value").alias("b")).collect()
    assert {r["value"]: r["b"] for r in got} == {v: bucket(v) for v in values}


def test_approx_distinct_is_close(spark):
    df = spark.range(200_000).select((F.col("id") % 50_000).alias("value"))
    est = sketches.approx_distinct(df).first()["estimate"]
    assert abs(est - 50_000) / 50_000 < 0.05


def test_per_group_report_keeps_files_without_values(spark):
    df = parse_integer_lines(lines_df(spark, ["x", ""]))
    row = stats.per_group_report(df, "file_name").first()
    assert (row["n_lines"], row["n_invalid"], row["n_values"], row["max_value"], row["n_distinct"]) == (2, 2, 0, None, 0)
