"""Frequent values, statistics over the latest batches, and late rows, against plain counts."""

import datetime as dt
import random
from collections import Counter

import pytest

from tallyrank.plans.integer_stream import frequent_values_job, late_rows_job, recent_stats_job
from tallyrank.streaming.frequent import lists_by_batch, trim
from tallyrank.streaming.source import INT_STREAM_SCHEMA

T0 = dt.datetime(2026, 4, 12, 8, 0, 0)


def add_file(spark, folder, pairs):
    """Append ``(batch_id, value)`` pairs as one file of stream rows."""
    data = [(i, "feed-a", T0, T0, batch, value) for i, (batch, value) in enumerate(pairs)]
    spark.createDataFrame(data, INT_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def check_frequent(found, values, share, error):
    counts, total = Counter(v for v in values if v is not None), sum(v is not None for v in values)
    assert {v for v, n in counts.items() if n >= share * total} <= found.keys()
    for value, (low, high) in found.items():
        assert low <= counts[value] <= high and high - low <= error * total
        assert counts[value] >= (share - error) * total


def as_bounds(rows):
    return {r["value"]: (r["min_count"], r["max_count"]) for r in rows}


def test_trim_takes_the_next_largest_count_off():
    assert trim({1: 5, 2: 3, 3: 3, 4: 1}, 2) == ({1: 2}, 3)
    assert trim({1: 5}, 2) == ({1: 5}, 0)


def test_frequent_values_over_epochs(spark, scratch):
    """With 20 counters for hundreds of values, every batch's list keeps its bounds, also across a restart."""
    dice, pairs = random.Random(3), []
    for batch in range(12):
        pairs += [(batch, dice.choice([7, 7, 8, None, dice.randrange(400), -batch])) for _ in range(300)]
    pairs += [(12, None)] * 3
    for part in (pairs[:1000], pairs[1000:]):  # the cut lies within batch 3
        add_file(spark, f"{scratch}/source", part)
        found = frequent_values_job(spark, f"{scratch}/source", f"{scratch}/job", None, share=0.1, error=0.05)
    check_frequent(as_bounds(found.collect()), [v for _, v in pairs], 0.1, 0.05)
    lists = lists_by_batch(spark, f"{scratch}/job/summary").collect()
    assert {r["batch_id"] for r in lists} == set(range(13))
    for batch in range(13):
        so_far = [v for b, v in pairs if b <= batch]
        check_frequent(as_bounds(r for r in lists if r["batch_id"] == batch), so_far, 0.1, 0.05)


def test_few_values_are_counted_exactly(spark, scratch):
    big = 2**63 - 1
    add_file(spark, f"{scratch}/source", [(0, big)] * 7 + [(0, v) for v in range(693)])
    found = frequent_values_job(spark, f"{scratch}/source", f"{scratch}/job", None)
    assert as_bounds(found.collect()) == {big: (7, 7)}


@pytest.mark.parametrize("pairs", [[], [(0, None), (4, None)]])
def test_streams_without_values(spark, scratch, pairs):
    add_file(spark, f"{scratch}/source", pairs)
    assert frequent_values_job(spark, f"{scratch}/source", f"{scratch}/frequent", None).collect() == []
    rows = recent_stats_job(spark, f"{scratch}/source", f"{scratch}/recent", None).collect()
    assert sorted(tuple(r) for r in rows) == [(batch, 0, None, None, 0) for batch, _ in pairs]
    add_file(spark, f"{scratch}/source", [(5, 3)])
    assert as_bounds(frequent_values_job(spark, f"{scratch}/source", f"{scratch}/frequent", None).collect()) == {3: (1, 1)}


def test_recent_batches_over_epochs(spark, scratch):
    """Windows of four ids with gaps between the batches, one batch spread over two epochs."""
    dice = random.Random(5)
    batches = [0, 1, 2, 5, 6, 7, 8, 13, 14, 20]
    pairs = [(b, dice.choice([None, dice.randrange(-500, 500), 2**62 + b])) for b in batches for _ in range(400)]
    for part in (pairs[:1800], pairs[1800:3000], pairs[3000:]):
        add_file(spark, f"{scratch}/source", part)
        found = recent_stats_job(spark, f"{scratch}/source", f"{scratch}/job", None, length=4)
    rows = {r["batch_id"]: r for r in found.collect()}
    assert sorted(rows) == batches
    for batch, row in rows.items():
        window = [v for b, v in pairs if batch - 4 < b <= batch and v is not None]
        assert (row["n_values"], row["recent_max"]) == (len(window), max(window))
        assert row["recent_mean"] == pytest.approx(sum(window) / len(window))
        assert abs(row["recent_distinct"] - len(set(window))) <= max(1, 0.05 * len(set(window)))
    state = spark.read.parquet(f"{scratch}/job/state/epoch=2")
    assert {r["batch_id"] for r in state.collect()} == {20}
    add_file(spark, f"{scratch}/source", [(19, 1)])
    with pytest.raises(Exception, match="ascending order"):
        recent_stats_job(spark, f"{scratch}/source", f"{scratch}/job", None, length=4)


def test_late_rows(spark, scratch):
    def row(batch, source, seconds, value=1):
        return (1, source, T0, T0 + dt.timedelta(seconds=seconds), batch, value)

    parts = [[row(0, "a", 600), row(0, "a", 601), row(0, "a", 601), row(1, "b", 700, None)], [row(1, "b", 800), row(2, "a", 5)]]
    for part in parts:
        spark.createDataFrame(part, INT_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        found = late_rows_job(spark, f"{scratch}/source", f"{scratch}/job", None)
    assert sorted(tuple(r) for r in found.collect()) == [(0, "a", 2), (1, "b", 2)]
