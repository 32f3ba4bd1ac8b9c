"""Stream jobs on small hand-built streams: several epochs, split batches, restarts."""

import datetime as dt

import pytest

from tallyrank.plans import integer_stream
from tallyrank.plans.integer_stream import dedup_stats_job, minute_window_job, running_stats_job
from tallyrank.streaming.source import INT_STREAM_SCHEMA

T0 = dt.datetime(2026, 4, 12, 8, 0, 0)


def rows(batches, rec_start=1):
    """``[(batch_id, [values...]), ...]`` as int_stream rows arriving one second apart."""
    out, rec = [], rec_start
    for batch_id, values in batches:
        for v in values:
            at = T0 + dt.timedelta(seconds=10 * batch_id + 1)
            out.append((rec, "feed-a", at, at, batch_id, v))
            rec += 1
    return out


def add_file(spark, folder, data):
    spark.createDataFrame(data, INT_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def by_batch(df):
    return {r["batch_id"]: r for r in df.collect()}


def test_epochs_and_restart(spark, scratch):
    source, root = f"{scratch}/source", f"{scratch}/job"
    add_file(spark, source, rows([(0, [1, 2, 9])]))
    add_file(spark, source, rows([(1, [3, 3])], rec_start=10))
    first = by_batch(running_stats_job(spark, source, root=root, file_glob=None, exact_distinct=True))
    add_file(spark, source, rows([(2, [4, None])], rec_start=20))
    second = by_batch(running_stats_job(spark, source, root=root, file_glob=None, exact_distinct=True))
    assert set(first) == {0, 1} and set(second) == {0, 1, 2}
    assert [second[b]["batch_max"] for b in range(3)] == [9, 3, 4]
    assert [second[b]["running_max"] for b in range(3)] == [9, 9, 9]
    assert [second[b]["running_mean"] for b in range(3)] == pytest.approx([4.0, 3.6, 22 / 6])
    assert [second[b]["running_estimate"] for b in range(3)] == [2, 5, 5]
    assert [second[b]["running_distinct"] for b in range(3)] == [3, 4, 5]
    assert second[2]["n_rows"] == 2 and second[2]["n_values"] == 1
    add_file(spark, source, rows([(3, [20])], rec_start=30))
    third = by_batch(running_stats_job(spark, source, root=root, file_glob=None))
    assert third[3]["running_max"] == 20
    assert third[3]["running_mean"] == pytest.approx(6.0)
    assert third[3]["running_rows"] == 8


def test_batch_split_over_epochs(spark, scratch):
    source, root = f"{scratch}/source", f"{scratch}/job"
    add_file(spark, source, rows([(0, [5]), (1, [-7])]))
    running_stats_job(spark, source, root=root, file_glob=None)
    add_file(spark, source, rows([(1, [-3]), (2, [])], rec_start=10))
    add_file(spark, source, rows([(2, [-100])], rec_start=20))
    result = by_batch(running_stats_job(spark, source, root=root, file_glob=None))
    assert result[1]["batch_max"] == -3 and result[1]["n_rows"] == 2
    assert result[1]["running_rows"] == 3
    assert result[2]["running_mean"] == pytest.approx((5 - 7 - 3 - 100) / 4)
    assert result[2]["running_max"] == 5


def test_all_negative_and_null_batches(spark, scratch):
    source = f"{scratch}/source"
    add_file(spark, source, rows([(0, [None, None]), (1, [-7, -3])]))
    result = by_batch(running_stats_job(spark, source, root=f"{scratch}/job", file_glob=None))
    assert result[0]["batch_max"] is None and result[0]["running_mean"] is None
    assert result[0]["batch_estimate"] == 1
    assert result[1]["running_max"] == -3


def test_dedup_counts_each_record_once(spark, scratch):
    source = f"{scratch}/source"

    def at(s):
        return T0 + dt.timedelta(seconds=s)

    data = [
        (1, "a", at(1), at(1), 0, 10),
        (2, "a", at(2), at(2), 0, 20),
        (1, "a", at(1), at(12), 1, 10),  # redelivered in the next batch
        (3, "a", at(13), at(13), 1, None),
        (2, "a", at(2), at(25), 2, 20),  # a batch holding only a redelivery
    ]
    add_file(spark, source, data[:3])
    dedup_stats_job(spark, source, root=f"{scratch}/job", file_glob=None)
    add_file(spark, source, data[3:])
    result = by_batch(dedup_stats_job(spark, source, root=f"{scratch}/job", file_glob=None))
    assert [result[b]["running_rows"] for b in range(3)] == [2, 3, 3]
    assert [result[b]["running_max"] for b in range(3)] == [20, 20, 20]
    assert result[2]["running_mean"] == pytest.approx(15.0)


def test_dedup_computes_the_records_of_an_epoch_once(spark, scratch, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    prepare = integer_stream._first_copies

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(integer_stream, "_first_copies", lambda batch, epoch: prepare(batch.mapInArrow(counted, batch.schema), epoch))
    data = [
        (1, "a", T0, T0, 0, None),
        (1, "a", T0, T0, 0, 7),  # the same record, now with its value
        (None, "a", T0, T0, 0, 99),  # no record
        (2, None, T0, T0, 1, 4),
        (1, "a", T0, T0, 2, 50),
        (None, "a", T0, T0, 3, 99),
    ]
    add_file(spark, f"{scratch}/source", data)
    result = by_batch(dedup_stats_job(spark, f"{scratch}/source", file_glob=None))
    assert {b: (r["running_rows"], r["running_max"], r["running_mean"]) for b, r in result.items()} == {0: (1, 7, 7.0), 1: (2, 7, 5.5), 2: (2, 7, 5.5), 3: (2, 7, 5.5)}
    assert seen.value == 3 + 4  # both records, the rows without one, and the four batches


def test_minute_windows_with_watermark(spark, scratch):
    source = f"{scratch}/source"

    def at(m, s=0):
        return T0 + dt.timedelta(minutes=m, seconds=s)

    batch0 = [(1, "a", at(30), at(30), 0, 5), (2, "a", at(31), at(31), 0, 6)]
    # Watermark before batch 1: 08:31 - 10 min = 08:21. A row of minute 08:20 ends at 08:21: dropped.
    batch1 = [(3, "a", at(20, 30), at(32), 1, 99), (4, "a", at(21, 10), at(32), 1, 7), (5, "a", at(31, 5), at(32), 1, None)]
    add_file(spark, source, batch0)
    add_file(spark, source, batch1)
    result = {r["window_start"]: (r["n_rows"], r["max_value"]) for r in minute_window_job(spark, source, root=f"{scratch}/job", file_glob=None).collect()}
    assert result == {at(30): (1, 5), at(31): (2, 6), at(21): (1, 7)}


def test_text_file_stream(spark, scratch):
    from tallyrank.plans.integer_stream import text_stream_stats_job

    source = f"{scratch}/text"
    import os

    os.makedirs(source)
    for i, lines in enumerate([["1", "2", " 9\r"], ["3", "x", "3"]]):
        with open(f"{source}/part-{i}.txt", "w") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(f"{source}/part-{i}.txt", (1_000_000 + i, 1_000_000 + i))
    result = by_batch(text_stream_stats_job(spark, source, root=f"{scratch}/job"))
    assert [result[b]["batch_max"] for b in range(2)] == [9, 3]
    assert result[1]["running_mean"] == pytest.approx(18 / 5)


def test_per_source_running_stats_over_epochs(spark, scratch):
    from tallyrank.plans.integer_stream import source_stats_job

    source, root = f"{scratch}/source", f"{scratch}/job"

    def at(s):
        return T0 + dt.timedelta(seconds=s)

    add_file(spark, source, [(1, "a", at(1), at(1), 0, 5), (2, "b", at(2), at(2), 0, 7), (3, "a", at(11), at(11), 1, 9)])
    source_stats_job(spark, source, root=root, file_glob=None)
    add_file(spark, source, [(4, "a", at(12), at(12), 1, -1), (5, "b", at(21), at(21), 2, None)])
    rows = {(r["source"], r["batch_id"]): r for r in source_stats_job(spark, source, root=root, file_glob=None).collect()}
    assert set(rows) == {("a", 0), ("a", 1), ("b", 0), ("b", 2)}
    assert rows[("a", 1)]["n_rows"] == 2 and rows[("a", 1)]["running_rows"] == 3
    assert rows[("a", 1)]["running_max"] == 9
    assert rows[("a", 1)]["running_mean"] == pytest.approx(13 / 3)
    assert rows[("b", 2)]["running_rows"] == 2 and rows[("b", 2)]["running_mean"] == pytest.approx(7.0)


def test_seen_values_compaction(spark, scratch):
    from tallyrank.streaming.distinct import SeenValues

    seen = SeenValues(f"{scratch}/seen", compact_every=2)
    epochs = [[(0, 1), (0, 2)], [(1, 2), (1, 3)], [(2, 1), (2, 4)], [(3, 4), (3, 5), (3, 3)], [(4, 6)]]
    got = []
    for e, data in enumerate(epochs):
        rows = spark.createDataFrame(data, "batch_id bigint, value bigint")
        got.append({r["batch_id"]: r["n_new"] for r in seen(rows, e).collect()})
    assert got == [{0: 2}, {1: 1}, {2: 1}, {3: 1}, {4: 1}]
    # A retried epoch sees the same history.
    retry = seen(spark.createDataFrame(epochs[3], "batch_id bigint, value bigint"), 3).collect()
    assert {r["batch_id"]: r["n_new"] for r in retry} == {3: 1}
