"""Records land once, through stops, redeliveries and retries."""

import datetime as dt
import os
import time

from tallyrank.plans import integer_stream
from tallyrank.streaming.source import INT_STREAM_SCHEMA

START = dt.datetime(2026, 1, 1)


def deliver(spark, folder, name, rows):
    """One file of ``(rec_id, batch_id, second of arrival, value)`` rows, moved into place whole."""
    full = [(rec, "feed", START, START + dt.timedelta(seconds=at), batch, value) for rec, batch, at, value in rows]
    spark.createDataFrame(full, INT_STREAM_SCHEMA).coalesce(1).write.parquet(f"{folder}-{name}")
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    os.link(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")


def landed(spark, table):
    return sorted((r.rec_id, r.batch_id, r.value) for r in integer_stream.landed_records(spark, table).collect())


def wait_for(spark, table, rows):
    until = time.monotonic() + 60
    while landed(spark, table) != rows and time.monotonic() < until:
        time.sleep(0.5)
    assert landed(spark, table) == rows


def test_a_running_job_lands_each_record_once(spark, scratch, monkeypatch):
    folder, table, progress = f"{scratch}/stream", f"{scratch}/table", f"{scratch}/progress"
    deliver(spark, folder, "a", [(1, 0, 5, None), (1, 0, 5, 30), (1, 0, 5, 20), (2, 0, 9, 7), (1, 1, 1, 1), (3, 1, 12, None)])
    query = integer_stream.start_ingest(spark, folder, table, progress)
    first = [(1, 0, 20), (2, 0, 7), (3, 1, None)]
    wait_for(spark, table, first)
    deliver(spark, folder, "b", [(2, 2, 3, 99), (4, 2, 21, 4)])  # an older copy of 2 comes later
    wait_for(spark, table, [*first, (4, 2, 4)])
    query.stop()
    deliver(spark, folder, "c", [(4, 3, 30, 5), (5, 3, 31, 6)])
    fail = iter([True])
    land = integer_stream.land_records

    def dies_after_writing(batch, epoch, table):
        land(batch, epoch, table)
        if next(fail, False):
            raise RuntimeError("lost")

    monkeypatch.setattr(integer_stream, "land_records", dies_after_writing)
    for _ in range(2):
        query = integer_stream.start_ingest(spark, folder, table, progress, keep_running=False)
        try:
            query.awaitTermination()
        except Exception as err:
            assert "lost" in str(err)
    assert landed(spark, table) == [*first, (4, 2, 4), (5, 3, 6)]


def test_running_statistics_take_the_first_batch(spark, scratch):
    """A copy in a later batch that claims an earlier arrival changes nothing, in one epoch or two."""
    rows = [(1, 0, 50, 10), (2, 0, 51, 1)], [(1, 1, 2, 500)], [(3, 2, 60, 20)]
    wanted = [(0, 2, 10), (1, 2, 10), (2, 3, 20)]
    deliver(spark, f"{scratch}/one", "all", [r for part in rows for r in part])
    for i, part in enumerate(rows):
        deliver(spark, f"{scratch}/many", str(i), part)
        found = integer_stream.dedup_stats_job(spark, f"{scratch}/many", f"{scratch}/root", file_glob=None)
    for got in (found, integer_stream.dedup_stats_job(spark, f"{scratch}/one", file_glob=None)):
        assert sorted((r.batch_id, r.running_rows, r.running_max) for r in got.collect()) == wanted
