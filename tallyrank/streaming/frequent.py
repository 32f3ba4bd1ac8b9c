"""The most frequent values of a stream, with proven bounds on their counts.

A summary of at most ``1 / error - 1`` counters stands for all values so far (Misra and Gries,
merged as by Agarwal et al.). When there are more, the largest count that is one too many is taken
off every counter, and what falls to zero is dropped. Each time, at least ``1 / error`` values lose
that count, so all the counts ever taken off a value add up to ``error`` times the rows at most.

Spark counts the values of each logical batch and keeps each batch's largest counts, in parallel.
One task then merges these short lists in the order of the batches, one at a time. Each
epoch writes one row per batch, with the list of frequent values so far, and one with the counters,
from which the next epoch goes on. A batch that goes on in the next epoch gets a new row there.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrank.streaming.state import read_state, write_state

SUMMARY_SCHEMA = (
    "batch_id bigint, n_values bigint, lost bigint, "
    "frequent array<struct<value: bigint, min_count: bigint, max_count: bigint>>, counters array<struct<value: bigint, n: bigint>>"
)


def trim(counts: dict[int, int], size: int) -> tuple[dict[int, int], int]:
    """At most ``size`` of the counts, each less what the next largest had, and that amount."""
    if len(counts) <= size:
        return counts, 0
    lost = heapq.nlargest(size + 1, counts.values())[-1]
    return {value: n - lost for value, n in counts.items() if n > lost}, lost


def batch_counts(rows: DataFrame, slots: int) -> DataFrame:
    """``(batch_id, is_total, value, n)``: each batch's number of values, and its ``slots`` largest counts.

    A batch of nulls alone has them as well, with counts of 0.
    """
    counts = rows.groupingSets([["batch_id", "value"], ["batch_id"]], "batch_id", "value").agg(
        F.grouping("value").cast("int").alias("is_total"), F.count("value").alias("n")
    )
    largest = Window.partitionBy("batch_id", "is_total").orderBy(F.desc("n"), "value")
    return counts.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= slots).select("batch_id", "is_total", "value", "n")


class FrequentValuesSink:
    """``foreachBatch`` function: values that make up ``share`` of the stream so far, after each batch.

    Counts are right to ``error`` times the number of values. All values of at least
    ``share`` are listed, and none below ``share - error``.
    """

    def __init__(self, root: str, share: float, error: float):
        if not 0 < error <= share <= 1:
            raise ValueError("error must be above 0 and at most share, and share at most 1")
        self.root = root
        self.share = share
        self.slots = math.ceil(1 / error)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_state(spark, self.root, epoch_id, SUMMARY_SCHEMA).where("counters is not null").first()
        # A row of its own, so that the merging task runs and hands the counters on when an epoch has no rows.
        first = spark.range(1).selectExpr("cast(null as bigint) as batch_id", "1 as is_total", "cast(null as bigint) as value", "0L as n")
        counts = batch_counts(batch.select("batch_id", "value"), self.slots).unionByName(first)
        ordered = counts.repartition(1).sortWithinPartitions("batch_id")
        start = (previous.n_values, previous.lost, {c.value: c.n for c in previous.counters}) if previous else (0, 0, {})
        write_state(ordered.mapInArrow(merging(start, self.share, self.slots - 1), SUMMARY_SCHEMA), self.root, epoch_id)


def merging(start: tuple[int, int, dict[int, int]], share: float, size: int):
    """Function over batch counts in the order of the batches: the summary after each, then the counters."""

    schema = to_arrow_schema(StructType.fromDDL(SUMMARY_SCHEMA))

    def summary(**columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([columns], schema)

    def merge(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, lost, counters = start
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for batch_id, of_batch in groupby(rows, key=itemgetter("batch_id")):
            if batch_id is None:
                continue
            new = {}
            for row in of_batch:
                if row["is_total"]:
                    total += row["n"]
                elif row["value"] is not None:
                    new[row["value"]] = row["n"]
            new, lost_now = trim(new, size)
            counters, lost_then = trim({value: counters.get(value, 0) + new.get(value, 0) for value in counters.keys() | new.keys()}, size)
            lost += lost_now + lost_then
            frequent = [{"value": v, "min_count": n, "max_count": n + lost} for v, n in sorted(counters.items()) if (n + lost) / total >= share]
            yield summary(batch_id=batch_id, n_values=total, lost=lost, frequent=frequent)
        yield summary(n_values=total, lost=lost, counters=[{"value": v, "n": n} for v, n in counters.items()])

    return merge


def lists_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """``(batch_id, value, min_count, max_count)``: the frequent values as they were after each batch."""
    # Of a batch spread over two epochs, the list that counts more values is the later one.
    latest = _lists(spark, root).groupBy("batch_id").agg(F.max_by("frequent", "n_values").alias("frequent"))
    return latest.select("batch_id", F.inline("frequent"))


def latest_list(spark: SparkSession, root: str) -> DataFrame:
    """``(value, min_count, max_count)``: the frequent values of the stream so far."""
    return _lists(spark, root).agg(F.max_by("frequent", "n_values").alias("frequent")).select(F.inline("frequent"))


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(root).where("batch_id is not null")
