"""Exact distinct values of a stream: a table of the values seen so far.

Each epoch reduces its rows to ``(value, first batch)`` with one partially
aggregated ``groupBy``, removes the values already seen with an anti-join,
and writes the rest to ``<root>/new/epoch=<e>``. Every ``compact_every``
epochs the whole seen set is also written as ``<root>/snapshots/epoch=<e>``,
so an epoch reads the latest snapshot plus at most ``compact_every - 1``
small files; the paths follow from the epoch number, so no listing is needed
and nothing is deleted. Reads only take epochs before the current one, so a
retried epoch sees the same history and replaces its own files. The table
grows with the number of different values, never with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.streaming.state import epoch_path

DEFAULT_COMPACT_EVERY = 32


class SeenValues:
    def __init__(self, root: str, compact_every: int = DEFAULT_COMPACT_EVERY):
        self.root = root.rstrip("/")
        self.compact_every = compact_every

    def _seen_before(self, spark, epoch_id: int) -> DataFrame | None:
        """Values written by epochs ``0 .. epoch_id - 1``."""
        k = self.compact_every
        snapshot = (epoch_id // k) * k - 1  # latest snapshot epoch before ``epoch_id``, or -1
        paths = [epoch_path(f"{self.root}/snapshots", snapshot)] if snapshot >= 0 else []
        paths += [epoch_path(f"{self.root}/new", e) for e in range(snapshot + 1, epoch_id)]
        if not paths:
            return None
        return spark.read.schema("value bigint, batch_id bigint").parquet(*paths).select("value")

    def __call__(self, rows: DataFrame, epoch_id: int) -> DataFrame:
        """``(batch_id, n_new)``: values of ``rows`` never seen in an earlier epoch, by first batch."""
        spark = rows.sparkSession
        first = rows.where(F.col("value").isNotNull()).groupBy("value").agg(F.min("batch_id").alias("batch_id"))
        seen = self._seen_before(spark, epoch_id)
        new = first if seen is None else first.join(seen, "value", "left_anti")
        new.write.mode("overwrite").parquet(epoch_path(f"{self.root}/new", epoch_id))
        written = spark.read.parquet(epoch_path(f"{self.root}/new", epoch_id))
        if (epoch_id + 1) % self.compact_every == 0:
            everything = written if seen is None else seen.select("value", F.lit(None).cast("bigint").alias("batch_id")).unionByName(written)
            everything.write.mode("overwrite").parquet(epoch_path(f"{self.root}/snapshots", epoch_id))
        return written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_new"))
