"""Statistics over the latest batches of a stream.

For each logical batch: number of values, maximum, mean and a distinct estimate over the window of
``length`` batch ids that ends with it. Spark reduces the rows of a batch to one row with a
HyperLogLog sketch, and windows merge these rows. State is the rows of the last ``length`` ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.streaming.running import HLL_LG_K
from tallyrank.streaming.state import epoch_path, read_state, write_state

STATE_SCHEMA = "batch_id bigint, n_values bigint, max_value bigint, sum_value decimal(38,0), sketch binary"


def batch_parts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_id").agg(
        F.count("value").alias("n_values"),
        F.max("value").alias("max_value"),
        F.sum(F.col("value").cast("decimal(38,0)")).alias("sum_value"),
        F.hll_sketch_agg("value", HLL_LG_K).alias("sketch"),
    )


def merged():
    """Aggregates that merge the rows of several batches, or several parts of one."""
    return [
        F.sum("n_values").alias("n_values"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]


def over_window(parts: DataFrame, length: int) -> DataFrame:
    """Statistics of the ``length`` batch ids up to each batch.

    Batches are cut into blocks of ``length`` ids. A window reaches back into the block before at
    most, so each batch goes to its own block and the next, and the blocks are worked on in parallel.
    """
    own = F.floor(F.col("batch_id") / F.lit(length)).cast("bigint")
    blocks = parts.withColumn("own", own).withColumn("block", F.explode(F.array("own", F.col("own") + 1)))
    frame = Window.partitionBy("block").orderBy("batch_id").rangeBetween(1 - length, 0)
    count, total = F.sum("n_values").over(frame), F.sum("sum_value").over(frame)
    return blocks.select(
        "batch_id", "own", "block",
        count.alias("n_values"),
        F.max("max_value").over(frame).alias("recent_max"),
        F.try_divide(total.cast("double"), count.cast("double")).alias("recent_mean"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(frame)).alias("recent_distinct"),
    ).where("own = block").drop("own", "block")


class RecentStatsSink:
    """``foreachBatch`` function publishing statistics over the latest ``length`` batches.

    Batches must come in ascending order. The last one of an epoch may go on in the
    next, where its row is published anew.
    """

    def __init__(self, state_root: str, output_root: str, length: int):
        if length < 1:
            raise ValueError("length must be at least 1")
        self.state_root = state_root
        self.output_root = output_root
        self.length = length

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        previous = read_state(batch.sparkSession, self.state_root, epoch_id, STATE_SCHEMA)
        # One row per batch, read three times; if the cache is lost, Spark counts the epoch's rows again.
        new = batch_parts(batch).persist()
        try:
            last = previous.agg(F.max("batch_id")).first()[0]
            first, newest = new.agg(F.min("batch_id"), F.max("batch_id")).first()
            if last is not None and first is not None and first < last:
                raise ValueError(f"rows of batch {first} arrived after batch {last} had begun; read batches in ascending order")
            parts = previous.unionByName(new).groupBy("batch_id").agg(*merged())
            published = over_window(parts, self.length)
            if first is not None:
                published = published.where(F.col("batch_id") >= first)
            else:
                published = published.limit(0)
            published.write.mode("overwrite").parquet(epoch_path(self.output_root, epoch_id))
            end = newest if newest is not None else last
            kept = parts if end is None else parts.where(F.col("batch_id") > end - self.length)
            write_state(kept.coalesce(1), self.state_root, epoch_id)
        finally:
            new.unpersist()
