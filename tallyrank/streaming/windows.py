"""Per-minute maximum of an integer stream with a ten-minute watermark.

A row's window is the UTC minute of its ``produced_at``. Before logical
batch ``b`` the watermark is the latest ``produced_at`` of all earlier batches
minus the delay; a row is dropped when its window ends at or before the
watermark of its batch.

Each epoch computes the watermark of every logical batch it holds from one
row per batch (a prefix maximum over at most a few rows), filters its rows
with a broadcast of that tiny table, and merges per-window counts into the
window state. Windows that end at or before the watermark of the last batch
can receive no further rows: they are written to ``<output>/epoch=<e>`` and
dropped from the state, so the state only holds windows within the delay.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.streaming.state import epoch_path, read_state, write_state

STATE_SCHEMA = (
    "kind string, window_start timestamp, n_rows bigint, max_value bigint, "
    "open_batch bigint, max_before_open timestamp, open_max timestamp"
)
OUTPUT_COLUMNS = ["window_start", "n_rows", "max_value"]


class MinuteWindowSink:
    """``foreachBatch`` function for windowed counts and maxima with a watermark."""

    def __init__(self, state_root: str, output_root: str, delay: str = "10 minutes", width: str = "1 minute"):
        self.state_root = state_root
        self.output_root = output_root
        self.delay = F.expr(f"INTERVAL {delay}")
        self.width = width

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_state(spark, self.state_root, epoch_id, STATE_SCHEMA)
        mark = previous.where(F.col("kind") == "mark")
        windows = previous.where(F.col("kind") == "window").select(*OUTPUT_COLUMNS)

        win = F.window("produced_at", self.width)
        rows = batch.select("batch_id", "produced_at", "value", win.start.alias("window_start"), win.end.alias("window_end"))
        per_batch = (
            rows.groupBy("batch_id")
            .agg(F.max("produced_at").alias("pmax"))
            .unionByName(
                mark.where(F.col("open_batch").isNotNull()).select(
                    F.col("open_batch").alias("batch_id"), F.col("open_max").alias("pmax")
                )
            )
            .groupBy("batch_id")
            .agg(F.max("pmax").alias("pmax"))
        )
        before = mark.select(F.col("max_before_open").alias("base")).union(
            rows.sparkSession.createDataFrame([], "base timestamp")
        )
        base = before.agg(F.max("base").alias("base")).first()["base"]  # one scalar
        earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        # One row per logical batch of this epoch.
        marks = per_batch.select(
            "batch_id", "pmax", F.greatest(F.max("pmax").over(earlier), F.lit(base).cast("timestamp")).alias("prior")
        ).withColumn("watermark", F.col("prior") - self.delay)
        marks = marks.cache()
        kept = rows.join(F.broadcast(marks.select("batch_id", "watermark")), "batch_id", "inner").where(
            F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark"))
        )
        merged = (
            kept.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("value").alias("max_value"))
            .unionByName(windows)
            .groupBy("window_start")
            .agg(F.sum("n_rows").alias("n_rows"), F.max("max_value").alias("max_value"))
        )
        last = marks.orderBy(F.desc("batch_id")).limit(1).collect()  # at most one row
        marks.unpersist()
        if last:
            open_batch, open_max, prior = last[0]["batch_id"], last[0]["pmax"], last[0]["prior"]
        else:
            open_batch, open_max, prior = None, None, base
        threshold = F.lit(prior).cast("timestamp") - self.delay
        window_end = F.col("window_start") + F.expr(f"INTERVAL {self.width}")
        closed = F.coalesce(window_end <= threshold, F.lit(False))
        final = merged.where(closed)
        kept_open = merged.where(~closed)
        final.write.mode("overwrite").parquet(epoch_path(self.output_root, epoch_id))
        new_mark = spark.createDataFrame(
            [("mark", None, None, None, open_batch, prior, open_max)], STATE_SCHEMA
        )
        state = kept_open.select(
            F.lit("window").alias("kind"), *OUTPUT_COLUMNS, F.lit(None).cast("bigint").alias("open_batch"),
            F.lit(None).cast("timestamp").alias("max_before_open"), F.lit(None).cast("timestamp").alias("open_max"),
        ).unionByName(new_mark)
        write_state(state.coalesce(1), self.state_root, epoch_id)


def window_results(spark: SparkSession, state_root: str, output_root: str) -> DataFrame:
    """Windows closed by the watermark plus those still open in the latest state.

    Every epoch writes a state, so a missing one means that the job read nothing; that
    is an error, not an empty result.
    """
    states = spark.read.parquet(state_root)
    try:
        closed = spark.read.parquet(output_root).select(*OUTPUT_COLUMNS)
    except AnalysisException:
        closed = spark.createDataFrame([], "window_start timestamp, n_rows bigint, max_value bigint")
    latest = states.agg(F.max("epoch")).first()[0]
    still_open = states.where((F.col("epoch") == latest) & (F.col("kind") == "window")).select(*OUTPUT_COLUMNS)
    return closed.unionByName(still_open)
