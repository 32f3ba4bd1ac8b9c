"""Per-group running statistics of a stream (for example per producer).

The same epoch-state scheme as ``tallyrank.streaming.running``, with the
state keyed by group: for every group a prefix row (its closed batches) and
an open row (its latest batch). Windows run per group over one row per
(group, logical batch) of the epoch, never over data rows; a hot group only
costs one partial row per task in the epoch's aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.streaming.state import epoch_path, read_state, write_state

PREFIX_ID = -(2**63)
STATE_SCHEMA = (
    "kind string, grp string, batch_id bigint, n_rows bigint, n_values bigint, max_value bigint, "
    "sum_value decimal(38,0)"
)
_MEASURES = ["n_rows", "n_values", "max_value", "sum_value"]


def _merge():
    return [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
    ]


class GroupedRunningSink:
    """``foreachBatch`` function: running count, maximum and mean per group and logical batch."""

    def __init__(self, state_root: str, output_root: str, group_col: str):
        self.state_root = state_root
        self.output_root = output_root
        self.group_col = group_col

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_state(spark, self.state_root, epoch_id, STATE_SCHEMA)
        partials = (
            batch.groupBy(F.col(self.group_col).alias("grp"), "batch_id")
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count("value").alias("n_values"),
                F.max("value").alias("max_value"),
                F.sum(F.col("value").cast("decimal(38,0)")).alias("sum_value"),
            )
            .persist()
        )
        try:
            open_rows = previous.where(F.col("kind") == "open").drop("kind")
            prefix = previous.where(F.col("kind") == "prefix").drop("kind").withColumn("batch_id", F.lit(PREFIX_ID))
            merged = partials.unionByName(open_rows).groupBy("grp", "batch_id").agg(*_merge())
            everything = merged.unionByName(prefix)
            frame = Window.partitionBy("grp").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
            running = everything.select(
                "*",
                F.sum("n_rows").over(frame).alias("run_rows"),
                F.sum("n_values").over(frame).alias("run_values"),
                F.max("max_value").over(frame).alias("run_max"),
                F.sum("sum_value").over(frame).alias("run_sum"),
                F.max("batch_id").over(Window.partitionBy("grp")).alias("last"),
            )
            touched = partials.select("grp", "batch_id")
            published = running.join(touched, ["grp", "batch_id"], "inner").select(
                F.col("grp").alias(self.group_col),
                "batch_id",
                "n_rows",
                F.col("run_rows").alias("running_rows"),
                F.col("run_max").alias("running_max"),
                F.try_divide(F.col("run_sum").cast("double"), F.col("run_values").cast("double")).alias("running_mean"),
            )
            published.write.mode("overwrite").parquet(epoch_path(self.output_root, epoch_id))
            closed = running.where(F.col("batch_id") < F.col("last"))
            new_prefix = closed.groupBy("grp").agg(*_merge()).select(
                F.lit("prefix").alias("kind"), "grp", F.lit(None).cast("bigint").alias("batch_id"), *_MEASURES
            )
            new_open = running.where(F.col("batch_id") == F.col("last")).select(
                F.lit("open").alias("kind"), "grp", "batch_id", *_MEASURES
            )
            write_state(new_prefix.unionByName(new_open), self.state_root, epoch_id)
        finally:
            partials.unpersist()


def grouped_rows(spark, output_root: str, group_col: str) -> DataFrame:
    """The latest published row of every (group, logical batch)."""
    out = spark.read.parquet(output_root)
    cols = [c for c in out.columns if c != "epoch"]
    latest = out.groupBy(group_col, "batch_id").agg(F.max_by(F.struct(*cols), "epoch").alias("r"))
    return latest.select("r.*")
