"""Per-batch and running statistics of an integer stream.

For every logical batch (``batch_id``) the job publishes the batch's own
statistics and the running ones over all batches up to and including it:
row and value counts, maximum, mean (exact ``decimal(38,0)`` sum / count),
the Flajolet-Martin bitmap and bucket counts, a HyperLogLog sketch, and
optionally the exact number of different values.

Each epoch (one call of ``foreachBatch``):

1. aggregates the new rows by ``batch_id`` into *partials* – one small row per
   logical batch, computed with map-side partial aggregation and written to
   ``<state>/partials/epoch=<e>``;
2. merges them with the state of the previous epoch: a *prefix* row summing
   every closed batch and the *open* (last) batch, which may still receive
   rows in the next epoch;
3. computes running values as the prefix plus a cumulative merge over the
   merged batches, ordered by ``batch_id`` (a window over one row per
   logical batch of this epoch, never over data rows);
4. writes the touched batches' rows to ``<output>/epoch=<e>`` and the new
   prefix and open rows to ``<state>/epoch=<e>``. All are replaced if the epoch
   is retried.

A closed batch that gets more rows stops the job with an error, as its row is already
published. State therefore holds two rows whatever the stream's volume; only the exact
distinct count keeps a table of the values seen (its size is the number of
different values, as exactness requires).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.functions.sketches import N_BUCKETS, PROJECT_PHI, fm_bit, fm_bucket, fm_estimate, fm_first_empty
from tallyrank.streaming.state import epoch_path, read_state, write_state

# log2 of the HyperLogLog register count: 2**14 registers, about 0.8% relative error.
HLL_LG_K = 14
# Sorts before every real batch id: the row that carries the closed prefix.
PREFIX_ID = -(2**63)

_BUCKET_COLS = [f"b{k}" for k in range(N_BUCKETS)]

PARTIAL_SCHEMA = (
    "batch_id bigint, n_rows bigint, n_values bigint, max_value bigint, sum_value decimal(38,0), "
    "bitmap bigint, sketch binary, n_new bigint, " + ", ".join(f"{c} bigint" for c in _BUCKET_COLS)
)
STATE_SCHEMA = "kind string, " + PARTIAL_SCHEMA


def partials(rows: DataFrame, new_counts: DataFrame | None = None, with_sketch: bool = True) -> DataFrame:
    """One row per ``batch_id`` of ``(batch_id, value)`` rows.

    If ``rows`` have a column ``counts``, those where it is null, and ``value`` too, only
    say that their batch exists.
    ``new_counts`` (``batch_id, n_new``) gives, per batch, the number of values
    seen for the first time, for the exact distinct count. Without
    ``with_sketch`` the HyperLogLog column is left null (and its running
    estimate is 0), saving the sketch work when no estimate is wanted.
    """
    bucket = fm_bucket("value")
    aggs = [
        F.count("counts" if "counts" in rows.columns else F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.max("value").alias("max_value"),
        F.sum(F.col("value").cast("decimal(38,0)")).alias("sum_value"),
        F.coalesce(F.bit_or(fm_bit("value")), F.lit(0).cast("bigint")).alias("bitmap"),
        (F.hll_sketch_agg("value", HLL_LG_K) if with_sketch else F.lit(None).cast("binary")).alias("sketch"),
        F.lit(0).cast("bigint").alias("n_new"),
    ] + [F.count_if(bucket == k).alias(c) for k, c in enumerate(_BUCKET_COLS)]
    result = rows.groupBy("batch_id").agg(*aggs)
    if new_counts is None:
        return result
    zero = F.lit(0).cast("bigint")
    extra = new_counts.select(
        "batch_id", zero.alias("n_rows"), zero.alias("n_values"), F.lit(None).cast("bigint").alias("max_value"),
        F.lit(None).cast("decimal(38,0)").alias("sum_value"), zero.alias("bitmap"),
        F.lit(None).cast("binary").alias("sketch"), F.col("n_new").cast("bigint").alias("n_new"),
        *[zero.alias(c) for c in _BUCKET_COLS],
    )
    return result.unionByName(extra).groupBy("batch_id").agg(*_merge_aggs())


def _merge_aggs() -> list[Column]:
    """Aggregates that merge partial rows into one."""
    return [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        F.max("max_value").alias("max_value"),
        F.sum("sum_value").alias("sum_value"),
        F.bit_or("bitmap").alias("bitmap"),
        F.hll_union_agg("sketch", True).alias("sketch"),
        F.sum("n_new").alias("n_new"),
    ] + [F.sum(c).alias(c) for c in _BUCKET_COLS]


def _mean(sum_col: Column, count_col: Column) -> Column:
    return F.try_divide(sum_col.cast("double"), count_col.cast("double"))


@dataclass
class EpochResult:
    published: DataFrame  # rows of the batches touched in this epoch
    state: DataFrame  # prefix and open rows


def advance(new_partials: DataFrame, previous: DataFrame, closed: int | None = None) -> EpochResult:
    """Merge one epoch's partials into the previous state (see module docstring).

    ``closed`` is the highest batch that the previous state has closed.
    """
    prefix = previous.where(F.col("kind") == "prefix").drop("kind").withColumn("batch_id", F.lit(PREFIX_ID))
    open_rows = previous.where(F.col("kind") == "open").drop("kind")
    merged = (
        new_partials.select(*[c.split(" ")[0] for c in PARTIAL_SCHEMA.split(", ")])
        .unionByName(open_rows)
        .groupBy("batch_id")
        .agg(*_merge_aggs())
    )
    touched = new_partials.select("batch_id").distinct().withColumn("touched", F.lit(True))
    frame = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The window runs over one row per logical batch of this epoch plus the prefix row.
    everything = merged.unionByName(prefix)
    running = everything.select(
        "*",
        F.sum("n_rows").over(frame).alias("run_rows"),
        F.sum("n_values").over(frame).alias("run_values"),
        F.max("max_value").over(frame).alias("run_max"),
        F.sum("sum_value").over(frame).alias("run_sum"),
        F.bit_or("bitmap").over(frame).alias("run_bitmap"),
        F.hll_union_agg("sketch", True).over(frame).alias("run_sketch"),
        F.sum("n_new").over(frame).alias("run_new"),
        *[F.sum(c).over(frame).alias(f"run_{c}") for c in _BUCKET_COLS],
    ).where(F.col("batch_id") != PREFIX_ID)
    published = running.join(F.broadcast(touched), "batch_id", "inner").select(
        "batch_id",
        F.col("n_rows"),
        F.col("n_values"),
        F.col("max_value").alias("batch_max"),
        _mean(F.col("sum_value"), F.col("n_values")).alias("batch_mean"),
        fm_first_empty(F.col("bitmap")).alias("batch_r"),
        *[F.col(c).alias(f"batch_{c}") for c in _BUCKET_COLS],
        F.col("run_rows").alias("running_rows"),
        F.col("run_values").alias("running_values"),
        F.col("run_max").alias("running_max"),
        _mean(F.col("run_sum"), F.col("run_values")).alias("running_mean"),
        fm_first_empty(F.col("run_bitmap")).alias("running_r"),
        F.coalesce(F.hll_sketch_estimate("run_sketch"), F.lit(0)).cast("bigint").alias("running_approx"),
        F.col("run_new").alias("running_distinct"),
        *[F.col(f"run_{c}").alias(f"running_{c}") for c in _BUCKET_COLS],
    )
    # Every batch before the last one of this epoch is closed: later rows belong
    # to it or to later batches. The window spans the same few rows as above.
    last = F.max("batch_id").over(Window.partitionBy(F.lit(0)))
    flagged = everything.withColumn("closed", (F.col("batch_id") == PREFIX_ID) | (F.col("batch_id") < last))
    new_prefix = (
        flagged.where(F.col("closed"))
        .groupBy()
        .agg(F.max(F.when(F.col("batch_id") != PREFIX_ID, F.col("batch_id"))).alias("batch_id"), *_merge_aggs())
        .withColumn("batch_id", F.coalesce("batch_id", F.lit(closed).cast("bigint")))
    ).where(F.col("n_rows").isNotNull())
    new_open = flagged.where(~F.col("closed")).drop("closed")
    state = new_prefix.withColumn("kind", F.lit("prefix")).unionByName(new_open.withColumn("kind", F.lit("open")))
    cols = [c.split(" ")[0] for c in STATE_SCHEMA.split(", ")]
    return EpochResult(published, state.select(*cols))


def with_estimates(published: DataFrame, phi: float = PROJECT_PHI) -> DataFrame:
    """Add ``batch_estimate`` and ``running_estimate`` (Flajolet-Martin) to published rows."""
    return published.withColumn("batch_estimate", fm_estimate(F.col("batch_r"), phi)).withColumn(
        "running_estimate", fm_estimate(F.col("running_r"), phi)
    )


class RunningStatsSink:
    """``foreachBatch`` function publishing per-batch and running statistics.

    ``prepare(batch_df, epoch_id)`` turns the epoch's input into
    ``(batch_id, value)`` rows (by default every row counts);
    ``new_values(rows, epoch_id)``, when given, returns ``(batch_id, n_new)``:
    per batch, the number of values never seen before.
    """

    def __init__(self, state_root: str, output_root: str, prepare=None, new_values=None, with_sketch: bool = False):
        self.state_root = state_root
        self.output_root = output_root
        self.prepare = prepare
        self.new_values = new_values
        self.with_sketch = with_sketch

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.prepare(batch, epoch_id) if self.prepare else batch.select("batch_id", "value")
        new_counts = self.new_values(rows, epoch_id) if self.new_values else None
        previous = read_state(spark, self.state_root, epoch_id, STATE_SCHEMA)
        # The epoch's data is aggregated once, into one row per logical batch; every later
        # step reads these rows, some several times.
        write_state(partials(rows, new_counts, self.with_sketch), f"{self.state_root}/partials", epoch_id)
        epoch_partials = spark.read.schema(PARTIAL_SCHEMA).parquet(epoch_path(f"{self.state_root}/partials", epoch_id))
        closed = previous.where("kind = 'prefix'").agg(F.max("batch_id")).first()[0]
        first = epoch_partials.agg(F.min("batch_id")).first()[0] if closed is not None else None
        if first is not None and first <= closed:
            raise ValueError(f"rows of batch {first} arrived after batch {closed} was closed; read batches in ascending order")
        result = advance(epoch_partials, previous, closed)
        # Published rows and state are tiny (one row per logical batch).
        result.published.coalesce(1).write.mode("overwrite").parquet(epoch_path(self.output_root, epoch_id))
        write_state(result.state.coalesce(1), self.state_root, epoch_id)


def published_rows(spark: SparkSession, output_root: str) -> DataFrame:
    """The latest published row of every logical batch (a batch split over epochs is republished)."""
    out = spark.read.parquet(output_root)
    latest = out.groupBy("batch_id").agg(F.max_by(F.struct(*[c for c in out.columns if c != "epoch"]), "epoch").alias("r"))
    return latest.select("r.*")
