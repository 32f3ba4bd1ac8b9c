"""Structured Streaming jobs over the integer stream (table ``int_stream``).

The stream is read from the Parquet files of a folder with a declared
schema and run with ``trigger(availableNow=True)``: it processes everything
available, then stops. Every job keeps its progress (Spark's checkpoint) and
running state (see ``tallyrank.streaming``) under one folder; running a job
again on the same folder resumes from where it stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrank.functions.sketches import N_BUCKETS
from tallyrank.session import int_setting, scratch_path
from tallyrank.streaming.distinct import SeenValues
from tallyrank.streaming.frequent import FrequentValuesSink, latest_list
from tallyrank.streaming.grouped import GroupedRunningSink, grouped_rows
from tallyrank.streaming.recent import RecentStatsSink
from tallyrank.streaming.running import RunningStatsSink, published_rows, with_estimates
from tallyrank.functions.parsing import parse_int64
from tallyrank.streaming.source import INT_STREAM_SCHEMA, read_integer_stream, read_integer_text_stream
from tallyrank.streaming.state import epoch_path
from tallyrank.streaming.windows import MinuteWindowSink, window_results

# A pattern, as a stream source takes no plain file path; it matches a single file and a folder of part files.
STREAM_TABLE_GLOB = "int_stream[.]parquet"
RECORD_COLUMNS = ["source", "produced_at", "arrived_at", "batch_id", "value"]
MAX_FILES_SETTING = "spark.tallyrank.stream.maxFilesPerTrigger"


def _run(stream: DataFrame, sink, root: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _stream(spark: SparkSession, folder: str, file_glob: str | None) -> DataFrame:
    """The stream of a table in ``folder``, or of all its files without ``file_glob``.

    The session setting ``spark.tallyrank.stream.maxFilesPerTrigger`` bounds the files of an
    epoch; it needs files in ascending order of their batches.
    """
    path = f"{folder}/{file_glob}" if file_glob else folder
    return read_integer_stream(spark, path, max_files_per_trigger=int_setting(spark, MAX_FILES_SETTING, 0) or None)


def running_stats_job(
    spark: SparkSession, folder: str, root: str | None = None, file_glob: str | None = STREAM_TABLE_GLOB,
    exact_distinct: bool = False, approx_distinct: bool = False,
) -> DataFrame:
    """Per-batch and running statistics of every logical batch; every row counts.

    Returns the published rows (one per ``batch_id``) read back from ``root``.
    """
    root = root or scratch_path(spark, "int_stream_stats")
    new_values = SeenValues(f"{root}/seen") if exact_distinct else None
    sink = RunningStatsSink(f"{root}/state", f"{root}/output", new_values=new_values, with_sketch=approx_distinct)
    _run(_stream(spark, folder, file_glob).select("batch_id", "value"), sink, root)
    return with_estimates(published_rows(spark, f"{root}/output"))


def text_stream_stats_job(
    spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Per-batch and running statistics of a stream of integer text files.

    Each micro-batch is one logical batch, numbered by its epoch id. Lines
    that are not integers are skipped, as in the file load.
    """
    root = root or scratch_path(spark, "int_text_stream")
    sink = RunningStatsSink(
        f"{root}/state",
        f"{root}/output",
        prepare=lambda batch, epoch_id: batch.select(
            F.lit(epoch_id).cast("bigint").alias("batch_id"), parse_int64("line").alias("value")
        ).where(F.col("value").isNotNull()),
    )
    _run(read_integer_text_stream(spark, folder, max_files_per_trigger), sink, root)
    return with_estimates(published_rows(spark, f"{root}/output"))


def _first_copy():
    """The copy of a record that counts: in its first batch the earliest, then one with a value, then the smallest."""
    return F.min(F.struct("batch_id", "arrived_at", F.col("value").isNull().alias("no_value"), "value", "produced_at", "source")).alias("first")


def _first_copies(batch: DataFrame, epoch_id: int) -> DataFrame:
    """``(batch_id, value, counts)`` of the records first seen in this epoch, and a row without a value for each batch."""
    new = F.col("rec_id").isNotNull() & (F.col("first_seen") == F.col("last_seen"))
    return batch.where(new | F.col("batch").isNotNull()).select(
        F.when(new, F.col("first.batch_id")).otherwise(F.col("batch")).alias("batch_id"),
        F.when(new, F.col("first.value")).alias("value"),
        F.when(new, True).alias("counts"),
    )


def dedup_stats_job(
    spark: SparkSession, folder: str, root: str | None = None, file_glob: str | None = STREAM_TABLE_GLOB
) -> DataFrame:
    """Running statistics counting each ``rec_id`` once, in the first batch where it appears.

    A streaming aggregation keyed by ``rec_id`` keeps, in Spark's state store, the
    copy of each record that counts and the first and last epoch it was seen in, whatever
    is redelivered (the micro-batch timestamp stands for the epoch). Each epoch emits the
    records it touched; those first seen in it are new. Each batch is a key of its own
    too, so a batch of redeliveries alone still gets its row.
    """
    root = root or scratch_path(spark, "int_stream_dedup")
    no_id = F.lit(None).cast("bigint")
    keys = F.array(F.struct("rec_id", no_id.alias("batch")), F.struct(no_id.alias("rec_id"), F.col("batch_id").alias("batch")))
    stream = _stream(spark, folder, file_glob).withColumn("seen_at", F.current_timestamp()).withColumn("key", F.explode(keys))
    records = stream.groupBy("key.rec_id", "key.batch").agg(
        _first_copy(), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )

    sink = RunningStatsSink(f"{root}/state", f"{root}/output", prepare=_first_copies)
    _run(records, sink, root, output_mode="update")
    return published_rows(spark, f"{root}/output")


def start_ingest(
    spark: SparkSession, folder: str, table: str, progress: str, file_glob: str | None = None, keep_running: bool = True, interval: str = "1 second"
) -> StreamingQuery:
    """Start a job that lands every record of the stream once in ``table``, whatever is redelivered.

    It looks for new files every ``interval`` until ``stop()`` is called on the query that
    this returns; without ``keep_running`` it ends by itself once the available input is processed. A new
    start with the same ``progress`` folder goes on where the last one stopped.

    A record is taken whole from one copy (see ``_first_copy``). Spark's state store keeps it
    for each id, and each epoch's new records go to a folder of their own in ``table``, which a
    retry of the epoch fills anew. A batch must not be spread over files that arrive apart.
    """
    stream = _stream(spark, folder, file_glob).withColumn("seen_at", F.current_timestamp())
    records = stream.groupBy("rec_id").agg(_first_copy(), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
    trigger = {"processingTime": interval} if keep_running else {"availableNow": True}
    sink = records.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: land_records(batch, epoch, table))
    return sink.option("checkpointLocation", progress).trigger(**trigger).start()


def land_records(batch: DataFrame, epoch: int, table: str) -> None:
    """Write the records that an epoch saw first to their place in ``table``, in place of an earlier attempt's."""
    new = batch.where("first_seen = last_seen").select("rec_id", *(F.col(f"first.{name}") for name in RECORD_COLUMNS))
    new.write.mode("overwrite").parquet(epoch_path(table, epoch))


def landed_records(spark: SparkSession, table: str) -> DataFrame:
    """The records in ``table`` so far; none before the first epoch is complete."""
    try:
        return spark.read.parquet(table).select("rec_id", *RECORD_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], INT_STREAM_SCHEMA)


def stream_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the integer stream once, from the table that the ingesting job fills."""
    root = scratch_path(spark, "int_stream_records")
    start_ingest(spark, data_dir, f"{root}/records", f"{root}/progress", STREAM_TABLE_GLOB, keep_running=False).awaitTermination()
    return landed_records(spark, f"{root}/records")


def minute_window_job(
    spark: SparkSession, folder: str, root: str | None = None, file_glob: str | None = STREAM_TABLE_GLOB
) -> DataFrame:
    """Rows and maximum per UTC minute of ``produced_at``, behind a ten-minute watermark."""
    root = root or scratch_path(spark, "int_stream_windows")
    sink = MinuteWindowSink(f"{root}/state", f"{root}/output")
    _run(_stream(spark, folder, file_glob).select("batch_id", "produced_at", "value"), sink, root)
    return window_results(spark, f"{root}/state", f"{root}/output")


def source_stats_job(
    spark: SparkSession, folder: str, root: str | None = None, file_glob: str | None = STREAM_TABLE_GLOB
) -> DataFrame:
    """Running row count, maximum and mean of each producer, per logical batch it sent rows in."""
    root = root or scratch_path(spark, "int_stream_sources")
    sink = GroupedRunningSink(f"{root}/state", f"{root}/output", "source")
    _run(_stream(spark, folder, file_glob).select("source", "batch_id", "value"), sink, root)
    return grouped_rows(spark, f"{root}/output", "source")


def stream_source_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer and batch: the batch's rows and the producer's running rows, maximum and mean."""
    return source_stats_job(spark, data_dir).select(
        "source", "batch_id", "n_rows", "running_rows", "running_max", "running_mean"
    )


def frequent_values_job(
    spark: SparkSession, folder: str, root: str | None = None, file_glob: str | None = STREAM_TABLE_GLOB, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """The values that make up at least ``share`` of the stream so far, with bounds on their counts.

    The bounds lie at most ``error`` times the number of values apart; no value below ``share - error``
    is listed. ``lists_by_batch`` in ``tallyrank.streaming.frequent`` reads the lists of earlier batches.
    """
    root = root or scratch_path(spark, "int_stream_frequent")
    _run(_stream(spark, folder, file_glob).select("batch_id", "value"), FrequentValuesSink(f"{root}/summary", share, error), root)
    return latest_list(spark, f"{root}/summary")


def stream_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values that make up at least 1% of the integer stream, in bounded memory."""
    return frequent_values_job(spark, data_dir)


def recent_stats_job(
    spark: SparkSession, folder: str, root: str | None = None, file_glob: str | None = STREAM_TABLE_GLOB, length: int = 30
) -> DataFrame:
    """Number of values, maximum, mean and distinct estimate over the ``length`` batch ids up to each batch."""
    root = root or scratch_path(spark, "int_stream_recent")
    _run(_stream(spark, folder, file_glob).select("batch_id", "value"), RecentStatsSink(f"{root}/state", f"{root}/output", length), root)
    return published_rows(spark, f"{root}/output")


def stream_recent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over the latest 30 batches, which show a change that running totals no longer do."""
    return recent_stats_job(spark, data_dir).select("batch_id", "n_values", "recent_max", "recent_mean", "recent_distinct")


def late_rows_job(
    spark: SparkSession, folder: str, root: str | None = None, file_glob: str | None = STREAM_TABLE_GLOB, allowed: str = "10 minutes"
) -> DataFrame:
    """Per batch and producer, the rows that arrived more than ``allowed`` after they were produced."""
    root = root or scratch_path(spark, "int_stream_late")
    late = _stream(spark, folder, file_glob).where(F.col("arrived_at") > F.col("produced_at") + F.expr(f"interval {allowed}"))

    def publish(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("batch_id", "source").agg(F.count(F.lit(1)).alias("n_late"))
        counts.write.mode("overwrite").parquet(epoch_path(f"{root}/output", epoch))

    _run(late.select("batch_id", "source"), publish, root)
    # A batch that two epochs share has a row from each.
    parts = spark.read.schema("batch_id bigint, source string, n_late bigint").parquet(f"{root}/output")
    return parts.groupBy("batch_id", "source").agg(F.sum("n_late").alias("n_late"))


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and producer, the rows produced more than ten minutes before they arrived."""
    return late_rows_job(spark, data_dir)


def integer_stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stream job: batch and running maximum, mean and Flajolet-Martin estimate."""
    return running_stats_job(spark, data_dir).select(
        "batch_id", "batch_max", "batch_mean", "batch_estimate", "running_max", "running_mean", "running_estimate"
    )


def stream_batch_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_stats_job(spark, data_dir).select("batch_id", F.col("batch_max").alias("max_value"))


def stream_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_stats_job(spark, data_dir).select("batch_id", "running_max")


def stream_batch_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_stats_job(spark, data_dir).select("batch_id", F.col("batch_mean").alias("mean_value"))


def stream_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_stats_job(spark, data_dir).select("batch_id", "running_mean")


def stream_batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_stats_job(spark, data_dir).select("batch_id", "n_rows", "n_values")


def _buckets(df: DataFrame, prefix: str) -> DataFrame:
    """Unpivot ``<prefix>_b0..b6`` into ``(batch_id, bucket, n)`` rows."""
    pairs = ", ".join(f"{k}, {prefix}_b{k}" for k in range(N_BUCKETS))
    return df.select("batch_id", F.expr(f"stack({N_BUCKETS}, {pairs}) as (bucket, n)")).select(
        "batch_id", F.col("bucket").cast("int").alias("bucket"), "n"
    )


def stream_batch_fm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _buckets(running_stats_job(spark, data_dir), "batch").where(F.col("n") > 0)


def stream_running_fm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _buckets(running_stats_job(spark, data_dir), "running")


def stream_batch_fm_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_stats_job(spark, data_dir).select(
        "batch_id", F.col("batch_r").alias("r"), F.col("batch_estimate").alias("estimate")
    )


def stream_fm_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_stats_job(spark, data_dir).select(
        "batch_id", F.col("running_r").alias("r"), F.col("running_estimate").alias("estimate")
    )


def stream_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_stats_job(spark, data_dir, approx_distinct=True).select(
        "batch_id", F.col("running_approx").alias("estimate")
    )


def stream_exact_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_stats_job(spark, data_dir, exact_distinct=True).select(
        "batch_id", F.col("running_distinct").alias("n_distinct")
    )


def stream_dedup_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_stats_job(spark, data_dir).select(
        "batch_id", F.col("running_rows").alias("n_records"), "running_max", "running_mean"
    )


def stream_minute_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return minute_window_job(spark, data_dir)


# Reference SQL (DuckDB dialect) over a view ``int_stream``: the batch
# equivalent of each stream job, for tests comparing the published rows.
STREAM_BATCHES_SQL = """
WITH rows AS (
    SELECT batch_id, value,
           CASE WHEN value IS NULL THEN NULL
                WHEN h = 0 THEN 6 ELSE bit_count((abs(h) & -abs(h)) - 1) END AS bucket
    FROM (SELECT batch_id, value, CAST((3::HUGEINT * value + 5) % 128 AS BIGINT) AS h FROM int_stream)),
per_batch AS (
    SELECT batch_id, count(*) AS n_rows, count(value) AS n_values, max(value) AS bmax,
           sum(value::HUGEINT) AS bsum, coalesce(bit_or(CAST(1 AS BIGINT) << bucket), 0) AS bbits
    FROM rows GROUP BY batch_id),
running AS (
    SELECT *, max(bmax) OVER w AS rmax, sum(bsum) OVER w AS rsum, sum(n_values) OVER w AS rcount,
           bit_or(bbits) OVER w AS rbits
    FROM per_batch WINDOW w AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
report AS (
    SELECT batch_id, n_rows, n_values, bmax AS batch_max, CAST(bsum AS DOUBLE) / n_values AS batch_mean,
           CAST(bit_count(xor(bbits, bbits + 1)) - 1 AS INTEGER) AS batch_r,
           rmax AS running_max, CAST(rsum AS DOUBLE) / rcount AS running_mean,
           CAST(bit_count(xor(rbits, rbits + 1)) - 1 AS INTEGER) AS running_r
    FROM running),
bucket_counts AS (
    SELECT b.batch_id, CAST(k.range AS INTEGER) AS bucket, count(r.bucket) AS n
    FROM per_batch b CROSS JOIN range(7) k LEFT JOIN rows r ON r.batch_id = b.batch_id AND r.bucket = k.range
    GROUP BY b.batch_id, k.range)
"""
INTEGER_STREAM_REPORT_SQL = STREAM_BATCHES_SQL + """
SELECT batch_id, batch_max, batch_mean, CAST(floor(pow(2, batch_r) / 0.73351) AS BIGINT) AS batch_estimate,
       running_max, running_mean, CAST(floor(pow(2, running_r) / 0.73351) AS BIGINT) AS running_estimate
FROM report"""
STREAM_BATCH_MAX_SQL = STREAM_BATCHES_SQL + "SELECT batch_id, batch_max AS max_value FROM report"
STREAM_RUNNING_MAX_SQL = STREAM_BATCHES_SQL + "SELECT batch_id, running_max FROM report"
STREAM_BATCH_MEAN_SQL = STREAM_BATCHES_SQL + "SELECT batch_id, batch_mean AS mean_value FROM report"
STREAM_RUNNING_MEAN_SQL = STREAM_BATCHES_SQL + "SELECT batch_id, running_mean FROM report"
STREAM_BATCH_ROW_COUNT_SQL = STREAM_BATCHES_SQL + "SELECT batch_id, n_rows, n_values FROM report"
STREAM_BATCH_FM_HISTOGRAM_SQL = STREAM_BATCHES_SQL + "SELECT batch_id, bucket, n FROM bucket_counts WHERE n > 0"
STREAM_RUNNING_FM_HISTOGRAM_SQL = STREAM_BATCHES_SQL + """
SELECT batch_id, bucket, CAST(sum(n) OVER (PARTITION BY bucket ORDER BY batch_id) AS BIGINT) AS n FROM bucket_counts"""
STREAM_BATCH_FM_DISTINCT_SQL = STREAM_BATCHES_SQL + """
SELECT batch_id, batch_r AS r, CAST(floor(pow(2, batch_r) / 0.73351) AS BIGINT) AS estimate FROM report"""
STREAM_FM_DISTINCT_SQL = STREAM_BATCHES_SQL + """
SELECT batch_id, running_r AS r, CAST(floor(pow(2, running_r) / 0.73351) AS BIGINT) AS estimate FROM report"""
STREAM_EXACT_DISTINCT_COUNT_SQL = """
WITH firsts AS (SELECT value, min(batch_id) AS batch_id FROM int_stream WHERE value IS NOT NULL GROUP BY value),
batches AS (SELECT DISTINCT batch_id FROM int_stream)
SELECT b.batch_id, CAST((SELECT count(*) FROM firsts f WHERE f.batch_id <= b.batch_id) AS BIGINT) AS n_distinct
FROM batches b"""
STREAM_DEDUP_RUNNING_STATS_SQL = """
WITH records AS (
    SELECT rec_id, min(batch_id) AS batch_id, first(value ORDER BY batch_id, arrived_at, value IS NULL, value) AS value
    FROM int_stream GROUP BY rec_id),
per_batch AS (
    SELECT b.batch_id, count(r.rec_id) AS n, max(r.value) AS m, sum(r.value::HUGEINT) AS s, count(r.value) AS c
    FROM (SELECT DISTINCT batch_id FROM int_stream) b LEFT JOIN records r USING (batch_id) GROUP BY b.batch_id)
SELECT batch_id, CAST(sum(n) OVER w AS BIGINT) AS n_records, max(m) OVER w AS running_max,
       CAST(sum(s) OVER w AS DOUBLE) / sum(c) OVER w AS running_mean
FROM per_batch WINDOW w AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
STREAM_INGEST_RECORDS_SQL = """
SELECT rec_id, source, produced_at, arrived_at, batch_id, value FROM int_stream
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY batch_id, arrived_at, value IS NULL, value, produced_at, source) = 1"""
STREAM_LATE_ROWS_SQL = """
SELECT batch_id, source, count(*) AS n_late FROM int_stream
WHERE arrived_at > produced_at + INTERVAL 10 MINUTE GROUP BY batch_id, source"""
STREAM_SOURCE_RUNNING_STATS_SQL = """
WITH b AS (
    SELECT source, batch_id, count(*) AS n_rows, count(value) AS c, max(value) AS m, sum(value::HUGEINT) AS s
    FROM int_stream GROUP BY source, batch_id)
SELECT source, batch_id, n_rows, CAST(sum(n_rows) OVER w AS BIGINT) AS running_rows, max(m) OVER w AS running_max,
       CAST(sum(s) OVER w AS DOUBLE) / sum(c) OVER w AS running_mean
FROM b WINDOW w AS (PARTITION BY source ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
STREAM_MINUTE_WINDOW_MAX_SQL = """
WITH marks AS (
    SELECT batch_id, max(max(produced_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 MINUTE AS watermark
    FROM int_stream GROUP BY batch_id),
kept AS (
    SELECT date_trunc('minute', s.produced_at) AS window_start, s.value
    FROM int_stream s JOIN marks m USING (batch_id)
    WHERE m.watermark IS NULL OR date_trunc('minute', s.produced_at) + INTERVAL 1 MINUTE > m.watermark)
SELECT window_start, count(*) AS n_rows, max(value) AS max_value FROM kept GROUP BY window_start"""
