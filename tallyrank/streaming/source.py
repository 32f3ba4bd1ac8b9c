"""Declared schema and reader of the integer stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INT_STREAM_SCHEMA = (
    "rec_id bigint, source string, produced_at timestamp, arrived_at timestamp, batch_id bigint, value bigint"
)


def read_integer_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` with the declared schema.

    ``folder`` may be a pattern that matches files or folders;
    ``max_files_per_trigger`` bounds the work of each micro-batch.
    """
    reader = spark.readStream.schema(INT_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_integer_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of text files holding one integer per line, as ``(line)`` rows.

    Such a stream carries no batch id: each micro-batch is one logical batch
    (see ``tallyrank.plans.integer_stream.text_stream_stats_job``).
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).withColumnRenamed("value", "line")
