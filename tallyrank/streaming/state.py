"""Epoch-versioned state tables in the checkpoint folder.

State for epoch ``e`` is written to ``<root>/epoch=<e>`` (replacing it if the
epoch is retried) and computed only from ``<root>/epoch=<e-1>``, so the
result of an epoch does not depend on how many times it ran.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def epoch_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch}"


def read_state(spark: SparkSession, root: str, epoch: int, schema: str) -> DataFrame:
    """State as of the end of epoch ``epoch - 1``; empty before the first epoch."""
    if epoch == 0:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(epoch_path(root, epoch - 1))
    except AnalysisException as err:
        # Spark commits an epoch only after its state was written, so the
        # previous version must exist once the first epoch has run.
        raise RuntimeError(f"state of epoch {epoch - 1} is missing under {root}") from err


def write_state(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(epoch_path(root, epoch))
