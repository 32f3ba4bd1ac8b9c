"""Session helpers: checkpoint folder, scratch folders and a default session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder) as the
    cluster names it. Raises when neither is set: a machine-local default would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None:
        if not configured:
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs "
                "that cut lineage or keep stream state"
            )
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``default`` only when it is unset (tests, local runs)."""
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.getCheckpointDir() is None:
        spark.conf.set("spark.checkpoint.dir", default)
        spark.sparkContext.setCheckpointDir(default)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tallyrank/{purpose}/{uuid.uuid4().hex}"


def local_session(app_name: str = "tallyrank", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it.

    A reliable checkpoint: it survives the loss of executors, unlike a local
    checkpoint or a cache, and keeps the output partitioning so later joins
    and aggregations on the same key need no new shuffle.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, purpose: str):
    """Write ``df`` to a new table under the checkpoint folder and return a DataFrame reading it.

    For loops of many joins: the size of a checkpoint is what its plan led Spark to
    expect, which multiplies from join to join, while a table's size is known.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Partition count for repartitions whose downstream work exceeds their input.

    A repartition by columns alone may be coalesced by adaptive execution to a
    few partitions when its input is small, even when a join after it
    multiplies the rows; an explicit count is kept as is.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def keep_partitioned(df):
    """Persist ``df`` (memory, then disk) and materialise it, keeping its partitioning.

    For tables with a short, fixed lineage that later stages reuse many times
    (the edges of a ranking): Spark plans joins and aggregations on the
    partitioning key without a new shuffle, and recomputes lost blocks from the
    input if an executor dies. Iterative results use ``cut_lineage`` instead.
    """
    from pyspark import StorageLevel

    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def output_target(spark: SparkSession, output_dir: str | None, purpose: str) -> tuple[str, str]:
    """``(path, save mode)`` for a job's text or table output.

    Without ``output_dir`` the job writes to a new folder of its own under the
    checkpoint root, replacing anything left there by an earlier attempt of
    the same write. A caller's folder is never removed: writing into one that
    exists fails, so replacing an old result is the caller's explicit step.
    """
    if output_dir is None:
        return scratch_path(spark, purpose), "overwrite"
    return output_dir, "errorifexists"


def int_setting(spark: SparkSession, key: str, default: int) -> int:
    """An integer session setting (``spark.conf``) with a default, e.g. a broadcast row limit."""
    value = spark.conf.get(key, None)
    return default if value in (None, "") else int(value)
