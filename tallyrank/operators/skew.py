"""Joins of a large edge table with a keyed table, robust to hot keys.

Link graphs have hubs: a few destination ids receive a large share of all
links, so a shuffle join on the destination sends all of a hub's edges to one
task. ``salted_join`` spreads each hot key over ``n_salts`` tasks: rows of the
large side pick a salt from a hash of another column, and the keyed side's row
for a hot key is copied once per salt. Cold keys keep salt 0 and are joined as
usual. The result is exactly the plain equi-join.

The hot-key set is found with one aggregation and is bounded: a key is hot
only when it holds at least ``total / max_hot_keys`` rows, so at most
``max_hot_keys`` keys are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32
DEFAULT_MAX_HOT_KEYS = 10_000


def hot_keys(
    df: DataFrame, key: str, min_rows: int, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS, total: int | None = None, count_col: str | None = None
) -> DataFrame:
    """Keys holding at least ``max(min_rows, total / max_hot_keys)`` rows, as column ``key``.

    At most ``max_hot_keys`` keys qualify, which bounds the broadcast in
    ``salted_join``. ``total`` (the row count of ``df``) is counted when not given.
    Where the rows are counted already, ``df`` has one row per key with its number of rows in ``count_col``.
    """
    if total is None:
        total = df.agg(F.sum(count_col)).first()[0] or 0 if count_col else df.count()
    threshold = max(int(min_rows), -(-int(total) // int(max_hot_keys)))
    if count_col:
        counts = df.select(F.col(key).alias("key"), F.col(count_col).alias("n"))
    else:
        counts = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(threshold)).select("key")


def salted_join(
    large: DataFrame,
    large_key: str,
    salt_source: str,
    keyed: DataFrame,
    keyed_key: str,
    hot: DataFrame,
    n_salts: int = DEFAULT_SALTS,
    how: str = "inner",
    gather: str | None = None,
) -> DataFrame:
    """``large ⋈ keyed`` on ``large_key = keyed_key`` with hot keys split ``n_salts`` ways.

    ``hot`` has one column ``key`` and a bounded number of rows (see
    ``hot_keys``); it is broadcast to tag both sides. ``how`` is ``inner`` or
    ``left`` (rows of ``large`` without a match are kept).

    With ``gather``, ``keyed`` may have many rows per key: this column's values are
    gathered in one array per key and salt, by the same shuffle that the join needs.
    """
    hot_tag = F.broadcast(hot.select(F.col("key").alias("_hot_key"), F.lit(True).alias("_is_hot")))
    big = large.join(hot_tag, F.col(large_key) == F.col("_hot_key"), "left").withColumn(
        "_salt",
        F.when(F.col("_is_hot"), F.pmod(F.xxhash64(F.col(salt_source)), F.lit(n_salts))).otherwise(F.lit(0)).cast("int"),
    ).drop("_hot_key", "_is_hot")
    small = keyed.join(hot_tag, F.col(keyed_key) == F.col("_hot_key"), "left").withColumn(
        "_salts",
        F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(n_salts - 1))).otherwise(F.array(F.lit(0))),
    ).drop("_hot_key", "_is_hot")
    small = small.withColumn("_salt", F.explode("_salts")).drop("_salts")
    if gather:
        small = small.groupBy(keyed_key, "_salt").agg(F.collect_list(gather).alias(gather))
    small = small.withColumnRenamed(keyed_key, "_join_key") if keyed_key == large_key else small
    right_key = "_join_key" if keyed_key == large_key else keyed_key
    joined = big.join(
        small, (F.col(large_key) == F.col(right_key)) & (big["_salt"] == small["_salt"]), how
    )
    return joined.drop(big["_salt"]).drop(small["_salt"]).drop(*(["_join_key"] if keyed_key == large_key else []))


def salt_large_side(large: DataFrame, key: str, salt_source: str, hot: DataFrame, n_salts: int = DEFAULT_SALTS) -> DataFrame:
    """Add ``_salt`` to the large side: a hash of ``salt_source`` for hot keys, else 0."""
    hot_tag = F.broadcast(hot.select(F.col("key").alias("_hot_key"), F.lit(True).alias("_is_hot")))
    tagged = large.join(hot_tag, F.col(key) == F.col("_hot_key"), "left")
    salt = F.when(F.col("_is_hot"), F.pmod(F.xxhash64(F.col(salt_source)), F.lit(n_salts))).otherwise(F.lit(0))
    return tagged.withColumn("_salt", salt.cast("int")).drop("_hot_key", "_is_hot")


def salt_keyed_side(keyed: DataFrame, key: str, hot: DataFrame, n_salts: int = DEFAULT_SALTS) -> DataFrame:
    """Add ``_salt`` to the keyed side: one copy per salt for hot keys, salt 0 otherwise."""
    hot_tag = F.broadcast(hot.select(F.col("key").alias("_hot_key"), F.lit(True).alias("_is_hot")))
    tagged = keyed.join(hot_tag, F.col(key) == F.col("_hot_key"), "left")
    salts = F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(n_salts - 1))).otherwise(F.array(F.lit(0)))
    return tagged.withColumn("_salt", F.explode(salts)).drop("_hot_key", "_is_hot")
