"""Sparse linear algebra over ``(src, dst)`` matrix cells and ``(node_id, v)`` vectors.

A matrix is the set of cells ``A[src][dst] = w``; a vector is one row per
index with an entry, and a missing entry counts as 0. Products are an
equi-join on the inner index followed by a ``groupBy`` on the outer index, so
their cost is linear in the number of stored cells, never in ``m * n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.skew import DEFAULT_SALTS, hot_keys, salted_join
from tallyrank.session import int_setting, parallelism, stored


def distinct_cells(pairs: DataFrame) -> DataFrame:
    """``(src, dst, w=1.0)``: the 0/1 matrix of a multiset of pairs; repeats count once."""
    return pairs.select("src", "dst").distinct().withColumn("w", F.lit(1.0))


def clip_to_shape(cells: DataFrame, m: int, n: int) -> DataFrame:
    """Cells with ``0 <= src < m`` and ``0 <= dst < n``."""
    return cells.where(F.col("src").between(0, m - 1) & F.col("dst").between(0, n - 1))


# Largest vector (rows) that ``join_on_column`` broadcasts
# (session setting ``spark.tallyrank.matvec.broadcastRows`` overrides it).
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_SETTING = "spark.tallyrank.matvec.broadcastRows"
# Largest number of named vectors whose norms ``normalize`` broadcasts.
MAX_BROADCAST_NAMES = 100_000


def join_on_column(
    cells: DataFrame, vec: DataFrame, strategy: str = "auto", hot_min_rows: int = 100_000, n_salts: int = DEFAULT_SALTS, how: str = "inner"
) -> DataFrame:
    """``cells ⋈ vec`` on ``dst = node_id``: each cell with the vector entry of its column.

    ``strategy``:
      * ``auto`` – ``broadcast`` when a count shows the vector has at most
        ``spark.tallyrank.matvec.broadcastRows`` rows (default 2,000,000),
        else ``salted``;
      * ``broadcast`` – the vector is sent to every task; cells never move;
      * ``salted`` – a shuffle join in which columns holding at least
        ``hot_min_rows`` cells (hub destinations) are spread over ``n_salts``
        tasks (see ``tallyrank.operators.skew``). The cells are stored first, as
        finding those columns reads them too;
      * ``plain`` – a plain equi-join left to adaptive execution.

    ``how="left"`` keeps cells whose column has no entry.
    """
    if strategy == "auto":
        limit = int_setting(cells.sparkSession, BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS)
        strategy = "broadcast" if vec.count() <= limit else "salted"
    if strategy == "broadcast":
        return cells.join(F.broadcast(vec), cells["dst"] == vec["node_id"], how)
    if strategy == "salted":
        cells = stored(cells, "cells")
        hot = hot_keys(cells, "dst", hot_min_rows)
        return salted_join(cells, "dst", "src", vec, "node_id", hot, n_salts, how)
    if strategy == "plain":
        return cells.join(vec, cells["dst"] == vec["node_id"], how)
    raise ValueError(f"unknown join strategy {strategy!r}")


def matvec(
    cells: DataFrame,
    vec: DataFrame,
    dense: bool = False,
    drop_zeros: bool = False,
    shape: tuple[int, int] | None = None,
    strategy: str = "auto",
    all_sources: bool = False,
) -> DataFrame:
    """``(row_id, value)`` = ``A·x`` with ``A`` from ``(src, dst, w)`` cells and ``x`` from ``(node_id, v)``.

    * sparse (default): one row per ``src`` that reaches some entry of ``x``;
    * ``dense=True``: also a 0.0 row for every source of a cell and every index
      of ``x`` that got no contribution;
    * ``all_sources=True``: a 0.0 row for every source of a cell, but not for
      indices of ``x`` without cells;
    * ``drop_zeros=True``: rows whose value is exactly 0 are left out;
    * ``shape=(m, n)``: only cells with ``src < m`` and ``dst < n`` contribute.
    """
    if shape is not None:
        cells = clip_to_shape(cells, *shape)
    every = dense or all_sources
    joined = join_on_column(cells, vec, strategy, how="left" if every else "inner")
    value = F.col("w") * F.col("v")
    parts = joined.select(F.col("src").alias("row_id"), (F.coalesce(value, F.lit(0.0)) if every else value).alias("value"))
    if dense:
        parts = parts.unionByName(vec.select(F.col("node_id").alias("row_id"), F.lit(0.0).alias("value")))
    result = parts.groupBy("row_id").agg(F.sum("value").alias("value"))
    if drop_zeros:
        result = result.where(F.col("value") != 0.0)
    return result


def matmul(cells: DataFrame, matrix: DataFrame, strategy: str = "auto") -> DataFrame:
    """``C = A·B``: ``A`` as ``(src, dst, w)`` cells, ``B`` as ``(node_id, col, v)`` entries.

    One row per ``(row_id, col)`` that some cell reaches: ``value = Σ_j A[i][j]·B[j][col]``.
    """
    joined = join_on_column(cells, matrix, strategy)
    return joined.groupBy(F.col("src").alias("row_id"), F.col("col")).agg(
        F.sum(F.col("w") * F.col("v")).alias("value")
    )


# Largest number of cells for which ``two_hop_paths`` broadcasts the second factor
# (session setting ``spark.tallyrank.twoHop.broadcastCells`` overrides it).
DEFAULT_BROADCAST_CELLS = 2_000_000
BROADCAST_CELLS_SETTING = "spark.tallyrank.twoHop.broadcastCells"
# Two-step paths that one task counts in memory.
PATHS_PER_PART = 2_000_000


def _link_counts(cells: DataFrame) -> DataFrame:
    """``(node_id, ins, outs)``: in how many cells each node is the ``dst`` and the ``src``."""
    ends = F.array(F.struct(F.col("src").alias("node_id"), F.lit(0).alias("is_in")), F.struct(F.col("dst").alias("node_id"), F.lit(1).alias("is_in")))
    return cells.select(F.inline(ends)).groupBy("node_id").agg(F.count_if(F.col("is_in") == 1).alias("ins"), F.count_if(F.col("is_in") == 0).alias("outs"))


def _path_count(counts: DataFrame) -> int:
    """How many two-step paths lead through the nodes of ``_link_counts``."""
    return counts.where("node_id is not null").agg(F.sum(F.col("ins") * F.col("outs"))).first()[0] or 0


def _id_type(counts: DataFrame) -> str:
    """``int`` if every ``node_id`` fits, which halves an array of ids, else ``bigint``."""
    lowest, highest = counts.agg(F.min("node_id"), F.max("node_id")).first()
    return "int" if lowest is not None and -(2**31) <= lowest and highest < 2**31 else "bigint"


def two_hop_paths(
    cells: DataFrame,
    strategy: str = "auto",
    hot_min_rows: int = 10_000,
    broadcast_cells: int | None = None,
) -> DataFrame:
    """``(src, dst, n_paths)``: ``A·A`` for a 0/1 matrix, the number of middle nodes ``j``.

    Strategies:
      * ``broadcast`` (chosen by ``auto`` when a count shows at most
        ``broadcast_cells`` cells): the first factor is partitioned by ``src``
        and the second is broadcast, so each task joins locally and its output
        is already partitioned for the ``(src, dst)`` aggregation – the paths,
        usually far more numerous than the cells, are never shuffled;
      * ``salted``: a shuffle join on the middle node in which hub middle
        nodes are spread over several tasks. A node's links travel as one array
        to the sources that reach it and become paths only where those of a source
        are counted: paths are many times more than links, and as rows of their own larger.
        Ids travel as ``int`` if all of them fit;
      * ``plain``: the same without salting.
    """
    cells = stored(cells.select("src", "dst"), "cells")
    first = cells.select(F.col("src").alias("i"), F.col("dst").alias("j"))
    second = cells.select(F.col("src").alias("node_id"), F.col("dst").alias("l"))
    if broadcast_cells is None:
        broadcast_cells = int_setting(cells.sparkSession, BROADCAST_CELLS_SETTING, DEFAULT_BROADCAST_CELLS)
    if strategy == "auto":
        strategy = "broadcast" if cells.count() <= broadcast_cells else "salted"
    if strategy == "broadcast":
        spread = first.repartition(parallelism(cells.sparkSession), "i")
        joined = spread.join(F.broadcast(second), F.col("j") == F.col("node_id"), "inner")
    elif strategy in ("salted", "plain"):
        # Hot nodes, the number of paths and the range of ids all come from these counts.
        counts = stored(_link_counts(cells), "link_counts")
        second = second.withColumn("l", F.col("l").cast(_id_type(counts)))
        if strategy == "salted":
            hot = hot_keys(counts, "node_id", hot_min_rows, total=cells.count(), count_col="ins")
            reached = salted_join(first, "j", "i", second, "node_id", hot, gather="l")
        else:
            links = second.groupBy("node_id").agg(F.collect_list("l").alias("l"))
            reached = first.join(links, first["j"] == links["node_id"], "inner")
        parts = max(parallelism(cells.sparkSession), -(-_path_count(counts) // PATHS_PER_PART))
        joined = reached.select("i", "l").repartition(parts, "i").select("i", F.explode("l").alias("l"))
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return joined.groupBy(F.col("i").alias("src"), F.col("l").cast("bigint").alias("dst")).agg(F.count(F.lit(1)).alias("n_paths"))


def densify(nodes: DataFrame, vec: DataFrame) -> DataFrame:
    """``(node_id, v)`` for every row of ``nodes``; 0.0 where ``vec`` has no entry.

    Entries of ``vec`` outside ``nodes`` are left out.
    """
    return nodes.select("node_id").join(vec.select("node_id", "v"), "node_id", "left").select(
        "node_id", F.coalesce("v", F.lit(0.0)).alias("v")
    )


def nonzero_entries(vec: DataFrame) -> DataFrame:
    """Entries whose value is not exactly 0 (``-0.0`` counts as 0)."""
    return vec.where(F.col("v") != 0.0)


def vector_norms(vectors: DataFrame) -> DataFrame:
    """``(vector_name, sum_sq, l2, n_entries)`` for named vectors ``(vector_name, node_id, v)``."""
    return vectors.groupBy("vector_name").agg(
        F.sum(F.col("v") * F.col("v")).alias("sum_sq"),
        F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("l2"),
        F.count(F.lit(1)).alias("n_entries"),
    )


def normalize(vectors: DataFrame, norm: str = "l2") -> DataFrame:
    """Each named vector divided by its norm: ``l2`` = ``sqrt(Σv²)``, ``sumsq`` = ``Σv²``.

    A vector whose sum of squares is 0 becomes all zeros. The norms table has
    one row per vector name and is broadcast back to the entries.
    """
    divisor = {"l2": F.col("l2"), "sumsq": F.col("sum_sq")}[norm]
    norms = vector_norms(vectors).select("vector_name", divisor.alias("_div"))
    # Few names hold all entries, so a shuffle join on the name would put a
    # whole vector in one task: broadcast the norms once their count is known.
    if norms.count() <= MAX_BROADCAST_NAMES:
        joined = vectors.join(F.broadcast(norms), "vector_name", "inner")
    else:
        hot = hot_keys(vectors, "vector_name", 100_000)
        keyed = norms.withColumnRenamed("vector_name", "_name")
        joined = salted_join(vectors, "vector_name", "node_id", keyed, "_name", hot).drop("_name")
    value = F.when(F.col("_div") == 0.0, F.lit(0.0)).otherwise(F.col("v") / F.col("_div"))
    return joined.select("vector_name", "node_id", value.alias("v"))


def vector_argmax(vectors: DataFrame) -> DataFrame:
    """``(vector_name, node_id, v)``: the largest entry of each vector; ties to the lowest id."""
    best = F.max(F.struct(F.col("v"), (-F.col("node_id")).alias("neg_id"))).alias("best")
    return vectors.groupBy("vector_name").agg(best).select(
        "vector_name", (-F.col("best.neg_id")).alias("node_id"), F.col("best.v").alias("v")
    )
