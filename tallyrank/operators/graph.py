"""Graph building and degree statistics from parsed adjacency rows.

Input is ``(line_id, src, neighbors)`` as produced by
``tallyrank.sources.valid_adjacency``. Node sets come straight from the ids on the
lines. What tells different links apart is derived from one aggregation,
``line_pairs``: ``(src, dst, n)`` counts of each directed pair, plus one row
``(src, null, lines)`` per source marking that it has a line. Degrees are then
aggregated over that table, so the lines are scanned and parsed once, a hub
with a huge in-degree costs one partial row per task (map-side aggregation),
and no join is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.session import parallelism, stored

# Lines whose links one task counts in memory.
LINES_PER_PART = 25_000
# Lines whose nodes one task counts in memory.
NODE_LINES_PER_PART = 75_000
# Largest number of sources with several lines that ``graph_summary`` broadcasts.
REPEATED_SOURCES = 1_000_000


def _zero():
    return F.lit(0).cast("bigint")


def _parts(spark: SparkSession, n_lines: int) -> int:
    """Partitions for the links of ``n_lines`` lines: with more lines come more, not larger ones."""
    return max(parallelism(spark), math.ceil(n_lines / LINES_PER_PART))


def edges(adjacency: DataFrame) -> DataFrame:
    """``(line_id, pos, src, dst, w)``: one unit-weight edge per neighbour occurrence.

    ``pos`` is the 1-based position after the source. Repeats and self-links
    are kept. A narrow explode; no shuffle. (The outer explode keeps Spark
    from re-deriving the neighbour array in an inferred pre-filter.)
    """
    exploded = adjacency.select("line_id", "src", F.posexplode_outer("neighbors").alias("pos0", "dst"))
    return exploded.where(F.col("dst").isNotNull()).select(
        "line_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "src",
        "dst",
        F.lit(1.0).alias("w"),
    )


def line_pairs(adjacency: DataFrame, n_lines: int = 0) -> DataFrame:
    """``(src, dst, n)``: occurrences of each pair; ``dst`` null counts the lines of ``src``.

    ``n_lines``, about how many lines there are, keeps the pairs that one task counts few.
    """
    marked = F.concat(F.col("neighbors"), F.array(F.lit(None).cast("bigint")))
    exploded = adjacency.select("src", F.explode(marked).alias("dst"))
    # Pairs seldom repeat, so they are counted after the shuffle only.
    return exploded.repartition(_parts(adjacency.sparkSession, n_lines), "src", "dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def edge_multiset(adjacency: DataFrame, n_lines: int = 0) -> DataFrame:
    """``(src, dst, n_links)``: each different directed pair once, with its occurrences."""
    pairs = line_pairs(adjacency, n_lines)
    return pairs.where(F.col("dst").isNotNull()).select("src", "dst", F.col("n").alias("n_links"))


def _node_rows(adjacency: DataFrame, n_lines: int = 0) -> DataFrame:
    """``(node_id, has_line, out_links, distinct_out, in_links, distinct_in)`` partial rows.

    Each pair row yields one row for its source and one for its destination
    (none for the line marker), in a single pass over the pair table.
    """
    pairs = line_pairs(adjacency, n_lines)
    is_edge = F.col("dst").isNotNull()
    one, zero = F.lit(1).cast("bigint"), _zero()
    source_side = F.struct(
        F.col("src").alias("node_id"),
        F.lit(True).alias("has_line"),
        F.when(is_edge, F.col("n")).otherwise(zero).alias("out_links"),
        F.when(is_edge, one).otherwise(zero).alias("distinct_out"),
        zero.alias("in_links"),
        zero.alias("distinct_in"),
    )
    dest_side = F.struct(
        F.col("dst").alias("node_id"),
        F.lit(False).alias("has_line"),
        zero.alias("out_links"),
        zero.alias("distinct_out"),
        F.col("n").alias("in_links"),
        one.alias("distinct_in"),
    )
    ends = pairs.select(F.explode(F.array(source_side, dest_side)).alias("e")).select("e.*")
    return ends.where(F.col("node_id").isNotNull())


def node_degrees(adjacency: DataFrame, n_lines: int = 0) -> DataFrame:
    """``(node_id, has_line, out_links, distinct_out, in_links, distinct_in)`` for every node."""
    return (
        _node_rows(adjacency, n_lines)
        .groupBy("node_id")
        .agg(
            F.bool_or("has_line").alias("has_line"),
            F.sum("out_links").alias("out_links"),
            F.sum("distinct_out").alias("distinct_out"),
            F.sum("in_links").alias("in_links"),
            F.sum("distinct_in").alias("distinct_in"),
        )
    )


def _ends(adjacency: DataFrame) -> DataFrame:
    """``(node_id, is_source, links)``: the source of each line with its number of links, then each neighbour."""
    ids = F.concat(F.array("src"), "neighbors")
    ends = adjacency.select(F.size("neighbors").alias("links"), F.posexplode(ids).alias("pos", "node_id"))
    return ends.select("node_id", (F.col("pos") == 0).alias("is_source"), "links")


def graph_nodes(adjacency: DataFrame) -> DataFrame:
    """``(node_id, has_line, has_out_links)`` for every id seen as a source or destination."""
    linking = F.col("is_source") & (F.col("links") > 0)
    return _ends(adjacency).groupBy("node_id").agg(F.bool_or("is_source").alias("has_line"), F.bool_or(linking).alias("has_out_links"))


def node_ids(adjacency: DataFrame) -> DataFrame:
    """``(node_id)``: the node set N, every id seen as a source or destination."""
    return adjacency.select(F.explode(F.concat(F.array("src"), "neighbors")).alias("node_id")).distinct()


def node_count(adjacency: DataFrame) -> DataFrame:
    """``(n_domain, n_seen)``: 1 + the largest id, and the number of different ids (0, 0 if empty)."""
    ids = node_ids(adjacency)
    return ids.agg(
        F.coalesce(F.max("node_id") + 1, _zero()).alias("n_domain"),
        F.count(F.lit(1)).alias("n_seen"),
    )


def out_degree(adjacency: DataFrame, n_lines: int = 0) -> DataFrame:
    """``(node_id, out_links, distinct_out)`` for every node; 0 for nodes without out-edges."""
    return node_degrees(adjacency, n_lines).select("node_id", "out_links", "distinct_out")


def in_degree(adjacency: DataFrame, n_lines: int = 0) -> DataFrame:
    """``(node_id, in_links, distinct_in)`` for every node; 0 when nothing links to it."""
    return node_degrees(adjacency, n_lines).select("node_id", "in_links", "distinct_in")


def dangling_nodes(adjacency: DataFrame) -> DataFrame:
    """``(node_id, in_links)`` for nodes that are the source of no edge."""
    linking = F.col("is_source") & (F.col("links") > 0)
    nodes = _ends(adjacency).groupBy("node_id").agg(F.count_if(~F.col("is_source")).alias("in_links"), F.bool_or(linking).alias("links_on"))
    return nodes.where(~F.col("links_on")).select("node_id", "in_links")


def shard_summary(parsed_lines: DataFrame, shard_col: str = "shard") -> DataFrame:
    """Per shard: all lines, blank, invalid and valid lines, and edge occurrences.

    One aggregation over the parsed lines (a shard holding a third of all
    lines only contributes one partial row per task).
    """
    status = F.col("status")
    return parsed_lines.groupBy(shard_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(status == "blank").alias("n_empty"),
        F.count_if(status == "invalid").alias("n_invalid"),
        F.count_if(status == "valid").alias("n_valid"),
        F.coalesce(F.sum(F.when(status == "valid", F.size("neighbors"))), F.lit(0)).cast("bigint").alias("n_edges"),
    )


def graph_summary(parsed_lines: DataFrame, n_lines: int = 0) -> DataFrame:
    """Sizes and defects of the graph in one row.

    ``parsed_lines`` is the output of ``tallyrank.sources.parse_adjacency``.
    1. One aggregation by node gives everything but the different links of sources with
       several lines: those of a single line are told apart within the line.
    2. Links are shuffled for the other sources only, or for all of them where more than
       ``REPEATED_SOURCES`` have several lines.
    """
    lines = parsed_lines
    # A task holds all nodes of its lines in memory, so large splits are dealt out.
    if n_lines > NODE_LINES_PER_PART * parsed_lines.select("status").rdd.getNumPartitions():
        lines = parsed_lines.repartition(max(parallelism(parsed_lines.sparkSession), math.ceil(n_lines / NODE_LINES_PER_PART)), "line_id")
    nodes = stored(_node_lines(lines), "node_lines")
    repeated = nodes.where(F.col("node_id").isNotNull() & (F.col("lines") > 1))
    n_repeated, their_lines = repeated.agg(F.count(F.lit(1)), F.sum("lines")).first()
    adjacency = parsed_lines.where(F.col("status") == "valid").select("src", "neighbors")
    told_apart = F.col("lines") == 1
    if n_repeated <= REPEATED_SOURCES:
        sources = repeated.select(F.col("node_id").alias("src"))
        pairs = edge_multiset(adjacency.join(F.broadcast(sources), "src", "left_semi"), their_lines or 0)
    else:
        told_apart = F.lit(False)
        pairs = edge_multiset(adjacency, n_lines)
    is_node = F.col("node_id").isNotNull()

    def total(c):
        return F.coalesce(F.sum(c), _zero())

    totals = nodes.agg(
        total("lines").alias("n_lines"),
        total("empty").alias("n_empty"),
        total("invalid").alias("n_invalid"),
        total("links").alias("n_edges"),
        total(F.when(told_apart, F.col("distinct_links"))).alias("told_apart"),
        total("self_links").alias("n_self_links"),
        F.count_if(is_node).alias("n_nodes"),
        F.count_if(is_node & (F.col("links") > 0)).alias("n_with_out_links"),
    )
    return totals.crossJoin(pairs.agg(F.count(F.lit(1)).alias("others"))).select(
        "n_lines", "n_empty", "n_invalid", "n_edges", (F.col("told_apart") + F.col("others")).alias("n_distinct_edges"),
        "n_self_links", "n_nodes", "n_with_out_links",
    )


def _node_lines(parsed_lines: DataFrame) -> DataFrame:
    """``(node_id, lines, empty, invalid, links, distinct_links, self_links)``: sums over the lines of each node.

    A node that is only linked to has 0 everywhere; ``node_id`` is null for lines that are not valid.
    ``distinct_links`` are those of each line by itself.
    """
    valid = F.col("status") == "valid"
    ids = F.when(valid, F.concat(F.array("src"), "neighbors")).otherwise(F.array(F.lit(None).cast("bigint")))
    n_links = F.size("neighbors")
    # These are computed before the lines are taken apart, so once for each line.
    lines = parsed_lines.select(
        "status",
        F.when(valid, n_links).otherwise(0).alias("links"),
        F.when(valid, F.size(F.array_distinct("neighbors"))).otherwise(0).alias("distinct_links"),
        F.when(valid, n_links - F.size(F.array_remove("neighbors", F.col("src")))).otherwise(0).alias("self_links"),
        ids.alias("ids"),
    )
    ends = lines.select("status", "links", "distinct_links", "self_links", F.posexplode_outer("ids").alias("pos", "node_id"))
    is_line = F.col("pos") == 0
    return ends.groupBy("node_id").agg(
        F.count_if(is_line).alias("lines"),
        F.count_if(is_line & (F.col("status") == "blank")).alias("empty"),
        F.count_if(is_line & (F.col("status") == "invalid")).alias("invalid"),
        *[F.sum(F.when(is_line, F.col(c)).otherwise(0)).alias(c) for c in ("links", "distinct_links", "self_links")],
    )
