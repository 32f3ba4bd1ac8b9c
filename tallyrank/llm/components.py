"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.session import cut_lineage


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; root is the smallest node reachable.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then link its smaller neighbours to it.
    Paths halve in every round, so long chains need few rounds. A node with many
    neighbours costs partial aggregates and a join that Spark can split, never
    one large group. Each round is checkpointed. Self-loops, repeated edges and
    nulls are ignored; an empty edge table gives an empty result.
    """
    links = cut_lineage(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _signature(links)
    for _ in range(max_rounds):
        links = cut_lineage(_small_star(_large_star(links)))
        previous, state = state, _signature(links)
        if state == previous:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
    raise RuntimeError(f"no stable components after {max_rounds} rounds")


def _signature(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    near = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.union(least.select("a", "m")).distinct()
