"""Eigenvector centrality of a directed link graph by power iteration.

A node collects the scores of the nodes it links to::

    r0 = start                       (uniform 1/|N| or a supplied vector)
    y[i] = Σ over edges i→j of w·r[j]
    r = y / sqrt(Σ y²)   (norm="l2")   or   y / Σ y²   (norm="sumsq")

with no damping and no convergence test: the caller gives the number of
rounds. A vector whose norm is 0 becomes all zeros.

Execution plan per round (no vector ever reaches the driver, only the norm
and the winner, two scalars):

* the lines are parsed and aggregated once; the edge table ``(src, dst, w)``
  (repeated links merged into a weight) is persisted with the partitioning
  of the chosen strategy – its lineage is short and fixed, and a persisted
  table keeps its partitioning, which a checkpoint under adaptive execution
  does not;
* ``broadcast`` strategy, when the node count is at most
  ``broadcast_limit`` (checked with a count; session setting
  ``spark.tallyrank.ranking.broadcastNodes``): the score vector is broadcast
  and the edge table is partitioned by ``src``, so the join is map-side and
  the sum per source needs no shuffle at all;
* ``shuffle`` strategy otherwise: the edges are partitioned once by
  ``(dst, salt)``, where hub destinations (hot keys) get one of several salts;
  each round shuffles only the score vector (copied once per salt for hubs)
  to meet them, then a partially aggregated sum by ``src``;
* each round's vector is checkpointed, which cuts the plan so it does not
  grow with the number of rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph import line_pairs
from tallyrank.operators.linalg import densify
from tallyrank.operators.skew import DEFAULT_SALTS, hot_keys, salt_keyed_side, salt_large_side
from tallyrank.session import cut_lineage, int_setting, keep_partitioned, parallelism, stored

# Scores within this relative distance of the best count as tied (lowest id wins).
TIE_TOLERANCE = 1e-9
# Largest node count whose score vector is broadcast to every task
# (session setting ``spark.tallyrank.ranking.broadcastNodes`` overrides it).
DEFAULT_BROADCAST_LIMIT = 2_000_000
BROADCAST_SETTING = "spark.tallyrank.ranking.broadcastNodes"
# Links that one task of a round multiplies and sums, when vectors are too large to broadcast.
LINKS_PER_PART = 5_000_000


@dataclass
class RankingGraph:
    """Edges and nodes prepared once and reused by every round."""

    edges: DataFrame  # (src, dst, w), persisted with its partitioning
    nodes: DataFrame  # (node_id), checkpointed
    n_nodes: int
    strategy: str  # "broadcast" or "shuffle"
    hot: DataFrame | None = None  # hot destination keys for the shuffle strategy
    n_salts: int = DEFAULT_SALTS
    n_partitions: int = 0  # partitions of the edges (shuffle strategy)


def prepare_graph(
    adjacency: DataFrame,
    dedupe: bool = False,
    nodes: DataFrame | None = None,
    strategy: str = "auto",
    broadcast_limit: int | None = None,
    hot_min_rows: int = 100_000,
    n_salts: int = DEFAULT_SALTS,
    n_lines: int = 0,
    turned: bool = False,
) -> RankingGraph:
    """Build the weighted edge table and node set from ``(src, neighbors)`` rows.

    ``dedupe=False`` counts a repeated link each time (weight = occurrences);
    ``dedupe=True`` counts it once. ``nodes`` defaults to every id seen.
    ``n_lines`` is about the number of rows, see ``line_pairs``. ``turned`` turns all
    links round, so that scores flow from a page to those it links to.
    """
    # Parse and aggregate the lines once; edges and nodes both come from this table.
    pairs = stored(line_pairs(adjacency, n_lines), "links")
    links = pairs.where(F.col("dst").isNotNull())
    weight = F.lit(1.0) if dedupe else F.col("n").cast("double")
    source, dest = ("dst", "src") if turned else ("src", "dst")
    weighted = links.select(F.col(source).alias("src"), F.col(dest).alias("dst"), weight.alias("w"))
    if nodes is None:
        ends = pairs.select(F.explode(F.array("src", "dst")).alias("node_id"))
        node_set = cut_lineage(ends.where(F.col("node_id").isNotNull()).distinct())
    else:
        node_set = cut_lineage(nodes.select("node_id"))
    n_nodes = node_set.count()
    if broadcast_limit is None:
        broadcast_limit = int_setting(node_set.sparkSession, BROADCAST_SETTING, DEFAULT_BROADCAST_LIMIT)
    if strategy == "auto":
        strategy = "broadcast" if n_nodes <= broadcast_limit else "shuffle"
    if strategy == "broadcast":
        spread = weighted.repartition(parallelism(adjacency.sparkSession), "src")
        return RankingGraph(keep_partitioned(spread), node_set, n_nodes, strategy)
    if strategy != "shuffle":
        raise ValueError(f"unknown strategy {strategy!r}")
    return _shuffle_graph(weighted, node_set, n_nodes, hot_min_rows, n_salts)


def prepare_graph_from_edges(
    edges: DataFrame,
    nodes: DataFrame,
    dedupe: bool = False,
    strategy: str = "auto",
    broadcast_limit: int | None = None,
    hot_min_rows: int = 100_000,
    n_salts: int = DEFAULT_SALTS,
) -> RankingGraph:
    """Like ``prepare_graph`` for an edge list ``(src, dst)`` and a node table ``(node_id)``.

    Edges with an endpoint outside ``nodes`` are ignored.
    """
    node_set = nodes.select("node_id").distinct()
    inside = edges.join(node_set.withColumnRenamed("node_id", "src"), "src", "left_semi").join(
        node_set.withColumnRenamed("node_id", "dst"), "dst", "left_semi"
    )
    pairs = inside.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_links"))
    weight = F.lit(1.0) if dedupe else F.col("n_links").cast("double")
    weighted = stored(pairs.select("src", "dst", weight.alias("w")), "links")
    node_set = cut_lineage(node_set)
    n_nodes = node_set.count()
    if broadcast_limit is None:
        broadcast_limit = int_setting(node_set.sparkSession, BROADCAST_SETTING, DEFAULT_BROADCAST_LIMIT)
    if strategy == "auto":
        strategy = "broadcast" if n_nodes <= broadcast_limit else "shuffle"
    if strategy == "broadcast":
        spread = weighted.repartition(parallelism(edges.sparkSession), "src")
        return RankingGraph(keep_partitioned(spread), node_set, n_nodes, strategy)
    if strategy != "shuffle":
        raise ValueError(f"unknown strategy {strategy!r}")
    return _shuffle_graph(weighted, node_set, n_nodes, hot_min_rows, n_salts)


def _shuffle_graph(weighted: DataFrame, node_set: DataFrame, n_nodes: int, hot_min_rows: int, n_salts: int) -> RankingGraph:
    """Edges tagged with a salt for hub destinations and partitioned by ``(dst, _salt)`` once.

    Each round then shuffles only the score vector to meet the edges, which stay sorted for that join.
    """
    total = weighted.count()
    hot = cut_lineage(hot_keys(weighted, "dst", hot_min_rows, total=total))
    salted = salt_large_side(weighted, "dst", "src", hot, n_salts)
    partitions = max(parallelism(weighted.sparkSession), -(-total // LINKS_PER_PART))
    placed = keep_partitioned(salted.repartition(partitions, "dst", "_salt").sortWithinPartitions("dst", "_salt"))
    return RankingGraph(placed, node_set, n_nodes, "shuffle", hot, n_salts, partitions)


def uniform_start(graph: RankingGraph) -> DataFrame:
    """``(node_id, v)`` with ``v = 1/|N|`` for every node."""
    value = 1.0 / graph.n_nodes if graph.n_nodes else 0.0
    return graph.nodes.select("node_id", F.lit(value).alias("v"))


def multiply(graph: RankingGraph, vec: DataFrame) -> DataFrame:
    """``(node_id, y)``: ``y[i] = Σ_{i→j} w·vec[j]`` for every source reaching an entry."""
    vec = vec.select("node_id", "v")
    if graph.strategy == "broadcast":
        joined = graph.edges.join(F.broadcast(vec), graph.edges["dst"] == vec["node_id"], "inner")
    else:
        keyed = salt_keyed_side(vec, "node_id", graph.hot, graph.n_salts)
        keyed = keyed.repartition(graph.n_partitions, "node_id", "_salt")
        joined = graph.edges.join(
            keyed, (graph.edges["dst"] == keyed["node_id"]) & (graph.edges["_salt"] == keyed["_salt"]), "inner"
        )
    return joined.groupBy(F.col("src").alias("node_id")).agg(F.sum(F.col("w") * F.col("v")).alias("y"))


@dataclass
class RoundResult:
    round: int
    vector: DataFrame  # (node_id, v); nodes without a row score 0
    winner: int | None
    score: float


def _winner(graph: RankingGraph, vec: DataFrame, n_rows: int, best: float | None) -> tuple[int | None, float]:
    """Highest-scoring node of a sparse vector; scores within ``TIE_TOLERANCE`` tie, lowest id wins.

    ``best`` is the largest value of ``vec`` (None when it is empty).
    """
    if best is None or (best <= 0.0 and n_rows < graph.n_nodes):
        # Nodes without a row score 0 and may be (among) the best.
        vec = densify(graph.nodes, vec)
        best = vec.agg(F.max("v").alias("m")).first()["m"]
        if best is None:
            return None, 0.0
    threshold = best - TIE_TOLERANCE * abs(best)
    row = vec.where(F.col("v") >= F.lit(threshold)).agg(F.min_by(F.struct("node_id", "v"), "node_id").alias("w")).first()
    return row["w"]["node_id"], row["w"]["v"]


def power_iteration(
    graph: RankingGraph,
    rounds: int,
    start: DataFrame | None = None,
    norm: str = "l2",
    track_winners: bool | str = False,
) -> list[RoundResult]:
    """Run ``rounds`` rounds; returns one result per round.

    ``track_winners``: ``True`` finds the winner of every round, ``"last"``
    only that of the final round, ``False`` none.

    Per round: one job computes and checkpoints the product, one aggregation
    gives the norm, row count and largest value, and (for winners) one more
    finds the lowest id within the tie tolerance of the best. The stored edges are
    released at the end; another run on the same graph computes them again.
    """
    if norm not in ("l2", "sumsq"):
        raise ValueError(f"unknown norm {norm!r}")
    vec = uniform_start(graph) if start is None else start.select("node_id", "v")
    results: list[RoundResult] = []
    for k in range(1, rounds + 1):
        y = cut_lineage(multiply(graph, vec))
        stats = y.agg(
            F.sum(F.col("y") * F.col("y")).alias("ss"), F.count(F.lit(1)).alias("n"), F.max("y").alias("m")
        ).first()
        sum_sq = stats["ss"] or 0.0
        divisor = math.sqrt(sum_sq) if norm == "l2" else sum_sq
        if divisor == 0.0:
            vec = y.select("node_id", F.lit(0.0).alias("v")).limit(0)
            n_rows, best = 0, None
        else:
            vec = y.select("node_id", (F.col("y") / F.lit(divisor)).alias("v"))
            n_rows, best = stats["n"], stats["m"] / divisor
        winner, score = (None, 0.0)
        if track_winners is True or (track_winners == "last" and k == rounds):
            winner, score = _winner(graph, vec, n_rows, best)
        results.append(RoundResult(k, vec, winner, score))
    graph.edges.unpersist()
    return results


@dataclass
class Change:
    """What a round did: its winner, how far the scores moved, and how much longer the vector got before scaling."""

    round: int
    winner: int | None
    change: float
    growth: float


def convergence(graph: RankingGraph, rounds: int, start: DataFrame | None = None) -> tuple[DataFrame, list[Change]]:
    """The vector ``(node_id, v)`` after ``rounds`` Euclidean rounds, and a ``Change`` for each.

    Scores have settled when ``change``, the Euclidean distance between the vectors before and
    after, is near 0; ``growth`` then is the matrix's leading eigenvalue. ``start`` may be the
    scores of an earlier run, to go on where it stopped; nodes that it lacks start at 0.
    """
    vec = uniform_start(graph) if start is None else start.select("node_id", "v").join(graph.nodes, "node_id", "left_semi")
    vec = stored(vec, "convergence")
    length = math.sqrt(vec.agg(F.sum(F.col("v") * F.col("v"))).first()[0] or 0.0)
    changes: list[Change] = []
    for k in range(1, rounds + 1):
        y = stored(multiply(graph, vec), "convergence")
        stats = y.agg(F.sum(F.col("y") * F.col("y")), F.count("*"), F.max("y")).first()
        norm = math.sqrt(stats[0] or 0.0)
        scaled = y.select("node_id", (F.col("y") / norm).alias("v")) if norm else y.select("node_id", F.lit(0.0).alias("v")).limit(0)
        both = scaled.join(vec.withColumnRenamed("v", "before"), "node_id", "full")
        step = F.coalesce("v", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))
        moved = math.sqrt(both.agg(F.sum(step * step)).first()[0] or 0.0)
        winner, _ = _winner(graph, scaled, stats[1] if norm else 0, stats[2] / norm if norm else None)
        changes.append(Change(k, winner, moved, norm / length if length else 0.0))
        vec, length = scaled, 1.0 if norm else 0.0
    graph.edges.unpersist()
    return vec, changes


def final_vector(graph: RankingGraph, results: list[RoundResult], start: DataFrame | None) -> DataFrame:
    """The vector after the last round; without any round, the start vector."""
    if results:
        return results[-1].vector
    return uniform_start(graph) if start is None else start.select("node_id", "v")


def scores(graph: RankingGraph, vec: DataFrame) -> DataFrame:
    """``(node_id, score)`` for every node of the graph; 0 where the vector has no row."""
    return graph.nodes.join(vec, "node_id", "left").select("node_id", F.coalesce("v", F.lit(0.0)).alias("score"))


def eigenvector_centrality(
    graph: RankingGraph, rounds: int = 6, start: DataFrame | None = None, norm: str = "l2"
) -> DataFrame:
    """``(node_id, score)`` after ``rounds`` rounds, for every node."""
    results = power_iteration(graph, rounds, start, norm)
    return scores(graph, final_vector(graph, results, start))


def winners_by_round(
    graph: RankingGraph, rounds: int = 6, start: DataFrame | None = None, norm: str = "l2"
) -> DataFrame:
    """``(round, node_id, score)``: the winner after each of rounds 1..``rounds``."""
    results = power_iteration(graph, rounds, start, norm, track_winners=True)
    spark = graph.nodes.sparkSession
    rows = [(r.round, r.winner, float(r.score)) for r in results]
    return spark.createDataFrame(rows, "round int, node_id bigint, score double")


def most_important_node(
    graph: RankingGraph, rounds: int = 6, start: DataFrame | None = None, norm: str = "l2"
) -> DataFrame:
    """``(node_id, score)``: the winner after ``rounds`` rounds (one row)."""
    results = power_iteration(graph, rounds, start, norm, track_winners="last")
    if results:
        winner, score = results[-1].winner, results[-1].score
    else:
        winner, score = _winner(graph, scores(graph, final_vector(graph, results, start)).withColumnRenamed("score", "v"), 0, None)
    spark = graph.nodes.sparkSession
    return spark.createDataFrame([(winner, float(score))], "node_id bigint, score double")


def top_k(graph: RankingGraph, vec: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, node_id, score)`` for the ``k`` best nodes.

    Each rank goes to the lowest id among the nodes left whose score is within
    ``TIE_TOLERANCE`` (relative) of the highest score left. That highest score is
    always among the ``k`` highest of all, the only scores the driver holds.
    """
    dense = cut_lineage(scores(graph, vec))
    highest = dense.orderBy(F.desc("score")).limit(k).collect()
    ranked: list[tuple[int, int, float]] = []
    for rank in range(1, len(highest) + 1):
        taken = [node for _, node, _ in ranked]
        best = next(row["score"] for row in highest if row["node_id"] not in taken)
        tied = dense.where((F.col("score") >= best - TIE_TOLERANCE * abs(best)) & ~F.col("node_id").isin(taken))
        row = tied.agg(F.min(F.struct("node_id", "score")).alias("w")).first()["w"]
        ranked.append((rank, row["node_id"], row["score"]))
    return dense.sparkSession.createDataFrame(ranked, "rank int, node_id bigint, score double")


def pagerank(graph: RankingGraph, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """``(node_id, score)``: PageRank of every node; scores sum to 1.

    ``graph`` has all links turned round (see ``prepare_graph``), so that a round is the
    same product as in the other rankings. Each round divides a node's score among its
    links, repeated ones included, and what nodes without links hold among all nodes.
    """
    links = graph.edges.groupBy(F.col("dst").alias("node_id")).agg(F.sum("w").alias("links"))
    links = stored(graph.nodes.join(links, "node_id", "left"), "pagerank")
    share = 1.0 / max(graph.n_nodes, 1)
    ranks = links.withColumn("v", F.lit(share))
    for _ in range(rounds):
        unlinked = ranks.where(F.col("links").isNull()).agg(F.sum("v")).first()[0] or 0.0
        given = multiply(graph, ranks.where(F.col("links").isNotNull()).select("node_id", (F.col("v") / F.col("links")).alias("v")))
        received = F.coalesce("y", F.lit(0.0)) + F.lit(unlinked * share)
        new = links.join(given, "node_id", "left").select("node_id", "links", (F.lit((1 - damping) * share) + F.lit(damping) * received).alias("v"))
        ranks = stored(new, "pagerank")
    graph.edges.unpersist()
    return ranks.select("node_id", F.col("v").alias("score"))
