"""Ranking jobs: eigenvector centrality of the link graph and its winners.

Six rounds by default, from the uniform vector or from the ``start`` vector of
``vector_entries``. Titles come from ``node_titles`` (``node_id, title``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import centrality
from tallyrank.plans.link_graph import adjacency, entries, line_count, load_adjacency
from tallyrank.session import output_target, scratch_path
from tallyrank.sources.adjacency import read_adjacency_text, valid_adjacency
from tallyrank.sources.sinks import replace_output, write_key_values, write_lines
from tallyrank.sources.tables import read_table
from tallyrank.sources.vectors import read_vector_text, vector

ROUNDS = 6
TOP_K = 10
PAGERANK_ROUNDS = 20
SETTLING_ROUNDS = 12


def _graph(spark: SparkSession, data_dir: str, dedupe: bool = False) -> centrality.RankingGraph:
    return centrality.prepare_graph(adjacency(spark, data_dir), dedupe=dedupe, n_lines=line_count(spark, data_dir))


def with_titles(spark: SparkSession, data_dir: str, rows: DataFrame, ids: list[int]) -> DataFrame:
    """Attach ``title`` from ``node_titles`` to a small set of rows (``ids`` are their nodes).

    The id list is pushed into the Parquet scan as an ``IN`` filter, so only
    the matching row groups of the title table are read.
    """
    titles = read_table(spark, data_dir, "node_titles").select("node_id", "title")
    wanted = [i for i in ids if i is not None]
    titles = titles.where(F.col("node_id").isin(wanted)) if wanted else titles.limit(0)
    return rows.join(titles, "node_id", "left")


def eigenvector_centrality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rounds: int = ROUNDS
) -> DataFrame:
    """Scores of every node after the Euclidean rounds from the ``start`` vector; written as ``id<TAB>score``."""
    graph = _graph(spark, data_dir)
    start = vector(entries(spark, data_dir), "start")
    result = centrality.eigenvector_centrality(graph, rounds, start=start, norm="l2")
    out, mode = output_target(spark, output_dir, "centrality")
    write_key_values(result, out, "node_id", "score", mode=mode)
    return spark.read.csv(out, sep="\t", schema="node_id bigint, score double")


def most_important_node_from_start(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    graph = _graph(spark, data_dir)
    start = vector(entries(spark, data_dir), "start")
    return centrality.most_important_node(graph, rounds, start=start)


def eigenvector_centrality_sumsq(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    return centrality.eigenvector_centrality(_graph(spark, data_dir), rounds, norm="sumsq")


def eigenvector_centrality_dedup(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    return centrality.eigenvector_centrality(_graph(spark, data_dir, dedupe=True), rounds)


def top_node_by_iteration(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    return centrality.winners_by_round(_graph(spark, data_dir), rounds)


def most_important_node(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    return centrality.most_important_node(_graph(spark, data_dir), rounds)


def label_top_node(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    winner = most_important_node(spark, data_dir, rounds)
    ids = [r["node_id"] for r in winner.collect()]  # one row
    return with_titles(spark, data_dir, winner, ids).select("node_id", "score", "title")


def centrality_top_k(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    graph = _graph(spark, data_dir)
    final = centrality.final_vector(graph, centrality.power_iteration(graph, rounds), None)
    top = centrality.top_k(graph, final, TOP_K)
    ids = [r["node_id"] for r in top.collect()]  # at most TOP_K rows
    return with_titles(spark, data_dir, top, ids).select("rank", "node_id", "score", "title").orderBy("rank")


def ranking_convergence(
    spark: SparkSession, shards: str | Sequence[str], scores_dir: str | None = None, start: str | None = None, rounds: int = SETTLING_ROUNDS
) -> DataFrame:
    """``(round, node_id, change, growth)`` of a ranking of link shards given as text files: winners, and whether scores settle.

    The last scores are written to ``scores_dir`` as ``id<TAB>score`` lines, in place of an
    earlier run's. ``start`` names such a folder to start from, also the same one.
    """
    lines = read_adjacency_text(spark, shards)
    begin = read_vector_text(spark, start) if start else None
    graph = centrality.prepare_graph(valid_adjacency(lines, keep=()), n_lines=lines.count())
    last, changes = centrality.convergence(graph, rounds, begin)
    scores = centrality.scores(graph, last)
    replace_output(spark, scores_dir or scratch_path(spark, "ranking_scores"), lambda path: write_key_values(scores, path, "node_id", "score"))
    rows = [(c.round, c.winner, c.change, c.growth) for c in changes]
    return spark.createDataFrame(rows, "round int, node_id bigint, change double, growth double")


def pagerank(spark: SparkSession, data_dir: str, rounds: int = PAGERANK_ROUNDS) -> DataFrame:
    """PageRank of every node, where pages without links don't lose the score they hold."""
    graph = centrality.prepare_graph(adjacency(spark, data_dir), n_lines=line_count(spark, data_dir), turned=True)
    return centrality.pagerank(graph, rounds)


def most_important_node_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rounds: int = ROUNDS
) -> DataFrame:
    """The whole ranking job.

    Loads the shards once (quarantining bad lines), keeps the parsed edges for
    all rounds, ranks every round and writes one text line per round:
    ``round<TAB>node_id<TAB>title``.
    """
    out = output_dir or scratch_path(spark, "ranking_report")
    adj = load_adjacency(spark, data_dir, f"{out}/adjacency")
    graph = centrality.prepare_graph(adj)
    winners = centrality.winners_by_round(graph, rounds)
    ids = [r["node_id"] for r in winners.collect()]  # one row per round
    report = with_titles(spark, data_dir, winners, ids).select("round", "node_id", "score", "title").orderBy("round")
    line = F.concat_ws("\t", F.col("round").cast("string"), F.col("node_id").cast("string"), F.coalesce("title", F.lit("")))
    write_lines(report.coalesce(1), f"{out}/winners", line, mode="errorifexists")
    return report


def _ranking_sql(start: str, norm: str, weight: str, final: str, rounds: int = ROUNDS) -> str:
    """Reference SQL (DuckDB dialect) with the rounds unrolled as materialised CTEs.

    ``r<k>`` is the dense score vector after round ``k``; ``win<k>`` its winner.
    """
    from tallyrank.plans.link_graph import LINK_EDGES_SQL

    divisor = {"l2": "sqrt(s.ss)", "sumsq": "s.ss"}[norm]
    starts = {
        "uniform": "SELECT node_id, 1.0 / (SELECT count(*) FROM nodes) AS v FROM nodes",
        "start": "SELECT n.node_id, coalesce(e.v, 0.0) AS v FROM nodes n "
        "LEFT JOIN entries e ON e.node_id = n.node_id AND e.vector_name = 'start'",
    }
    ctes = [f"w AS (SELECT src, dst, {weight} AS w FROM pairs)", f"r0 AS MATERIALIZED ({starts[start]})"]
    for k in range(1, rounds + 1):
        ctes.append(
            f"y{k} AS MATERIALIZED (SELECT w.src AS node_id, sum(w.w * r.v) AS y "
            f"FROM w JOIN r{k - 1} r ON w.dst = r.node_id GROUP BY w.src)"
        )
        ctes.append(f"s{k} AS MATERIALIZED (SELECT coalesce(sum(y * y), 0.0) AS ss FROM y{k})")
        ctes.append(
            f"r{k} AS MATERIALIZED (SELECT n.node_id, CASE WHEN s.ss = 0 THEN 0.0 "
            f"ELSE coalesce(y.y, 0.0) / {divisor} END AS v FROM nodes n CROSS JOIN s{k} s "
            f"LEFT JOIN y{k} y ON y.node_id = n.node_id)"
        )
        ctes.append(
            f"win{k} AS (SELECT {k} AS round, r.node_id, r.v AS score FROM r{k} r WHERE r.node_id = ("
            f"SELECT min(node_id) FROM r{k} WHERE v >= (SELECT max(v) - 1e-9 * abs(max(v)) FROM r{k})))"
        )
    winners = " UNION ALL ".join(f"SELECT * FROM win{k}" for k in range(1, rounds + 1))
    ctes.append(f"winners AS ({winners})")
    return LINK_EDGES_SQL.rstrip() + ",\n" + ",\n".join(ctes) + "\n" + final


EIGENVECTOR_CENTRALITY_SQL = _ranking_sql("start", "l2", "n_links::DOUBLE", "SELECT node_id, v AS score FROM r6")
MOST_IMPORTANT_NODE_FROM_START_SQL = _ranking_sql(
    "start", "l2", "n_links::DOUBLE", "SELECT node_id, score FROM winners WHERE round = 6"
)
EIGENVECTOR_CENTRALITY_SUMSQ_SQL = _ranking_sql("uniform", "sumsq", "n_links::DOUBLE", "SELECT node_id, v AS score FROM r6")
EIGENVECTOR_CENTRALITY_DEDUP_SQL = _ranking_sql("uniform", "l2", "1.0::DOUBLE", "SELECT node_id, v AS score FROM r6")
MOST_IMPORTANT_NODE_SQL = _ranking_sql(
    "uniform", "l2", "n_links::DOUBLE", "SELECT node_id, score FROM winners WHERE round = 6"
)
TOP_NODE_BY_ITERATION_SQL = _ranking_sql(
    "uniform", "l2", "n_links::DOUBLE", "SELECT CAST(round AS INTEGER) AS round, node_id, score FROM winners"
)
LABEL_TOP_NODE_SQL = _ranking_sql(
    "uniform", "l2", "n_links::DOUBLE",
    "SELECT w.node_id, w.score, t.title FROM winners w LEFT JOIN node_titles t ON t.node_id = w.node_id "
    "WHERE w.round = 6",
)
MOST_IMPORTANT_NODE_REPORT_SQL = _ranking_sql(
    "uniform", "l2", "n_links::DOUBLE",
    "SELECT CAST(w.round AS INTEGER) AS round, w.node_id, w.score, t.title "
    "FROM winners w LEFT JOIN node_titles t ON t.node_id = w.node_id",
)


def _pagerank_sql(rounds: int = PAGERANK_ROUNDS) -> str:
    """Reference SQL (DuckDB dialect) with the rounds unrolled as materialised CTEs."""
    from tallyrank.plans.link_graph import LINK_EDGES_SQL

    ctes = [
        "o AS MATERIALIZED (SELECT n.node_id, count(e.dst) AS links FROM nodes n LEFT JOIN edges e ON e.src = n.node_id GROUP BY n.node_id)",
        "r0 AS MATERIALIZED (SELECT node_id, links, 1.0::DOUBLE / (SELECT count(*) FROM nodes) AS v FROM o)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"r{k} AS MATERIALIZED (SELECT o.node_id, o.links, 0.15::DOUBLE / (SELECT count(*) FROM nodes) + 0.85::DOUBLE * (coalesce(g.y, 0) "
            f"+ (SELECT coalesce(sum(v), 0) FROM r{k - 1} WHERE links = 0) / (SELECT count(*) FROM nodes)) AS v FROM o LEFT JOIN "
            f"(SELECT p.dst, sum(p.n_links * r.v / r.links) AS y FROM pairs p JOIN r{k - 1} r ON r.node_id = p.src GROUP BY p.dst) g ON g.dst = o.node_id)"
        )
    return LINK_EDGES_SQL + ", " + ", ".join(ctes) + f" SELECT node_id, v AS score FROM r{rounds}"


PAGERANK_SQL = _pagerank_sql()
