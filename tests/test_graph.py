"""Adjacency parsing, graph statistics, sparse products and centrality on hand-built graphs."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyrank.operators import centrality, graph, linalg
from tallyrank.sources.adjacency import adjacency_quarantine, parse_adjacency, valid_adjacency


def lines_df(spark, lines):
    rows = [(i + 1, "shard-1", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, shard string, line string")


def adjacency(spark, text):
    return valid_adjacency(lines_df(spark, [part.strip() for part in text.split("/")]))


def vec(spark, pairs):
    return spark.createDataFrame(list(pairs), "node_id bigint, v double")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_parse_lines(spark):
    # Odd lines: separators, blank lines, bad tokens, overflow, a lone id.
    lines = ["1  2\t3 \r", "", "  \t", "4", "5 n/a", "6 -3", "7 4.0", "8 99999999999999999999",
             "9 0009223372036854775807", "10 ٣", "11 11 11"]
    df = lines_df(spark, lines)
    adj = {r["src"]: r["neighbors"] for r in valid_adjacency(df).collect()}
    assert adj == {1: [2, 3], 4: [], 9: [9223372036854775807], 11: [11, 11]}
    bad = sorted(r["line"] for r in adjacency_quarantine(df).collect())
    assert bad == sorted(["5 n/a", "6 -3", "7 4.0", "8 99999999999999999999", "10 ٣"])
    statuses = [r["status"] for r in parse_adjacency(df).orderBy("line_id").collect()]
    assert statuses.count("blank") == 2


def test_edges_keep_repeats_and_positions(spark):
    adj = adjacency(spark, "0 1 1 / 1 0 / 2 / 0 0")
    rows = sorted((r["src"], r["pos"], r["dst"]) for r in graph.edges(adj).collect())
    assert rows == [(0, 1, 0), (0, 1, 1), (0, 2, 1), (1, 1, 0)]
    multiset = {(r["src"], r["dst"]): r["n_links"] for r in graph.edge_multiset(adj).collect()}
    assert multiset == {(0, 1): 2, (1, 0): 1, (0, 0): 1}


def test_node_statistics(spark):
    adj = adjacency(spark, "0 1 1 / 1 0 / 2 / 0 5")
    nodes = {r["node_id"]: (r["has_line"], r["has_out_links"]) for r in graph.graph_nodes(adj).collect()}
    assert nodes == {0: (True, True), 1: (True, True), 2: (True, False), 5: (False, False)}
    count = graph.node_count(adj).first()
    assert (count["n_domain"], count["n_seen"]) == (6, 4)
    out = {r["node_id"]: (r["out_links"], r["distinct_out"]) for r in graph.out_degree(adj).collect()}
    assert out == {0: (3, 2), 1: (1, 1), 2: (0, 0), 5: (0, 0)}
    into = {r["node_id"]: (r["in_links"], r["distinct_in"]) for r in graph.in_degree(adj).collect()}
    assert into == {0: (1, 1), 1: (2, 1), 2: (0, 0), 5: (1, 1)}
    assert as_dict(graph.dangling_nodes(adj), "node_id", "in_links") == {2: 0, 5: 1}


def test_empty_graph(spark):
    adj = adjacency(spark, "")
    count = graph.node_count(adj).first()
    assert (count["n_domain"], count["n_seen"]) == (0, 0)


def test_products(spark):
    cells = linalg.distinct_cells(graph.edge_multiset(adjacency(spark, "0 1 1 / 1 0 / 2")))
    x = vec(spark, [(0, 1.0), (1, 2.0), (2, 4.0)])
    assert as_dict(linalg.matvec(cells, x, dense=True), "row_id", "value") == {0: 2.0, 1: 1.0, 2: 0.0}
    assert as_dict(linalg.matvec(cells, x), "row_id", "value") == {0: 2.0, 1: 1.0}
    cancel = linalg.distinct_cells(graph.edge_multiset(adjacency(spark, "0 1 2")))
    y = vec(spark, [(0, 0.0), (1, 1.0), (2, -1.0)])
    assert linalg.matvec(cancel, y, drop_zeros=True).count() == 0
    assert as_dict(linalg.matvec(cancel, y, dense=True), "row_id", "value") == {0: 0.0, 1: 0.0, 2: 0.0}
    only_one = vec(spark, [(1, 5.0)])
    assert as_dict(linalg.matvec(cancel, only_one), "row_id", "value") == {0: 5.0}


def test_two_hop_paths_match_dense_square(spark):
    text = "0 1 2 / 1 2 / 2 0 1 3 / 3 / 0 2"
    adj = adjacency(spark, text)
    cells = linalg.distinct_cells(graph.edge_multiset(adj))
    a = np.zeros((4, 4))
    for r in cells.collect():
        a[r["src"], r["dst"]] = 1
    sq = a @ a
    expected = {(i, j): int(sq[i, j]) for i in range(4) for j in range(4) if sq[i, j]}
    for strategy in ("salted", "plain"):
        got = linalg.two_hop_paths(cells, strategy=strategy, hot_min_rows=1)
        assert {(r["src"], r["dst"]): r["n_paths"] for r in got.collect()} == expected


def test_salted_join_equals_plain_join(spark):
    cells = spark.createDataFrame([(i, 0, 1.0) for i in range(50)] + [(i, i, 1.0) for i in range(50)], "src bigint, dst bigint, w double")
    x = vec(spark, [(i, float(i + 1)) for i in range(50)])
    plain = as_dict(linalg.matvec(cells, x), "row_id", "value")
    salted = as_dict(linalg.matvec(cells, x, strategy="salted"), "row_id", "value")
    assert plain == salted


def test_normalize_and_argmax(spark):
    vectors = spark.createDataFrame(
        [("a", 0, 3.0), ("a", 1, 4.0), ("z", 0, 0.0), ("z", 1, 0.0), ("t", 5, 2.0), ("t", 3, 2.0)],
        "vector_name string, node_id bigint, v double",
    )
    l2 = {(r["vector_name"], r["node_id"]): r["v"] for r in linalg.normalize(vectors, "l2").collect()}
    assert l2[("a", 0)] == pytest.approx(0.6) and l2[("a", 1)] == pytest.approx(0.8)
    assert l2[("z", 0)] == 0.0
    sumsq = {(r["vector_name"], r["node_id"]): r["v"] for r in linalg.normalize(vectors, "sumsq").collect()}
    assert sumsq[("a", 1)] == pytest.approx(4.0 / 25.0)
    best = {r["vector_name"]: r["node_id"] for r in linalg.vector_argmax(vectors).collect()}
    assert best == {"a": 1, "z": 0, "t": 3}


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_centrality_fixture_graph(spark, strategy):
    g = centrality.prepare_graph(adjacency(spark, "0 1 2 / 1 2 / 2 0 1 3 / 3"), strategy=strategy, hot_min_rows=1)
    start = vec(spark, [(i, 0.25) for i in range(4)])
    expected_l2 = [(0.534522, 0.267261, 0.801784), (0.685994, 0.514496, 0.514496), (0.618853, 0.309426, 0.721995)]
    expected_sumsq = [(0.571429, 0.285714, 0.857143), (0.411765, 0.308824, 0.308824), (0.620061, 0.310030, 0.723404)]
    for norm, expected in (("l2", expected_l2), ("sumsq", expected_sumsq)):
        results = centrality.power_iteration(g, 3, start=start, norm=norm, track_winners=True)
        for res, exp in zip(results, expected):
            scores = as_dict(centrality.scores(g, res.vector), "node_id", "score")
            assert [round(scores[i], 6) for i in range(3)] == list(exp)
            assert scores[3] == 0.0
        assert [r.winner for r in results] == [2, 0, 2]


def test_centrality_ties_and_acyclic(spark):
    g = centrality.prepare_graph(adjacency(spark, "0 1 2 / 1 0 / 2 0"))
    winners = centrality.winners_by_round(g, 4).orderBy("round").collect()
    assert [r["node_id"] for r in winners] == [0, 0, 0, 0]
    acyclic = centrality.prepare_graph(adjacency(spark, "0 1"))
    results = centrality.power_iteration(acyclic, 2, track_winners=True)
    first = as_dict(centrality.scores(acyclic, results[0].vector), "node_id", "score")
    assert first == {0: 1.0, 1: 0.0}
    second = as_dict(centrality.scores(acyclic, results[1].vector), "node_id", "score")
    assert second == {0: 0.0, 1: 0.0}
    assert results[1].winner == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_numpy(spark, seed):
    rng = random.Random(seed)
    n = 30
    lines = []
    for src in range(n):
        if rng.random() < 0.15:
            continue
        k = rng.randint(0, 6)
        lines.append(" ".join(str(x) for x in [src] + [rng.choice([0, 1, rng.randrange(n)]) for _ in range(k)]))
    adj = adjacency(spark, " / ".join(lines))
    edge_rows = graph.edges(adj).collect()
    ids = sorted({r["src"] for r in adj.collect()} | {r["dst"] for r in edge_rows})
    index = {v: i for i, v in enumerate(ids)}
    a = np.zeros((len(ids), len(ids)))
    for r in edge_rows:
        a[index[r["src"]], index[r["dst"]]] += 1
    r_np = np.full(len(ids), 1.0 / len(ids))
    for _ in range(6):
        y = a @ r_np
        norm = math.sqrt(float(y @ y))
        r_np = y / norm if norm else np.zeros_like(y)
    for strategy in ("broadcast", "shuffle"):
        g = centrality.prepare_graph(adj, strategy=strategy, hot_min_rows=2, n_salts=3)
        got = as_dict(centrality.eigenvector_centrality(g, 6), "node_id", "score")
        assert set(got) == set(ids)
        for v in ids:
            assert got[v] == pytest.approx(r_np[index[v]], abs=1e-12)


def test_session_setting_switches_to_shuffle(spark):
    adj = adjacency(spark, "0 1 2 / 1 2 / 2 0 1 3 / 3")
    spark.conf.set("spark.tallyrank.ranking.broadcastNodes", "2")
    try:
        g = centrality.prepare_graph(adj)
    finally:
        spark.conf.unset("spark.tallyrank.ranking.broadcastNodes")
    assert g.strategy == "shuffle"
    assert centrality.prepare_graph(adj).strategy == "broadcast"
    assert [r["node_id"] for r in centrality.winners_by_round(g, 3).orderBy("round").collect()] == [2, 0, 2]


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "salted", "plain"])
def test_join_strategies_agree(spark, strategy):
    cells = spark.createDataFrame([(i, 0, 1.0) for i in range(40)] + [(i, i % 7, 2.0) for i in range(40)], "src bigint, dst bigint, w double")
    x = vec(spark, [(i, float(i + 1)) for i in range(7)])
    got = {r["row_id"]: r["value"] for r in linalg.matvec(cells, x, strategy=strategy).collect()}
    assert got == {i: 1.0 + 2.0 * (i % 7 + 1) for i in range(40)}


def test_normalize_many_names_uses_salted_join(spark, monkeypatch):
    monkeypatch.setattr(linalg, "MAX_BROADCAST_NAMES", 1)
    vectors = spark.createDataFrame(
        [("a", 0, 3.0), ("a", 1, 4.0), ("b", 2, 2.0)], "vector_name string, node_id bigint, v double"
    )
    got = {(r["vector_name"], r["node_id"]): r["v"] for r in linalg.normalize(vectors, "l2").collect()}
    assert got == {("a", 0): pytest.approx(0.6), ("a", 1): pytest.approx(0.8), ("b", 2): pytest.approx(1.0)}


def test_shard_summary(spark):
    rows = [(1, "s1", "0 1 2"), (2, "s1", ""), (3, "s2", "x 1"), (4, "s2", "3"), (5, "s2", "4 4\r")]
    df = spark.createDataFrame(rows, "line_id bigint, shard string, line string")
    got = {r["shard"]: tuple(r)[1:] for r in graph.shard_summary(parse_adjacency(df)).collect()}
    assert got == {"s1": (2, 1, 0, 1, 2), "s2": (3, 0, 1, 2, 1)}


@pytest.mark.parametrize("limits", [{}, {"REPEATED_SOURCES": 0}, {"NODE_LINES_PER_PART": 1}])
def test_graph_summary_of_repeated_and_odd_lines(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(graph, name, value)
    lines = ["1 2 2 1", "1 2 3", "1 2 3", "4 4 4 5", "6", "6", "7", "7 8", "", " \t", None, "9 x", "x"]
    summary = graph.graph_summary(parse_adjacency(lines_df(spark, lines)), len(lines) * 10)
    # Different links: 1-1, 1-2, 1-3, 4-4, 4-5, 7-8.
    assert summary.collect() == [(13, 3, 2, 11, 6, 3, 8, 3)]
    assert graph.graph_summary(parse_adjacency(lines_df(spark, lines).limit(0))).collect() == [(0,) * 8]


def test_graph_summary_shuffles_links_of_repeated_sources_only(spark):
    summary = graph.graph_summary(parse_adjacency(lines_df(spark, ["1 2 3", "2 3 3", "2 1"])))
    assert "Join LeftSemi" in summary._jdf.queryExecution().optimizedPlan().toString().split("Repartition")[-1]


def test_lines_of_one_split_are_dealt_out_before_pairs_are_counted(spark):
    lines = lines_df(spark, ["1 2 3", "2 3 3", "x"]).coalesce(1)
    for df in (graph.line_pairs(valid_adjacency(lines)), graph.graph_summary(parse_adjacency(lines))):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "Repartition" in plan.split("Aggregate")[-1]


@pytest.mark.parametrize("all_sources", [False, True])
def test_spread_products_compute_their_cells_once(spark, all_sources):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    cells = spark.createDataFrame([(i, i % 7, 1.0) for i in range(70)], "src long, dst long, w double")
    product = linalg.matvec(cells.mapInArrow(counted, cells.schema), vec(spark, [(0, 2.0), (1, 3.0)]), strategy="salted", all_sources=all_sources)
    found = as_dict(product, "row_id", "value")
    assert found == {i: {0: 2.0, 1: 3.0}.get(i % 7, 0.0) for i in range(70) if all_sources or i % 7 < 2}
    assert seen.value == 70


def counting(df, seen):
    """``df``, whose rows ``seen`` counts whenever they are computed."""

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(counted, df.schema)


def test_two_hop_paths_compute_their_cells_once(spark):
    seen = spark.sparkContext.accumulator(0)
    cells = spark.createDataFrame([(i, (i * 3) % 10, 1.0) for i in range(10)] + [(0, 1, 1.0), (2, 6, 1.0)], "src long, dst long, w double").distinct()
    expected = {tuple(r) for r in linalg.two_hop_paths(cells, strategy="broadcast").collect()}
    assert {tuple(r) for r in linalg.two_hop_paths(counting(cells, seen), strategy="salted", hot_min_rows=2).collect()} == expected
    assert seen.value == cells.count()


@pytest.mark.parametrize("top", [2**31 - 1, 2**31, 2**63 - 1])
def test_spread_two_hop_paths_keep_ids_of_any_size_and_leave_out_missing_ones(spark, top):
    pairs = [(i, top) for i in range(6)] + [(top, i) for i in range(4)] + [(top, top), (1, 2), (None, top), (3, None)]
    cells = spark.createDataFrame(pairs, "src long, dst long")
    links = [(i, j) for i, j in pairs if j is not None]
    expected = Counter((i, d) for i, j in links for s, d in links if s == j)
    for strategy in ("salted", "plain"):
        got = linalg.two_hop_paths(cells, strategy=strategy, hot_min_rows=3)
        assert got.dtypes == [("src", "bigint"), ("dst", "bigint"), ("n_paths", "bigint")]
        assert {(r["src"], r["dst"]): r["n_paths"] for r in got.collect()} == expected
    assert linalg.two_hop_paths(cells.limit(0), strategy="salted").count() == 0


def test_spread_two_hop_paths_move_each_factor_once(spark):
    cells = spark.createDataFrame([(i, (i * 3) % 10) for i in range(10)], "src long, dst long")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = linalg.two_hop_paths(cells, strategy="salted", hot_min_rows=2)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    # Both factors to the middle nodes, and from there to the sources.
    assert plan.count("Exchange hashpartitioning") == 3


def test_pagerank_reads_lines_once_and_matches_numpy(spark):
    seen = spark.sparkContext.accumulator(0)
    adj = adjacency(spark, "0 1 1 2 / 1 2 / 2 0 3 / 4 0 2 / 3").select("src", "neighbors")
    g = centrality.prepare_graph(counting(adj, seen), strategy="shuffle", hot_min_rows=2, n_salts=3, turned=True)
    got = as_dict(centrality.pagerank(g, 20), "node_id", "score")
    assert seen.value == 5
    links = np.zeros((5, 5))
    for src, dst in [(0, 1), (0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 0), (4, 2)]:
        links[dst, src] += 1
    out, r = links.sum(axis=0), np.full(5, 0.2)
    for _ in range(20):
        r = 0.03 + 0.85 * (links @ np.where(out > 0, r / np.maximum(out, 1), 0) + r[out == 0].sum() / 5)
    assert [got[i] for i in range(5)] == pytest.approx(list(r), abs=1e-12)
