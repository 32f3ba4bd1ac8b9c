import pytest
from pyspark.sql import functions as F

from tallyrank.operators import centrality
from tallyrank.plans import integer_files, link_graph, ranking, vectors
from tallyrank.streaming.running import RunningStatsSink, published_rows


def greedy(scores, k):
    """Each rank by its definition: the lowest id within 1e-9 of the highest score left."""
    left, ranked = dict(scores), []
    while left and len(ranked) < k:
        best = max(left.values())
        node = min(n for n, v in left.items() if v >= best - 1e-9 * abs(best))
        ranked.append((len(ranked) + 1, node, left.pop(node)))
    return ranked


@pytest.mark.parametrize(
    "scores",
    [
        {5: 1.0, 9: 0.01, 3: 0.01 * (1 + 2e-8), 4: 0.01 * (1 + 2e-8 + 5e-10), 1: 0.001},
        {n: 0.5 for n in range(40, 10, -1)} | {99: 0.6},
        {7: 1.0, 6: 1 - 6e-10, 5: 1 - 12e-10, 4: 1 - 18e-10},
        {2: 0.0, 1: 0.0},
    ],
)
def test_top_k_ranks_one_after_another(spark, scores):
    nodes = spark.createDataFrame([(n,) for n in scores], "node_id long")
    vec = spark.createDataFrame(list(scores.items()), "node_id long, v double")
    graph = centrality.RankingGraph(nodes, nodes, len(scores), "broadcast")
    assert [tuple(r) for r in centrality.top_k(graph, vec, 5).orderBy("rank").collect()] == greedy(scores, 5)


def test_no_rounds_return_the_start(spark, data_root):
    folder = f"{data_root}/sf0.001"
    n = link_graph.node_count(spark, folder).first()["n_seen"]
    scores = ranking.eigenvector_centrality_sumsq(spark, folder, rounds=0).select("score").distinct().collect()
    assert [r["score"] for r in scores] == [1.0 / n]
    assert ranking.most_important_node(spark, folder, rounds=0).count() == 1


def test_rankings_keep_no_table_in_memory(spark, data_root):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    ranking.centrality_top_k(spark, f"{data_root}/sf0.001").collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_vector_names_survive_and_corrections_win(spark, scratch):
    schema = "entry_id long, vector_name string, node_id long, v double"
    names = ["007", "7", "7.0", ""]
    spark.createDataFrame([(i, n, 1, float(i)) for i, n in enumerate(names)], schema).write.parquet(f"{scratch}/a/vector_entries.parquet")
    spark.createDataFrame([(9, "7", 1, 90.0), (-1, "007", 1, 80.0)], schema).write.parquet(f"{scratch}/b/vector_entries.parquet")
    first = vectors.load_vectors(spark, f"{scratch}/a", f"{scratch}/stored")
    assert {r["vector_name"]: r["v"] for r in first.collect()} == dict(zip(names, [0.0, 1.0, 2.0, 3.0], strict=True))
    second = vectors.load_vectors(spark, f"{scratch}/b", stored=f"{scratch}/stored")
    assert {r["vector_name"]: r["v"] for r in second.collect()} == {"007": 0.0, "7": 90.0, "7.0": 2.0, "": 3.0}


@pytest.mark.parametrize("job", [link_graph.adjacency_line_quarantine, integer_files.integer_line_quarantine])
def test_quarantine_tables_hold_the_rejected_lines(spark, data_root, scratch, job):
    found = job(spark, f"{data_root}/sf0.001", f"{scratch}/rejected")
    stored = spark.read.parquet(f"{scratch}/rejected")
    assert sorted(stored.collect()) == sorted(found.collect()) and stored.count()


def test_rows_of_a_closed_batch_stop_the_stream(spark, scratch):
    sink = RunningStatsSink(f"{scratch}/state", f"{scratch}/out")

    def batch(*rows):
        return spark.createDataFrame(rows, "batch_id long, value long")

    sink(batch((0, 50), (1, 5)), 0)
    sink(batch((1, 7)), 1)
    sink(batch((2, 1)), 2)
    with pytest.raises(ValueError, match="batch 1"):
        sink(batch((1, 9)), 3)
    rows = published_rows(spark, f"{scratch}/out").select("batch_id", "batch_max", F.col("running_rows")).orderBy("batch_id")
    assert [tuple(r) for r in rows.collect()] == [(0, 50, 1), (1, 7, 3), (2, 1, 4)]
