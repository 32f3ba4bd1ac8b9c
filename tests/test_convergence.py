"""Whole ranking jobs from text shards into a folder that later runs replace."""

import glob
import os
import random

import numpy as np
import pytest

from tallyrank.plans import link_graph, ranking


def shards(folder, seed=3, n=40):
    rng = random.Random(seed)
    links = [(i, [rng.randrange(n) for _ in range(rng.randint(0, 5))]) for i in range(n)]
    for k in (0, 1):
        with open(f"{folder}/tags-{k}.txt", "w", newline="") as out:
            out.writelines(" ".join(map(str, [i, *to])) + "\r\n" for i, to in links[k::2])
            out.write("n/a 3\n\n")
    matrix = np.zeros((n, n))
    for i, to in links:
        np.add.at(matrix[i], to, 1)
    return [f"{folder}/tags-0.txt", f"{folder}/tags-1.txt"], matrix


def by_hand(matrix, r, rounds):
    rows = []
    for _ in range(rounds):
        y = matrix @ r
        new = y / np.linalg.norm(y)
        rows.append((int(np.flatnonzero(new >= new.max() * (1 - 1e-9))[0]), np.linalg.norm(new - r), np.linalg.norm(y) / np.linalg.norm(r)))
        r = new
    return rows, r


def test_two_runs_into_one_folder_go_on_where_the_first_stopped(spark, scratch):
    paths, matrix = shards(scratch)
    out = f"{scratch}/scores"
    wanted, last = by_hand(matrix, np.full(40, 1 / 40), 9)
    found = ranking.ranking_convergence(spark, paths, out, rounds=5).collect()
    found += ranking.ranking_convergence(spark, paths, out, start=out, rounds=4).collect()
    assert [r["round"] for r in found] == [1, 2, 3, 4, 5, 1, 2, 3, 4] and [r.node_id for r in found] == [w[0] for w in wanted]
    assert np.allclose([(r.change, r.growth) for r in found], [w[1:] for w in wanted], atol=1e-9)
    lines = dict(line.split("\t") for f in glob.glob(f"{out}/part-*") for line in open(f))
    assert np.allclose([float(lines[str(i)]) for i in range(40)], last)
    assert len(glob.glob(f"{out}.replaced-*")) == 1 and not glob.glob(f"{out}.new-*")


def test_a_graph_without_cycles_ends_at_zero(spark, scratch):
    with open(f"{scratch}/a.txt", "w") as out:
        out.write("0 1\n1 2\n")
    found = ranking.ranking_convergence(spark, f"{scratch}/a.txt", rounds=4).collect()
    assert [(r.node_id, round(r.growth, 9)) for r in found] == [(0, 0.816496581), (0, 0.707106781), (0, 0.0), (0, 0.0)]
    assert [round(r.change, 9) for r in found[2:]] == [1.0, 0.0]


def test_products_replace_their_output_and_no_other_folder(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    for job in (link_graph.matvec_sparse, link_graph.matvec_dense):
        out = f"{scratch}/{job.__name__}"
        rows = job(spark, tables, out).count()
        job(spark, tables, out)
        assert spark.read.text(out).count() == rows
    os.makedirs(f"{scratch}/foreign")
    with pytest.raises(FileExistsError):
        link_graph.matvec_sparse(spark, tables, f"{scratch}/foreign")
    assert os.listdir(f"{scratch}/foreign") == []
