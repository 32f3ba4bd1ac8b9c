import random

import numpy as np

from tallyrank.llm import blocks, suffixes


def by_definition(rows):
    """Every 50-byte string of every text, and the smallest id it starts in."""
    least = {}
    texts = [(blocks.NO_ID if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - 49):
            key = text[at : at + 50]
            least[key] = min(i, least.get(key, i))
    out = []
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if least[text[at : at + 50]] < i:
                gone[at : at + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return sorted(out)


def check(spark, rows, partitions=3):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, kept string, source long").repartition(partitions)
    found = suffixes.repeated_passages(docs)
    assert found.columns == ["doc_id", "source", "n_bytes", "n_removed", "n_spans", "kept"]
    got = [(blocks.NO_ID if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert sorted(got) == by_definition(rows)


def test_passages_match_brute_force(spark, monkeypatch):
    """Shared passages, nested and periodic ones, over small blocks and many ranges."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcé\x00 ") for _ in range(rng.randint(1, 6)))
    shared = [" ".join(word() for _ in range(rng.randint(8, 40))) for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30)))]
        for _ in range(rng.randint(0, 2)):
            s = rng.choice(shared)
            parts += [s[rng.randint(0, 20) :], word()]
        rows.append((1000 - i, "".join(parts)))
    rows += [(3000 + i, shared[0]) for i in range(20)] + [(5, "ab" * 200), (4, "ab" * 100), (6, "a" * 300), (7, "a" * 49), (8, "a" * 50)]
    rows += [(9, None), (10, ""), (None, shared[1]), (None, shared[1]), (2000, shared[2]), (2000, shared[2]), (1, "long " * 4000)]
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    check(spark, rows)


def test_edges_of_texts_and_tables(spark):
    check(spark, [(1, "x" * 30), (2, "x" * 30)], 1)
    check(spark, [(2, "0123456789" * 5), (1, "0123456789" * 5)], 2)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.repeated_passages(docs).count() == 0


def test_sorting_groups_equal_passages():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 2, 3000, np.uint8)
    data[1000:1100] = data[:100]
    data[2000:2100] = data[:100]
    start = np.arange(len(data) - 50)
    order, new = suffixes.sort_passages(data, start)
    groups = np.split(order, np.flatnonzero(new)[1:])
    want = {}
    for s in start.tolist():
        want.setdefault(data[s : s + 50].tobytes(), set()).add(s)
    assert {frozenset(g.tolist()) for g in groups} == {frozenset(g) for g in want.values() if len(g) > 1}
