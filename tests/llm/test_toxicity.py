import random

import numpy as np

from tallyrank.llm import toxicity


def sample(spark, n, seed):
    """Made-up texts, toxic when an insult ('gorp') or both halves of a pair ('blat', 'zug') occur."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(["stone", "river", "house", "tree", "cloud", "road"]) + str(rng.randint(0, 30)) for _ in range(rng.randint(5, 60))]
        kind = rng.randint(0, 7)
        words += {0: ["Gorp!"], 1: ["blat,", "ZUG"], 2: ["blat"], 3: ["zug"]}.get(kind, [])
        rng.shuffle(words)
        rows.append((seed * 100_000 + i, " ".join(words), int(kind < 2)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_pairs_are_learned_and_held_out_rows_are_told_apart(spark):
    rows = sample(spark, 3000, 1)
    model = toxicity.fit(rows, rows)
    fresh = sample(spark, 800, 2)
    label = {r.doc_id: r.label for r in fresh.collect()}
    found = {r.doc_id: r.score for r in toxicity.score(fresh, model).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(label[i]) for i in label]) > 0.98


def test_words_that_only_tell_something_together(spark):
    """Made-up texts: half the toxic ones hold 'blat' and 'zug', half an insult; each harmless one holds one of both words.

    So either word is in half the texts of both labels, and tells nothing by itself.
    """
    rng = random.Random(9)
    rows = []
    for i in range(4000):
        label = int(rng.random() < 0.3)
        own = rng.choice([["blat", "zug"], ["gorp"]]) if label else [rng.choice(["blat", "zug"])]
        words = [rng.choice("stone river house tree cloud road".split()) + str(rng.randint(0, 40)) for _ in range(rng.randint(5, 40))] + own
        rng.shuffle(words)
        rows.append((i, " ".join(words), label))
    learned, fresh = ([r for r in rows if (r[0] % 4 == 0) == held_out] for held_out in (False, True))
    table = spark.createDataFrame(learned, "doc_id long, text string, label int")
    model = toxicity.fit(table, table)
    found = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(fresh, table.schema), model).collect()}
    for pair in (True, False):
        own = [(i, label) for i, text, label in fresh if ("blat" in text and "zug" in text) == pair]
        assert np.mean([(found[i] >= 0.5) == bool(label) for i, label in own]) > 0.97


def test_scores_equal_the_sum_over_pairs():
    rng = np.random.default_rng(4)
    model = toxicity.FactorizationMachine(np.arange(6), 0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    texts = [[0, 2, 5], [], [1], [0, 1, 2, 3, 4, 5]]
    pairs = np.array([(t, x) for t, terms in enumerate(texts) for x in terms])
    got = model.scores(pairs[:, 0], pairs[:, 1], len(texts))
    for t, terms in enumerate(texts):
        total = 0.3 + sum(model.weights[a] + sum(model.factors[a] @ model.factors[b] for b in terms if b > a) for a in terms)
        assert np.isclose(got[t], 1 / (1 + np.exp(-total)))


def test_odd_rows(spark):
    schema = "doc_id long, text string, label int, score string"
    docs = spark.createDataFrame([(1, None, 1, ""), (1, "", None, ""), (None, "x", 0, "")], schema)
    model = toxicity.fit(docs, docs)
    assert all(0 < r.score < 1 for r in toxicity.score(docs, model).collect())
    assert 0 < toxicity.score(docs, toxicity.fit(docs.limit(0), docs)).first().score < 1
    assert toxicity.score(docs.limit(0), model).count() == 0
