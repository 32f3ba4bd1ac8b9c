import math
import random
import re
from collections import Counter

import numpy as np

from tallyrank.llm import lm


def test_counts_and_base_score_match_the_definition(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["The", "the", "red", "fox", "é", "runs", f"w{rng.randint(0, 99)}"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "the " * 3000, "unseen words only"]
    rows = [(i, t, i % 5 != 0, "x") for i, t in enumerate(texts)]
    rows[-1] = (rows[-1][0], rows[-1][1], False, "x")
    found = {r.doc_id: r for r in lm.score(spark.createDataFrame(rows, "doc_id long, text string, training boolean, score string").repartition(3)).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("T", "t")), None] for i, t, _, _ in rows}
    counts = Counter(x for i, _, training, _ in rows if training for x in tokens[i])
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[x] > 0 for x in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 0.1) / (n + 0.1 * (v + 1))) for x in own), rel_tol=1e-9)
        assert r.score < 0
    empty = spark.createDataFrame([], "doc_id long, text string, training boolean")
    assert lm.score(empty).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    model = lm.Model(*(w.astype(float) for w in lm.new_model(6, 4)))
    before, target = rng.integers(0, 6, (5, 3)), rng.integers(0, 6, (5, 3))
    h = rng.normal(size=(3, 4))
    _, grads, _ = lm.gradients(model, before, target, h, end=2)
    for weights, grad in zip(model, grads, strict=True):
        at = tuple(rng.integers(0, s) for s in weights.shape)
        kept, step = weights[at], 1e-6
        weights[at] = kept + step
        up = lm.gradients(model, before, target, h, 2)[0]
        weights[at] = kept - step
        down = lm.gradients(model, before, target, h, 2)[0]
        weights[at] = kept
        assert math.isclose((up - down) / (2 * step), grad[at], rel_tol=1e-3, abs_tol=1e-7)


def test_scores_of_texts_are_step_by_step_sums_and_order_is_learned():
    pattern = [1, 2, 3, 4]
    rng = random.Random(1)
    texts = [pattern * rng.randint(1, 20) + [0] for _ in range(2000)]
    model = lm.train(np.array([x for t in texts for x in t]), 5, end=0, streams=16)
    some = [*texts[:6], [0], [4, 3, 2, 1] * 10 + [0]]
    got = lm.text_scores(model, np.array([x for t in some for x in t]), np.array([len(t) for t in some]), 0)
    for text, score in zip(some, got, strict=True):
        h, before, total = np.zeros((1, lm.STATE), np.float32), 0, 0.0
        for x in text:
            h = model.step(model.inputs[[before]], h)[0]
            total += model.log_classes(h)[0, x]
            before = x
        assert math.isclose(score, total, rel_tol=1e-3, abs_tol=1e-3)
    assert got[0] / len(some[0]) > -0.5 > got[-1] / len(some[-1])


def test_weights_are_learned_from_all_training_texts(spark):
    # Each partition is a source with words of its own, and only one of them is in the first fit.
    sources = ["a b c d ", "e f g h ", "i j k l ", "m n o p "]
    rows = [(100 * k + i, words * 5000, True) for k, words in enumerate(sources) for i in range(40)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string, training boolean")
    found = lm.score(docs, sample_blocks=1).collect()
    assert len(found) == len(rows)
    assert min(r.score / r.n_tokens for r in found) > math.log10(1 / 16)  # better than any guess without order


def test_words_of_equal_counts_are_told_apart_by_what_stands_around_them(spark):
    # Made up for the test: 40 fillers are the commonest words, and each of two topics has words of its own, all about as frequent.
    rng = random.Random(5)
    fillers, topics = [f"filler{i}" for i in range(40)], [[f"{name}{i}" for i in range(12)] for name in ("sea", "city")]
    rows = [(i, " ".join(4 * rng.sample(fillers, 40) if i % 3 else 8 * rng.sample(topics[i % 2], 12)), True) for i in range(6000)]
    for i in range(100):
        own, other = rng.sample(topics[0], 12), rng.sample(topics[1], 12)
        mixed = [w for pair in zip(own[:6], other[:6], strict=True) for w in pair]
        rows += [(10_000 + i, " ".join(own), False), (20_000 + i, " ".join(mixed), False)]
    found = {r.doc_id: r for r in lm.score(spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(2)).collect()}
    pure, mixed = ([found[k + i].score - found[k + i].base_score for i in range(100)] for k in (10_000, 20_000))
    assert sum(pure) / 100 > sum(mixed) / 100 + 1


def test_gradients_of_words_within_classes_match_differences():
    rng = np.random.default_rng(4)
    model = lm.Model(*(w.astype(float) for w in lm.new_model(6, 4, groups=2)))
    before, target = rng.integers(6, 6 + 2 * lm.GROUP_WORDS, (2, 5, 3))
    h = rng.normal(size=(3, 4))
    _, grads, _ = lm.gradients(model, before, target, h, end=2)
    slot = target[0, 0] - 6
    places = [(before[0, 0], 1), (1, 2), (3, 0), (2, 1), (0,), (slot // lm.GROUP_WORDS, 1, slot % lm.GROUP_WORDS), (1, 7)]
    for weights, grad, at in zip(model, grads, places, strict=True):
        kept, step = weights[at], 1e-6
        weights[at] = kept + step
        up = lm.gradients(model, before, target, h, 2)[0]
        weights[at] = kept - step
        down = lm.gradients(model, before, target, h, 2)[0]
        weights[at] = kept
        assert math.isclose((up - down) / (2 * step), grad[at], rel_tol=1e-3, abs_tol=1e-7)
