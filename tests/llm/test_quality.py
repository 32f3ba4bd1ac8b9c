import random
import re
from collections import Counter

import numpy as np

from tallyrank.llm import quality


def counts_by_definition(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(inside))


def test_counts_match_the_definition(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "B", "é", " ", "  ", "\n", "#", "日", "\t", "a b c ", "x\n"]) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "\n", "a", "a\na\n", "\n\na", "same line\nsame line", "a a a a", "w " * 5000, "é\n é\né"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in quality.measure(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:7] == counts_by_definition(text), repr(text)


def test_accuracies_are_recovered():
    """Votes drawn from known accuracies: the estimate tells good from bad texts."""
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.85
    catches = np.array([0.8, 0.7, 0.6, 0.1])
    votes = np.where(good[:, None], np.where(rng.random((20_000, 4)) < 0.998, 1, -1), np.where(rng.random((20_000, 4)) < catches, -1, 1))
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance = quality.estimate(patterns, counts)[which.ravel()]
    assert ((chance >= 0.5) == good).mean() > 0.95


def test_junk_is_rejected_and_prose_is_kept(spark):
    """Made-up prose and three kinds of made-up junk."""
    rng = random.Random(1)
    prose = lambda: ".\n".join(" ".join("".join(rng.choice("aeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(12)) for _ in range(8))
    rows = [(i, prose()) for i in range(200)]
    rows += [(1000 + i, prose().upper()) for i in range(6)] + [(2000 + i, prose().replace(" ", "### ")) for i in range(6)]
    rows += [(3000 + i, "buy this now " * 50) for i in range(6)] + [(4000, None), (4000, None), (None, "")]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.good} == {r[0] for r in rows if r[0] and 1000 <= r[0] < 4000}
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
