import random

import numpy as np
import pyarrow as pa

from tallyrank.llm import phrases
from tallyrank.llm.words import text_slices


def sketches(*texts, size=64, least_bytes=12):
    return [s for part in text_slices(pa.array(texts, pa.string())) for s in phrases._sketches(part, size, least_bytes)]


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_labels_differ_between_neighbours():
    rng = np.random.default_rng(1)
    names = rng.integers(0, 2**63, 5000).astype(np.uint64)
    first = rng.random(5000) < 0.05
    first[0] = True
    labels = phrases.coin_labels(names, first)
    assert labels.max() < 6 and (labels[1:] != labels[:-1])[~first[1:]].all()


def test_equal_passages_have_equal_phrases_inside():
    rng = random.Random(2)
    shared = prose(rng, 400)
    all_phrases = lambda text: {s[i : i + 8] for s in sketches(text, size=10**6) for i in range(0, len(s), 8)}
    own = all_phrases(shared)
    for before, after in [(1, 0), (7, 30), (0, 100)]:
        inside = all_phrases(prose(rng, before) + shared + prose(rng, after))
        assert len(own & inside) > 0.9 * len(own)


def test_phrases_stay_short_and_texts_apart():
    texts = ["", "a", "ab", "a" * 40_000, "ab" * 20_000, "abc", "zürich", "x\n" * 7]
    alone = [sketches(t)[0] for t in texts]
    assert sketches(*texts) == alone and alone[0] == "" and len(set(alone)) == len(texts)


def test_phrases_hold_two_to_twelve_names():
    names = phrases.mix(np.arange(1, 9000, dtype=np.uint64))
    first = np.arange(8999) == 0
    lengths = np.diff(phrases.phrase_starts(phrases.coin_labels(names, first), first))
    assert lengths[1:].min() == 2 and lengths.max() <= 12


def test_fingerprints_of_columns(spark):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        text = prose(rng, 200)
        rows.append((i, text, text[: len(text) * 3 // 4] + prose(rng, 50), prose(rng, 200), "clash"))
    rows += [(60, None, "", "x", "clash"), (None, "same", "same", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string, b string").repartition(3)
    found = phrases.with_fingerprints(table, {"a": "text", "b": "edited", "c": "other"})
    assert found.columns == ["doc_id", "a", "b", "c"]
    got = {r.doc_id: r for r in found.select("*", phrases.likeness("a", "b").alias("near"), phrases.likeness("a", "c").alias("far")).collect()}
    assert [got[60].a, got[60].near, got[60].far, got[None].near, got[None].far] == ["", 1.0, 0.0, 1.0, 0.0]
    near, far = np.array([(got[i].near, got[i].far) for i in range(60)]).T
    assert 0.5 < near.mean() < 0.7 and near.min() > 0.3 and far.max() < 0.1
    assert phrases.with_fingerprints(table.limit(0), {"a": "text"}).count() == 0
