import random
import re

import numpy as np
import pyarrow as pa

from tallyrank.llm import decontaminate, words


def tiles_by_definition(item, text, shortest):
    """Greedy string tiling with every pair of places tried in every turn."""
    used_item, used_text, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used_item and j + n not in used_text:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return covered
        used_item.update(range(i, i + n))
        used_text.update(range(j, j + n))
        covered += n


def test_tiles_match_the_definition():
    rng = random.Random(2)
    for _ in range(200):
        item = [rng.randint(0, 3) for _ in range(rng.randint(3, 12))]
        text = [rng.randint(0, 3) for _ in range(rng.randint(3, 20))]
        pairs = [(i, j) for i in range(len(item) - 1) for j in range(len(text) - 1) if item[i : i + 2] == text[j : j + 2]]
        assert decontaminate.greedy_tiles(np.array(item), np.array(text), pairs, 2) == tiles_by_definition(item, text, 2)


def test_words_match_a_pattern():
    texts = ["The cat  sat\n", None, "", " \t", "a" * 30 + " b", "É é", "no-edge", "last one", "Ünïcode\x0bword"] * 3
    for size in (1, 10, 1000):
        seen = {}
        for part in words.text_slices(pa.array(texts)[1:], size):
            found = words.find_words(part)
            for t, s, e, h in zip(found.text, found.start, found.end, found.hash, strict=True):
                seen.setdefault(part.first + int(t), []).append((bytes(words.LOWER[part.data[s:e]]), int(h)))
        for i, text in enumerate(texts[1:]):
            want = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
            assert [w for w, _ in seen.get(i, [])] == want
        pairs = {x for found in seen.values() for x in found}
        assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_reordered_passages_are_found_and_others_are_not(spark):
    item = "Which river flows past the old mill before it joins the sea near the northern harbour town"
    halves = item.split()[:9], item.split()[9:]
    docs = [
        (1, f"intro words {item.upper()} and more"),
        (2, "x " * 3000 + " ".join(halves[1]) + ". Then: " + ", ".join(halves[0])),
        (3, "a clean text about which river flows past the old town"),
        (4, None),
        (5, ""),
        (None, item),
        (7, item),
        (7, item),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame([(10, item), (11, None), (None, item), (12, "too short"), (13, item)], "item_id long, text string")
    found = decontaminate.contaminated(docs, tests).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == sorted((i, t) for i in (0, 1, 2, 7, 7) for t in (10, 13))
    assert all(r.coverage == 1.0 and r.covered_words == 17 for r in found)
    kept = decontaminate.remove_contaminated(docs, tests)
    assert kept.columns == docs.columns and sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 4, 5]
    assert decontaminate.contaminated(docs, tests.limit(0)).count() == decontaminate.contaminated(docs.limit(0), tests).count() == 0


def test_more_tests_than_a_block_take_more_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 8)
    tests = [(i, f"item{i} has these five{i} words") for i in range(5)]
    found = decontaminate.contaminated(spark.createDataFrame(tests, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(5)]
