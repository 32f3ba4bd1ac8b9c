import random

from tallyrank.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w)) if near else None
        form = form if form and counts[form] >= ratio * n else None
        found[word] = (form, len(near), counts[form] if form else None)
    roots = {}
    for word in counts:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {(w, f, roots[w], counts[w], k, m) for w, (f, k, m) in found.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "GROUP_ROWS", 3)
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(500)}
    counts = {w: rng.choice([1, 2, 5, 25, 25, 130, 700]) for w in words}
    counts |= {"zzzzzz" + "y" * i: 5**i for i in range(9)}  # a long chain of forms
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3), ratio=5).collect()
    letters = {w: n for w, n in counts.items() if len(w) > 1}
    assert {tuple(r) for r in found if len(r.word) > 2} == {r for r in expected(letters, 5) if len(r[0]) > 2}
    assert len(found) == len(counts)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_HELD", 2)
    texts = [None, "", "12 ,.", "Über-Eau eau ÉAU éAU", "eau\nzwei_drei", "eau " * 5000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(2)
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert found == {"Über": 1, "eau": 5003, "Éau": 1, "éau": 1, "zwei": 1, "drei": 1}
    assert {r.word for r in spelling.word_counts(docs, least_length=4).collect()} == {"Über", "zwei", "drei"}
    assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0
