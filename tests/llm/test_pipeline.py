import random

import corpus_pipeline

# Made-up texts: prose of random words, copies of it, and benchmark items inside it.


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeilnorstu") for _ in range(rng.randint(3, 9))) for _ in range(words))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    item, passage = prose(900, 20), prose(901, 40)
    rows = [(i, prose(i), "en", "s1", 1) for i in range(1, 20)]
    rows += [(30, prose(3), "en", "s2", 1), (31, prose(3), "en", "s2", 1), (5, prose(5), "en", "s1", 1)]  # copies, and a row twice
    rows += [(40, f"{prose(40)} {item}", "en", None, None), (41, f"{prose(41)} {passage}", "en", "s1", 1), (42, f"{prose(42)} {passage}", "en", "s1", 1)]
    rows += [(50, None, None, "s1", None), (51, "É " + prose(51), None, None, None), (None, prose(52), "en", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        docs = docs.cache()
        left[name] = sorted(r.doc_id or -1 for r in docs.collect())
    clean = [-1, *range(1, 20)]
    assert left["language_id"] == sorted([*clean, 5, 30, 31, 40, 41, 42, 51])
    assert left["near_duplicates"] == left["repeated_passages"] == [*clean, 40, 41, 42, 51]
    assert left["decontamination"] == [*clean, 41, 42, 51]
    texts = {r.doc_id: r for r in docs.collect()}
    assert passage in texts[41].text and passage[:60] not in texts[42].text and texts[42].n_chars == len(texts[42].text)
    assert texts[7].text == prose(7)
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({r.doc_id or -1 for r in packed}) == left["decontamination"]


def test_empty_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
