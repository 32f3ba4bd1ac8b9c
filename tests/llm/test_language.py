from collections import Counter

from tallyrank.llm import language

# Made-up words: each language has its own and shares a few.
WORDS = {"en": "the house and river stone of with", "de": "das haus und fluss stein von mit", "fr": "la maison et riviere pierre de avec"}


def documents(spark, n=60):
    rows = []
    for i in range(n):
        lang = ["en", "de", "fr"][i % 3]
        words = WORDS[lang].split()
        rows.append((i, " ".join(words[(i * k) % 7] for k in range(1, 12)), lang, f"s{i % 4}", 1.0))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, probability double")


def test_word_counts_cover_all_texts(spark):
    docs = documents(spark)
    found = Counter()
    for r in language.word_counts(docs).collect():
        found[r.lang] += r.n
    assert found == {"en": 220, "de": 220, "fr": 220}


def test_evidence_is_fused(spark):
    model = language.fit_text_model(documents(spark))
    rows = [
        (1, WORDS["de"], None, None, "a.example", "example"),
        (2, WORDS["de"], "en", None, "a.example", "example"),  # the text outweighs a wrong declaration
        (3, "zzz qqq", "fr-CA", None, "b.example", "example"),  # unknown words leave it to the markup
        (4, None, None, "DE", None, None),
        (5, None, None, None, "a.example", "example"),
        (6, "", "xx", None, "a.example", "example"),
        (6, "", "xx", None, "a.example", "example"),
    ] + [(100 + i, WORDS["fr"], None, None, "c.example", "example") for i in range(6)] + [(7, "hm", None, None, "c.example", "example")]
    frame = spark.createDataFrame(rows, "page_id long, text string, markup string, suffix string, host string, site string")
    got = {r.page_id: r for r in language.identify(frame, model).collect()}
    assert [got[i].language for i in range(1, 8)] == ["de", "de", "fr", "de", None, None, "fr"]
    assert all(r.probability is None or 1 / 3 <= r.probability <= 1 for r in got.values())
    assert language.identify(frame, model).count() == len(rows)
    assert language.identify(frame.limit(0), model).count() == 0


def test_page_evidence(spark):
    html = '<!DOCTYPE html><html class=a lang="de-AT"><script>var x = "</p>";</script><!-- no --><p>Das&nbsp;<b>Haus</b>'
    pages = spark.createDataFrame(
        [(1, "http://www.a.example.fr/x", html), (2, "https://b.example.org/es/1?q=1", None), (3, None, "plain")], "page_id long, url string, html string"
    )
    rows = {r.page_id: r for r in language.page_evidence(pages).collect()}
    assert rows[1].text.split() == ["Das", "Haus"] and rows[1].markup == "de"
    assert (rows[1].suffix, rows[1].host, rows[1].site) == ("fr", "www.a.example.fr", "example.fr")
    assert (rows[2].suffix, rows[2].text, rows[2].markup) == ("es", None, None) and rows[3].host is None


def test_documents_without_any_evidence_are_rejected(spark):
    docs = documents(spark).union(spark.createDataFrame([(900, None, None, "s1", None), (901, "", "en", None, None), (None, "the house", None, None, None)], documents(spark).schema))
    found = {r.doc_id: r for r in language.document_languages(docs).collect()}
    assert {i for i, r in found.items() if r.rejected} == {900}
    assert all(found[i].language == ["en", "de", "fr"][i % 3] for i in range(60))
    assert language.document_languages(docs.limit(0)).count() == 0


def test_undeclared_texts_in_unknown_languages_are_rejected(spark):
    docs = documents(spark, 300)
    # Words that no text has are likeliest in the language with the fewest texts, French here.
    docs = docs.union(spark.createDataFrame([(500 + i, f"{WORDS[lang]} " * 4000, lang, "s1", None) for i, lang in enumerate(["en", "de"])], docs.schema))
    # Made-up texts in languages and signs that no document declares, and clean ones with some new words.
    strange = ["дом и река камень из " * 5, "το σπίτι και το ποτάμι " * 5, "4821 99 3075 11 620 " * 5, "talo ja joki kivi kylä yö " * 5, "家と川と石" * 9]
    clean = ["the river house and the stone with the hive", "das haus von stein und der fluss mit haut", "la maison avec riviere et la raison", "the"]
    rows = [(1000 + i, t, None, "s1", None) for i, t in enumerate(strange)] + [(2000 + i, t, None, "s1", None) for i, t in enumerate(clean)]
    found = {r.doc_id: r for r in language.document_languages(docs.union(spark.createDataFrame(rows, docs.schema))).collect()}
    assert {i for i, r in found.items() if r.rejected} == {1000 + i for i in range(len(strange))}
    assert [found[2000 + i].language for i in range(3)] == ["en", "de", "fr"] and found[1000].language is None
