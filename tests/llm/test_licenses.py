import math
import random

from tallyrank.llm import licenses


def test_notices_are_matched_and_inherited(spark):
    prose = "\n".join(f"word{i} other{i} text{i}" for i in range(300))
    rows = [
        (1, "repo/LICENSE", "Released under the MIT License.", True),
        (2, "repo/src/a.py", prose, False),
        (3, "repo/src/b.py", f"{prose}\n# licensed under the apache license, version 2.0\nmore", False),
        (4, "repo/lib/LICENSE", "This work is licensed under the GNU General Public License, version 3.", True),
        (5, "repo/lib/deep/er/c.py", None, False),
        (6, "other/d.py", "", None),
        (7, None, "Licensed under CC BY-NC 4.0.", False),
        (8, None, None, None),
        (9, "repository/e.py", "no licence is mentioned here at all", False),
        (9, "repository/e.py", "no licence is mentioned here at all", False),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, text string, covers_folder boolean")
    found = licenses.license_scan(files, licenses.notices(spark)).collect()
    got = {r.file_id: (r.license, r.inherited_from) for r in found}
    assert len(found) == len(rows)
    assert got == {
        1: ("MIT", None), 2: ("MIT", "repo"), 3: ("Apache-2.0", None), 4: ("GPL-3.0", None), 5: ("GPL-3.0", "repo/lib"),
        6: (None, None), 7: ("CC-BY-NC-4.0", None), 8: (None, None), 9: (None, None),
    }
    assert licenses.license_scan(files.limit(0), licenses.notices(spark)).count() == 0


def test_a_notice_that_every_file_has_is_found(spark):
    for count in (1, 40, 400):
        rows = [(i, f"# Released under the MIT License.\nvalue{i} = {i}\nprint the value of it") for i in range(count)]
        files = spark.createDataFrame(rows, "file_id long, text string")
        found = licenses.find_notices(files, licenses.notices(spark)).collect()
        assert sorted((r.file_id, r.license) for r in found) == [(i, "MIT") for i in range(count)]


def test_similarity_is_the_cosine_of_weighed_terms(spark):
    rng = random.Random(4)
    texts = {"A": "use of the red red fox", "B": "the fox may run"}
    words = "use of the red fox may run x1 x2 x3".split()
    files = {i: [[rng.choice(words) for _ in range(rng.randint(0, 9))] for _ in range(3)] for i in range(80)}
    lines = [line for own in files.values() for line in own]
    known = {w for t in texts.values() for w in t.split()}
    weight = lambda w: math.log((len(lines) + 1) / (1 + (sum(w in line for line in lines) if w in known else 0))) + 1
    weights = {w: weight(w) for w in words}

    def cosine(a, b):
        length = lambda x: math.sqrt(sum((x.count(w) * weights[w]) ** 2 for w in words))
        return sum(a.count(w) * b.count(w) * weights[w] ** 2 for w in words) / (length(a) * length(b)) if a else 0.0

    wanted = {i: max(cosine(line, t.split()) for line in own for t in texts.values()) for i, own in files.items()}
    frame = spark.createDataFrame([(i, "\n".join(map(" ".join, own))) for i, own in files.items()], "file_id long, text string")
    found = {r.file_id: r.similarity for r in licenses.find_notices(frame, licenses.notices(spark, texts)).collect()}
    assert found.keys() == {i for i, x in wanted.items() if x >= 0.6} and 0 < len(found) < len(files)
    assert all(math.isclose(found[i], wanted[i], abs_tol=1e-8) for i in found)


def test_pages_become_files(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x/?q=1", "<p>One</p><p>Two</p>"), (2, "http://a.example/x/p.html#top", None)], "page_id long, url string, html string")
    rows = {r.file_id: r for r in licenses.page_files(pages).collect()}
    assert rows[1].path == "a.example/x/" and rows[1].covers_folder and rows[1].text.split() == ["One", "Two"]
    assert rows[2].path == "a.example/x/p.html" and not rows[2].covers_folder
