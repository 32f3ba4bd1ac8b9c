"""Licences of files by TF-IDF similarity of their notices to templates, inherited down folders."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.session import cut_lineage

# Usual short notices of common licences, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD 3-Clause License.",
    "CC-BY-4.0": "This work is licensed under CC BY 4.0, a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
}
WORD = r"[\p{L}\p{N}]+(?:\.[0-9]+)*"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def notices(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """``(license, text)`` of the templates."""
    return spark.createDataFrame(list((texts or NOTICES).items()), "license string, text string")


def _sum(terms: Column, worth: dict[str, float], other: float = 0.0) -> Column:
    """Sum of what the terms are worth, ``other`` for those not listed."""
    table = F.create_map(*(F.lit(x) for pair in worth.items() for x in pair)).cast("map<string,double>")
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + F.coalesce(F.try_element_at(table, term), F.lit(other)))


def _length(terms: Column, weights: dict[str, float], other: float) -> Column:
    """Euclidean length of the terms' TF-IDF vector: equal terms stand together once sorted, and n of them add n squared."""
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)).cast("map<string,double>")
    start = F.struct(F.lit("").alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("sum"))

    def add(seen: Column, term: Column) -> Column:
        run = F.when(seen["last"] == term, seen["run"]).otherwise(0)
        square = F.pow(F.coalesce(F.try_element_at(table, term), F.lit(other)), F.lit(2.0))
        return F.struct(term.alias("last"), (run + 1).alias("run"), (seen["sum"] + (2 * run + 1) * square).alias("sum"))

    return F.aggregate(F.array_sort(terms), start, add, lambda seen: F.sqrt(seen["sum"]))


def find_notices(files: DataFrame, templates: DataFrame, least: float = 0.6) -> DataFrame:
    """``(file_id, license, similarity)`` of the line in each file that is most like a template.

    ``files`` has ``file_id`` and ``text``. A line and a template are compared by the cosine
    of their TF-IDF vectors; a term weighs by the share of all files' lines that have it.
    However common a notice is, its lines are scored: only those are skipped whose
    terms outside the templates alone make ``least`` (above 0) out of reach. Ties go to the
    first licence by name.
    """
    lines = files.select("file_id", F.explode(F.transform(F.split("text", r"\n"), _terms)).alias("terms"))
    own = {r["license"]: Counter(r["terms"]) for r in templates.select("license", _terms(F.col("text")).alias("terms")).collect() if r["terms"]}
    known = sorted({term for terms in own.values() for term in terms})
    # Lines with each template term, and under the empty term all lines.
    shared = F.array_intersect("terms", F.array(*map(F.lit, known)).cast("array<string>"))
    spread = {r["term"]: r["count"] for r in lines.select(F.explode(F.array_append(shared, F.lit(""))).alias("term")).groupBy("term").count().collect()}
    total = spread.get("", 0)
    weights = {term: math.log((total + 1) / (spread.get(term, 0) + 1)) + 1 for term in known}
    # A term that no template has only lengthens the line's vector; it counts as one that hardly any line has.
    other = math.log(total + 1) + 1
    pulls = {}
    for name, terms in own.items():
        length = math.sqrt(sum((n * weights[term]) ** 2 for term, n in terms.items()))
        pulls[name] = {term: n * weights[term] ** 2 / length for term, n in terms.items()}
    if not pulls:
        return files.select("file_id", F.lit("").alias("license"), F.lit(0.0).alias("similarity")).limit(0)
    # The line's product with any template is at most the sum of its terms' largest pulls, and n other terms make it at least sqrt(n) * other long.
    most = {term: max(pull.get(term, 0.0) for pull in pulls.values()) for term in known}
    inside = F.filter("terms", lambda term: term.isin(known))
    strangers = F.size("terms") - F.size(inside)
    likely = lines.where(F.arrays_overlap("terms", F.array(*map(F.lit, known)))).where(_sum(inside, most) >= (least - 1e-6) * other * F.sqrt(strangers))
    # Lengths are worked out once a line, before the templates are compared.
    measured = likely.select("file_id", "terms", F.explode(F.array(_length(F.col("terms"), weights, other))).alias("length"))
    near = [F.struct((-F.round(_sum(F.col("terms"), pull) / F.col("length"), 9)).alias("s"), F.lit(name).alias("license")) for name, pull in pulls.items()]
    best = measured.select("file_id", F.array_min(F.array(*near)).alias("near")).groupBy("file_id").agg(F.min("near").alias("near"))
    return best.where(F.col("near.s") <= -least).select("file_id", "near.license", (-F.col("near.s")).alias("similarity"))


def _folders(path: Column) -> Column:
    """All folders above a path, the nearest last: ``a/b/c`` gives ``a`` and ``a/b``."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) > 1, F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/")))


def license_scan(files: DataFrame, templates: DataFrame, least: float = 0.6) -> DataFrame:
    """``(file_id, path, license, similarity, inherited_from)`` of every row of ``files``.

    ``files`` has ``file_id``, ``path`` (``/``-separated), ``text`` and ``covers_folder``: true for a
    licence file or index, whose notice holds for all below its folder. A file without
    a notice of its own inherits from the nearest folder above it that has one;
    where several files cover a folder, the first licence by name counts. Without
    either, and for null texts and paths, the licence is null.
    """
    own = cut_lineage(find_notices(files, templates, least))
    paths = files.select("file_id", "path", F.coalesce("covers_folder", F.lit(False)).alias("covers_folder"))
    named = cut_lineage(paths.join(own, "file_id", "left"))
    above = _folders(F.col("path"))
    covered = named.where("covers_folder and license is not null").select(F.element_at(above, -1).alias("folder"), F.col("license").alias("given"))
    covered = covered.where("folder is not null").groupBy("folder").agg(F.min("given").alias("given"))
    bare = named.where("license is null and path is not null").select("path").distinct()
    reached = bare.select("path", F.explode(above).alias("folder")).join(covered, "folder")
    nearest = reached.groupBy("path").agg(F.max_by(F.struct("given", "folder"), F.length("folder")).alias("near"))
    return named.join(nearest, "path", "left").select(
        "file_id",
        "path",
        F.coalesce("license", "near.given").alias("license"),
        "similarity",
        F.when(F.col("license").isNull(), F.col("near.folder")).alias("inherited_from"),
    )


def page_files(pages: DataFrame) -> DataFrame:
    """Web pages as files: the address without scheme and query is the path, every block of markup a line.

    The index of a folder (an address that ends in ``/``) and pages named like a
    licence file cover their folder.
    """
    plain = F.regexp_replace("html", r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", "\n")
    path = F.regexp_replace("url", r"^\w+://|[?#].*$", "")
    return pages.select(
        F.col("page_id").alias("file_id"), path.alias("path"), plain.alias("text"),
        path.rlike(r"(?i)/$|/(licen[cs]e|copying|copyright)[^/]*$").alias("covers_folder"),
    )
