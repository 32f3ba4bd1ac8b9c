"""Spelling variants: words of a corpus that differ by one letter, each with its usual form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.session import cut_lineage

LETTER = "[A-Za-zÀ-ÿ]"
WORDS_HELD = 200_000
GROUP_ROWS = 1000


def word_counts(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """``(word, n)``: runs of Latin letters in all texts, and how often each occurs.

    Only A to Z are lower-cased. Each task adds up its words before they are
    shuffled, and passes them on when it holds 200,000 different ones. Null texts have none.
    """

    whole_words = re.compile(f"{LETTER}{{{least_length},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(whole_words.findall(text.as_py().encode().lower().decode()))
                if len(counts) > WORDS_HELD:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(word: str) -> Column:
    """A bit for each different letter; one edit changes two of them at most."""
    one = F.lit(1).cast("long")
    return F.aggregate(F.split(word, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseOR(F.call_function("shiftleft", one, F.ascii(c) % 64)))


def _piece(length: Column, part: int, text: Column) -> Column:
    return F.struct(length.alias("length"), F.lit(part).alias("part"), text.alias("piece"))


def _spread(chunks: DataFrame, grams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal the chunks of a common piece over several shares, each of which meets all its grams."""
    key = ["length", "part", "piece"]
    common = chunks.groupBy(*key).count().where(F.col("count") > GROUP_ROWS).select(*key, F.ceil(F.col("count") / GROUP_ROWS).alias("shares"))
    common = cut_lineage(common)
    shares = F.coalesce("shares", F.lit(1))
    dealt = chunks.join(common, key, "left").withColumn("share", F.pmod(F.xxhash64("short"), shares)).drop("shares")
    copied = grams.join(common, key, "left").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))).drop("shares")
    return dealt, copied


def near_words(words: DataFrame) -> DataFrame:
    """``(short, short_n, long, long_n)``: each pair of ``words (word, n)`` that one inserted, deleted or replaced letter tells apart.

    The shorter word gives two chunks, its first and second half. One edit leaves one of
    them whole, and moves the second by one place at most. So the other word gives the
    pieces at just these places, pairs with an equal piece are joined, and their distance is
    checked. Of two equally long words, the first in order counts as the shorter. Words must
    be distinct; those of one letter have no chunks and are left out.
    """
    words = words.withColumn("letters", _letters("word"))
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    first, second = F.substring("word", F.lit(1), half), F.substring("word", half + 1, half)
    chunks = words.where(size > 1).select(F.col("word").alias("short"), F.col("n").alias("short_n"), F.col("letters").alias("short_letters"), F.inline(F.array(_piece(size, 0, first), _piece(size, 1, second))))
    pieces = []
    for shift in (0, 1):
        other = F.floor((size - shift) / 2).cast("int")
        pieces += [_piece(size - shift, 0, F.substring("word", F.lit(1), other)), _piece(size - shift, 1, F.substring("word", other + 1 + shift, other))]
    grams = words.select(F.col("word").alias("long"), F.col("n").alias("long_n"), F.col("letters").alias("long_letters"), F.inline(F.array(*pieces)))
    dealt, copied = _spread(chunks, grams)
    half = F.floor(F.col("length") / 2).cast("int")
    again = (F.col("part") == 1) & (F.substring("short", F.lit(1), half) == F.substring("long", F.lit(1), half))
    ordered = (F.length("short") < F.length("long")) | (F.col("short") < F.col("long"))
    alike = F.bit_count(F.col("short_letters").bitwiseXOR(F.col("long_letters"))) <= 2
    joined = dealt.join(copied, ["length", "part", "piece", "share"])
    return joined.where(alike & ordered & ~again & (F.levenshtein("short", "long", 1) == 1)).select("short", "short_n", "long", "long_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` at the end of each chain of ``(word, form)``; every turn doubles the steps taken."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = cut_lineage(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = found.select("word", "root")
        if found.where("moved").isEmpty():
            return links


def variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every row of ``words (word, n)``.

    ``form`` is the commonest of the near words (the first in code-point order, if
    equal) where it is at least ``ratio`` times as common as the word, else null. ``root`` is
    where following the forms ends. Counts grow along the way, so it does end for a ratio over 1.
    """
    words = cut_lineage(words.select("word", "n"))
    pairs = cut_lineage(near_words(words))
    both = pairs.select(F.col("short").alias("word"), F.col("long").alias("near"), F.col("long_n").alias("near_n")).union(pairs.select("long", "short", "short_n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    ))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
