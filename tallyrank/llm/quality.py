"""Quality of texts by weak supervision: rules vote, and their accuracies are estimated."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.words import MULTIPLIER, Texts, Words, find_words, hash_ranges, mix, text_slices
from tallyrank.session import cut_lineage

WINDOW_WORDS = 3
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CAPITALS = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
SHOUTS = np.arange(256) == ord("!")
CODE_POINTS = (np.arange(256) & 0xC0) != 0x80
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts"]
FIRST_GUESS = {"good": 0.9, "right_if_good": 0.998, "right_if_bad": 0.3}
LEAST_RIGHT_IF_GOOD = 0.995


def _totals(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])


def _lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and how many of them equal an earlier one."""
    n = len(texts.edges) - 1
    breaks = np.flatnonzero(texts.data == ord("\n"))
    start = np.union1d(texts.edges[:-1], breaks + 1)
    start = start[start < len(texts.data)]
    end = np.append(start[1:], len(texts.data))
    end = end - ((end > start) & (texts.data[end - 1] == ord("\n")))
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(texts.edges, start, "right") - 1
    own = mix(hash_ranges(texts.data, start, end) + text.astype(np.uint64) * MULTIPLIER)
    _, first = np.unique(own, return_index=True)
    lines = np.bincount(text, minlength=n)
    return lines, lines - np.bincount(text[first], minlength=n)


def _repeated_words(words: Words, n: int) -> np.ndarray:
    """Words of each text inside a run of three words that the text has more than once."""
    last = len(words.hash) - WINDOW_WORDS + 1
    if last <= 0:
        return np.zeros(n, np.int64)
    window = words.text[:last].astype(np.uint64)
    for i in range(WINDOW_WORDS):
        window = mix(window * MULTIPLIER + words.hash[i : i + last])
    inside = np.flatnonzero(words.text[:last] == words.text[WINDOW_WORDS - 1 :])
    _, which, times = np.unique(window[inside], return_inverse=True, return_counts=True)
    marked = np.zeros(len(words.hash), bool)
    for i in range(WINDOW_WORDS):
        marked[inside[times[which] > 1] + i] = True
    return np.bincount(words.text[marked], minlength=n)


def text_counts(texts: Texts) -> list[np.ndarray]:
    """The ``COUNTS`` of every text of a slice."""
    words, n = find_words(texts, lower=False), len(texts.edges) - 1
    lines, copies = _lines(texts, words)
    in_word = np.zeros(len(texts.data) + 1, np.int8)
    in_word[words.start] += 1
    in_word[words.end] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    return [
        np.bincount(words.text, minlength=n),
        _totals(CODE_POINTS[texts.data] & in_word, texts.edges),
        _totals(SYMBOLS[texts.data], texts.edges),
        lines,
        copies,
        _repeated_words(words, n),
        _totals(CAPITALS[texts.data], texts.edges),
        _totals(SHOUTS[texts.data], texts.edges),
    ]


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every document; a null text has none of anything.

    Words end at ASCII white space. ``n_dup_lines`` are lines with a word that equal an
    earlier line of the text, ``n_repeat_words`` the words in runs of three that
    the text has more than once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids = batch.column(0).slice(texts.first, len(texts.edges) - 1)
                yield pa.record_batch([ids, *(pa.array(x.astype(np.int64)) for x in text_counts(texts))], ["doc_id", *COUNTS])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0).cast("byte")


def rules() -> dict[str, Column]:
    """Votes on the counts of a text: 1 for good, -1 for bad, 0 where the rule can't tell."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    symbols, shouts, repeats = (F.col(c) / words for c in ("n_symbols", "n_shouts", "n_repeat_words"))
    length, capitals = F.col("word_chars") / words, F.col("n_capitals") / F.nullif(F.col("word_chars"), F.lit(0))
    copies = F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))
    return {
        "few_symbols": _vote(symbols, symbols < 0.05, symbols > 0.2),
        "no_shouting": _vote(shouts, shouts < 0.05, shouts > 0.2),
        "few_capitals": _vote(capitals, capitals < 0.15, capitals > 0.4),
        "little_repeated": _vote(repeats, repeats < 0.15, repeats > 0.4),
        "no_copied_lines": _vote(copies, (copies < 0.1) & (F.col("n_lines") >= 3), copies > 0.5),
        "usual_words": _vote(length, length.between(3, 9), (length < 2) | (length > 15)),
    }


def estimate(votes: np.ndarray, counts: np.ndarray, turns: int = 100, weight: float = 10.0) -> np.ndarray:
    """Probability that texts with each pattern of votes are good, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per rule. Every rule has two unknown
    accuracies, on good texts and on bad ones, which must differ: most rules catch
    one kind of bad text and pass the others. ``weight`` texts' worth of the first
    guess keeps rules that hardly ever vote from extremes. A rule is taken to be
    wrong about few good texts, else a common kind of junk would count as good.
    """
    good = FIRST_GUESS["good"]
    right = np.array([[FIRST_GUESS["right_if_good"]], [FIRST_GUESS["right_if_bad"]]]) * np.ones(votes.shape[1])
    start = right.copy()
    up, down = (votes == 1).astype(float), (votes == -1).astype(float)
    chance = np.full(len(votes), good)
    for _ in range(turns):
        if_good = up @ np.log(right[0]) + down @ np.log(1 - right[0]) + np.log(good)
        if_bad = down @ np.log(right[1]) + up @ np.log(1 - right[1]) + np.log(1 - good)
        chance = 1 / (1 + np.exp(np.clip(if_bad - if_good, -500, 500)))
        of_good, of_bad = counts * chance, counts * (1 - chance)
        good = (of_good.sum() + weight * FIRST_GUESS["good"]) / (counts.sum() + weight)
        right[0] = np.maximum((of_good @ up + weight * start[0]) / (of_good @ (up + down) + weight), LEAST_RIGHT_IF_GOOD)
        right[1] = (of_bad @ down + weight * start[1]) / (of_bad @ (up + down) + weight)
    return chance


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The measures of every document with ``probability`` of good quality and ``good``.

    The accuracies are estimated from the vote patterns of all documents. There
    are at most 3 to the power of the number of rules, however many documents. A
    text without words gets no votes, and the share of good texts as its probability.
    """
    measured = cut_lineage(measure(docs))
    named = rules()
    voted = measured.select("*", F.struct(*(vote.alias(name) for name, vote in named.items())).alias("votes"))
    patterns = voted.groupBy("votes").count().toPandas()
    votes = np.array([list(v) for v in patterns["votes"]], np.int64).reshape(-1, len(named))
    patterns = pd.DataFrame(votes, columns=list(named)).assign(probability=estimate(votes, patterns["count"].to_numpy(float)))
    schema = ", ".join(f"{name} int" for name in named) + ", probability double"
    known = docs.sparkSession.createDataFrame(patterns, schema)
    known = known.select(F.struct(*(F.col(name).cast("byte").alias(name) for name in named)).alias("votes"), "probability")
    return voted.join(F.broadcast(known), "votes").drop("votes").withColumn("good", F.col("probability") >= least)
