"""Documents that hold passages of benchmark tests, found by greedy string tiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.ids import id_set
from tallyrank.llm.words import MULTIPLIER, Texts, Words, find_words, mix, text_slices

BLOCK_WORDS = 2_000_000
FILTER_BITS = 22
LETTERS = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
BLANKED = np.where(LETTERS, np.arange(256), 0x20).astype(np.uint8)


def plain_words(column: pa.Array) -> Iterator[tuple[Texts, Words]]:
    """Lower-case words without punctuation, so that changes of either hide nothing."""
    for texts in text_slices(pc.utf8_lower(column)):
        yield texts, find_words(Texts(texts.first, BLANKED[texts.data], texts.edges), lower=False)


def seed_hashes(words: Words, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hash of every run of ``seed`` words within a text, and each run's first word."""
    n = len(words.hash) - seed + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = words.hash[:n].copy()
    for i in range(1, seed):
        rolled = rolled * MULTIPLIER + words.hash[i : i + n]
    inside = np.flatnonzero(words.text[:n] == words.text[seed - 1 :])
    return mix(rolled[inside]), inside


def greedy_tiles(item: np.ndarray, text: np.ndarray, pairs: list[tuple[int, int]], shortest: int) -> int:
    """Words of ``item`` covered by non-overlapping matches with ``text``, longest first.

    ``pairs`` holds places (in item, in text) where ``shortest`` words agree. Each
    turn extends the open ones over unmarked words, marks the longest matches in
    both, and goes on until none of ``shortest`` words is left.
    """
    marked_item, marked_text, covered = np.zeros(len(item), bool), set(), 0

    def reach(i: int, j: int) -> int:
        n = 0
        while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and not marked_item[i + n] and j + n not in marked_text:
            n += 1
        return n

    lengths = [(reach(i, j), i, j) for i, j in pairs]
    while lengths := [x for x in lengths if x[0] >= shortest]:
        longest = max(lengths)[0]
        for n, i, j in sorted(lengths, key=lambda x: (-x[0], x[1], x[2])):
            if n < longest:
                break
            if reach(i, j) >= n:
                marked_item[i : i + n] = True
                marked_text.update(range(j, j + n))
                covered += n
        lengths = [(min(n, reach(i, j)), i, j) for n, i, j in lengths if not marked_item[i]]
    return covered


class _Index:
    """Seeds of a block of tests, with a bit table that turns most other seeds away at once."""

    def __init__(self, items: list[tuple[int, np.ndarray]], seed: int):
        self.items = items
        texts = np.repeat(np.arange(len(items)), [len(w) for _, w in items])
        joined = np.concatenate([w for _, w in items]) if items else np.zeros(0, np.uint64)
        words = Words(texts, texts, texts, joined)
        hashes, first = seed_hashes(words, seed)
        starts = np.concatenate([[0], np.cumsum([len(w) for _, w in items])])
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for h, at in zip(hashes.tolist(), first.tolist(), strict=True):
            self.places[h].append((int(texts[at]), at - int(starts[texts[at]])))
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[hashes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
        return np.array([i for i in maybe.tolist() if int(hashes[i]) in self.places], np.int64)


def _covered(texts: Texts, words: Words, index: _Index, seed: int, threshold: float) -> Iterator[tuple[int, int, int, float]]:
    """(row, item, covered words, coverage) of a slice's texts that reach the threshold."""
    hashes, first = seed_hashes(words, seed)
    hits = index.hits(hashes)
    found: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    begins = np.searchsorted(words.text, np.arange(len(texts.edges)))
    for at in hits.tolist():
        row = int(words.text[first[at]])
        for item, place in index.places[int(hashes[at])]:
            found[row, item].append((place, int(first[at] - begins[row])))
    for (row, item), pairs in found.items():
        item_id, own = index.items[item]
        reachable = np.zeros(len(own) + seed, bool)
        for place, _ in pairs:
            reachable[place : place + seed] = True
        if reachable.sum() < threshold * len(own):
            continue
        covered = greedy_tiles(own, words.hash[begins[row] : begins[row + 1]], pairs, seed)
        if covered >= threshold * len(own):
            yield texts.first + row, item_id, covered, covered / len(own)


def contaminated(docs: DataFrame, tests: DataFrame, seed: int = 4, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, covered_words, coverage)`` of documents that hold a test's text.

    Places where ``seed`` words in a row agree are joined, then the longest
    matches are marked in turn, so a passage counts whatever the order of its
    parts. A pair is reported when at least ``threshold`` of the test's words are
    covered. ``tests`` has ``item_id`` and ``text``; tests shorter than a seed, with
    a null id or null text can't match. Case and punctuation don't matter.

    Tests go out to the documents in blocks of at most 2 million words, so each
    broadcast is bounded; more tests take more passes over the documents.
    """
    blocks = [_Index(items, seed) for items in _test_blocks(tests, seed)]
    context = docs.sparkSession.sparkContext
    schema = "doc_id long, item_id long, covered_words long, coverage double"
    names = ["doc_id", "item_id", "covered_words", "coverage"]
    slim = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in blocks:
        shared = context.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts, words in plain_words(batch.column(1)):
                    if rows := list(_covered(texts, words, shared.value, seed, threshold)):
                        row, *rest = zip(*rows, strict=True)
                        yield pa.record_batch([batch.column(0).take(pa.array(row)), *map(pa.array, rest)], names)

        found = found.union(slim.mapInArrow(run, schema))
    return found


def _test_blocks(tests: DataFrame, seed: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    block, size = [], 0
    for row in tests.select(F.col("item_id").cast("long"), "text").where("item_id is not null").toLocalIterator():
        words = next(plain_words(pa.array([row.text], pa.string())))[1].hash
        if len(words) < seed:
            continue
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row.item_id, words))
        size += len(words)
    if block:
        yield block


def remove_contaminated(docs: DataFrame, tests: DataFrame, seed: int = 4, threshold: float = 0.5) -> DataFrame:
    """The documents without those that hold a test's text; rows with a null id stay."""
    leaked = id_set(contaminated(docs, tests, seed, threshold))
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
