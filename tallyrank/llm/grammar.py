"""Compressed token files: Re-Pair grammars that decode any document by itself.

A file row is a shard: documents in ascending order of their ids, whose token ids
are written as symbols. Symbols from ``base`` up stand for a pair of smaller
symbols, and the one before ``base`` for the id that ends a document.
The payload holds, as little-endian integers:

====================  ==========================================================
``magic`` (4 bytes)   ``RPG1``
five ``uint32``       ``base``, end id, rules, documents, symbols
``uint32 x 2``        each rule's pair
``uint32``            each rule's expansion length
``int64``             each document's id
``uint32``            each document's end in the symbols
``uint32``            the symbols
====================  ==========================================================
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.tokens import text_encoder

MAGIC = b"RPG1"
SHARD_IDS = 2_000_000
LEAST_OFTEN = 6
LEAST_GAIN = 0.02
TABLE_BITS = 21
NO_DOC = np.iinfo(np.int64).min


class Grammar(NamedTuple):
    """Symbols of a shard and the rules that expand them."""

    base: int
    end_id: int
    pairs: np.ndarray  # (rules, 2)
    lengths: np.ndarray  # ids that each rule stands for
    docs: np.ndarray
    ends: np.ndarray  # of each document, in symbols
    symbols: np.ndarray

    def symbol_lengths(self) -> np.ndarray:
        rule = self.symbols.astype(np.int64) - self.base
        return np.where(rule >= 0, np.append(self.lengths, 1)[np.maximum(rule, -1)], 1)

    def decode(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids of the documents ``first`` to ``last``, from their own symbols alone."""
        edges = np.concatenate([[0], self.ends])
        symbols = self.symbols[edges[first] : edges[len(self.docs) if last is None else last]].astype(np.int64)
        while len(rules := np.flatnonzero(symbols >= self.base)):
            wide = symbols >= self.base
            at = np.cumsum(1 + wide) - 1 - wide
            out = np.empty(len(symbols) + len(rules), np.int64)
            out[at] = symbols
            pair = self.pairs[symbols[rules] - self.base]
            out[at[rules]], out[at[rules] + 1] = pair[:, 0], pair[:, 1]
            symbols = out
        return np.where(symbols == self.base - 1, self.end_id, symbols).astype("<u4")


def _best_pairs(symbols: np.ndarray, stop: int, least: int) -> np.ndarray:
    """Places of frequent pairs that don't overlap, the more frequent one first.

    Pairs are counted in a table by hash. That may overrate a pair, which
    only affects the choice; the caller counts what was chosen.
    """
    slots = symbols[:-1].astype(np.uint64)
    slots <<= np.uint64(32)
    slots |= symbols[1:]
    slots *= np.uint64(0x9E3779B97F4A7C15)
    slots >>= np.uint64(64 - TABLE_BITS)
    slots = slots.view(np.int64)
    times = np.bincount(slots, minlength=1 << TABLE_BITS)
    ranks = np.where(times >= least, (times << TABLE_BITS) | np.arange(1 << TABLE_BITS), 0)  # equal counts go by the hash
    rank = np.zeros(len(symbols) + 1, np.int64)
    rank[1:-1] = ranks[slots]
    stops = np.flatnonzero(symbols == stop)
    rank[stops] = rank[stops + 1] = 0
    return np.flatnonzero((rank[1:-1] > rank[:-2]) & (rank[1:-1] >= rank[2:]))


def compress(symbols: np.ndarray, base: int, least: int = LEAST_OFTEN, gain: float = LEAST_GAIN) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rule pairs after repeatedly replacing the frequent pairs.

    Every turn counts all pairs and gives each one that can be replaced ``least``
    times a new symbol. The symbol before ``base`` ends a document and is never part
    of a pair. It ends when a turn shortens the rest by less than ``gain``.
    """
    rules = [np.zeros((0, 2), np.int64)]
    known = 0
    while True:
        chosen = _best_pairs(symbols, base - 1, least) if len(symbols) > 1 else symbols[:0]
        own = (symbols[chosen].astype(np.uint64) << np.uint64(32)) | symbols[chosen + 1]
        pairs, which, uses = np.unique(own, return_inverse=True, return_counts=True)
        worth = uses >= least
        number = np.cumsum(worth) - 1
        chosen, which = chosen[worth[which]], which[worth[which]]
        if len(chosen) <= gain * len(symbols):
            return symbols, np.concatenate(rules)
        symbols = symbols.copy()
        symbols[chosen] = base + known + number[which]
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        symbols, pairs = symbols[left], pairs[worth]
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(np.int64))
        known += len(pairs)


def _expansion_lengths(pairs: np.ndarray, base: int) -> np.ndarray:
    """Ids behind each rule; a rule's parts always come before it."""
    lengths = np.zeros(len(pairs), np.int64)
    while len(open_rules := np.flatnonzero(lengths == 0)):
        parts = pairs[open_rules] - base
        sizes = np.where(parts < 0, 1, lengths[np.maximum(parts, 0)])
        lengths[open_rules] = np.where((sizes > 0).all(axis=1), sizes.sum(axis=1), 0)
    return lengths


def write_shard(docs: list[int], ids: list[bytes]) -> bytes:
    """The payload of a shard; all documents end with the same id, which they may also hold elsewhere."""
    flat = np.frombuffer(b"".join(ids), "<u4").copy()
    last = np.cumsum([len(x) // 4 for x in ids]) - 1
    end_id, stop = int(flat[last[0]]), int(flat.max()) + 1
    flat[last] = stop
    symbols, pairs = compress(flat, stop + 1)
    ends = np.flatnonzero(symbols == stop) + 1
    head = np.array([stop + 1, end_id, len(pairs), len(docs), len(symbols)], "<u4")
    parts = [pairs.astype("<u4"), _expansion_lengths(pairs, stop + 1).astype("<u4"), np.array(docs, "<i8"), ends.astype("<u4"), symbols.astype("<u4")]
    return MAGIC + head.tobytes() + b"".join(p.tobytes() for p in parts)


def read_shard(payload: bytes) -> Grammar:
    """The grammar in a payload; arrays are views, so single documents cost little."""
    if payload[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token grammar")
    at = len(MAGIC) + 20
    base, end_id, rules, docs, symbols = np.frombuffer(payload, "<u4", 5, len(MAGIC)).tolist()
    found = []
    for dtype, n in (("<u4", 2 * rules), ("<u4", rules), ("<i8", docs), ("<u4", docs), ("<u4", symbols)):
        found.append(np.frombuffer(payload, dtype, n, at))
        at += found[-1].nbytes
    return Grammar(base, end_id, found[0].reshape(-1, 2), found[1], found[2], found[3], found[4])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all texts and write them to ``path`` in ascending order of ``doc_id``.

    Documents are range-partitioned by id and sorted; each task closes a shard after
    about two million ids. Null texts are empty, and rows without an id come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        ids: list[bytes] = []
        own: list[int] = []
        size, number = 0, TaskContext.get().partitionId() << 32

        def shard() -> pa.RecordBatch:
            columns = [pa.array([number]), pa.array([size]), pa.array([write_shard(own, ids)], pa.binary())]
            return pa.record_batch(columns, ["shard", "n_ids", "payload"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own.append(NO_DOC if doc_id is None else doc_id)
                ids.append(encoder.encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= SHARD_IDS:
                    yield shard()
                    ids, own, size, number = [], [], 0, number + 1
        if own:
            yield shard()

    slim = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "shard long, n_ids long, payload binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; the sizes of the shards,
    one number each, are added up for it.
    """
    files = spark.read.parquet(path)
    sizes = files.select("shard", "n_ids").toPandas().sort_values("shard")
    before = dict(zip(sizes["shard"].tolist(), (sizes["n_ids"].cumsum() - sizes["n_ids"]).tolist(), strict=True))
    shared = spark.sparkContext.broadcast(before)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shard = read_shard(payload.as_py())
                ids = shard.decode()
                sizes = np.add.reduceat(shard.symbol_lengths(), np.concatenate([[0], shard.ends[:-1]]))
                edges = np.concatenate([[0], np.cumsum(sizes)])
                parts = [ids[low:high].tobytes() for low, high in zip(edges[:-1], edges[1:], strict=True)]
                docs = pa.array(shard.docs, mask=shard.docs == NO_DOC)
                yield pa.record_batch([docs, pa.array(edges[:-1] + shared.value[number]), pa.array(sizes), pa.array(parts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return files.select("shard", "payload").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
