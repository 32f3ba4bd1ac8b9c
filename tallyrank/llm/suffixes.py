"""Removal of passages that an earlier document holds already, by sorted suffixes.

A passage of ``MATCH`` bytes is removed if it also starts in a document with a
smaller id. Sorting every suffix of a corpus would move each text fifty times, so
the suffixes are thinned out without losing a match:

1. Texts are put together in compressed blocks of a few megabytes.
2. In every ``MATCH`` bytes one suffix stands for the rest: the one whose first
   ``LEAD`` bytes have the smallest hash. Equal passages choose the same one, so
   a passage can only be repeated if the lead of its suffix is.
3. Leads are counted across blocks by short hashes; most occur once and go no
   further.
4. The rest are range-partitioned by their lead, between splitters sampled from
   the corpus. Each range sorts its suffixes by multikey quicksort, eight bytes at
   a time, and compares neighbours to find the smallest document of each passage.
   Ranges end between two leads, so equal passages are never apart.

Within a block, equal contexts are sent once, for their first document: a passage
that stands in a third of all documents costs one record a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrank.llm import blocks as block_store
from tallyrank.llm.blocks import Block, by_bucket, hash_buckets, pack_array, read_block, rows_of, text_blocks, unpack_array, with_answers
from tallyrank.llm.words import LANE, hash_ranges, mix
from tallyrank.session import cut_lineage

MATCH = 50
LEAD = 24
WINDOW = MATCH - LEAD + 1
STRIDE = 1 << 16
SAMPLES_A_RANGE = 60
MOST_SPLITTERS = 20_000
FOUND_FIELDS = [("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept", T.BinaryType())]
LANE_STARTS = [*range(0, MATCH - LANE, LANE), MATCH - LANE]


class Runs(NamedTuple):
    """Neighbouring passages that share a suffix: first passage, number, suffix, text."""

    start: np.ndarray
    count: np.ndarray
    suffix: np.ndarray
    text: np.ndarray


def _lanes(data: np.ndarray) -> np.ndarray:
    """Eight bytes from every position, as one integer each."""
    padded = np.concatenate([data, np.zeros(LEAD + LANE, np.uint8)])
    return np.ndarray(len(data) + LEAD, "<u8", padded, strides=(1,))


def _lead_hash(lanes: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """Hash of the ``LEAD`` bytes from each position."""
    if isinstance(at, slice):
        a, b, c = (lanes[at.start + k : at.stop + k] for k in (0, LANE, 2 * LANE))
    else:
        a, b, c = (lanes[at + k] for k in (0, LANE, 2 * LANE))
    return mix(mix(a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F) + c)


def suffix_runs(block: Block) -> Runs:
    """The suffix that stands for each passage, as runs of passages that share one."""
    n = len(block.data)
    lanes, chosen = _lanes(block.data), np.zeros(max(0, n - MATCH + 1), np.int64)
    for at in range(0, len(chosen), STRIDE):
        stop = min(at + STRIDE, len(chosen))
        place = np.arange(stop - at + WINDOW - 1, dtype=np.uint64)
        least = (_lead_hash(lanes, slice(at, stop + WINDOW - 1)) & np.uint64(0xFFFFFFFF00000000)) | place
        width = 1
        while width < WINDOW:  # smallest hash of each window, the leftmost where several tie
            step = min(width, WINDOW - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        chosen[at:stop] = (least & np.uint64(0xFFFFFFFF)).astype(np.int64) + at
    whole = np.ones(len(chosen), bool)
    for low, high in zip(block.edges[:-1].tolist(), block.edges[1:].tolist(), strict=True):
        whole[max(low, high - MATCH + 1) : high] = False
    opens = whole.copy()
    opens[1:] &= (chosen[1:] != chosen[:-1]) | ~whole[:-1]
    closes = whole.copy()
    closes[:-1] &= (chosen[1:] != chosen[:-1]) | ~whole[1:]
    start = np.flatnonzero(opens)
    return Runs(start, np.flatnonzero(closes) + 1 - start, chosen[start], np.searchsorted(block.edges, start, "right") - 1)


def _keys(block: Block, runs: Runs, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and short hash of each different lead, and the lead of each run."""
    hashes = mix(_lead_hash(_lanes(block.data), runs.suffix) + np.uint64(1))
    packed = (hash_buckets(hashes, n) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
    keys, lead, times = np.unique(packed, return_inverse=True, return_counts=True)
    return keys, lead, times


def _leads(blocks: DataFrame, n: int) -> DataFrame:
    """Short hashes of the leads in each block, dealt to ``n`` buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rest, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                _, block = read_block(rest, texts)
                keys, _, _ = _keys(block, suffix_runs(block), n)
                short = keys.astype("<u4")
                if rows := [(number, b, short[at].tobytes()) for b, at in by_bucket(keys >> np.uint64(32))]:
                    yield rows_of(rows, ["block", "bucket", "payload"])

    return blocks.select("block", "rest", "texts").mapInArrow(run, "block long, bucket long, payload binary")


def _recurring(group: pd.DataFrame) -> pd.DataFrame:
    """For each block's leads in a bucket, a bit: does another block have it too?"""
    parts = [np.frombuffer(p, "<u4") for p in group["payload"]]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return group.assign(payload=[np.packbits(x).tobytes() for x in np.split(again, cuts)])


class _Contexts(NamedTuple):
    """Passages that may be repeated: runs, and for each the first run with the same bytes."""

    runs: Runs
    first: np.ndarray
    same_as: np.ndarray


def _contexts(block: Block, answers: list, n: int) -> _Contexts:
    runs = suffix_runs(block)
    keys, lead, times = _keys(block, runs, n)
    again = times > 1
    bits = {a["bucket"]: a["payload"] for a in answers if a["kind"] == 0}
    for bucket, at in by_bucket(keys >> np.uint64(32)):
        again[at] |= np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=at.stop - at.start).astype(bool)
    runs = Runs(*(x[again[lead]] for x in runs))
    hashes = hash_ranges(block.data, runs.start, runs.start + runs.count + MATCH - 1)
    _, first, same_as = np.unique(hashes, return_index=True, return_inverse=True)
    return _Contexts(runs, first, same_as)


def _leading(block: Block, at: np.ndarray) -> np.ndarray:
    padded = np.concatenate([block.data, np.zeros(LEAD, np.uint8)])
    return np.ascontiguousarray(padded[at[:, None] + np.arange(LEAD)]).view(f"S{LEAD}").ravel()


class Splitters(NamedTuple):
    """Leads that end the ranges; beyond ``MOST_SPLITTERS`` each range is also cut in ``shares`` by hash."""

    leads: np.ndarray
    shares: int


def _ranges(block: Block, found: _Contexts, splitters: Splitters) -> tuple[np.ndarray, np.ndarray]:
    """Order of the different contexts by range, and the range of each in that order."""
    suffix = found.runs.suffix[found.first]
    share = _lead_hash(_lanes(block.data), suffix) % np.uint64(splitters.shares)
    ranges = np.searchsorted(splitters.leads, _leading(block, suffix), "right") * splitters.shares + share.astype(np.int64)
    order = np.argsort(ranges, kind="stable")
    return order, ranges[order]


def _suffixes(blocks: DataFrame, n: int, splitters: Splitters) -> DataFrame:
    """Contexts that may be repeated, dealt to ranges of their leads."""
    shared = blocks.sparkSession.sparkContext.broadcast(splitters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rest, texts, answers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                _, block = read_block(rest, texts)
                found = _contexts(block, answers or [], n)
                order, ranges = _ranges(block, found, shared.value)
                rows = []
                for r, at in by_bucket(ranges):
                    own = found.first[order[at]]
                    start, count = found.runs.start[own], found.runs.count[own]
                    length = count + MATCH - 1
                    into = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                    passage = block.data[np.repeat(start, length) + into]
                    rows.append((number, r, pack_array(count.astype(np.uint8)), pack_array(block.ids[found.runs.text[own]]), pack_array(passage)))
                if rows:
                    yield rows_of(rows, ["block", "bucket", "counts", "ids", "passages"])

    return blocks.select("block", "rest", "texts", "answers").mapInArrow(
        run, "block long, bucket long, counts binary, ids binary, passages binary"
    )


def sort_passages(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages that occur more than once: their order, and where a new one begins in it.

    Multikey quicksort on eight bytes at a time: passages equal so far are sorted by
    the next bytes, only where these differ, and those left alone drop out.
    """
    lanes = _lanes(data)
    order, new = np.arange(len(start)), np.zeros(len(start), bool)
    new[:1] = True
    for at in LANE_STARTS:
        if not len(order):
            break
        key = lanes[start[order] + at].byteswap()
        part = np.cumsum(new) - 1
        differs = np.zeros(part[-1] + 1, bool)
        differs[part[1:][(key[1:] != key[:-1]) & ~new[1:]]] = True
        rows = np.flatnonzero(differs[part])
        sub = np.lexsort((key[rows], part[rows]))
        order[rows], key[rows] = order[rows[sub]], key[rows[sub]]
        new[1:] |= key[1:] != key[:-1]
        alone = new & np.append(new[1:], True)
        order, new = order[~alone], new[~alone]
    return order, new


def _earlier(group: pd.DataFrame) -> pd.DataFrame:
    """For each passage of a range, a bit: does a document with a smaller id have it?"""
    counts = [unpack_array(x, "u1").astype(np.int64) for x in group["counts"]]
    data = np.concatenate([unpack_array(x, "u1") for x in group["passages"]])
    ids = np.concatenate([unpack_array(x, "<i8") for x in group["ids"]])
    count = np.concatenate(counts)
    length = count + MATCH - 1
    into = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(np.cumsum(length) - length, count) + into
    ids = np.repeat(ids, count)
    order, new = sort_passages(data, start)
    earlier = np.zeros(len(start), bool)
    if len(order):
        least = np.minimum.reduceat(ids[order], np.flatnonzero(new))
        earlier[order] = ids[order] > least[np.cumsum(new) - 1]
    cuts = np.cumsum([c.sum() for c in counts])[:-1]
    return group[["block", "bucket"]].assign(payload=[np.packbits(x).tobytes() for x in np.split(earlier, cuts)])


def _removed(block: Block, answers: list, n: int, splitters: Splitters) -> np.ndarray:
    """Which bytes of a block an earlier document has in a passage."""
    found = _contexts(block, answers, n)
    order, ranges = _ranges(block, found, splitters)
    bits = {a["bucket"]: a["payload"] for a in answers if a["kind"] == 1}
    counts = found.runs.count[found.first]
    begin = np.cumsum(counts) - counts
    earlier = np.zeros(int(counts.sum()), bool)
    for r, at in by_bucket(ranges):
        own = order[at]
        into = np.arange(counts[own].sum()) - np.repeat(np.cumsum(counts[own]) - counts[own], counts[own])
        earlier[np.repeat(begin[own], counts[own]) + into] = np.unpackbits(np.frombuffer(bits[r], np.uint8), count=len(into))
    runs = found.runs
    into = np.arange(runs.count.sum()) - np.repeat(np.cumsum(runs.count) - runs.count, runs.count)
    ids = block.ids[runs.text]
    later = ids > ids[found.first][found.same_as]
    repeated = earlier[np.repeat(begin[found.same_as], runs.count) + into] | np.repeat(later, runs.count)
    place = (np.repeat(runs.start, runs.count) + into)[repeated]
    change = np.zeros(len(block.data) + MATCH + 1, np.int32)
    change[place] += 1
    change[place + MATCH] -= 1
    return np.cumsum(change)[: len(block.data)] > 0


def repeated_passages(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` but ``text``, with what is left of each text.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``
    (the other bytes of the UTF-8 text, joined); columns with these names are
    replaced. Passages are judged on the input, never across texts. Null texts are
    empty. Rows without an id come after all others; rows with the same id don't
    remove each other's text.
    """
    spark = docs.sparkSession
    docs = docs.drop(*(name for name, _ in FOUND_FIELDS)).withColumn("doc_id", F.col("doc_id").cast("long"))
    blocks = cut_lineage(text_blocks(docs))
    size = blocks.agg(F.sum("size")).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // (32 * block_store.BLOCK_BYTES)))
    splitters = _splitters(blocks, max(1, size // (2 * block_store.BLOCK_BYTES)))
    answer = "block long, bucket long, payload binary"
    recurring = cut_lineage(_leads(blocks, n).groupBy("bucket").applyInPandas(_recurring, answer)).withColumn("kind", F.lit(0))
    suffixes = _suffixes(with_answers(blocks, recurring), n, splitters)
    earlier = suffixes.groupBy("bucket").applyInPandas(_earlier, answer).withColumn("kind", F.lit(1))
    shared = spark.sparkContext.broadcast(splitters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rest, texts, answers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                table, block = read_block(rest, texts)
                gone = _removed(block, answers or [], n, shared.value)
                rows = []
                for low, high in zip(block.edges[:-1], block.edges[1:], strict=True):
                    own = gone[low:high]
                    spans = int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum())
                    rows.append((int(high - low), int(own.sum()), spans, block.data[low:high][~own].tobytes()))
                for (name, _), values in zip(FOUND_FIELDS, zip(*rows, strict=True), strict=True):
                    table = table.append_column(name, pa.array(values))
                yield from table.to_batches()

    rest = [f for f in docs.schema.fields if f.name != "text"]
    schema = T.StructType([*rest, *(T.StructField(*f) for f in FOUND_FIELDS)])
    return with_answers(blocks, recurring.union(earlier)).select("rest", "texts", "answers").mapInArrow(run, schema)


def _splitters(blocks: DataFrame, ranges: int) -> Splitters:
    """Leads that cut the corpus into about ``ranges`` even parts, from a bounded sample."""
    shares = -(-ranges // MOST_SPLITTERS)
    ranges = -(-ranges // shares)
    each = max(1, -(-SAMPLES_A_RANGE * ranges // max(1, blocks.count())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rest, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                _, block = read_block(rest, texts)
                at = np.random.default_rng(number).integers(0, max(1, len(block.data) - LEAD), each)
                yield pa.record_batch([pa.array([bytes(block.data[i : i + LEAD]) for i in at.tolist()], pa.binary())], ["lead"])

    sampled = blocks.select("block", "rest", "texts").mapInArrow(run, "lead binary").toPandas()["lead"]
    leads = np.sort(np.array([bytes(x) for x in sampled], f"S{LEAD}"))
    return Splitters(np.unique(leads[:: max(1, len(leads) // ranges)][1:]), shares)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts, and ``n_chars`` to match if there.

    A character that loses some of its bytes goes as a whole. Documents of which
    nothing but white space is left are dropped; texts without a repeat stay as they
    are, nulls too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept.decode("utf-8", "ignore") for kept in batch.column("kept").to_pylist()]
            yield batch.drop_columns("kept").append_column("text", pa.array(texts, pa.string()))

    found = repeated_passages(docs.withColumn("_null", F.col("text").isNull())).drop("n_bytes", "n_spans")
    schema = T.StructType([*(f for f in found.schema.fields if f.name != "kept"), T.StructField("text", T.StringType())])
    left = found.mapInArrow(run, schema).where("n_removed = 0 or text rlike '[^\\\\s]'")
    left = left.withColumn("text", F.when(~F.col("_null"), F.col("text")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return left.select(docs.columns)
