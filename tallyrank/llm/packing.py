"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrank.llm.tokens import text_encoder
from tallyrank.session import cut_lineage, scratch_path

ID_BYTES = 4
# Rows handed back to Spark at once, of up to 4 KB each in sequences of 1024 ids.
ROWS_OUT = 512
GROUP_BITS, ROUND_BITS = 24, 56


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's ids and the end id, in pieces.

    ``ids`` holds little-endian unsigned 32-bit integers. A document of more than
    ``capacity`` ids is cut into pieces of that length, the first one taking what
    is left over. A null text counts as empty and gives the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // ID_BYTES
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, piece, start, stop - start, ids[ID_BYTES * start : ID_BYTES * stop]))
                if len(rows) >= ROWS_OUT:
                    yield pa.record_batch([pa.array(x) if x[0] is not None else pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)
                    rows = []
        if rows:
            yield pa.record_batch([pa.array(x) if x[0] is not None else pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece long, start long, length long, ids binary"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bin, offset)`` of each item and the free space of each bin.

    Longest items first, each into the fullest bin with room. Bins wait by their
    free space, and a bit set of the spaces in use finds the best fit at once.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, free = 0, []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fits := spaces >> size:
            space = size + (fits & -fits).bit_length() - 1
            chosen = waiting[space].pop()
            if not waiting[space]:
                spaces ^= 1 << space
        else:
            chosen, space = len(free), capacity
            free.append(capacity)
        bins[i], offsets[i] = chosen, capacity - space
        free[chosen] = left = space - size
        waiting[left].append(chosen)
        spaces |= 1 << left
    return bins, offsets, np.array(free, np.int64)


def bins_needed(lengths: np.ndarray, capacity: int, steps: int = 12) -> int:
    """A proven lower bound on the bins, from two families of dual feasible functions.

    Such a function maps sizes so that items fitting one bin never sum to more
    than 1; the mapped total is then a bound. One family rounds items over
    ``capacity - t`` up to a whole bin and drops those under ``t``, the other
    rounds sizes to multiples of ``1 / k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    total, number = np.cumsum(counts * sizes), np.cumsum(counts)
    t = np.arange(1, capacity // 2 + 1)
    large = (number[-1] - number[capacity - t]) * capacity + total[capacity - t] - total[t - 1]
    best = max(int(total[-1]), int(large.max()) if len(t) else 0)
    found = -(-best // capacity)
    for k in range(1, steps + 1):
        whole = (k + 1) * sizes % capacity == 0
        mapped = np.where(whole, sizes * k, (k + 1) * sizes // capacity * capacity)
        found = max(found, -(-int((counts * mapped).sum()) // (k * capacity)))
    return found


def _filler(capacity: int, turn: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one group; ``_open`` marks the pieces that a later turn may place better."""

    def fill(key: tuple, items: pd.DataFrame) -> pd.DataFrame:
        lengths = items["length"].to_numpy(np.int64)
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        opened = (free > 0) & (not last)
        if len(free) == bins_needed(lengths, capacity):
            opened &= np.arange(len(free)) == free.argmax()
        base = (turn << ROUND_BITS) + (int(key[0]) << GROUP_BITS)
        return items.drop(columns="_group").assign(sequence_id=base + bins, offset=offsets, _open=opened[bins])

    return fill


def pack(pieces: DataFrame, capacity: int, group_rows: int = 20_000, max_rounds: int = 6) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of ``capacity``.

    ``pieces`` needs ``length`` (0 to ``capacity``); all its columns are kept, but
    for two of the names that are added. Pieces are dealt to groups of about
    ``group_rows``, and each group is packed best-fit decreasing. Where the number
    of bins equals the group's lower bound, no packing of it is better, and only
    its emptiest bin stays open to others; a group with a gap opens every bin that
    isn't full. The pieces of open bins are dealt anew and packed together, until
    one group holds them all or ``max_rounds`` is reached. No pieces, no rows.
    """
    keep = pieces.drop("sequence_id", "offset", "_group", "_open")
    schema = T.StructType([*keep.schema.fields, *(T.StructField(n, T.LongType()) for n in ("sequence_id", "offset"))])
    with_open = T.StructType([*schema.fields, T.StructField("_open", T.BooleanType())])
    left, done = cut_lineage(keep), []
    for turn in range(max_rounds):
        rows = left.count()
        groups = max(1, round(rows / group_rows))
        last = groups == 1 or turn == max_rounds - 1
        dealt = left.withColumn("_group", F.floor(F.rand(turn) * groups).cast("long"))
        packed = cut_lineage(dealt.groupBy("_group").applyInPandas(_filler(capacity, turn, last), with_open))
        done.append(packed.where("not _open").drop("_open"))
        if last:
            break
        left = packed.where("_open").drop("sequence_id", "offset", "_open")
    return reduce(DataFrame.union, done)


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Training sequences with the token ids of all documents, as rows of one piece each.

    The columns of ``token_pieces`` with ``sequence_id`` and ``offset``. The rows of a
    sequence stand together by offset, so their ``ids`` in a row are the sequence.
    Texts are encoded once, into a table of their own; only lengths are packed, and
    the places found are joined to the ids by a number that each piece gets there.
    """
    path = scratch_path(docs.sparkSession, "token_pieces")
    token_pieces(docs, tokenizer, end_id, capacity).withColumn("_piece", F.monotonically_increasing_id()).write.parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    places = pack(pieces.select("_piece", "length"), capacity).drop("length")
    placed = pieces.join(places, "_piece").drop("_piece").withColumn("piece", F.col("piece").cast("int"))
    return placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


def packed_places(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Where ``packed_documents`` would put each piece, with ``ids_crc32`` instead of the ids."""
    pieces = token_pieces(docs, tokenizer, end_id, capacity)
    slim = pieces.select("doc_id", F.col("piece").cast("int"), "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(slim, capacity)
