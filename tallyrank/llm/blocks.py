"""Texts in compressed blocks, and questions about their parts that all blocks answer together.

An operator that compares small pieces of all texts (words, passages) would need a row
for each. Blocks send the pieces of a bucket as one array instead, each bucket answers
with one array for every block, and the answers are joined to the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
NO_ID = np.iinfo(np.int64).max


class Block(NamedTuple):
    """Texts in ascending order of their ids: joined bytes, edges, ids."""

    data: np.ndarray
    edges: np.ndarray
    ids: np.ndarray


def pack_array(array: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(array.tobytes())


def unpack_array(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype)


def text_blocks(docs: DataFrame) -> DataFrame:
    """``(block, size, rest, texts)``: compressed texts, and the other columns as an Arrow stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial = TaskContext.get().partitionId() << 32
        waiting, size = [], 0
        for batch in batches:
            first = 0
            for last, more in enumerate(pc.binary_length(batch.column("text")).fill_null(0).to_pylist(), 1):
                size += more
                if size >= BLOCK_BYTES:
                    yield _block_row(serial, [*waiting, batch.slice(first, last - first)])
                    serial, first, waiting, size = serial + 1, last, [], 0
            if first < len(batch):
                waiting.append(batch.slice(first))
        if waiting:
            yield _block_row(serial, waiting)

    return docs.mapInArrow(run, "block long, size long, rest binary, texts binary")


def _block_row(serial: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts)
    table = table.take(pa.array(np.argsort(table["doc_id"].fill_null(NO_ID).to_numpy(), kind="stable")))
    texts = [b"" if t is None else t for t in table["text"].cast(pa.large_binary()).to_pylist()]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.drop_columns("text").schema) as stream:
        stream.write_table(table.drop_columns("text").combine_chunks())
    edges = np.cumsum([0, *map(len, texts)]).astype(np.int64)
    body = edges.tobytes() + b"".join(texts)
    row = [[serial], [int(edges[-1])], [sink.getvalue().to_pybytes()], [zstandard.ZstdCompressor(level=3).compress(body)]]
    return pa.record_batch([pa.array(row[0]), pa.array(row[1]), pa.array(row[2], pa.binary()), pa.array(row[3], pa.binary())], ["block", "size", "rest", "texts"])


def read_block(rest: bytes, texts: bytes) -> tuple[pa.Table, Block]:
    table = pa.ipc.open_stream(rest).read_all()
    body = zstandard.ZstdDecompressor().decompress(texts)
    cut = 8 * (len(table) + 1)
    ids = table["doc_id"].fill_null(NO_ID).to_numpy().astype(np.int64)
    return table, Block(np.frombuffer(body, np.uint8, offset=cut), np.frombuffer(body[:cut], np.int64), ids)


def hash_buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) * np.uint64(n)) >> np.uint64(24)


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket of a sorted array, and where it stands there."""
    found, first = np.unique(buckets, return_index=True)
    return ((b, slice(low, high)) for b, low, high in zip(found.tolist(), first.tolist(), np.append(first, len(buckets))[1:].tolist(), strict=True))


def rows_of(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], names)


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    grouped = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "bucket", "payload")).alias("answers"))
    return blocks.join(grouped, "block", "left")
