"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
LANE = 8
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.arange(256)
IS_WORD = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
LOW_BYTES = np.array([0] + [(1 << 8 * n) - 1 for n in range(1, LANE + 1)], np.uint64)


class Texts(NamedTuple):
    """Some rows of a batch: ``first`` row, joined bytes, and each text's edges in them."""

    first: int
    data: np.ndarray
    edges: np.ndarray


class Words(NamedTuple):
    """Each word's text (row of the slice), first byte, end and 64-bit hash, in order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after telling the session to hand rows to Python in batches of 4 MB.

    By default a batch has up to 10,000 rows and 64 MB, which every task holds several times
    over, in Spark and in Python. A limit that the session has already is kept.
    """
    setting, conf = "spark.sql.execution.arrow.maxBytesPerBatch", docs.sparkSession.conf
    if setting not in conf.getAll:
        conf.set(setting, str(BATCH_BYTES))
    return docs


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in slices of bounded size; nulls are empty texts.

    A single text over ``slice_bytes`` makes a slice of its own: texts are never cut.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + slice_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, data[edges[first] : edges[last]], edges[first : last + 1] - edges[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(LANE, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = end - start
    found = length.astype(np.uint64) * MULTIPLIER
    rows, at = slice(None), start
    left = length
    while len(at):
        found[rows] = mix(found[rows] ^ (lanes[at] & LOW_BYTES[np.minimum(left, LANE)]))
        more = left > LANE
        rows = np.flatnonzero(more) if isinstance(rows, slice) else rows[more]
        at, left = at[more] + LANE, left[more] - LANE
    return found


def find_words(texts: Texts, lower: bool = True) -> Words:
    """Maximal runs of bytes other than ASCII white space; A-Z count as a-z if ``lower``."""
    data = LOWER[texts.data] if lower else texts.data
    inside = IS_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = texts.edges[(texts.edges > 0) & (texts.edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    text = np.repeat(np.arange(len(texts.edges) - 1), np.diff(np.searchsorted(start, texts.edges)))
    return Words(text, start, end, hash_ranges(data, start, end))


def per_text(words: Words, texts: Texts) -> np.ndarray:
    """Number of words in each text of the slice."""
    return np.bincount(words.text, minlength=len(texts.edges) - 1)
