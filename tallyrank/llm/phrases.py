"""Fingerprints of documents by locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases, names each by its content,
and cuts the row of names again, up to one name for the whole text. Where a phrase ends
depends on the few names around it alone. So equal passages get equal phrases inside,
wherever they stand, and the smallest hashes of a text's phrases tell how much of it
another text shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrank.llm.words import MULTIPLIER, Texts, hash_ranges, mix, text_slices

SKETCH_SIZE = 64
LEAST_BYTES = 12
HEX_DIGITS = 8
SLICE_BYTES = 1 << 18


_PLACE = np.concatenate([[0], [(b & -b).bit_length() - 1 for b in range(1, 256)]]).astype(np.uint8)


def _fewer_labels(labels: np.ndarray, first: np.ndarray, rounds: int) -> np.ndarray:
    """Each round replaces a label by the place of its lowest bit that differs from the one before, and that bit."""
    for _ in range(rounds):
        place = _PLACE[labels ^ np.concatenate([labels[:1], labels[:-1]])]
        place[first] = 0
        labels = place << 1 | (labels >> place & 1)
    return labels


def coin_labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels under 6 for bytes or 64-bit names; neighbours with different names have different ones."""
    if names.dtype == np.uint8:
        return _fewer_labels(names, first, 4)
    differ = names ^ np.concatenate([names[:1], names[:-1]])
    place = np.bitwise_count(~differ & (differ - np.uint64(1))) & 63  # no bit differs: place 0
    place[first] = 0
    labels = place << 1 | (names >> place & np.uint64(1)).astype(np.uint8)
    return _fewer_labels(labels, first, 3)


def phrase_starts(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A phrase starts with each text, and wherever a label but a text's last is higher than both next to it.

    So a phrase has two names or more, unless it starts a text, and a run of one name is never cut.
    """
    opens = first.copy()
    opens[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    return np.flatnonzero(opens)


def _sketches(texts: Texts, size: int, least_bytes: int) -> list[str]:
    """The ``size`` smallest hashes of each text's phrases of ``least_bytes`` or more, and of the whole text."""
    n, total = len(texts.edges) - 1, len(texts.data)
    own, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    if total:
        first = np.zeros(total, bool)
        first[texts.edges[:-1][np.diff(texts.edges) > 0]] = True
        start = phrase_starts(coin_labels(texts.data, first), first)
        names = hash_ranges(texts.data, start, np.append(start[1:], total))
        text = np.repeat(np.arange(n), np.diff(np.searchsorted(start, texts.edges)))
        sizes = np.diff(np.append(start, total))
    while total:
        changes = text[1:] != text[:-1]
        first, last = np.append(True, changes), np.append(changes, True)
        whole = first & last
        kept = np.flatnonzero(whole | (sizes >= least_bytes))
        own.append(text[kept])
        hashes.append(mix(names[kept]) >> np.uint64(64 - 4 * HEX_DIGITS))
        if whole.all():
            break
        if whole.any():
            names, text, sizes, first = names[~whole], text[~whole], sizes[~whole], first[~whole]
        start = phrase_starts(coin_labels(names, first), first)
        lengths = np.diff(np.append(start, len(names)))
        place = (np.arange(len(names)) - np.repeat(start, lengths)).astype(np.uint64)
        joined = mix(np.add.reduceat(mix(names ^ place * MULTIPLIER), start))
        names, text, sizes = np.where(lengths > 1, joined, names[start]), text[start], np.add.reduceat(sizes, start)
    keys = np.sort(np.concatenate(own).astype(np.uint64) << np.uint64(4 * HEX_DIGITS) | np.concatenate(hashes))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    edges = np.searchsorted(keys >> np.uint64(4 * HEX_DIGITS), np.arange(n + 1, dtype=np.uint64))
    digits = keys.astype(">u4").tobytes().hex()
    return [digits[HEX_DIGITS * low : HEX_DIGITS * min(high, low + size)] for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]


def with_fingerprints(rows: DataFrame, texts: dict[str, str], size: int = SKETCH_SIZE, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``rows`` with a fingerprint for each text column: ``texts`` maps new columns to text columns, which are dropped.

    A fingerprint is a string of up to ``size`` hashes of eight hexadecimal digits. Equal
    texts have equal ones; null and empty texts have an empty one. Texts that stand close to each
    other more than once are parsed once. Columns with the new names are replaced.
    """
    keep = [f for f in rows.schema.fields if f.name not in {*texts, *texts.values()}]
    schema = T.StructType([*keep, *(T.StructField(name, T.StringType()) for name in texts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(len(keep) + i).cast(pa.large_string()) for i in range(len(texts))]
            coded = pa.chunked_array(columns).fill_null("").combine_chunks().dictionary_encode()
            found = [sketch for part in text_slices(coded.dictionary, SLICE_BYTES) for sketch in _sketches(part, size, least_bytes)]
            all_found = pa.array(found, pa.string()).take(coded.indices)
            yield pa.record_batch([*batch.columns[: len(keep)], *(all_found.slice(i * len(batch), len(batch)) for i in range(len(texts)))], schema.names)

    return rows.select(*(f.name for f in keep), *texts.values()).mapInArrow(run, schema)


def likeness(a: str, b: str, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of phrases that two texts have in common, 0 to 1, from their fingerprints.

    Of the ``size`` smallest hashes in either, those in both. Two empty texts are alike.
    """

    own, other = (F.regexp_extract_all(F.coalesce(F.col(c), F.lit("")), F.lit(f".{{{HEX_DIGITS}}}"), F.lit(0)) for c in (a, b))
    least = F.slice(F.array_sort(F.array_union(own, other)), 1, size)
    shared = F.size(F.array_intersect(F.array_intersect(own, other), least)) / F.size(least)
    return F.when(F.size(least) == 0, 1.0).otherwise(shared)
