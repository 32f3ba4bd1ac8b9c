"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.components import connected_components
from tallyrank.llm.ids import id_set
from tallyrank.session import cut_lineage

HASH_SEED = 42
CHUNK = 1 << 16
BITS = 64


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Letters A-Z are lower-cased and words end at ASCII white space. A text with
    fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    n = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(width)), strict=True))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        part = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def pivots(n: int) -> list[int]:
    """``n`` reference fingerprints, spread over the space by hashing their number."""
    return [int(np.uint64(xxhash.xxh64_intdigest(str(i), seed=HASH_SEED)).astype(np.int64)) for i in range(n)]


def similar_pairs(prints: DataFrame, max_bits: int = 2, n_pivots: int = 16, max_bucket: int = 256) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct values in ``fingerprint``. Every fingerprint gets a
    table of its distances to ``n_pivots`` reference fingerprints. Two
    fingerprints within ``max_bits`` cannot differ by more than that in any of
    them, so one pass over the small distances discards nearly all pairs; the
    rest are verified. Only fingerprints that agree in two of ``max_bits + 2``
    bit segments meet at all, which every pair in reach does.

    A segment pair shared by more than ``max_bucket`` fingerprints (thousands of
    slightly changed copies) would compare all with all. Its members are linked
    exactly by the values halfway between them instead: the work stays in
    proportion to their number.
    """
    references = pivots(n_pivots)
    table = prints.select("fingerprint", *(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte").alias(f"d{i}") for i, p in enumerate(references)))
    keyed = table.withColumn("key", F.explode(F.array(*_segment_keys(max_bits))))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(keyed.join(sizes, "key"))
    small = shared.where(F.col("n") <= max_bucket)
    a, b = small.alias("a"), small.alias("b")
    close = F.lit(True)
    for i in range(n_pivots):
        close &= F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) <= max_bits
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    verified = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & close & near)
    crowded = shared.where(F.col("n") > max_bucket).select("fingerprint").distinct()
    return verified.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).union(
        _halfway_links(crowded, max_bits)
    ).distinct()


def _segment_keys(max_bits: int) -> list[Column]:
    """Keys of the segment pairs; at most ``max_bits`` segments can differ, so two agree."""
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    masks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    return [
        F.struct(F.lit(i).cast("byte").alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(_signed(x | y))).alias("bits"))
        for i, (x, y) in enumerate(combinations(masks, 2))
    ]


def _halfway_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Star links among fingerprints that share a value halfway between them.

    Two values differ in at most 2r (or 2r + 1) bits exactly if they meet after
    up to r flips each (and with one more bit left out), so all members of a
    group are within ``max_bits`` of each other.
    """
    flips = [sum(1 << bit for bit in chosen) for r in range(max_bits // 2 + 1) for chosen in combinations(range(BITS), r)]
    left_out = [1 << bit for bit in range(BITS)] if max_bits % 2 else [0]
    keys = F.array(*(F.lit(_signed(x)) for x in flips))
    met = prints.select("fingerprint", F.explode(keys).alias("flip"))
    met = met.select("fingerprint", F.col("flip").bitwiseXOR(F.col("fingerprint")).alias("halfway"), F.explode(F.array(*(F.lit(_signed(x)) for x in left_out))).alias("out"))
    met = met.withColumn("halfway", F.col("halfway").bitwiseAND(F.bitwise_not("out")))
    least = met.groupBy("out", "halfway").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return met.join(least, ["out", "halfway"]).where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach. Exact copies
    share a fingerprint and are linked once, as a class. Empty and null texts
    have fingerprint 0 and are linked like any other. Rows with a null
    ``doc_id`` get their component's id but never name it; repeated rows stay.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    classes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(similar_pairs(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = classes.join(roots, "fingerprint")
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = linked.join(named, "root").select("fingerprint", "component_id")
    labels = classes.join(members, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents whose id names their near-duplicate group, once each.

    Rows without an id stay: nothing could name them.
    """
    found = cut_lineage(near_duplicates(docs, shingle, max_bits))
    others = id_set(found.where("doc_id != component_id"))
    repeated = id_set(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"))
    left = docs.join(others, "doc_id", "left_anti")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").union(once).select(docs.columns)
