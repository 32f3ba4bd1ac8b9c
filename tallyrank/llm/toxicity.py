"""Toxicity of texts by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.decontaminate import plain_words
from tallyrank.llm.words import Words, mix

SLOT_BITS = 20
PAIRED_TERMS = 2048
BLOCK_ROWS = 2000


class FactorizationMachine(NamedTuple):
    """``bias + sum(w) + sum of the dot products of all pairs`` over a text's known terms."""

    terms: np.ndarray  # slots of the known terms, ascending
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Probability for each of ``n`` texts; (text, term) pairs are distinct."""
        total = np.bincount(text, self.weights[term], n) + self.bias
        for factor in self.factors.T:
            own = factor[term]
            total += 0.5 * (np.bincount(text, own, n) ** 2 - np.bincount(text, own**2, n))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _slots(words: Words) -> np.ndarray:
    return (mix(words.hash) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def text_terms(docs: DataFrame) -> DataFrame:
    """``(label, slots)``: the different hashed words of each text, without case and punctuation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, words in plain_words(batch.column(1)):
                n = len(texts.edges) - 1
                pairs = np.unique((words.text << SLOT_BITS) | _slots(words))
                edges = np.searchsorted(pairs, np.arange(n + 1) << SLOT_BITS).astype(np.int32)
                slots = pa.ListArray.from_arrays(pa.array(edges), pa.array((pairs & ((1 << SLOT_BITS) - 1)).astype(np.int32)))
                yield pa.record_batch([batch.column(0).slice(texts.first, n), slots], ["label", "slots"])

    return docs.select(F.col("label").cast("int"), "text").mapInArrow(run, "label int, slots array<int>")


def _difference(found: np.ndarray, toxic: np.ndarray, label: np.ndarray, least: int) -> np.ndarray:
    """Standard errors between the labels' shares of texts with something: ``found`` in all, ``toxic`` with label 1."""
    n1, n = label.sum(), len(label)
    share = found / max(n, 1)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / max(n1, 1) + 1 / max(n - n1, 1)))
    return np.where(found < least, 0, np.abs(toxic / max(n1, 1) - (found - toxic) / max(n - n1, 1)) / error)


def _telling_terms(text: np.ndarray, slot: np.ndarray, label: np.ndarray, most: int, least_z: float) -> np.ndarray:
    """Terms whose share of texts differs between the labels by ``least_z`` standard errors."""
    z = _difference(np.bincount(slot, minlength=1 << SLOT_BITS), np.bincount(slot, label[text], 1 << SLOT_BITS), label, 3)
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(best[z[best] >= least_z])


def _telling_pairs(text: np.ndarray, slot: np.ndarray, label: np.ndarray, most: int, least_z: float) -> np.ndarray:
    """Terms of the pairs that occur together in clearly different shares of both labels' texts.

    Pairs are counted among the 2,048 terms that most toxic texts have; each may tell nothing by itself.
    """
    toxic = np.bincount(slot, label[text], 1 << SLOT_BITS)
    terms = np.argsort(-toxic, kind="stable")[:PAIRED_TERMS]
    terms = np.sort(terms[toxic[terms] >= 5])
    known = np.isin(slot, terms)
    text, place = text[known], np.searchsorted(terms, slot[known])
    found, both = (np.zeros((len(terms), len(terms)), np.float32) for _ in range(2))
    for first in range(0, len(label), BLOCK_ROWS):
        own = label[first : first + BLOCK_ROWS]
        inside = (text >= first) & (text < first + BLOCK_ROWS)
        x = np.zeros((len(own), len(terms)), np.float32)
        x[text[inside] - first, place[inside]] = 1
        found += x.T @ x
        both += x[own > 0].T @ x[own > 0]
    z = _difference(found, both, label, 5)
    np.fill_diagonal(z, 0)
    best = z.max(axis=0, initial=0)
    order = np.argsort(-best, kind="stable")[:most]
    return terms[order[best[order] >= least_z]]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, most_terms: int = 512, rank: int = 8, epochs: int = 40, least_z: float = 5.0) -> FactorizationMachine:
    """Learn from the texts of ``docs (doc_id, text)`` that ``labels (doc_id, label)`` marks, on at most ``max_rows`` labels.

    The labels are those with the smallest hashes of their ids, so the same ones each
    time; they are picked without their texts. Terms that clearly differ between the labels take
    part, and so do those that only differ as pairs, among the texts that no single term explains.
    All pairs get a learned interaction, so two harmless words may be toxic together.
    Rows without a label or an id are left out; without any row the score is 0.5 less a hair.
    """
    present = labels.where("label is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = present.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    rows = text_terms(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toPandas()
    label = rows["label"].to_numpy(float)
    sizes = rows["slots"].map(len).to_numpy(np.int64) if len(rows) else np.zeros(0, np.int64)
    slot = np.concatenate([np.zeros(0, np.int64), *rows["slots"]]).astype(np.int64)
    text = np.repeat(np.arange(len(rows)), sizes)
    terms = _telling_terms(text, slot, label, most_terms, least_z)
    open_rows = np.bincount(text, np.isin(slot, terms), len(rows)) == 0
    left, number = open_rows[text], np.cumsum(open_rows) - 1
    terms = np.union1d(terms, _telling_pairs(number[text[left]], slot[left], label[open_rows], most_terms, least_z + 2))
    known = np.isin(slot, terms)
    x = np.zeros((len(rows), len(terms)), np.float32)
    x[text[known], np.searchsorted(terms, slot[known])] = 1
    return FactorizationMachine(terms, *_learn(x, label, rank, epochs))


def _learn(x: np.ndarray, label: np.ndarray, rank: int, epochs: int, step: float = 0.2, decay: float = 1e-4, batch: int = 256) -> tuple[float, np.ndarray, np.ndarray]:
    """Adaptive gradient descent on the logistic loss, both labels weighing the same in total."""
    rng = np.random.default_rng(0)
    share = (label.sum() + 0.5) / (len(label) + 1.1)
    weigh = np.array([0.5 / (1 - share), 0.5 / share])
    bias, weights = float(np.log(share / (1 - share))), np.zeros(x.shape[1], np.float32)
    factors = rng.normal(0, 0.05, (x.shape[1], rank)).astype(np.float32)
    seen_bias, seen_weights, seen_factors = 1e-6, np.full_like(weights, 1e-6), np.full_like(factors, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for at in range(0, len(order), batch):
            own, y = x[order[at : at + batch]], label[order[at : at + batch]]
            sums = own @ factors
            total = bias + own @ weights + 0.5 * ((sums**2).sum(1) - own @ (factors**2).sum(1))
            error = (weigh[y.astype(int)] * (1 / (1 + np.exp(-np.clip(total, -50, 50))) - y) / len(y)).astype(np.float32)
            on_weights = own.T @ error + decay * weights
            on_factors = own.T @ (error[:, None] * sums) - (own.T @ error)[:, None] * factors + decay * factors
            seen_bias += float(error.sum()) ** 2
            seen_weights += on_weights**2
            seen_factors += on_factors**2
            bias -= step * float(error.sum()) / seen_bias**0.5
            weights -= step * on_weights / np.sqrt(seen_weights)
            factors -= 0.25 * step * on_factors / np.sqrt(seen_factors)
    return bias, weights.astype(float), factors.astype(float)


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``(doc_id, score)`` of every whole text; null and empty texts score by the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        index = np.full(1 << SLOT_BITS, -1)
        index[model.terms] = np.arange(len(model.terms))
        for batch in batches:
            for texts, words in plain_words(batch.column(1)):
                n, term = len(texts.edges) - 1, index[_slots(words)]
                pairs = np.unique((words.text[term >= 0] << SLOT_BITS) | term[term >= 0])
                found = model.scores(pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1), n)
                yield pa.record_batch([batch.column(0).slice(texts.first, n), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
