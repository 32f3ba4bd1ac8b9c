"""Whitening of embeddings along their main directions, found by contour integration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LARGEST_ENTRY = 1e15
INTERVAL_SIZE = 8
QUADRATURE_NODES = 8
MAX_SWEEPS = 200
CLOSE = 1e-11
WIDEST = 10.0


class Whitening(NamedTuple):
    """Centre and main directions of ``n`` different vectors.

    ``explained`` is each direction's share of the whole variance, and ``identity_error``
    how far the covariance of the whitened vectors is from the identity at most.
    """

    n: int
    totals: np.ndarray  # sum of each dimension
    axes: np.ndarray  # unit columns, by falling variance
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vector: str) -> Column:
    """Whether a vector has entries and none of them is null, not finite, or 1e15 or more in size."""
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: by Sylvester's law, the positive pivots of ``matrix - shift``."""
    scale = float(np.abs(matrix).max()) or 1.0
    for nudge in range(1, 50):
        left, positive = matrix - shift * np.eye(len(matrix)), 0
        for _ in range(len(matrix)):
            pivot = left[0, 0]
            if abs(pivot) < 1e-13 * scale:
                break
            positive += pivot > 0
            left = left[1:, 1:] - np.outer(left[1:, 0], left[0, 1:] / pivot)
        else:
            return int(positive)
        shift += nudge * 1e-14 * scale  # the shift hit an eigenvalue of a leading part
    raise ArithmeticError(f"no pivots near {shift}")


def cut_below(matrix: np.ndarray, wanted: int, low: float, high: float) -> tuple[float, int]:
    """A shift with ``wanted`` eigenvalues above it, and their number; more if they are equal there."""
    found = count_above(matrix, low)
    while found > wanted and high - low > 1e-12 * max(abs(low), abs(high)):
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        low, high, found = (middle, high, above) if above >= wanted else (low, middle, found)
    return low, found


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Orthonormal eigenvectors of the ``count`` eigenvalues between two shifts.

    The contour is a circle through both. Solving the shifted systems at its quadrature
    nodes filters a random block onto the wanted eigenspace, and Rayleigh-Ritz extracts
    the vectors. Sweeps repeat until they are as many as counted and get no more exact.
    """
    size = len(matrix)
    width = min(size, count + count // 2 + 4)
    block = np.random.default_rng(count).normal(size=(size, width))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    turns = np.exp(0.5j * np.pi * (1 + nodes))
    solvers = [np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix) for turn in turns]
    before = np.inf
    for _ in range(MAX_SWEEPS):
        projected = sum((0.5 * w * radius * turn * (solver @ block)).real for w, turn, solver in zip(weights, turns, solvers, strict=True))
        basis = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mixed
        inside = (values > low) & (values < high)
        error = np.abs(matrix @ block[:, inside] - block[:, inside] * values[inside]).max(initial=0.0)
        if inside.sum() == count and before / 2 <= error <= CLOSE * np.abs(matrix).max():
            return block[:, inside]
        before = error
    raise ArithmeticError(f"{inside.sum()} of {count} eigenvectors between {low} and {high} found")


def main_directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors; none for directions without variance.

    They are found by intervals, each with few eigenvalues that don't differ by over a factor of ten.
    """
    top = float(np.abs(covariance).sum(axis=0).max(initial=0.0)) * (1 + 1e-9)
    if top == 0.0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    floor = 1e-12 * top
    wanted = min(components, count_above(covariance, floor))
    parts, high, done = [], top, 0
    while done < wanted:
        low, above = cut_below(covariance, min(wanted, done + INTERVAL_SIZE), floor, high)
        if low < high / WIDEST:
            low = high / WIDEST
            above = count_above(covariance, low)
        if above > done:
            parts.append(eigenvectors_between(covariance, low, high, above - done))
        high, done = low, above
    basis = np.linalg.qr(np.concatenate(parts, axis=1))[0] if parts else np.zeros((len(covariance), 0))
    values, mixed = np.linalg.eigh(basis.T @ covariance @ basis)
    return values[::-1][:wanted], (basis @ mixed)[:, ::-1][:, :wanted]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _added_up(vectors: DataFrame, size: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``rows_of(block)``, a small matrix, over all blocks of vectors.

    Each task adds up its own blocks, and each row of the matrix is added up over all tasks by itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + rows_of(_matrix(batch.column(0), size))
        if np.ndim(total):
            yield pa.record_batch([pa.array(range(len(total))), pa.array(list(total))], ["row", "parts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": parts["row"][:1], "parts": [np.sum(np.stack(parts["parts"]), axis=0)]})

    schema = "row long, parts array<double>"
    found = vectors.mapInArrow(run, schema).groupBy("row").applyInPandas(add, schema).toPandas().sort_values("row")
    return np.stack(found["parts"]) if len(found) else np.zeros((0, size + 1))


def fit(rows: DataFrame, vector: str, components: int = 16) -> Whitening:
    """Learn from each different usable vector once, however often it occurs.

    Vectors of another length than most are left out. Only sums reach the driver: a
    matrix with a row and a column for each dimension. Vectors are moved near their
    centre before they are multiplied, so that whole numbers give exact sums.
    """
    vectors = rows.where(usable(vector)).select(F.col(vector).alias("vector"))
    most = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    size = most["size"]
    vectors = vectors.where(F.size("vector") == size)
    with_one = lambda x: np.concatenate([np.ones((len(x), 1)), x], axis=1)
    sums = _added_up(vectors, size, lambda x: with_one(x).sum(axis=0, keepdims=True))[0]
    origin = np.round(sums[1:] / sums[0])
    products = _added_up(vectors.distinct(), size, lambda x: with_one(x - origin).T @ with_one(x - origin))
    n, offsets = products[0, 0], products[0, 1:]
    covariance = (products[1:, 1:] - np.outer(offsets, offsets) / n) / n
    variances, axes = main_directions(covariance, components)
    scaled = axes / np.sqrt(variances)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances))).max(initial=0.0))
    return Whitening(int(n), offsets + n * origin, axes, variances, variances / max(np.trace(covariance), 1e-300), error)


def whiten(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``rows`` with ``whitened``: each vector's distance from the centre along the main directions, in standard deviations.

    Null for vectors that aren't usable or of another length; a column of that name is replaced.
    """
    size = len(model.totals)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    keep = rows.drop("whitened")
    schema = T.StructType([*keep.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, scaled = shared.value.totals / max(shared.value.n, 1), shared.value.axes / np.sqrt(shared.value.variances)
        for batch in batches:
            fits = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
            found = (_matrix(batch.column(place).filter(pa.array(fits)), size) - centre) @ scaled if fits.any() else np.zeros((0, 0))
            edges = pa.array(np.concatenate([[0], np.cumsum(fits * found.shape[1])]).astype(np.int32))
            lists = pa.ListArray.from_arrays(edges, pa.array(found.ravel()), mask=pa.array(~fits))
            yield pa.record_batch([*batch.columns[:-1], lists], schema.names)

    place = keep.columns.index(vector)
    fits = usable(vector) & (F.size(vector) == size)
    return keep.select("*", F.coalesce(fits, F.lit(False)).alias("_fits")).mapInArrow(run, schema)
