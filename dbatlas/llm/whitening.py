"""Whitening of embedding vectors: their leading principal components, each scaled to variance 1.

Spark adds up means and centred products over all vectors; what reaches the
driver has the size of the dimensions alone. There the covariance is brought to
tridiagonal form by reflections, counts of sign changes close in on its leading
eigenvalues, and inverse iteration finds their vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = np.finfo(float).eps
CLUSTER = 1e-3  # eigenvalues this close, as a share of the largest, get their vectors orthogonalised
FLAT = 1e-12  # directions with less than this share of the variance can't be scaled to variance 1


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the given ``sums``; ``values`` and ``components`` (in columns)
    are the covariance's leading eigenvalues and unit eigenvectors, ``trace`` its trace."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``measure`` (a flat array) over all rows of the one column of ``vectors``:
    added up within each task first, then by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sum(measure(matrix(b.column(0))) for b in batches if b.num_rows)
        if isinstance(held, np.ndarray):
            yield pa.record_batch([pa.array(np.arange(len(held), dtype=np.int32)), pa.array(held)], ["at", "value"])

    sums = vectors.mapInArrow(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toPandas()["value"].to_numpy()


def moments(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension, exact for whole numbers."""
    kind = vectors.schema[0].dataType.elementType.simpleString()
    sums = total(vectors, lambda x: np.append(x.sum(0), x.dtype.type(len(x))), kind)
    return (int(sums[-1]), sums[:-1]) if len(sums) else (0, sums)


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``n``; every vector is centred before it is multiplied."""
    mean = sums / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    return total(vectors, products).reshape(len(sums), -1) / n if n else np.zeros((0, 0))


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of Q'vQ, and the Householder vectors whose reflections make up Q."""
    a, mirrors = v.copy(), []
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += math.copysign(np.linalg.norm(x), x[0])
        x /= np.linalg.norm(x) or 1
        mirrors.append(x)
        block = a[k + 1 :, k + 1 :]
        p = block @ x
        p -= (x @ p) * x
        block -= 2 * (np.outer(x, p) + np.outer(p, x))
        a[k + 1 :, k] -= 2 * x * (x @ a[k + 1 :, k])
    return a.diagonal().copy(), a.diagonal(-1).copy(), mirrors


def below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each number of ``at``: the negative terms of its Sturm sequence."""
    least = EPSILON * np.abs(diagonal).max() + np.finfo(float).tiny
    term, found = np.ones(len(at)), np.zeros(len(at), int)
    for d, e in zip(diagonal, np.append(0, beside), strict=True):
        term = d - at - e * e / term
        term = np.where(np.abs(term) < least * EPSILON, -least * EPSILON, term)
        found += term < 0
    return found


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, halving the interval of each until no number lies within."""
    sides = np.abs(np.append(0, beside)) + np.abs(np.append(beside, 0))
    low, high = np.full(k, (diagonal - sides).min()), np.full(k, (diagonal + sides).max() * (1 + EPSILON) + np.finfo(float).tiny)
    rank = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return low
        less = below(diagonal, beside, middle) > rank
        low, high = np.where(less, low, middle), np.where(less, middle, high)


def leading_vectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix, in columns, by inverse iteration."""
    whole = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale, found, rng = np.abs(whole).max(), [], np.random.default_rng(3)
    for value in values:
        close = [f for f, other in zip(found, values, strict=False) if other - value <= CLUSTER * values[0]]
        # Rounding errors' worth off the eigenvalue, so that the system has a solution.
        shifted = whole - value * np.eye(len(whole)) + np.diag(rng.uniform(1, 2, len(whole)) * EPSILON * scale)
        x = rng.normal(size=len(whole))
        for _ in range(5):
            x = np.linalg.solve(shifted, x)
            x /= np.linalg.norm(x)
            for other in close * 2:
                x -= (other @ x) * other
            x /= np.linalg.norm(x)
        found.append(x)
    return np.array(found).reshape(len(values), -1).T


def principal(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the covariance ``v`` and their unit eigenvectors,
    in columns; fewer where the rest of the variance is nought."""
    if not len(v) or not v.trace() > 0:
        return np.zeros(0), np.zeros((len(v), 0))
    diagonal, beside, mirrors = tridiagonal(v)
    values = leading_values(diagonal, beside, min(k, len(v)))
    values = values[values > FLAT * v.trace()]
    vectors = leading_vectors(diagonal, beside, values)
    for x in reversed(mirrors):
        vectors[-len(x) :] -= 2 * np.outer(x, x @ vectors[-len(x) :])
    return values, vectors


def fit(vectors: DataFrame, k: int = 8) -> Whitening:
    """Leading components of all rows of the one column of ``vectors``, arrays of one length without nulls."""
    n, sums = moments(vectors)
    v = covariance(vectors, n, sums)
    return Whitening(n, sums, *principal(v, k), float(v.trace()))


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``vectors`` with the array ``whitened``: a value per component, of variance 1 over the fitted vectors."""
    mean, turn = model.sums / max(model.n, 1), model.components / np.sqrt(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                values = (matrix(b.column(column)) - mean) @ turn
                ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield b.append_column("whitened", pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel())))

    schema = vectors.withColumn("whitened", F.array().cast("array<double>")).schema
    return vectors.mapInArrow(project, schema)


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the one column of ``whitened`` is from the identity, at its worst entry."""
    v = covariance(whitened, *moments(whitened))
    return float(np.abs(v - np.eye(len(v))).max(initial=0))


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null, holds neither nulls nor numbers that aren't finite,
    and has the commonest length (of equally common ones the greatest)."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    rows = vectors.filter(F.forall(column, finite) & (F.size(column) > 0))
    common = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size(column) == (common["length"] if common else 0))
