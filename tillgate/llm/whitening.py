"""Whitening of embeddings by an exact covariance from squares alone.

For two dimensions i and j, ``var(i + j) = var(i) + var(j) + 2 cov(i, j)``.  So
one pass that sums the squares of every centred dimension, and of every sum of
two, gives all covariances.  Vectors are whole numbers in fixed steps, so these
sums are exact: neither the order of rows nor their partitions change a digit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.session import stored

#: Steps a unit of an embedding is divided into.
STEPS = 256
#: Bits of the lower half when a number is split to be squared, and the size and length up to which the halves' sums fit 64 bits.
HALF, SPLIT_BELOW, SPLIT_LENGTH = 24, 1 << 49, 4096
#: Numbers held in memory for one block of vectors and its sums of two dimensions.
BLOCK = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """The directions of most variance, and what centres and scales them."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps of 1 / ``STEPS``, rounded down.

    Rows are left out if their vector is null or empty, or holds an entry that
    is null, not finite, or beyond 31 bits of steps.  So are rows whose vector
    has another length than most (of two equally frequent lengths, the longer
    stays), as they share no dimensions with the others.
    """
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda c: F.floor(c * STEPS))
    usable = F.forall(F.col(vector_col).cast("array<double>"), lambda c: F.coalesce(F.abs(c) < 2.0 ** 31 / STEPS, F.lit(False)))
    rows = rows.where(usable & (F.size(vector_col) > 0)).select(F.col(id_col).alias("vec_id"), scaled.cast("array<int>").alias("x"))
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).take(1)
    return rows.where(F.size("x") == lengths[0].d) if lengths else rows


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype("int64").reshape(len(column), -1)


def square_sums(v: np.ndarray, axis: int) -> np.ndarray:
    """Exact sums of squares along an axis, as Python integers."""
    if v.size and (max(v.max(), -v.min()) >= SPLIT_BELOW or v.shape[axis] > SPLIT_LENGTH):
        v = v.astype(object)
        return (v * v).sum(axis)
    high, low = v >> HALF, v & ((1 << HALF) - 1)
    halves = [np.einsum("ij,ij->j" if axis == 0 else "ij,ij->i", a, b).astype(object) for a, b in ((high, high), (high, low), (low, low))]
    return (halves[0] << 2 * HALF) + (halves[1] << HALF + 1) + halves[2]


def _summed(vectors: DataFrame, name: str, sums_of: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Add up ``sums_of`` blocks of vectors: in Python within a partition, in Spark across them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = matrix(batch.column(0))
            for at in range(0, len(x), step := min(SPLIT_LENGTH, BLOCK // x.shape[1] + 1)):
                part = sums_of(x[at:at + step])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))],
                                             ["place", name])

    parts = vectors.select("x").mapInArrow(add, f"place int, {name} decimal(38,0)")
    # One number for each pair of dimensions, however many vectors there are.
    return [int(r[name]) for r in parts.groupBy("place").agg(F.sum(name).alias(name)).orderBy("place").collect()]


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on the rows of ``vectors``, each counted once as given; none of them: None."""
    counts = _summed(vectors, "total", lambda x: np.append(x.sum(0), len(x)).astype(object))
    if not counts:
        return None
    *sums, n = counts
    shift, d = np.array(sums, dtype="int64"), len(sums)

    def centred_squares(x: np.ndarray) -> np.ndarray:
        y = n * x - shift
        return np.concatenate([square_sums(y, 0)] + [square_sums(y[:, i + 1:] + y[:, i:i + 1], 0) for i in range(d - 1)])

    squares = _summed(vectors, "squares", centred_squares)
    single, pairs = squares[:d], iter(squares[d:])
    covariance = np.diag([float(Fraction(s, n ** 3)) for s in single])
    for i in range(d):
        for j in range(i + 1, d):
            covariance[i, j] = covariance[j, i] = float(Fraction(next(pairs) - single[i] - single[j], 2 * n ** 3))
    values, directions = np.linalg.eigh(covariance)
    first = np.argsort(-values, kind="stable")[:components]
    return Whitening(n, shift, values[first], directions[:, first], float(Fraction(sum(single), n ** 3)))


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` (one number a component) of every vector.

    ``deviation`` is the exact sum over dimensions of ``(n x - sum)^2``.  A
    component without variance has no scale, and its number is null.
    """
    scale = np.where(fitted.variances > 1e-12 * max(fitted.total, 1e-300), np.sqrt(np.abs(fitted.variances)), np.nan)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = fitted.n * matrix(batch.column(1)) - fitted.sums
            scores = (y / fitted.n) @ fitted.components / scale
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(Decimal, square_sums(y, 1)), pa.decimal128(38, 0)),
                 pa.array([[None if s != s else s for s in row] for row in scores.tolist()], pa.list_(pa.float64()))],
                [key, "deviation", "whitened"])

    rows = vectors.select(F.col(key).cast("bigint").alias(key), "x")
    return rows.mapInArrow(apply, f"{key} bigint, deviation decimal(38,0), whitened array<double>")


def identity_error(fit_list: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened fit list is from the identity, at its worst entry."""
    used = [i for i, v in enumerate(fitted.variances) if v > 1e-12 * fitted.total]
    scores = whiten(fit_list.withColumn("vec_id", F.lit(0)), fitted).select(*(F.get("whitened", F.lit(i)).alias(f"w{i}") for i in used))
    entries = [F.abs(F.covar_pop(f"w{i}", f"w{j}") - int(i == j)) for i in used for j in used if i <= j]
    return max(scores.agg(*entries).first()) if entries else 0.0


def whiten_embeddings(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Every usable vector on the strongest components, which are fitted on each distinct vector once.

    One row per vector and component (numbered from 1 by falling variance) with
    ``n`` (vectors fitted on), ``deviation``, ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``.  Vectors of
    fewer dimensions than ``components`` have as many rows as dimensions.
    Repeated rows and null ids come back as they are.  Without variance
    ``whitened`` and, if no component has any, ``explained`` are null.  Without
    usable vectors there are no rows.
    """
    vectors = whole_vectors(rows, id_col, vector_col)
    fit_list = stored(vectors.select("x").distinct(), "distinct-vectors")
    fitted = fit(fit_list, components)
    if fitted is None:
        fitted = Whitening(0, np.zeros(1, dtype="int64"), np.zeros(1), np.zeros((1, 1)), 0.0)
    explained = [float(v / fitted.total) if fitted.total else None for v in fitted.variances]
    return whiten(vectors, fitted).select(
        "vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.array(*(F.lit(e).cast("double") for e in explained)), F.col("place")).alias("explained"),
        F.lit(identity_error(fit_list, fitted)).alias("identity_error"))
