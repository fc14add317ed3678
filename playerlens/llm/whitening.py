"""Whitening of embeddings: principal directions, each scaled to variance 1.

The centred vectors are one tall matrix whose R factor holds everything that
whitening needs. R comes from shifted Cholesky QR: Spark sums the small Gram
matrix of all rows, its Cholesky factor makes the rows nearly orthonormal
through a triangular solve, and further passes remove what is left. The first
pass adds a small multiple of the identity, so that it succeeds with nearly
dependent dimensions too. The product of the passes' factors has the singular
values and directions of all the data, without squaring their condition as a
covariance matrix does.

A task holds one batch of vectors and one matrix of dimension by dimension.
Each distinct vector counts once in the fit, so a vector that a third of all
rows share weighs no more than others.

Vectors that are null, empty, of another length than most, or hold null or
non-finite entries take no part. Directions without variance, such as those
beyond the number of distinct vectors, have variance 0 and null scores. A
table without usable vectors gives no fit. Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from playerlens.llm.common import stored

PASSES = 3
EPS = float(np.finfo(float).eps)
# Variances below this share of the largest are rounding errors.
NO_VARIANCE = 1e-11


@dataclass(frozen=True)
class Whitening:
    """What a fit knows: ``n`` distinct vectors, their ``sums``, one direction per
    row of ``directions`` by falling variance, and the ``total`` variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def scaled(self) -> np.ndarray:
        """A matrix from centred vectors to whitened ones; its columns without variance are nan."""
        some = self.variances > NO_VARIANCE * self.total
        return (self.directions / np.sqrt(np.where(some, self.variances, np.nan))[:, None]).T


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector can be whitened."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = rows.where(finite & (F.size(vector) > 0))
    size = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(vector) == (size["size"] if size else 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of rows of the matrix that ``part`` makes of one."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "line": pa.array(list(total), pa.list_(pa.float64()))})

    lines = vectors.mapInArrow(add, "i int, line array<double>").select("i", F.posexplode("line").alias("j", "x"))
    cells = lines.groupBy("i", "j").agg(F.sum("x").alias("x")).toArrow()  # no more than one matrix
    i, j, x = (cells[c].to_numpy() for c in ("i", "j", "x"))
    matrix = np.zeros((i.max() + 1, j.max() + 1))
    matrix[i, j] = x
    return matrix


def fit(rows: DataFrame, vector_col: str, components: int | None = None) -> Whitening | None:
    """Fit on the distinct vectors of ``rows``, all of one length."""
    vectors = stored(rows.select(F.col(vector_col).alias("vector")).distinct(), "distinct_vectors")
    n = vectors.count()
    if not n:
        return None
    sums = _summed(vectors, lambda x: x.sum(axis=0, keepdims=True))[0]
    size, factors = len(sums), []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        x = (x - sums / n).T
        for factor in factors:
            x = np.linalg.solve(factor.T, x)
        return x

    def gram(x: np.ndarray) -> np.ndarray:
        x = orthogonalised(x)
        return x @ x.T

    whole = np.eye(size)
    for _ in range(PASSES):
        held = _summed(vectors, gram)
        if not factors:
            spread = np.trace(held)
            shift = 11 * (n * size + size * (size + 1)) * EPS * spread
        else:
            shift = 100 * size * EPS  # rows are nearly orthonormal now, or lack a direction
        if not spread > 0:
            return Whitening(n, sums, whole[:components], np.zeros(size)[:components], 0.0)
        factors.append(np.linalg.cholesky(held + shift * np.eye(size)).T)
        whole = factors[-1] @ whole
    _, singular, directions = np.linalg.svd(whole)
    # Either sign is right; the largest entry is made positive.
    largest = np.abs(directions).argmax(axis=1)
    directions *= np.sign(directions[np.arange(size), largest])[:, None]
    variances = singular**2 / n
    return Whitening(n, sums, directions[:components], variances[:components], float(variances.sum()))


def whitened(vector: Column, model: Whitening) -> Column:
    """The vector's whitened components, in double precision."""
    centre, scaled = model.sums / model.n, model.scaled

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            found = (_matrix(vectors) - centre) @ scaled if len(vectors) else np.zeros((0, 1))
            yield pa.array(list(found), pa.list_(pa.float64()))

    return F.transform(project(vector), lambda x: F.when(~F.isnan(x), x))


def identity_error(rows: DataFrame, vector_col: str, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at most."""
    vectors = rows.select(F.col(vector_col).alias("vector")).distinct()
    scaled = model.scaled[:, ~np.isnan(model.scaled[0])]
    if not scaled.size:
        return 0.0

    def covariance(x: np.ndarray) -> np.ndarray:
        found = (x - model.sums / model.n) @ scaled
        return found.T @ found / model.n

    return float(np.abs(_summed(vectors, covariance) - np.eye(scaled.shape[1])).max())
