"""Embedding whitening: vectors turned and scaled until their components vary alike and independently.

Spark sums the covariance, a matrix no larger than the vectors are long.  Its eigenvectors
are found in single precision and refined by Ogita-Aishima iterations, which are matrix
products in extended precision.  Eigenvalues too close to tell apart are solved again
on their own, in the small space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Entries that large can't be told from broken ones; smaller ones keep all sums within 64 bits.
LARGEST_ENTRY = 1 << 24
REFINEMENTS = 12


def fixed_point(embedding: str | Column, steps: int, offset: int = 0) -> Column:
    """A vector in whole steps, of which one unit has ``steps``, each plus ``offset``.

    Null for null vectors and those with an entry that is null, not finite or at least ``LARGEST_ENTRY``.
    """
    vector = F.col(embedding) if isinstance(embedding, str) else embedding
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST_ENTRY))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    a, one = matrix.astype(np.longdouble), np.eye(len(matrix), dtype=np.longdouble)
    scale = np.abs(a).max() or 1
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    settled = 8 * len(a) * np.finfo(np.longdouble).eps
    for _ in range(REFINEMENTS):
        off_unit, product = one - x.T @ x, x.T @ a @ x
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(off_unit))
        error = product - np.diag(values)
        if max(np.abs(off_unit).max(), np.abs(error).max()) <= settled:
            break
        unclear = 2 * (np.linalg.norm(error) + np.linalg.norm(a) * np.linalg.norm(off_unit))
        gap = values - values[:, None]
        apart = np.abs(gap) > unclear
        x = x + x @ np.where(apart, (product + values * off_unit) / np.where(apart, gap, 1), off_unit / 2)
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > unclear) + 1):
            if len(cluster) > 1:
                span, middle = x[:, cluster], values[cluster].mean()
                rest = span.T @ (a @ span - middle * span)
                rest = (rest + rest.T) / 2
                turn = np.linalg.eigh((rest / (np.abs(rest).max() or 1)).astype(np.float64))[1]
                x[:, cluster] = span @ turn
    x = x + x @ (one - x.T @ x) / 2  # turns by the tiny gaps of close values leave vectors not quite at right angles
    values = (x * (a @ x)).sum(axis=0) * scale
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64), x[:, order].astype(np.float64)


@dataclass
class Whitening:
    """``n`` vectors with the given ``sums``, and the eigenvalues and eigenvectors of their covariance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean; its whole part is taken off as integers, which loses no digit."""
        whole = self.sums // self.n
        return (vectors - whole) - (self.sums - whole * self.n) / self.n

    def deviation(self, vectors: np.ndarray) -> pa.Array:
        """Squared distance from the mean, times the square of ``n``; null where it exceeds a long."""
        whole = self.sums // self.n
        with np.errstate(over="ignore"):
            apart = (vectors - whole) * self.n - (self.sums - whole * self.n)
            exact = np.einsum("ij,ij->i", apart, apart)
        return pa.array(exact, mask=(self.centred(vectors) ** 2).sum(axis=1) * float(self.n) ** 2 >= 2.0**63)

    def whiten(self, vectors: np.ndarray, components: int) -> np.ndarray:
        """The first components of each vector, scaled to a variance of one; not a number where nothing varies."""
        variances = self.variances[:components]
        varies = variances > len(self.variances) * np.finfo(np.float64).eps * max(self.variances[0], 0)
        return self.centred(vectors) @ self.axes[:, :components] / np.sqrt(np.where(varies, variances, np.nan))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _summed(vectors: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all vectors, where it gives an array of fixed size for a batch of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0), length)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "amount"])

    cells = vectors.select("vector").mapInArrow(add, f"cell int, amount {kind}").groupBy("cell").agg(F.sum("amount").alias("amount"))
    return cells.toPandas().sort_values("cell")["amount"].to_numpy()


def _covariance(vectors: DataFrame, n: int, length: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def products(batch: np.ndarray) -> np.ndarray:
        centred_batch = centred(batch)
        return centred_batch.T @ centred_batch

    found = _summed(vectors, length, products, "double") / n
    return found.reshape(int(len(found) ** 0.5), -1)


def fit_whitening(vectors: DataFrame, length: int) -> Whitening | None:
    """Learn the whitening of ``vector``, arrays of ``length`` integers, from all rows; None without rows."""
    sums = _summed(vectors, length, lambda batch: np.append(batch.sum(axis=0), len(batch)), "long")
    if not len(sums):
        return None
    found = Whitening(int(sums[-1]), sums[:-1], np.zeros(length), np.eye(length))
    found.variances, found.axes = eigenvectors(_covariance(vectors, found.n, length, found.centred))
    return found


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``vector``, an array of integers (see ``fixed_point``), of each row.

    Returns ``vec_id``; ``n``, the number of vectors; ``deviation``, the exact squared distance
    from their mean times ``n * n`` (null if that exceeds a long); ``whitened`` and
    ``explained``, the value and the share of the total variance of up to ``components``
    components, by falling variance; and ``identity_error``, by how much an entry of the
    covariance of ``whitened`` differs from the identity at most.

    Rows without a vector are left out, and so are those whose vector isn't as long as most.
    Repeated rows all count and all stay.  Components in which nothing varies are null.
    """
    spark, kind = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    rows = vectors.select("vec_id", "vector").where(F.size("vector") > 0)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    usual = lengths.first()
    if usual is None:
        return spark.createDataFrame([], schema)
    length = usual.length
    rows = rows.where(F.size("vector") == length)
    model = fit_whitening(rows, length)
    known = np.isfinite(model.whiten(model.sums[None] // model.n, components)[0])
    covariance = _covariance(rows, model.n, length, lambda batch: model.whiten(batch, components)[:, known]) if known.any() else np.ones((1, 1))
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    explained = (model.variances / (model.variances.sum() or 1))[:components]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column("vector"), length)
            values, width = model.whiten(found, components), len(explained)
            ends = pa.array(np.arange(0, values.size + 1, width, dtype=np.int32))
            columns = [
                batch.column("vec_id"), pa.array(np.full(len(found), model.n)), model.deviation(found),
                pa.ListArray.from_arrays(ends, pa.array(values.ravel(), mask=np.isnan(values.ravel()))),
                pa.ListArray.from_arrays(ends, pa.array(np.tile(explained, len(found)))), pa.array(np.full(len(found), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, schema)
