"""Whiten embeddings by the exact covariance of all vectors, from bit-sliced cross-products.

Vectors are integers. In every batch each dimension is shifted to start at zero,
and its bits are packed into words: one word holds one bit of 64 rows. The sum of
products of two dimensions is then a weighted sum of the bits that pairs of words
have in common. Sums stay exact integers until the covariance is centred, however
far the vectors lie from the origin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Directions with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-11


@dataclass
class Whitening:
    rows: int
    sums: list[int]  # of each dimension, over all rows
    variances: np.ndarray  # of the components, falling
    trace: float
    components: np.ndarray  # a unit vector per column

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Exact deviations from the mean, times the number of rows."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([s % self.rows for s in self.sums], np.int64)
        return (vectors - whole) * self.rows - rest

    def apply(self, deviations: np.ndarray) -> np.ndarray:
        return deviations / self.rows @ (self.components / np.sqrt(self.variances))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of non-negative integers, exact, by counting common bits."""
    bits = [(i, b) for i in range(rows.shape[1]) for b in range(int(rows[:, i].max()).bit_length())]
    out = np.zeros((rows.shape[1],) * 2, object)
    if not bits:
        return out
    dims, places = (np.array(x) for x in zip(*bits))
    packed = np.packbits((rows.T[dims] >> places[:, None]) & 1 == 1, axis=1)
    planes = np.zeros((len(bits), -(-packed.shape[1] // 8) * 8), np.uint8)
    planes[:, :packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    exact = np.int64 if 2 * int(places.max()) + 2 + len(rows).bit_length() < 63 else object
    weights = np.array([1 << int(b) for b in places], exact)
    starts = np.flatnonzero(np.diff(dims, prepend=-1))
    for plane, dim, weight in zip(planes, dims, weights):
        common = np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64)
        out[dim, dims[starts]] += np.add.reduceat(common * weights * weight, starts)
    return out


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``i``, ``j`` and the sum of products of these dimensions; dimension 0 is the constant one."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            rows = _matrix(batch.column(0))
            rows = np.column_stack([np.ones(len(rows), np.int64), rows])
            low = rows.min(axis=0)
            low[0] = 0
            moved, low = cross_products(rows - low), low.astype(object)
            sums = moved[0]
            total = total + moved + np.outer(low, sums) + np.outer(sums, low) + np.outer(low, low) * len(rows)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(
            [Decimal(x) for x in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn from every row of ``vectors`` (vector: array of long); nothing if no direction varies.

    What reaches Spark's driver is one number per pair of dimensions.
    """
    found = (vectors.select("vector").mapInArrow(_moments, "i int, j int, total decimal(38, 0)")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    if not found:
        return None
    total = np.zeros((max(r["j"] for r in found) + 1,) * 2, object)
    for i, j, value in found:
        total[i, j] = total[j, i] = int(value)
    n, sums = total[0, 0], total[0, 1:]
    covariance = ((total[1:, 1:] * n - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    kept = [k for k in np.argsort(-variances)[:components] if variances[k] > LEAST_VARIANCE * variances[-1]]
    return Whitening(n, list(sums), variances[kept], float(np.trace(covariance)), directions[:, kept]) if kept else None


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at most in any entry."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.variances),) * 2)
        for batch in batches:
            if batch.num_rows:
                white = model.apply(model.centred(_matrix(batch.column(0))))
                total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())],
                                         ["i", "j", "total"])
    found = vectors.select("vector").mapInArrow(products, "i long, j long, total double")
    error = F.abs(F.sum("total") / model.rows - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    return found.groupBy("i", "j").agg(error.alias("error")).agg(F.max("error")).first()[0]


def _squares(deviations: np.ndarray) -> pa.Array:
    """Exact sums of squares, missing where they exceed a long."""
    if float((deviations.astype(np.float64) ** 2).sum(axis=1).max()) < 2.0**62:
        return pa.array((deviations ** 2).sum(axis=1))
    return pa.array([x if x < 2**63 else None for x in (deviations.astype(object) ** 2).sum(axis=1)], pa.int64())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The first principal components of ``vectors`` (vec_id, vector: array of long), each with variance 1.

    One row per vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors learned from), ``deviation`` (squared distance from the
    mean, times n squared; missing if it exceeds a long), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``.

    Missing and empty vectors, those with missing entries and those of another
    length than most take no part. Repeated rows count each. Directions without variance give no
    component, so an empty table or equal vectors give no rows. Entries may
    reach 2**40 either way. Further columns are ignored.
    """
    rows = vectors.where(F.size("vector") > 0).where(F.forall("vector", lambda x: x.isNotNull()))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else 0)).select("vec_id", "vector")
    model = fit_whitening(rows, components)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, k = identity_error(rows, model), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                deviations = model.centred(_matrix(batch.column(1)))
                each, size = np.repeat(np.arange(len(deviations)), k), len(deviations)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * k, model.rows)), _squares(deviations).take(pa.array(each)),
                    pa.array(model.apply(deviations).ravel()), pa.array(np.tile(model.variances / model.trace, size)),
                    pa.array(np.full(size * k, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("vec_id").cast("long"), "vector").mapInArrow(project, schema)


def in_steps(embedding: Column, steps: int = 64, origin: int = 1_000_000) -> Column:
    """Real entries as integers: ``steps`` to a unit, counted from ``origin``."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * steps) + origin)
