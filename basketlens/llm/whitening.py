"""Whitening of embeddings: uncorrelated components of equal variance.

Spark sums the covariance exactly, in whole numbers.  Its eigenvectors are first
found in single precision.  Matrix multiplications in extended precision then
correct them (Ogita and Aishima); each step doubles the number of right digits.
Eigenvalues that lie too close together for that are separated by small problems
of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.corpus import rows_in, stored

COMPONENTS = 16
STEPS = 64                  # an entry counts in steps of one 64th
SHIFT = 1_000_000           # and from here, so that all are positive
LARGEST = 2.0 ** 53         # of the entries in steps; vectors with greater ones take no part
EXACT = 1 << 52             # whole numbers below it are exact in double precision
HIGH = np.longdouble


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and the entries in steps, ``x``, of vectors without a null or non-finite entry.

    Vectors that differ in size from most are left out (of equally common sizes, the smallest stays).
    """
    good = vectors.select("vec_id", F.col(column).cast("array<double>").alias("c")).where(
        F.size("c") > 0).where(F.forall("c", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v * STEPS) < LARGEST)))
    size = good.groupBy(F.size("c").alias("size")).count().orderBy(F.desc("count"), "size").first()
    whole = good.where(F.size("c") == (size["size"] if size else 0))
    return whole.select("vec_id", F.transform("c", lambda v: F.floor(v * STEPS) + SHIFT).alias("x"))


def matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def summed(rows: DataFrame, cells: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> list:
    """The sum over all rows of an array that ``cells`` gives for a batch; few numbers reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in rows_in(batches, 4096):
            if batch.num_rows:
                total = total + cells(batch)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(len(total))), pa.array([str(v) for v in total.tolist()])], ["cell", "total"])

    sums = rows.mapInArrow(run, "cell long, total string").groupBy("cell").agg(F.sum(F.col("total").cast(kind)).alias("total"))
    return [row.total for row in sums.orderBy("cell").collect()]


def exact_covariance(fit: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sum of each dimension, and the covariance in extended precision.

    Entries are centred on the rounded mean before they are multiplied, so that
    products are small; the rest of the mean is taken off as a fraction.
    """
    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column(0), np.int64).astype(object)
        return np.append(len(x), x.sum(axis=0))

    n, *total = map(int, summed(fit, sums, "decimal(38,0)"))
    centre = np.array([round(Fraction(s, n)) for s in total], np.int64)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        y = matrix(batch.column(0), np.int64) - centre
        small = int(np.abs(y).max()) ** 2 * len(y) < EXACT
        y = y.astype(float if small else object)
        return (y.T @ y).ravel().astype(np.int64 if small else object).astype(object)

    squares = [int(v) for v in summed(fit, products, "decimal(38,0)")]
    size = len(total)
    rest = [s - n * int(c) for s, c in zip(total, centre)]
    exact = [n * squares[i * size + j] - rest[i] * rest[j] for i in range(size) for j in range(size)]
    return n, total, np.array([extended(v, n * n) for v in exact], HIGH).reshape(size, size)


def extended(numerator: int, denominator: int) -> np.longdouble:
    """A fraction in extended precision."""
    high = numerator / denominator
    rest = Fraction(numerator, denominator) - Fraction(high)
    return HIGH(high) + HIGH(float(rest))


def eigenvectors(a: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors of a symmetric matrix in extended precision."""
    scale = np.abs(a).max()
    if scale == 0:
        return np.zeros(len(a), HIGH), np.eye(len(a), dtype=HIGH)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(HIGH)
    unit = np.eye(len(a), dtype=HIGH)
    for _ in range(steps):
        off = unit - x.T @ x
        mapped = x.T @ (a @ x)
        mapped, off = (mapped + mapped.T) / 2, (off + off.T) / 2        # else small gaps magnify rounding
        value = np.diag(mapped) / (1 - np.diag(off))
        order = np.argsort(-value, kind="stable")
        x, off, mapped, value = x[:, order], off[np.ix_(order, order)], mapped[np.ix_(order, order)], value[order]
        # eigenvalues nearer than this cannot be told apart at the present precision
        near = 2 * (np.linalg.norm((mapped - np.diag(value)).astype(float)) + np.linalg.norm(off.astype(float)))
        gap = value[None, :] - value[:, None]
        close = np.abs(gap) <= near
        change = np.where(close, off / 2, (mapped + value[None, :] * off) / np.where(close, 1, gap))
        x = x + x @ change
        x = separated(a, x, value, near)
        if np.abs(change).max() < 1e-17:
            break
    return value * scale, orthogonal(x)


def orthogonal(x: np.ndarray) -> np.ndarray:
    """The nearest matrix with orthogonal unit columns, for one that nearly is."""
    for _ in range(3):
        x = x + x @ (np.eye(x.shape[1], dtype=HIGH) - x.T @ x) / 2
    return x


def separated(a: np.ndarray, x: np.ndarray, value: np.ndarray, near: float) -> np.ndarray:
    """Eigenvectors turned within each cluster of eigenvalues that lie closer than ``near``.

    Less their mean, the values of a cluster are small numbers, which double
    precision tells apart; its vectors are turned to the eigenvectors of that
    small problem.
    """
    edges = [0, *(np.flatnonzero(value[:-1] - value[1:] > near) + 1).tolist(), len(value)]
    x = x.copy()
    for start, stop in zip(edges, edges[1:]):
        if stop - start > 1:
            part = orthogonal(x[:, start:stop])
            middle = value[start:stop].mean()
            inner = part.T @ (a @ part - middle * part)
            inner = inner / max(np.abs(inner).max(), np.finfo(HIGH).tiny)
            turned = np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1][:, ::-1].astype(HIGH)
            x[:, start:stop] = orthogonal(part @ turned)
    return x


def whitened(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """Each vector's strongest components, scaled to variance one.

    Entries are rounded down to steps of one 64th.  Mean and covariance are those
    of the different vectors.  One row for each vector and component: ``n``, the
    different vectors; ``deviation``, the exact sum of squares of n times the
    distance from the mean (null beyond 64 bits); ``whitened``; ``explained``,
    the component's share of all variance; ``identity_error``, the greatest
    entry by which the covariance of all ``whitened`` differs from the identity.

    Vectors that are null or empty, have null or non-finite entries, or differ in
    size from most, take no part.  Repeated rows are all returned but count once.
    Components without variance are left out, so equal vectors alone give no
    rows, as do no vectors.  Other columns are ignored.
    """
    every = stored(usable(vectors, column))
    fit = stored(every.select("x").distinct())
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if fit.isEmpty():
        return every.sparkSession.createDataFrame([], schema)
    n, total, covariance = exact_covariance(fit)
    value, basis = eigenvectors(covariance)
    count = int((value[:components] > value[0] * 1e-15).sum()) if value[0] > 0 else 0
    if not count:
        return every.sparkSession.createDataFrame([], schema)
    scaled = (basis[:, :count] / np.sqrt(value[:count])).astype(float)
    explained = (value[:count] / np.trace(covariance)).astype(float)

    def distances(x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exactly."""
        sums = np.array(total, object)
        greatest = max(n * int(np.abs(x).max()), *map(abs, total))
        return x * n - sums.astype(np.int64) if greatest < 1 << 62 else x.astype(object) * n - sums

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        w = (distances(matrix(batch.column(0), np.int64)) / n).astype(float) @ scaled
        return np.append(w.sum(axis=0), (w.T @ w).ravel())

    sums = np.array(summed(fit, moments, "double")) / n
    mean, squares = sums[:count], sums[count:].reshape(count, count)
    error = float(np.abs(squares - np.outer(mean, mean) - np.eye(count)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_in(batches, 4096):
            if batch.num_rows:
                far = distances(matrix(batch.column(1), np.int64))
                if far.dtype != object and float(np.abs(far).max()) ** 2 * far.shape[1] >= 2.0 ** 62:
                    far = far.astype(object)
                deviation = [v if v < 1 << 63 else None for v in (far * far).sum(axis=1).tolist()]
                w = (far / n).astype(float) @ scaled
                rows = len(w)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), count)).cast(pa.int64()),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n)),
                    pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(rows), count))),
                    pa.array(w.ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error)),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return every.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The 16 strongest components of all embeddings."""
    return whitened(spark.read.parquet(f"{source}/embeddings.parquet"))
