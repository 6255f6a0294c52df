"""Whitening of embedding vectors along their principal components.

Components are first turned into whole numbers, so that every sum over the
corpus is exact and doesn't depend on how Spark cuts or orders the rows. The
covariances come from variances alone: the squares of every dimension and of the
sum of every two dimensions are added up, and

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2.

Only those sums reach the Spark driver, one for each pair of dimensions however
many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.vectors import usable

#: Components beyond this would not stay exact as doubles once they are scaled.
LARGEST = float(1 << 40)
EXACT = pa.decimal128(38, 0)
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


class Grid(NamedTuple):
    """How components become whole numbers: ``floor(scale * c) + offset``."""

    scale: int
    offset: int

    def place(self, batch: pa.RecordBatch) -> np.ndarray:
        column = batch.column("embedding")
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return np.floor(self.scale * rows).astype(np.int64) + self.offset


class Centre(NamedTuple):
    """The number of vectors, the whole number next to each dimension's mean, and the sums of what is left."""

    n: int
    middle: np.ndarray
    rest: np.ndarray


def _exact(values: np.ndarray) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], EXACT)


def _summed(rows: DataFrame, sums: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Add up whole-number vectors over all batches, exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = sums(batch) if total is None else total + sums(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), _exact(total)], ["place", "total"])

    found = rows.mapInArrow(run, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    return np.array([int(row["total"]) for row in found], object)


def _in_steps(values: np.ndarray, squares: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum ``squares`` of at most twice the ``values`` over the rows, in steps whose sums fit 64 bits."""
    most = 2 * int(np.abs(values).max(initial=1))
    if most >= 1 << 31:
        return squares(values.astype(object))
    step = (1 << 62) // (most * most)
    return sum(squares(values[i : i + step]).astype(object) for i in range(0, len(values), step))


def pair_squares(values: np.ndarray) -> np.ndarray:
    """Sums over the rows of a**2 and of (a + b)**2, for every dimension a and every later b."""

    def squares(rows: np.ndarray) -> np.ndarray:
        parts = []
        for a in range(rows.shape[1]):
            together = rows[:, a:] + rows[:, a : a + 1]
            together[:, 0] = rows[:, a]
            parts.append((together * together).sum(axis=0))
        return np.concatenate(parts)

    return _in_steps(values, squares)


def covariances(squares: np.ndarray, centre: Centre) -> np.ndarray:
    """The covariance matrix (divisor n) from the sums of :func:`pair_squares` of centred values."""
    size, n = len(centre.middle), centre.n
    a, b = np.triu_indices(size)
    left = np.where(a == b, centre.rest[a], centre.rest[a] + centre.rest[b])
    spread = n * squares - left * left  # n * n times the variance, a whole number
    own = spread[a == b]
    both = np.where(a == b, 2 * spread, spread - own[a] - own[b])
    matrix = np.zeros((size, size))
    matrix[a, b] = matrix[b, a] = [float(Fraction(int(v), 2 * n * n)) for v in both]
    return matrix


def principal_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest variances and their directions (columns), without those that are zero but for rounding."""
    values, directions = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > max(values.max(initial=0.0), 0.0) * len(matrix) * 1e-14]
    return values[order], directions[:, order]


def whiten(vectors: DataFrame, *, components: int = 8, scale: int = 1024, offset: int = 0) -> DataFrame:
    """Project vectors on their principal components, scaled to unit variance.

    Takes ``vectors(vec_id, embedding)``; other columns are ignored. Vectors that
    are null or empty, or hold null, non-finite or huge components (beyond 2**40),
    take no part, nor do those whose length isn't the commonest one (of equally
    common lengths, the largest counts). Repeated rows count as often as they
    occur. Components are rounded down to steps of ``1 / scale``.

    Returns a row for each vector and component, numbered from 1 by falling
    variance: ``n`` (vectors), ``deviation`` (n * n times the vector's squared
    distance from the mean, exact), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (the largest difference between
    the covariances of the whitened values and the identity matrix). Directions
    without variance are left out, so equal vectors and empty tables give an empty
    result.
    """
    rows = usable(vectors).where(F.forall("embedding", lambda x: F.abs(x) <= LARGEST))
    commonest = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    result = f"{RESULT}, identity_error double"
    if commonest is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows, n = rows.where(F.size("embedding") == commonest["length"]), commonest["count"]
    grid = Grid(scale, offset)

    sums = _summed(rows, lambda batch: grid.place(batch).astype(object).sum(axis=0))
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    centre = Centre(n, middle, sums - n * middle.astype(object))
    matrix = covariances(_summed(rows, lambda batch: pair_squares(grid.place(batch) - middle)), centre)
    variances, directions = principal_components(matrix, components)
    if not len(variances):
        return vectors.sparkSession.createDataFrame([], result)
    explained = variances / np.trace(matrix)
    left = np.array([float(Fraction(int(r), n)) for r in centre.rest])

    def project(values: np.ndarray) -> np.ndarray:
        return (values - left) @ directions / np.sqrt(variances)

    def deviations(values: np.ndarray) -> np.ndarray:
        most = int(np.abs(values).max(initial=0))
        fits = most * (most * values.shape[1] + int(np.abs(centre.rest).sum())) < 1 << 62
        numbers, rest = (values, centre.rest.astype(np.int64)) if fits else (values.astype(object), centre.rest)
        squares, along = (numbers * numbers).sum(axis=1).astype(object), (numbers @ rest).astype(object)
        return n * n * squares - 2 * n * along + int((centre.rest**2).sum())

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(variances), len(variances)))
        for batch in batches:
            white = project(grid.place(batch) - middle)
            total += white.T @ white
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total.ravel())], ["a", "b", "total"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RESULT.split(", ")]
        for batch in batches:
            values, count = grid.place(batch) - middle, len(variances)
            columns = [
                pa.array(np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), count), pa.int64(), from_pandas=True),
                pa.array(np.tile(np.arange(1, count + 1), len(values)), pa.int32()),
                pa.array(np.full(len(values) * count, n), pa.int64()),
                _exact(deviations(values)).take(pa.array(np.repeat(np.arange(len(values)), count))),
                pa.array(project(values).ravel()),
                pa.array(np.tile(explained, len(values))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    off = F.abs(F.col("total") / n - F.when(F.col("a") == F.col("b"), 1.0).otherwise(0.0))
    measured = rows.mapInArrow(products, "a long, b long, total double").groupBy("a", "b").agg(F.sum("total").alias("total")).agg(F.max(off)).first()[0]
    return rows.mapInArrow(write, RESULT).withColumn("identity_error", F.lit(measured))
