"""Whitening embeddings along their main components, found by contour integration.

Vectors are turned into whole numbers and each different one counts once.  Tasks add up
the covariance of their vectors; the driver holds only that matrix, which has the
square of the dimensions as its size and does not grow with the table.

The components are the eigenvectors of the largest eigenvalues (FEAST):

1. The signs of a Sturm sequence tell how many eigenvalues lie above any value
   (the inertia of the shifted matrix).  Bisection finds a gap below those wanted.
2. Around that interval the resolvent is integrated along a circle: each point of the
   quadrature is one linear system with the covariance shifted by a complex number.
   The sum projects a few random vectors onto the components inside.
3. Rayleigh-Ritz extracts them, and the projection is repeated until they settle.
4. There must be as many as the inertia says.  If one is missing, the search is repeated
   in a larger subspace; one with all dimensions holds them all.

Defined cases: vectors that are null or empty, hold null or non-finite entries, have
another length than most, or entries too large for exact sums (beyond ``LARGEST``) are left
out.  A direction without variance cannot be whitened and is no component, so equal vectors
alone give no rows.  Repeated rows get equal values.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.llm.columns import struct_array
from tagloom.plans.materialize import materialize

SCALE = 256  # steps of a whole number within 1.0
LARGEST = 2.0 ** 23  # entries; their sums over four billion vectors fit into 64 bits
POINTS = 12  # of the quadrature, on the upper half of the circle
ROUNDS = 60
EPSILON = float(np.finfo(float).eps)

ROW = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("row", T.ArrayType(T.DoubleType()))])
WHITENED = T.StructType([
    T.StructField("deviation", T.LongType()),
    T.StructField("whitened", T.ArrayType(T.DoubleType())),
])


def whole_numbers(vector: Column) -> Column:
    """A vector in steps of 1 / ``SCALE``, or null if it cannot be used."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(SCALE * c.cast("double"))))


def matrix_of(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy().reshape(len(x), -1)


def covariance(fit: DataFrame, mean: np.ndarray, n: int, directions: np.ndarray | None = None) -> np.ndarray:
    """The covariance of the vectors ``x`` of ``fit``, or of their projections on ``directions``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            centred = matrix_of(batch.column(0)) - mean
            if directions is not None:
                centred = centred @ directions
            total = total + centred.T @ centred
        if not np.isscalar(total):
            yield rows(dict(enumerate(total)))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), matrix_of(batch.column(1)), strict=True):
                total[i] = total.get(i, 0.0) + row
        yield rows(total)

    def rows(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(
            list(found.values()), pa.list_(pa.float64()))], ROW.names)

    summed = fit.select("x").mapInArrow(partial, ROW).repartition("i").mapInArrow(combine, ROW)
    return np.array([r["row"] for r in sorted(summed.collect())]) / n  # one row per dimension


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the one beside it of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[i + 1:] -= 2 * np.outer(v, v @ a[i + 1:])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(value: float, diagonal: np.ndarray, beside: np.ndarray) -> int:
    """How many eigenvalues of a tridiagonal matrix are larger than ``value``."""
    count, pivot, tiny = 0, 1.0, EPSILON * (abs(diagonal).max() + 1) ** 0.5 * EPSILON
    for d, e in zip(diagonal.tolist(), [0.0, *beside.tolist()], strict=True):
        pivot = d - value - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def components_within(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors."""
    size, unit = len(matrix), np.eye(len(matrix))
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    width, enough = min(size, 2 * inside + 8), EPSILON * size * abs(matrix).max()
    while True:
        basis = np.random.default_rng(0).standard_normal((size, width))
        for _ in range(ROUNDS if width < size else 1):
            if width < size:
                basis = sum((turn * radius / POINTS * np.linalg.solve((centre + radius * turn) * unit - matrix, basis)
                             for turn in turns), 0j).real
            basis = np.linalg.qr(basis)[0]
            values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
            values, basis = values[::-1], basis @ mixed[:, ::-1]
            found = (values > low) & (values < high)
            left = np.linalg.norm(matrix @ basis[:, found] - basis[:, found] * values[found], axis=0)
            if found.sum() == inside and left.max() <= enough:
                break
        if found.sum() == inside and left.max() <= 1000 * enough or width == size:
            return values[found], basis[:, found]
        width = min(size, 2 * width)


def main_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above zero, ``most`` at most, and their unit eigenvectors as columns."""
    diagonal, beside = tridiagonal(matrix)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    top = float((diagonal + reach).max()) * 1.01
    floor = EPSILON * len(matrix) * top * 10  # what rounding leaves of a direction without variance
    positive = count_above(floor, diagonal, beside) if top > 0 else 0
    wanted = min(most, positive)
    if not wanted:
        return np.array([]), np.zeros((len(matrix), 0))

    def place(rank: int) -> float:
        """The eigenvalue of this rank, closely enough to see the gap next to it."""
        low, high = 0.0, top
        while high - low > 1e-7 * top:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(middle, diagonal, beside) >= rank else (low, middle)
        return low

    inside, above = wanted, place(wanted)
    while inside < positive and above - (below := place(inside + 1)) < 1e-5 * top:
        inside, above = inside + 1, below  # nearly equal ones are found together
    low = (above + place(inside + 1)) / 2 if inside < positive else floor
    values, vectors = components_within(matrix, low, top, inside)
    return values[:wanted], vectors[:, :wanted]


@dataclass
class Whitening:
    """What was learned from the different vectors."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # unit components as columns, divided by their deviations
    explained: list[float]
    identity_error: float

    def apply(self, x: np.ndarray) -> list[tuple[int | None, list[float]]]:
        """The exact deviation (null if 64 bits cannot hold it) and the whitened values of vectors."""
        apart = self.n * x - self.sums
        squares = (apart.astype(float) ** 2).sum(axis=1)
        exact = [int(s) if about < 2.0 ** 62 else sum(v * v for v in row.tolist())
                 for s, about, row in zip((apart * apart).sum(axis=1), squares, apart, strict=True)]
        whitened = (x - self.sums / self.n) @ self.directions
        return [(e if e < 1 << 63 else None, w) for e, w in zip(exact, whitened.tolist(), strict=True)]


def learn_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit to the different vectors ``x`` of a table; None without any."""
    fit = materialize(vectors.select("x").distinct(), "different-vectors")
    sizes = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return None
    size, n = sizes
    fit = fit.where(F.size("x") == size)
    sums = fit.select(F.posexplode("x").alias("i", "value")).groupBy("i").agg(F.sum("value")).collect()
    sums = np.array([total for _, total in sorted(map(tuple, sums))])
    matrix = covariance(fit, sums / n, n)
    values, directions = main_components(matrix, components)
    directions = directions / np.sqrt(values)
    error = np.abs(covariance(fit, sums / n, n, directions) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, sums, directions, (values / max(np.trace(matrix), EPSILON)).tolist(), float(error))


def whiten(vectors: DataFrame, key: str, vector: str, components: int = 4) -> DataFrame:
    """One row per usable vector and component: ``key``, ``component`` (from 1, by falling variance), ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``."""
    usable = vectors.select(key, whole_numbers(F.col(vector)).alias("x")).where("x IS NOT NULL")
    learned = learn_whitening(usable, components)
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if learned is None:
        learned = Whitening(0, np.array([]), np.zeros((0, 0)), [], 0.0)

    @F.arrow_udf(WHITENED)
    def apply(x: pa.Array) -> pa.Array:
        return struct_array(learned.apply(matrix_of(x)) if len(x) else [], WHITENED)

    found = usable.where(F.size("x") == len(learned.sums)).select(key, apply.asNondeterministic()("x").alias("found"))
    explained = F.array(*map(F.lit, learned.explained)).cast("array<double>")
    return (found.select(key, "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
            .select(key, (F.col("at") + 1).cast("int").alias("component"), F.lit(learned.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(learned.identity_error).alias("identity_error")).select(*names))
