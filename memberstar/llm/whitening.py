"""Whitened embeddings: projections on the strongest components, each with variance one.

Vectors are put on a whole-number grid, so their covariance is exact however the
rows are dealt to tasks. Only sums per dimension and per pair of dimensions leave
the tasks; a matrix of dimensions by dimensions is the largest thing held here.

Its components are found by contour integration. The spectrum is cut into
intervals; on each, a quadrature around it of solves with the complex shifted
covariance projects random vectors onto the components inside, and a
Rayleigh-Ritz step extracts them. How many there are is known from the inertia
of the covariance shifted to either end, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.sources.tables import table_path

COMPONENTS = 32
GRID = 64  # steps of the grid for each unit of an entry
SHIFT = 1_000_000
LARGEST_STEP = 2.0**62  # entries beyond the grid's whole numbers count as not finite
LEAST_SHARE = 1e-10  # components with a smaller share of the variance cannot be scaled to one

NODES = 16  # of the quadrature, on the upper half of the contour
MOST_IN_INTERVAL = 8
ROUNDS = 8  # with one basis


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and ``x``, the vector's entries as whole numbers, for every row whose vector has only finite entries."""
    steps = vectors.select(F.col("vec_id").cast("bigint"), F.transform("embedding", lambda c: c.cast("double") * GRID).alias("x"))
    # NaN is larger than any number in Spark
    usable = steps.filter("size(x) > 0").filter(F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < LARGEST_STEP)))
    return usable.select("vec_id", F.transform("x", lambda c: F.floor(c).cast("bigint") + SHIFT).alias("x"))


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def exact_products(d: np.ndarray) -> np.ndarray:
    """The sums of products of all pairs of columns, exactly, as Python integers."""
    dim, largest = d.shape[1], int(np.abs(d).max(initial=0))
    total = np.zeros((dim, dim), object)
    if largest >= 1 << 26:
        wide = d.astype(object)
        return total + wide.T.dot(wide)
    rows = max(1, (1 << 53) // max(1, largest) ** 2)  # double precision adds so many products exactly
    for at in range(0, len(d), rows):
        part = d[at : at + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


@dataclass(frozen=True)
class Covariance:
    """Of ``n`` vectors with the given sums: ``matrix`` is correctly rounded."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray


def exact_covariance(grid: DataFrame) -> Covariance | None:
    """The covariance, with divisor n, of vectors that have the most frequent length; None if there are none.

    Products are taken around the whole number next to the mean, and what that
    leaves of the mean is taken off exactly.
    """
    lengths = grid.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if lengths is None:
        return None
    n, dim = lengths["count"], lengths["dim"]
    grid = grid.filter(F.size("x") == dim).select("x")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dim, object)
        for batch in batches:
            total += _matrix(batch.column(0), dim).astype(object).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(dim), pa.int32()), pa.array([str(t) for t in total])], names=["i", "v"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim), object)
        for batch in batches:
            total += exact_products(_matrix(batch.column(0), dim) - middle)
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0] * dim + upper[1], pa.int32()), pa.array([str(t) for t in total[upper]])], names=["i", "v"])

    def summed(step) -> dict[int, int]:
        parts = grid.mapInArrow(step, "i int, v string")
        return {r.i: int(r.v) for r in parts.groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()}

    found = summed(add)
    sums = np.array([found[i] for i in range(dim)], object)
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    upper = np.triu_indices(dim)
    products, left = summed(multiply), sums - n * middle.astype(object)
    matrix = np.zeros((dim, dim))
    for i, j in zip(*upper):
        matrix[i, j] = matrix[j, i] = (n * products[int(i * dim + j)] - left[i] * left[j]) / (n * n)
    return Covariance(n, sums, matrix)


def positive_eigenvalues(a: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are above zero, by elimination with pivots of one or two rows."""
    a, count = a.copy(), 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        apart = np.abs(a) - np.diag(diagonal)
        i, (r, s) = int(diagonal.argmax()), np.unravel_index(apart.argmax(), a.shape)
        if not diagonal[i] and not apart[r, s]:
            break
        pivot = [i] if diagonal[i] >= 0.64 * apart[r, s] else [r, s]
        block, rows = a[np.ix_(pivot, pivot)], np.delete(np.arange(len(a)), pivot)
        count += int(a[i, i] > 0) if len(pivot) == 1 else 1  # a pivot of two rows has one eigenvalue on either side
        side = a[np.ix_(rows, pivot)]
        a = a[np.ix_(rows, rows)] - side @ np.linalg.solve(block, side.T)
        a = (a + a.T) / 2
    return count


def spectrum_intervals(v: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, count) from the top of the spectrum down that hold the ``wanted`` largest eigenvalues."""
    top = float(np.trace(v)) * 1.1  # no eigenvalue is larger than the trace

    def above(at: float) -> int:
        return positive_eigenvalues(v - at * np.eye(len(v)))

    low = top * LEAST_SHARE
    waiting, found = [(low, top, above(low), 0)], []
    while waiting and sum(c for _, _, c in found) < wanted:
        low, high, to, before = waiting.pop()
        if to - before <= MOST_IN_INTERVAL or high - low < 1e-9 * top:
            found += [(low, high, to - before)] * (to > before)
            continue
        middle = (low + high) / 2
        between = above(middle)
        waiting += [(low, middle, to, between), (middle, high, between, before)]
    return found


def ritz_pairs(v: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best eigenvalues and eigenvectors of ``v`` within the span of ``basis``."""
    q = np.linalg.qr(basis)[0]
    values, small = np.linalg.eigh(q.T @ v @ q)
    return values, q @ small


def interval_components(v: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` unit eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    dim, centre, radius = len(v), (low + high) / 2, (high - low) / 2
    at, weights = np.polynomial.legendre.leggauss(NODES)
    around = radius * np.exp(0.5j * np.pi * (1 + at))
    draw, basis = np.random.default_rng(0), np.zeros((dim, 0))
    while basis.shape[1] < dim:
        # eigenvalues close to either end are told apart by a wider basis, in the end by one of all dimensions
        basis = np.hstack([basis, draw.normal(size=(dim, min(dim - basis.shape[1], basis.shape[1] + 2 * count + 4)))])
        for _ in range(ROUNDS):
            inside = sum(w / 2 * (z * np.linalg.solve((centre + z) * np.eye(dim) - v, basis)).real for w, z in zip(weights, around))
            values, basis = ritz_pairs(v, inside)
            chosen = np.argsort(np.abs(values - centre))[:count]
            left = np.linalg.norm(v @ basis[:, chosen] - basis[:, chosen] * values[chosen], axis=0).max()
            if left <= 1e-15 * dim * np.trace(v) and (np.abs(values[chosen] - centre) <= radius * (1 + 1e-9)).all():
                return basis[:, chosen]
    raise ArithmeticError(f"fewer than {count} components were found between {low} and {high}")


def strongest_components(v: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns."""
    if not np.trace(v) > 0:
        return np.zeros(0), np.zeros((len(v), 0))
    found = [interval_components(v, *interval) for interval in spectrum_intervals(v, wanted)]
    values, vectors = ritz_pairs(v, np.hstack(found))  # makes those of neighbouring intervals orthogonal to the last digit
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """``explained`` has each component's share of the variance; ``identity_error`` the largest entry by
    which the covariance of the whitened vectors differs from the identity."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn up to ``components`` components from all usable rows of ``vectors`` (vec_id, embedding).

    There are fewer when the vectors vary in fewer directions, and none when all
    are equal. Without usable vectors there is nothing to learn and None is returned.
    """
    fit = exact_covariance(grid_vectors(vectors))
    if fit is None:
        return None
    values, found = strongest_components(fit.matrix, components)
    scaled = found / np.sqrt(values)
    apart = np.abs(scaled.T @ fit.matrix @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(fit.n, fit.sums, scaled, values / np.trace(fit.matrix) if len(values) else values, float(apart))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Per usable row vec_id, ``whitened`` (one number a component) and ``deviation``.

    ``deviation`` is the squared distance from the mean on the grid, times n
    squared, as an exact whole number; null where it exceeds 64 bits. Rows whose
    vector is null or empty, holds null or non-finite entries or has another
    length than those learned from are left out. Repeated rows are kept.
    """
    dim = len(fit.sums)
    middle = np.array([s // fit.n for s in fit.sums], np.int64)
    left = np.array([s % fit.n for s in fit.sums], object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = _matrix(batch.column(1), dim) - middle
            small = (int(np.abs(d).max(initial=0)) + 1) ** 2 * fit.n**2 * dim < 1 << 62
            times_n = (d if small else d.astype(object)) * fit.n - left.astype(np.int64 if small else object)
            squares = (times_n * times_n).sum(1)
            deviation = pa.array(squares if small else [s if s < 1 << 63 else None for s in squares], pa.int64())
            projected = (times_n / fit.n).astype(np.float64) @ fit.scaled
            lists = pa.ListArray.from_arrays(np.arange(len(d) + 1, dtype=np.int32) * fit.scaled.shape[1], pa.array(projected.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], names=["vec_id", "deviation", "whitened"])

    usable = grid_vectors(vectors).filter(F.size("x") == dim)
    return usable.mapInArrow(project, "vec_id bigint, deviation bigint, whitened array<double>")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's 32 whitened components, one a row."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    fit = fit_whitening(vectors)
    if fit is None:
        fit = Whitening(1, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), 0.0)
    shares = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )
