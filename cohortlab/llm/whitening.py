"""Whitening of embeddings: uncorrelated components of equal variance.

Components are rounded down to a fixed grid, so sums over any number of rows are
exact and don't depend on how rows are dealt out. Means and covariances are
taken over the distinct vectors: each task adds up its rows, centred on the mean
that a first pass gave, and Spark adds the tasks' sums cell by cell. Only a
matrix of dimension by dimension reaches the driver. There it is made
tridiagonal by reflections, its largest eigenvalues are found by bisection on
Sturm counts, and their vectors by inverse iteration. The tasks then project
every row on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.storage import table, written

_EPS = np.finfo(np.float64).eps


class Whitening(NamedTuple):
    """The distinct vectors' number, sums, leading eigenvalues and eigenvectors (as columns)."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) of a symmetric matrix, which is q @ T @ q.T."""
    a, n = matrix.astype(np.float64).copy(), len(matrix)
    q = np.eye(n)
    for i in range(n - 2):
        v = a[i + 1:, i].copy()
        length = np.linalg.norm(v)
        if not length:
            continue
        v[0] += length if v[0] >= 0 else -length
        v /= np.linalg.norm(v)
        a[i + 1:, :] -= 2 * np.outer(v, v @ a[i + 1:, :])
        a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
        q[:, i + 1:] -= 2 * np.outer(q[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first.

    The signs of the pivots of T - x tell how many eigenvalues are below x, so
    each one is closed in by halving an interval that holds them all.
    """
    n, squares = len(diagonal), np.concatenate(([0.0], off * off))
    reach = np.abs(np.concatenate(([0.0], off))) + np.abs(np.concatenate((off, [0.0])))
    size = max(float(np.abs(diagonal).max() + reach.max()), 1e-250)
    low, high = np.full(count, (diagonal - reach).min() - _EPS * size), np.full(count, (diagonal + reach).max() + _EPS * size)
    wanted = n - np.arange(count)  # the largest eigenvalue is the n-th from below
    for _ in range(200):
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            break
        pivot, below = np.ones(count), np.zeros(count, np.int64)
        for d, s in zip(diagonal, squares):
            pivot = d - middle - s / pivot
            pivot[np.abs(pivot) < _EPS * _EPS * size] = -_EPS * _EPS * size
            below += pivot < 0
        high, low = np.where(below >= wanted, middle, high), np.where(below >= wanted, low, middle)
    return (low + high) / 2


def _solved(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """x with T x = ``right``, by elimination with row exchanges; pivots are at least ``least``."""
    n = len(diagonal)
    d, up, up2, x = diagonal.tolist(), [*off.tolist(), 0.0], [0.0] * n, right.tolist()
    for i, below in enumerate(off.tolist()):
        if abs(below) > abs(d[i]):  # the next row goes first
            factor = d[i] / below
            d[i], up[i], up2[i], d[i + 1], up[i + 1] = below, d[i + 1], up[i + 1], up[i] - factor * d[i + 1], -factor * up[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = below / (d[i] if abs(d[i]) > least else least)
            d[i + 1] -= factor * up[i]
            x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        later = (up[i] * x[i + 1] if i + 1 < n else 0.0) + (up2[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - later) / (d[i] if abs(d[i]) > least else least)
    return np.array(x)


def leading_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the given eigenvalues, as columns.

    Vectors of eigenvalues that lie close together are kept at right angles.
    """
    size = max(float(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0.0)), 1e-250)
    rng, out = np.random.default_rng(3), np.empty((len(diagonal), len(values)))
    for j, value in enumerate(values):
        close = [i for i in range(j) if values[i] - value < 1e-3 * size]
        x = rng.normal(size=len(diagonal))
        for _ in range(6):
            x = _solved(diagonal - value, off, x / np.linalg.norm(x), _EPS * size)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= out[:, close] @ (out[:, close].T @ x)
        out[:, j] = x / np.linalg.norm(x)
    return out


def components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``count`` largest eigenvalues, and unit eigenvectors as columns.

    Directions without any variance beyond rounding are left out.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_values(diagonal, off, min(count, len(diagonal)))
    values = values[values > 100 * len(diagonal) * _EPS * np.trace(covariance)]
    return values, q @ leading_vectors(diagonal, off, values)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("x"))
            yield pa.RecordBatch.from_arrays([np.arange(-1, x.shape[1]), np.array([len(x), *x.sum(axis=0)])], ["cell", "value"])


def _products(mean: np.ndarray, onto: np.ndarray):
    """Sums of products of every two columns of the centred rows times ``onto``."""
    upper = np.triu_indices(onto.shape[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                y = (_matrix(batch.column("x")) - mean) @ onto
                total = y.T @ y + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([upper[0] * onto.shape[1] + upper[1], total[upper]], ["cell", "value"])

    return run


def covariance(rows: DataFrame, mean: np.ndarray, n: int, onto: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of the ``rows`` (x), centred on ``mean`` and multiplied by ``onto``."""
    cells = rows.mapInArrow(_products(mean, onto), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((onto.shape[1], onto.shape[1]))
    out.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy() / n
    return np.triu(out) + np.triu(out, 1).T


def on_grid(vector: Column, steps: int) -> Column:
    """``vector`` as whole numbers of ``steps`` to one, rounded down."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * steps).cast("long"))


def usable_vector(vector: Column) -> Column:
    """Whether the vector is there and holds finite numbers only."""
    c = vector.cast("array<double>")
    return F.coalesce((F.size(c) > 0) & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fit(x: DataFrame, count: int) -> Whitening:
    """Fit to distinct vectors ``x`` (array<long>) of one length; there must be at least one."""
    sums = x.mapInArrow(_sums, "cell long, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    by_cell = {r["cell"]: int(r["value"]) for r in sums.collect()}
    n, total = by_cell.pop(-1), [by_cell[i] for i in sorted(by_cell)]
    spread = covariance(x, np.array([s / n for s in total]), n, np.eye(len(total)))
    return Whitening(n, total, *components(spread, count), float(np.trace(spread)))


def _projected(model: Whitening, error: float):
    """The rows' components and squared distance from the mean."""
    mean, onto = np.array([s / model.n for s in model.sums]), model.vectors / np.sqrt(model.values)

    def deviations(x: np.ndarray) -> list[int]:
        largest = model.n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
        if len(model.sums) * largest ** 2 < 2 ** 63:
            return ((model.n * x - np.array(model.sums)) ** 2).sum(axis=1).tolist()
        return [sum((model.n * c - s) ** 2 for c, s in zip(row, model.sums)) for row in x.tolist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(batch.column("x"))
            row = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(row), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(row), model.n),
                pa.array(map(str, deviations(x))).take(row), ((x - mean) @ onto).ravel(), np.tile(model.values / model.trace, len(x)),
                np.full(len(row), error)], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return run


def whitened(vectors: DataFrame, count: int = 4, steps: int = 256) -> DataFrame:
    """Each row of ``vectors`` (vec_id, embedding) on up to ``count`` whitened components.

    The result has a row for each vector and component: vec_id; component, from
    1 by falling variance; n, the number of distinct vectors; deviation, n^2
    times the squared distance from their mean, in grid steps; whitened;
    explained, the component's share of the variance; identity_error, how far
    the whitened distinct vectors' covariance is from the identity at most.

    Vectors that are null, empty, hold null or non-finite numbers, or have
    another length than most take no part. Repeated rows each give their own
    result but weigh as one in the fit. Directions without variance give no
    component, so equal vectors alone have an empty result.
    """
    schema = "vec_id long, component int, n long, deviation string, whitened double, explained double, identity_error double"
    rows = vectors.where(usable_vector(F.col("embedding"))).select(F.col("vec_id").cast("long"), on_grid(F.col("embedding"), steps).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if lengths:
        rows = rows.where(F.size("x") == lengths[0]["size"])
        distinct = written(rows.select("x").distinct(), "distinct-vectors")
        model = fit(distinct, count)
        spread = covariance(distinct, np.array([s / model.n for s in model.sums]), model.n, model.vectors / np.sqrt(model.values))
        out = rows.mapInArrow(_projected(model, float(np.abs(spread - np.eye(len(spread))).max(initial=0.0))), schema)
    else:
        out = vectors.sparkSession.createDataFrame([], schema)
    return out.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four leading whitened components."""
    return whitened(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
