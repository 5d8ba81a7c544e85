"""Whitened embeddings: the leading principal components, each with unit variance.

Spark sums the centred covariance over all vectors; its few leading eigenvectors are found on
the driver, where the matrix is as small as the vectors are wide, and every vector is then
projected where it lies. The matrix is brought to tridiagonal form by reflections, its leading
eigenvalues are bracketed by counting sign changes, and inverse iteration gives the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut


@dataclass(frozen=True)
class WhiteningSettings:
    components: int = 4
    #: Entries are rounded down to multiples of 1 / `scale`, so that sums over them are exact.
    scale: int = 256


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the reflections that bring a symmetric matrix to this form."""
    a, n = np.array(matrix, dtype=np.float64), len(matrix)
    off, mirrors = np.zeros(max(n - 1, 0)), []
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        off[k] = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= off[k]
        length = np.linalg.norm(v)
        v = v / length if length else v
        turned = a[k + 1 :, k + 1 :] @ v
        turned -= (v @ turned) * v
        a[k + 1 :, k + 1 :] -= 2 * (np.outer(v, turned) + np.outer(turned, v))
        mirrors.append(v)
    if n > 1:
        off[-1] = a[-1, -2]
    return np.diag(a).copy(), off, mirrors


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The `count` greatest eigenvalues of a tridiagonal matrix, in falling order, by bisection."""
    n = len(diagonal)
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        below, pivot = np.zeros(count, int), np.ones(count)
        for i in range(n):
            pivot = diagonal[i] - middle - (off[i - 1] ** 2 / pivot if i else 0)
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        above = n - below > np.arange(count)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix and their unit eigenvectors as columns."""
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_values(diagonal, off, min(count, len(matrix)))
    size = max(np.abs(diagonal).max(initial=0), np.abs(off).max(initial=0)) or 1.0
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    found: list[np.ndarray] = []
    start = np.random.default_rng(1)
    for i, value in enumerate(values):
        # a shift just beside the eigenvalue keeps the equations solvable
        shifted = whole - (value + (i + 1) * 4 * np.finfo(float).eps * size) * np.eye(len(matrix))
        near = [v for v, other in zip(found, values, strict=False) if abs(other - value) <= 1e-3 * size]
        vector = start.standard_normal(len(matrix))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in near:
                    vector -= (other @ vector) * other
            vector /= np.linalg.norm(vector)
        found.append(vector)
    columns = np.array(found).T
    for k in reversed(range(len(mirrors))):
        v = mirrors[k]
        columns[k + 1 :] -= 2 * np.outer(v, v @ columns[k + 1 :])
    return values, columns


def _matrix(batch, column: str = "x") -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(fit: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of every dimension."""
    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n, total = n + batch.num_rows, total + _matrix(batch).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width)), pa.array(np.full(width, n)), pa.array(total)], ["i", "n", "total"])

    rows = fit.mapInArrow(add, "i long, n long, total long").groupBy("i").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect()
    return rows[0].n, [r.total for r in rows]


def _covariance(fit: DataFrame, n: int, total: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of their projections, centred before multiplying."""
    width = len(total) if projection is None else projection.shape[1]
    i, j = np.triu_indices(width)

    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        products = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch) - total / n
            centred = centred if projection is None else centred @ projection
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(products[i, j])], ["i", "j", "v"])

    rows = fit.mapInArrow(add, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((width, width))
    out[rows.i, rows.j] = out[rows.j, rows.i] = rows.v / n
    return out


def whiten(vectors: DataFrame, settings: WhiteningSettings = WhiteningSettings()) -> DataFrame:
    """vec_id and its whitened value for every component, with how well the components fit.

    Reads vec_id and embedding. Each different vector counts once in the fit, however often it
    is repeated; all rows are projected. `n` is the number of fitted vectors, `deviation` the
    exact squared distance from their mean times n squared, `explained` a component's share of
    the variance, and `identity_error` how far the whitened vectors' covariance is from the
    identity at most.

    Rows whose embedding is NULL, or holds a NULL, NaN or infinite entry, are left out, and so
    are vectors of another width than most. Components without variance have no rows: none
    at all come from an empty table or from copies of one vector. Repeated rows stay.
    """
    output = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rounded = F.transform("embedding", lambda c: F.floor(c.cast("double") * settings.scale))
    valid = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)).select(
        "vec_id", rounded.alias("x"))
    widths = valid.groupBy(F.size("x").alias("width")).count()
    most = widths.orderBy(F.desc("count"), F.desc("width")).head()
    if most is None:
        return vectors.sparkSession.createDataFrame([], output)
    valid = valid.where(F.size("x") == most.width)
    fit = cut(valid.select("x").distinct())

    n, sums = _sums(fit, most.width)
    total = np.array(sums)
    covariance = _covariance(fit, n, total)
    variance = np.trace(covariance)
    values, columns = leading_components(covariance, settings.components)
    kept = values > max(variance, 0) * len(total) * np.finfo(float).eps
    values, projection = values[kept], columns[:, kept] / np.sqrt(values[kept])
    count = len(values)
    error = float(np.abs(_covariance(fit, n, total, projection) - np.eye(count)).max()) if count else 0.0

    def project(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            x = _matrix(batch)
            most = n * int(np.abs(x).max(initial=0)) + int(np.abs(total).max())
            # beyond 64 bits Python's own integers take over
            exact = x if most**2 * len(total) < 2**63 else x.astype(object)
            deviation = ((n * exact - total) ** 2).sum(axis=1)
            rows = np.repeat(np.arange(batch.num_rows), count)
            white = (x - total / n) @ projection
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(rows), n)), pa.array(deviation[rows], pa.int64()), pa.array(white.ravel()),
                pa.array(np.tile(values / variance, batch.num_rows)), pa.array(np.full(len(rows), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return valid.mapInArrow(project, output)
