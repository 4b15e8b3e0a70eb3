"""Embedding whitening: eigenvectors of the covariance by spectral divide and conquer, applied by broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.llm.common import stored
from floorline.llm.vectors import as_matrix

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted Halley steps.

    For a symmetric matrix this is its matrix sign: eigenvalues become 1 or -1. ``low``
    bounds the scaled singular values from below; each step raises it, cubically in the end.
    """
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS / 8
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        before, x = x, b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        if 1 - low < 10 * EPS and np.linalg.norm(x - before) < np.cbrt(EPS):
            break
    return x


def invariant_subspaces(a: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors above and below ``shift``, from the spectral projector."""
    n = len(a)
    projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
    rank = int(round(np.trace(projector)))
    start = np.random.default_rng(n).standard_normal((n, n))
    basis, _ = np.linalg.qr(np.hstack([projector @ start[:, :rank], start[:, rank:] - projector @ start[:, rank:]]))
    for _ in range(2):
        basis, _ = np.linalg.qr(np.hstack([projector @ basis[:, :rank], basis[:, rank:] - projector @ basis[:, rank:]]))
    return basis[:, :rank], basis[:, rank:]


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns.

    The matrix is split at a shift inside its spectrum and each part is treated alike,
    until a part is one component or its eigenvalues agree to rounding.
    """
    size = np.linalg.norm(a)

    def split(part: np.ndarray, basis: np.ndarray) -> list[tuple[float, np.ndarray]]:
        n = len(part)
        mean = np.trace(part) / n
        if n == 1 or np.linalg.norm(part - mean * np.eye(n)) <= 4 * n * EPS * size:
            return [(float(part[i, i]), basis[:, i]) for i in range(n)]
        for shift in (float(np.median(np.diag(part))), mean):
            upper, lower = invariant_subspaces(part, shift)
            if upper.shape[1] and lower.shape[1]:
                break
        else:
            return [(float(part[i, i]), basis[:, i]) for i in range(n)]
        return [pair for side in (upper, lower) for pair in split(_symmetric(side.T @ part @ side), basis @ side)]

    pairs = sorted(split(_symmetric(a), np.eye(len(a))), key=lambda pair: -pair[0])
    return np.array([value for value, _ in pairs]), np.column_stack([vector for _, vector in pairs])


def _symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


def summed(rows: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``of`` gives for a matrix of some of them, as a flat array.

    Each task adds up its own rows; Spark adds the tasks' sums, so only the totals reach the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(as_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    totals = rows.select(column).mapInArrow(partial, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(totals.collect())])


def squared_deviations(n: int, offsets: np.ndarray, rest: np.ndarray) -> pa.Array:
    """Exact sum over the dimensions of (n * offset - rest)^2 for each row; null where a long can't hold it."""
    widest = n * int(np.abs(offsets).max(initial=0)) + int(np.abs(rest).max(initial=0))
    if widest**2 * len(rest) < 1 << 63:
        return pa.array(((n * offsets - rest) ** 2).sum(axis=1))
    exact = [sum((n * x - r) ** 2 for x, r in zip(row, rest.tolist())) for row in offsets.tolist()]
    return pa.array([x if x < 1 << 63 else None for x in exact], pa.int64())


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project vectors on the main components of their covariance, each scaled to variance 1.

    ``vectors`` has vec_id and ``vector``, integers in fixed point (see ``fixed_point``).
    Returns one row per vector and component, numbered from 1 by falling variance: n (vectors
    in all), deviation (n^2 times the squared distance from the mean, exact), whitened,
    explained (the component's share of all variance) and identity_error (one value: how far
    the covariance of the result is from the identity). Repeated rows count as often as they
    occur. Vectors whose length isn't the most common one are left out. Components without
    variance have a null in ``whitened`` and stay out of identity_error. An empty table gives no rows.

    Vectors are centred before they are multiplied: by the mean rounded to integers, exactly,
    and then by what that leaves. One matrix of dimensions x dimensions reaches the driver and
    the tasks; the vectors never do.
    """
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().where("length > 0")
    common = lengths.orderBy(F.desc("count"), "length").first()
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    length, n = common
    same = vectors.where(F.size("vector") == length)
    sums = summed(same, "vector", lambda x: x.sum(axis=0), "bigint")
    centre = np.array([round(total / n) for total in sums.tolist()])
    rest = sums - n * centre

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(float)
        return y.T @ y

    covariance = summed(same, "vector", products, "double").reshape(length, length) / n - np.outer(rest / n, rest / n)
    variances, directions = spectral_components(covariance)
    total = float(np.trace(covariance))
    count = min(components, length)
    live = int((variances[:count] > length * EPS * total).sum())
    scaled = directions[:, :live] / np.sqrt(variances[:live])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = as_matrix(batch.column("vector")) - centre
            projected = (offsets - rest / n) @ scaled
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * live
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), squared_deviations(n, offsets, rest), pa.ListArray.from_arrays(ends, pa.array(projected.ravel()))],
                ["vec_id", "deviation", "whitened"],
            )

    result = stored(
        same.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(whiten, "vec_id bigint, deviation bigint, whitened array<double>"),
        "whitened",
    )
    error = None
    if live:
        means = summed(result, "whitened", lambda x: x.sum(axis=0), "double") / n
        cross = summed(result, "whitened", lambda x: (x - means).T @ (x - means), "double").reshape(live, live) / n
        error = float(np.abs(cross - np.eye(live)).max())
    shares = F.array(*[F.lit(float(v / total) if total else None).cast("double") for v in variances[:count]])
    return result.select("vec_id", "deviation", "whitened", F.explode(F.sequence(F.lit(1), F.lit(count))).alias("component")).select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
