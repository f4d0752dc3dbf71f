"""Whitened embeddings: principal components of unit variance, one row per vector and component.

Vectors are rounded down to whole steps first, so equal vectors are equal and
their sums are exact. The components come from the distinct vectors alone, so
a vector that comes a million times has no more say than any other.

Spark reduces the vectors to one covariance matrix, whose size depends on their
dimension only. Its leading eigenvectors are found by spectral divide and
conquer: the polar factor of the shifted matrix (QDWH, dynamically weighted
Halley steps) gives the projector onto the eigenvectors beyond the shift, and
each of the two invariant subspaces is split again until single components are
left. The result, a few vectors, goes to all tasks and is applied to all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.storage import Workspace

_EPS = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: its eigenvectors with every eigenvalue replaced by its sign."""
    x, unit = a / np.linalg.norm(a), np.eye(len(a))
    low = _EPS  # lower bound of the singular values that still have to grow to one
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = math.sqrt(1 + d) + math.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * math.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([math.sqrt(r) * x, unit]))[0]
        step = q / r * x + (p - q / r) / math.sqrt(r) * both[: len(a)] @ both[len(a) :].T
        moved, x = np.linalg.norm(step - x), (step + step.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if moved < 1e-12:
            break
    return x


def _split(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces, the one with the larger eigenvalues first.

    The mean eigenvalue lies inside the spectrum, and so does everything within
    ``reach`` of it. Where an eigenvalue is too close to the mean to have a
    sign, a point beside the mean is tried.
    """
    size, mean = len(v), np.trace(v) / len(v)
    reach = np.linalg.norm(v - mean * np.eye(size)) / size
    best = None
    for part in (0.0, 0.5, -0.5, 0.25, -0.25, 0.75, -0.75):
        sign = polar_factor(v - (mean + part * reach) * np.eye(size))
        rank = round((np.trace(sign) + size) / 2)
        if not 0 < rank < size:
            continue
        projector = (sign + np.eye(size)) / 2
        basis = projector @ np.random.default_rng(size).standard_normal((size, rank))
        for _ in range(2):
            basis = projector @ np.linalg.qr(basis)[0]
        basis = np.linalg.qr(basis, mode="complete")[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(upper.T @ v @ lower)
        if best is None or left < best[0]:
            best = left, upper, lower
        if left <= 8 * size * _EPS * np.linalg.norm(v):
            break
    return best[1], best[2]


def leading_components(v: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal = np.diag(v)
    if np.linalg.norm(v - np.diag(diagonal)) <= _EPS * np.linalg.norm(v):
        order = np.argsort(-diagonal, kind="stable")[:wanted]
        return diagonal[order], np.eye(len(v))[:, order]
    values, vectors = np.zeros(0), np.zeros((len(v), 0))
    for basis in _split(v):
        if len(values) < wanted:
            inner = basis.T @ v @ basis
            more, inside = leading_components((inner + inner.T) / 2, wanted - len(values))
            values, vectors = np.append(values, more), np.hstack([vectors, basis @ inside])
    return values, vectors


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length of the task: the number of vectors and their sum in each place."""
    found: dict[int, list] = {}
    for batch in batches:
        lengths = batch.column("x").value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            own = found.setdefault(int(length), [0, np.zeros(length, dtype=np.int64)])
            rows = _matrix(batch.column("x").filter(pa.array(lengths == length)))
            own[0] += len(rows)
            own[1] += rows.sum(axis=0)
    for length, (n, total) in found.items():
        yield pa.RecordBatch.from_pydict({"length": [length] * length, "place": range(length), "n": [n] * length, "total": total})


def _products(centre: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task's sums of products of all pairs of places, around whole numbers next to the means."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            rows = (_matrix(batch.column("x")) - centre).astype(float)
            total += rows.T @ rows
        first, second = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"first": first.ravel(), "second": second.ravel(), "total": total.ravel()})

    return multiply


def _whitening(n: int, total: np.ndarray, axes: np.ndarray, with_rows: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Project vectors on the axes; ``with_rows`` adds their ids and exact deviations."""

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("x"))
            exact = np.abs(rows).max(initial=0) * float(n) + np.abs(total).max() < 2**62
            apart = n * rows - total if exact else n * rows.astype(object) - total.astype(object)
            found = pa.FixedSizeListArray.from_arrays(pa.array(((apart / n).astype(float) @ axes).ravel()), axes.shape[1]).cast(pa.list_(pa.float64()))
            if not with_rows:
                yield pa.RecordBatch.from_arrays([found], ["whitened"])
                continue
            if not exact or (apart.astype(float) ** 2).sum(axis=1).max(initial=0) > 2**62:
                squares = (apart.astype(object) ** 2).sum(axis=1)
                squares = pa.array([s if s < 2**63 else None for s in squares], pa.int64())
            else:
                squares = pa.array((apart**2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), squares, found], ["id", "deviation", "whitened"])

    return whiten


def whitened_vectors(rows: DataFrame, key: str, vector: str, components: int = 4, steps: int = 256) -> DataFrame:
    """Per row and component: ``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    An entry c counts as floor(steps * c). Components are numbered from 1 by
    falling variance over the ``n`` distinct vectors. ``whitened`` is the row's
    coordinate on the component, with mean 0 and variance 1 over the distinct
    vectors, ``explained`` the component's share of their whole variance.
    ``deviation`` is n squared times the row's squared distance from the mean,
    null beyond the largest long. ``identity_error`` is the largest entry of
    the whitened coordinates' covariance minus the identity.

    A row is left out when its vector is null or empty, holds null, NaN or an
    infinity, or differs in length from most distinct vectors (the longer
    length if two are as frequent). Repeated rows are all returned. Directions
    without variance are no components, so fewer than two distinct vectors
    give no rows.
    """
    spark = rows.sparkSession
    entry = F.col("vector")
    whole = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        (F.size(entry) > 0) & ~F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    )
    whole = whole.select("id", F.transform(entry, lambda c: F.floor(c * steps).cast("long")).alias("x"))
    result = f"{key} {whole.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"

    with Workspace(spark, "whitening") as work:
        fitted = work.stored(whole.select("x").distinct())
        sums = fitted.mapInArrow(_sums, "length long, place long, n long, total long")
        sums = sums.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        most = sums.groupBy("length").agg(F.max("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
        if most is None:
            return spark.createDataFrame([], result)
        length, n = most
        total = np.array([r.total for r in sums.where(F.col("length") == length).orderBy("place").collect()], dtype=np.int64)
        fitted = fitted.where(F.size("x") == length)

        centre = (2 * total + n) // (2 * n)
        products = fitted.mapInArrow(_products(centre), "first long, second long, total double")
        products = products.groupBy("first", "second").agg(F.sum("total").alias("total")).orderBy("first", "second").toArrow()
        rest = (total - n * centre) / n
        covariance = products.column("total").to_numpy().reshape(length, length) / n - np.outer(rest, rest)
        values, vectors = leading_components(covariance, components)
        real = values > length * _EPS * np.trace(covariance)
        values, vectors = values[real], vectors[:, real]
        if not len(values):
            return spark.createDataFrame([], result)
        axes = vectors / np.sqrt(values)

        coordinates = fitted.mapInArrow(_whitening(n, total, axes, False), "whitened array<double>")
        pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
        found = coordinates.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))

    id_type = whole.schema["id"].dataType.simpleString()
    whitened = whole.where(F.size("x") == length).mapInArrow(_whitening(n, total, axes, True), f"id {id_type}, deviation long, whitened array<double>")
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    return whitened.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(key),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones."""
    return whitened_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
