"""Whitening of embedding vectors by shifted Cholesky QR.

Whitened vectors have no correlation and unit variance along each component. The components are
the right singular vectors of the centred rows X, which would be lost to rounding if they were taken
from X'X directly, since that squares the condition number. Instead X is split into an orthonormal
Q and a small triangular R, and the singular value decomposition of R gives those of X.

Q is never stored. Each pass over the rows sums up the Gram matrix of Q as far as it is known,
the Cholesky factor of that matrix (shifted by a small multiple of the identity where it is close to
singular) makes the rows more orthogonal, and all factors multiply to R. Rows meet a factor by a
triangular solve. Only matrices of the size of one vector squared leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Passes after which the factors are taken as they are; three are usual.
MOST_PASSES = 8
#: The singular values are settled when no pass moves them by more than this share of the largest.
SETTLED = 1e-13
#: A component with less than this share of the largest singular value is rounding noise.
NOISE = 1e-12


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and holds finite numbers only, as doubles.

    Vectors shorter than the longest one are completed with zeros.
    """
    fit = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    good = rows.where(F.col(vector).isNotNull() & fit).withColumn(vector, F.col(vector).cast("array<double>"))
    longest = good.agg(F.max(F.size(vector))).first()[0] or 0
    missing = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size(vector))
    return good.withColumn(vector, F.when(F.size(vector) == longest, F.col(vector)).otherwise(F.concat(vector, missing)))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows @ inverse(factor)`` for an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for k in range(len(factor)):
        out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


def _gram(vectors: DataFrame, shift: np.ndarray, change) -> np.ndarray:
    """The sum over all rows of each changed row times itself; ``change`` maps a batch of centred rows."""
    dimensions = len(shift)

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = change(_matrix(batch.column(0), dimensions) - shift)
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "sums"])

    parts = vectors.mapInArrow(partial_sums, "i int, sums array<double>")
    cells = parts.select("i", F.posexplode("sums").alias("j", "s")).groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    out = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1))
    out[cells["i"], cells["j"]] = cells["s"]
    return out


def _factor(gram: np.ndarray, rows: int, first: bool) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, shifted if it is the first or not positive definite."""
    d = len(gram)
    shift = 11 * (rows * d + d * (d + 1)) * np.finfo(float).eps / 2 * np.trace(gram) if first else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(d)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def components(vectors: DataFrame, rows: int, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the covariance, greatest first, and unit eigenvectors as rows.

    ``vectors`` has one column of arrays. Directions without variance are left out.
    """
    factors: list[np.ndarray] = []
    product, settled = np.eye(len(mean)), np.full(len(mean), np.inf)

    def orthogonal(batch: np.ndarray) -> np.ndarray:
        for factor in factors:
            batch = _solved(batch, factor)
        return batch

    for _ in range(MOST_PASSES):
        gram = _gram(vectors, mean, orthogonal)
        if not gram.any():
            return np.empty(0), np.empty((0, len(mean)))
        factors.append(_factor(gram, rows, first=not factors))
        product = factors[-1] @ product
        _, values, directions = np.linalg.svd(product)
        if np.abs(values - settled).max() <= SETTLED * values[0]:
            break
        settled = values
    real = values > NOISE * values[0]
    return values[real] ** 2 / rows, directions[real]


def whiten(vectors: DataFrame, vector: str = "x", most_components: int = 8) -> DataFrame:
    """Every row with its vector's whitened coordinates.

    ``vectors`` has a column of integer arrays of one length without nulls. All other columns stay; these are
    added, or replaced: n (rows), deviation (n times the distance from the mean, squared; exact, null beyond 63
    bits), whitened (coordinates, greatest variance first), explained (each component's share of all variance)
    and identity_error (how far the covariance of the coordinates is from the identity, at most). There are fewer
    coordinates where vectors vary in fewer directions, and none where all are equal. An empty table gives an
    empty result.
    """
    added = ("n", "deviation", "whitened", "explained", "identity_error")
    carried = vectors.select(F.struct(*[c for c in vectors.columns if c not in added]).alias("carried"), F.col(vector).alias("x"))
    only = carried.select("x")
    dimensions = only.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
    n, *sums = only.agg(F.count("*"), *[F.sum(F.get("x", k)) for k in range(dimensions)]).first()
    if dimensions:
        totals = np.array(sums, dtype=np.int64)
        mean = totals / n
        values, directions = components(only, n, mean)
    else:
        totals, mean, values, directions = np.empty(0, np.int64), np.empty(0), np.empty(0), np.empty((0, 0))
    explained = (values / values.sum())[:most_components].tolist() if len(values) else []
    scaled = directions[:most_components].T / np.sqrt(values[:most_components]) if len(values) else np.empty((dimensions, 0))
    error = np.abs(_gram(only, mean, lambda rows: rows @ scaled) / n - np.eye(len(explained))).max() if explained else None

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), dimensions) if dimensions else np.empty((len(batch), 0), np.int64)
            fits = np.square((x - mean) * n).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = np.square(x * n - totals).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), pa.array(deviation, pa.int64(), mask=~fits), pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))],
                ["carried", "deviation", "whitened"],
            )

    schema = T.StructType([carried.schema["carried"]]).add("deviation", T.LongType()).add("whitened", T.ArrayType(T.DoubleType()))
    found = carried.mapInArrow(coordinates, schema)
    shares: Column = F.lit(explained) if explained else F.array().cast("array<double>")
    return found.select(
        "carried.*",
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        shares.alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
