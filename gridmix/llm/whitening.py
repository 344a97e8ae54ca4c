"""Whitening of embeddings with an exact covariance.

By polarisation, a covariance follows from three variances:
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. Components are turned into
whole numbers, so the squares of every dimension and of every sum of two
dimensions add up exactly, in any order and over any number of tasks. Only
these sums reach the driver, where the matrix is assembled and decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.tables import read, written_once

STEPS = 64
OFFSET = 1_000_000
LARGEST = 1 << 23
COMPONENTS = 16
#: An eigenvalue below this part of the largest one is rounding noise: the component has no variance.
NO_VARIANCE = 1e-11

WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector ``x`` in steps of 1/64, as whole numbers.

    Rows go whose vector is null or empty, or holds an entry that is null, not
    finite or beyond LARGEST in size, for which sums wouldn't stay exact.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    usable = (F.size("embedding") > 0) & F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) <= LARGEST))
    return vectors.where(usable).select("vec_id", F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("x"))
    return column.flatten().to_numpy().reshape(len(batch), -1)


def _sums(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray], most: Callable[[np.ndarray], int]) -> list[int]:
    """Exact sums over all rows of the whole numbers that ``terms`` adds up for a matrix; none of them exceeds ``most`` for one row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            step = max(1, min(len(x), (1 << 62) // max(1, most(x)))) if len(x) else 1
            for start in range(0, len(x), step):
                total = terms(x[start : start + step])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = rows.select("x").mapInArrow(add, "place long, value long")
    sums = parts.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    return [int(row.value) for row in sums.orderBy("place").collect()]


def covariance(distinct: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A whole number near each dimension's mean, the sum of what is left over it, and the covariance matrix."""
    sums = _sums(distinct, lambda x: x.sum(axis=0), lambda x: int(np.abs(x).max()))
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    size = len(sums)

    def squares(x: np.ndarray) -> np.ndarray:
        u = x - centre
        pairs = [((u[:, i : i + 1] + u[:, i + 1 :]) ** 2).sum(axis=0) for i in range(size - 1)]
        return np.concatenate([(u**2).sum(axis=0), *pairs])

    found = _sums(distinct, squares, lambda x: 4 * int(np.abs(x - centre).max()) ** 2)
    # n squared times the variance of each dimension, then of each sum of two
    own = [n * q - r * r for q, r in zip(found, rest)]
    matrix, place = np.diag([v / (n * n) for v in own]), size
    for i in range(size - 1):
        for j in range(i + 1, size):
            both = n * found[place] - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * n * n)
            place += 1
    return centre, np.array(rest, np.int64), matrix


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector on the first principal components, scaled to variance one; one row for each vector and component.

    The components are fitted to the distinct vectors, ``n`` of them.
    ``deviation`` is the squared distance from their mean in whole numbers,
    times ``n`` squared (null where it doesn't fit a long). ``explained`` is
    the component's part of all variance, ``identity_error`` how far the
    covariance of the whitened vectors is from the identity. A component
    without variance has no whitened value. Vectors of another length than
    most are left out, as are those that :func:`whole_vectors` drops; repeated
    rows come out as often as they went in.
    """
    kind, spark = vectors.schema["vec_id"].dataType.simpleString(), vectors.sparkSession
    rows = whole_vectors(vectors)
    distinct = written_once(rows.select("x").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], f"vec_id {kind}, {WHITENED}")
    size, n = lengths
    centre, rest, matrix = covariance(distinct.where(F.size("x") == size), n)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varies = values > NO_VARIANCE * max(values[0], 0)
    scaled = np.divide(axes, np.sqrt(np.where(varies, values, 1)))
    explained = values / np.trace(matrix) if varies.any() else np.full(len(values), np.nan)
    off = scaled[:, varies].T @ matrix @ scaled[:, varies] - np.eye(varies.sum())
    identity_error = float(np.abs(off).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u = _matrix(batch) - centre
            # whole numbers wrap around, so the sum is right wherever it fits
            deviation = ((n * u - rest) ** 2).sum(axis=1)
            fits = ((n * u.astype(float) - rest) ** 2).sum(axis=1) < 2.0**63
            count = len(values)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(u)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(u))),
                    pa.array(np.full(len(u) * count, n)),
                    pa.array(np.repeat(deviation, count), mask=np.repeat(~fits, count)),
                    pa.array(((u - rest / n) @ scaled).ravel(), mask=np.tile(~varies, len(u))),
                    pa.array(np.tile(explained, len(u)), from_pandas=True),
                    pa.array(np.full(len(u) * count, identity_error)),
                ],
                ["vec_id", *(column.split()[0] for column in WHITENED.split(", "))],
            )

    return rows.where(F.size("x") == size).mapInArrow(project, f"vec_id {kind}, {WHITENED}")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``embeddings`` table, whitened."""
    return whitened(read(spark, folder, "embeddings"))
