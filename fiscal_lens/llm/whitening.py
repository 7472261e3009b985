"""Whitening of embeddings: uncorrelated components of equal variance.

Three passes over the vectors give their count and sums, the scatter around the mean,
and the covariance of the result as a check. Only these sums leave the tasks: a square
table of the vectors' dimensions at most, whatever the number of vectors.

The scatter is factored by a Cholesky decomposition with pivoting, which stops where
the remaining dimensions follow from the ones before. One-sided Jacobi rotations then
make the columns of that triangular factor orthogonal: their squared norms are the
eigenvalues of the covariance and the normalised columns its components.

Entries are taken as whole numbers, ``floor(64 * entry) + 1000000``. A vector that is
null or empty or holds a null or a number that is not finite is left out, and so is one
whose length is not the most frequent one (the greater of equally frequent ones).
Repeated vectors count each time. Where all vectors are equal, or the table is empty,
there are no components and so no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
# A dimension whose share of the greatest variance is below this follows from the others.
RANK_TOLERANCE = 1e-12
# Two columns are orthogonal when the cosine between them is below this.
COSINE_TOLERANCE = 1e-15
MAX_SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with ``L @ L.T == matrix``, one column for each independent dimension. Up to
    the order of its rows it is lower triangular."""
    left = np.diag(matrix).copy()
    factor = np.zeros((len(matrix), 0))
    limit = RANK_TOLERANCE * left.max(initial=0.0)
    while factor.shape[1] < len(matrix) and left.max() > limit:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        factor = np.column_stack([factor, column])
        left = left - column**2
        left[pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated in pairs until all are orthogonal.

    In each round every column is in one pair, so all pairs turn at once; after a
    sweep of rounds each column has met each other.
    """
    columns = np.array(factor, np.float64).T
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    order = np.arange(len(columns))
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for _ in range(max(1, len(columns) - 1)):
            p, q = order[: len(order) // 2], order[: len(order) // 2 - 1 : -1]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            turned = np.abs(ab) > COSINE_TOLERANCE * np.sqrt(aa * bb)
            worst = max(worst, float(np.max(np.abs(ab[turned]) / np.sqrt(aa * bb)[turned], initial=0.0)))
            zeta = (bb - aa) / np.where(turned, 2 * ab, 1.0)
            tangent = np.where(turned, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cosine = (1 / np.hypot(1.0, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[p], columns[q] = cosine * a - sine * b, sine * a + cosine * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-14:
            break
    return columns[(columns != 0).any(1)].T


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with the given sums per dimension. ``components`` has one
    column for each eigenvalue, in falling order; ``variance`` is their total."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Squared distance from the mean times n squared, exact; null beyond a long."""
        apart = self.n * x - self.sums
        fits = np.square(apart.astype(np.float64)).sum(1) < 9.2e18
        return pa.array(np.square(np.where(fits[:, None], apart, 0)).sum(1), pa.int64(), mask=~fits)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * entries) + OFFSET).astype(np.int64).reshape(len(vectors), -1)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def _summed(vectors: DataFrame, per_batch, width: int) -> np.ndarray:
    """The sum of ``per_batch(rows as numbers)``, an array of ``width`` doubles, over all
    vectors. Each task sends one row of it."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            total += per_batch(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["i", "value"])

    parts = vectors.mapInArrow(partial, "i long, value double")
    rows = parts.groupBy("i").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("i")["value"].to_numpy() if len(rows) else np.zeros(width)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors of the most frequent length, and their exact sums."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = pd.Series(batch.column(0).value_lengths().to_numpy(zero_copy_only=False))
            for length, rows in lengths.groupby(lengths).groups.items():
                x = _matrix(batch.column(0).take(pa.array(rows.to_numpy())))
                found = np.concatenate([[len(x)], x.sum(0)])
                totals[length] = totals.get(length, 0) + found
        for length, total in totals.items():
            columns = [pa.array(np.full(len(total), length)), pa.array(np.arange(len(total))), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["length", "i", "value"])

    parts = vectors.mapInArrow(partial, "length long, i long, value long")
    totals = parts.groupBy("length", "i").agg(F.sum("value").alias("value"))
    best = totals.where("i = 0").agg(F.max(F.struct("value", "length"))["length"]).first()[0]
    if best is None:
        return 0, np.zeros(0, np.int64)
    rows = totals.where(F.col("length") == best).orderBy("i").toPandas()["value"].to_numpy(np.int64)
    return int(rows[0]), rows[1:]


def usable_vectors(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector can be used, lengths aside."""
    return df.where(_usable(df[f"`{vector_col}`"]))


def fit_whitening(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit on all usable vectors of the table."""
    vectors = usable_vectors(df, vector_col).select(vector_col)
    n, sums = _sums(vectors)
    d = len(sums)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    centre = Whitening(n, sums, np.zeros((d, 0)), np.zeros(0), 0.0)

    def scatter(x: np.ndarray) -> np.ndarray:
        apart = centre.centred(x)
        return (apart.T @ apart).ravel()

    covariance = _summed(vectors.where(F.size(vector_col) == d), scatter, d * d).reshape(d, d) / n
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = np.square(rotated).sum(0)
    order = np.argsort(-eigenvalues, kind="stable")[:components]
    kept = rotated[:, order] / np.sqrt(eigenvalues[order])
    return Whitening(n, sums, kept, eigenvalues[order], float(np.trace(covariance)))


def whiten(df: DataFrame, fitted: Whitening, vector_col: str = "embedding", out_col: str = "whitened") -> DataFrame:
    """The rows with a usable vector, plus ``out_col`` (an array with one number for each
    component; a column of that name is replaced) and ``<out_col>_deviation``."""
    names = (out_col, f"{out_col}_deviation")
    kept = [f for f in df.schema.fields if f.name not in names]
    usable = usable_vectors(df, vector_col).where(F.size(df[f"`{vector_col}`"]) == len(fitted.sums))
    usable = usable.select(*[usable[f"`{f.name}`"] for f in kept])
    at = usable.columns.index(vector_col)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(at))
            values = fitted.whitened(x)
            offsets = np.arange(len(x) + 1) * values.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()))
            columns = [*batch.columns, lists, fitted.deviation(x)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names])

    schema = T.StructType([*kept, T.StructField(names[0], T.ArrayType(T.DoubleType())), T.StructField(names[1], T.LongType())])
    return usable.mapInArrow(mapped, schema)


def identity_error(df: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> float:
    """The greatest difference between the covariance of the whitened vectors and the
    identity, measured over all of them."""
    k = len(fitted.eigenvalues)

    def products(x: np.ndarray) -> np.ndarray:
        values = np.column_stack([fitted.whitened(x), np.ones(len(x))])
        return (values.T @ values).ravel()

    vectors = usable_vectors(df, vector_col).select(vector_col).where(F.size(vector_col) == len(fitted.sums))
    moments = _summed(vectors, products, (k + 1) ** 2).reshape(k + 1, k + 1) / max(1, fitted.n)
    covariance = moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k])
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))


def whitening_report(df: DataFrame) -> DataFrame:
    """One row per vector and component: its whitened value, the share of the variance
    that the component explains, and how far the whole is from uncorrelated."""
    vectors = df.select("vec_id", "embedding")
    fitted = fit_whitening(vectors)
    error = identity_error(vectors, fitted)
    shares = F.array(*[F.lit(float(e / fitted.variance)) for e in fitted.eigenvalues]).cast("array<double>")
    return (
        whiten(vectors, fitted)
        .select("vec_id", F.col("whitened_deviation").alias("deviation"), F.posexplode("whitened").alias("at", "value"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(fitted.n).cast("long").alias("n"),
            "deviation",
            F.col("value").alias("whitened"),
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
