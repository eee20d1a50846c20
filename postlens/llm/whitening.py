"""Whitening of embeddings by their principal components.

Spark adds up the covariance of the distinct vectors. Its eigenvectors are
first found in single precision, which is quick, and then corrected by the
iteration of Ogita and Aishima, which needs nothing but matrix products and
runs in extended precision. Directions whose eigenvalues lie too close
together for the iteration are first told apart by a small eigenproblem of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from postlens.llm.stored import stored
from postlens.llm.vectors import is_whole, matrix, summed, usual_length
from postlens.session import table_path

COMPONENTS = 16
#: Embeddings are fitted in steps of 1/SCALE, moved by SHIFT to be positive.
SCALE, SHIFT = 64, 1_000_000
MOST_STEPS = 20
#: Eigenvalues closer than this times the largest entry are only told apart by sub-solves.
RESOLUTION = 1e-9


def _seen(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Products with and without the matrix, eigenvalues, and the gap below which two can't be told apart."""
    missing, products = np.eye(len(x), dtype=x.dtype) - x.T @ x, x.T @ (a @ x)
    values = np.diag(products) / (1 - np.diag(missing))
    blur = 2 * (np.linalg.norm((products - np.diag(values)).astype(float)) + np.linalg.norm(missing.astype(float)))
    return missing, products, values, max(blur, RESOLUTION)


def _apart(missing: np.ndarray, products: np.ndarray, values: np.ndarray, blur: float) -> np.ndarray:
    """Rotation that solves each run of eigenvalues closer than blur by itself."""
    turn = np.eye(len(values), dtype=values.dtype)
    edges = [0, *(np.flatnonzero(np.abs(np.diff(values)) > blur) + 1), len(values)]
    for lo, hi in zip(edges, edges[1:], strict=False):
        if hi - lo > 1:
            inner = products[lo:hi, lo:hi] - values[lo:hi].mean() * (np.eye(hi - lo) - missing[lo:hi, lo:hi])
            size = np.abs(inner).max()
            if size > 0:
                turn[lo:hi, lo:hi] = np.linalg.eigh((inner / size).astype(np.float64))[1][:, ::-1]
    return turn


def precise_eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix to double precision.

    Vectors of equal eigenvalues are any orthogonal ones of their common space.
    """
    a = a.astype(np.longdouble)
    size = np.abs(a).max() if a.size else 0
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(MOST_STEPS):
        x = x @ _apart(*_seen(a, x))
        missing, products, values, blur = _seen(a, x)
        gaps = values[None, :] - values[:, None]
        clear = np.abs(gaps) > blur
        change = np.where(clear, (products + values[None, :] * missing) / np.where(clear, gaps, 1), missing / 2)
        x = x + x @ change
        if np.abs(change).max() < 1e-9:  # what is left is its square
            break
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(np.float64), x[:, order].astype(np.float64)


class Whitening(NamedTuple):
    """Mean (as n and sums) and leading components of the distinct vectors."""

    length: int
    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Difference from the mean; the subtraction is exact."""
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.values))


def in_steps(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Add column x, the vector in whole steps; rows without a finite vector go."""
    steps = F.transform(vector, lambda c: F.floor(SCALE * c.cast("double")) + SHIFT)
    return embeddings.where(is_whole(vector)).withColumn("x", steps)


def fit_whitening(fit: DataFrame, most_components: int = COMPONENTS) -> Whitening:
    """Learn from the distinct vectors in column x.

    Only vectors of the most frequent length count. Components without
    variance are left out, as they can't be scaled; a single distinct
    vector has none. The Spark driver holds two matrices of length x length.
    """
    length = usual_length(fit, "x")
    fit = fit.where(F.size("x") == length)
    if not length:
        return Whitening(0, 0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    n = fit.count()
    model = Whitening(length, n, summed(fit, "x", length, lambda x: x.sum(axis=0), "long"), np.zeros(0), np.zeros((length, 0)), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        z = model.centred(x)
        return z.T @ z

    covariance = summed(fit, "x", length, products).reshape(length, length) / n
    values, components = precise_eigenvectors((covariance + covariance.T) / 2)
    kept = np.flatnonzero(values > 1e-12 * max(values[0], 0))[:most_components] if values[0] > 0 else np.zeros(0, dtype=int)
    return model._replace(values=values[kept], components=components[:, kept], total_variance=float(np.trace(covariance)))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    def products(x: np.ndarray) -> np.ndarray:
        w = model.whitened(x)
        return w.T @ w

    k = len(model.values)
    if not k:
        return 0.0
    found = summed(fit.where(F.size("x") == model.length), "x", model.length, products).reshape(k, k) / model.n
    return float(np.abs(found - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Replace column x by whitened, one entry per component, and deviation.

    The deviation is the squared distance from the mean in units of 1/n
    steps, an exact whole number, or null where it doesn't fit a long.
    Vectors of another length than the model's are left out.
    """
    kept = vectors.where(F.size("x") == model.length).drop("whitened", "deviation")
    columns = [c for c in kept.columns if c != "x"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), model.length)
            found = model.whitened(x)
            away = model.n * x - model.sums
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 62
            flat = pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.ListArray.from_arrays(flat, found.ravel()),
                 pa.array((away * away).sum(axis=1), mask=~fits)], names=[*columns, "whitened", "deviation"])

    schema = StructType([*kept.select(columns).schema.fields, StructField("whitened", ArrayType(DoubleType())),
                         StructField("deviation", LongType())])
    return kept.mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened entries of every embedding on the leading components, one row each."""
    vectors = in_steps(spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")).select("vec_id", "x")
    fit = stored(vectors.select("x").distinct(), "whitening-fit")
    model = fit_whitening(fit)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.values)).cast("array<double>")
    return (whiten(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, "at").alias("explained"),
                    F.lit(identity_error(fit, model)).alias("identity_error")))
