"""Embedding columns as numpy matrices, and sums over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries from here on count as not finite; smaller ones fit a long after scaling.
HUGE = 1e15


def is_whole(vector: str) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < HUGE, F.lit(False)))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def usual_length(table: DataFrame, vector: str) -> int:
    """The most frequent vector length, the greater of equally frequent ones; 0 for no rows."""
    sizes = table.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    found = sizes.first()
    return found["length"] if found else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """One row per vector; all have the given length and no null entries."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def summed(table: DataFrame, vector: str, length: int, term: Callable[[np.ndarray], np.ndarray],
           kind: str = "double") -> np.ndarray:
    """Sum of term(matrix) over all vectors of a table.

    Each task adds up its own rows. What reaches the Spark driver has the
    size of one term, whatever the number of rows.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = term(matrix(batch.column(0), length)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = (table.select(vector).mapInArrow(add, f"cell long, value {kind}")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect())
    return np.array([c["value"] for c in cells], dtype=np.int64 if kind == "long" else np.float64)
