"""First-write-wins semantics: one row per key in a stated order, insert-if-absent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The first row of every key in ``order``.

    ``row_number() == 1`` lets Spark insert a per-partition group limit
    before the shuffle, so only each task's first row per key moves.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def new_documents(candidates: DataFrame, existing_ids: DataFrame, id_col: str = "_id") -> DataFrame:
    """Candidates whose id is absent from the stored ids (an anti-join on id)."""
    return candidates.join(existing_ids.select(F.col("_id").alias(id_col)), id_col, "left_anti")


def ids_in_range_of(existing_ids: DataFrame, candidates: DataFrame, id_col: str = "_id") -> DataFrame:
    """Stored ids limited to the id range of the candidates, for the anti-join.

    Post ids grow with time, so the ids of a micro-batch of new posts span a
    narrow, recent range. The range goes into the scan as literal bounds,
    which Parquet row-group statistics use to skip every older file: a batch
    reads the recent ids, not the whole collection. Ids outside the range
    cannot match, so the anti-join's result is unchanged. Only the two bounds
    reach the driver.
    """
    lo, hi = candidates.agg(F.min(id_col), F.max(id_col)).first()
    if lo is None:
        return existing_ids.limit(0)
    return existing_ids.where(F.col("_id").between(F.lit(lo), F.lit(hi)))


def merge_absent(existing: DataFrame, candidates: DataFrame, id_col: str = "_id") -> DataFrame:
    """The collection after inserting candidates whose id it lacks.

    Stored documents pass unchanged; merging the result with the same
    candidates again adds nothing.
    """
    ids = existing.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull())
    added = new_documents(candidates, ids, id_col)
    return existing.unionByName(added.select(*existing.columns))
