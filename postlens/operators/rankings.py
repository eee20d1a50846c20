"""Ranking: top-k, rank within groups, and a distributed global rank.

Ranks are dense positions 1, 2, 3, ... in a total order; ties in the
measure are broken by the key, so every rank appears once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, key: str | list[str]) -> list[Column]:
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(measure).desc()] + [F.col(k).asc() for k in keys]


def top_k(df: DataFrame, k: int, measure: str, key: str | list[str],
          rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending, ranked.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k plus a final
    merge of k rows per partition, never a full sort. The k survivors are
    numbered by sorting them as one bounded array.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns]
    top = df.orderBy(*_order(measure, keys)).limit(k)
    sort_key = F.struct((-F.col(measure)).alias("_m"), *[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)],
                        F.struct(*cols).alias("_row"))
    ranked = (top.agg(F.sort_array(F.collect_list(sort_key)).alias("_rows"))
              .select(F.posexplode("_rows").alias("_pos", "_r")))
    return ranked.select((F.col("_pos") + 1).cast("int").alias(rank_col),
                         *[F.col(f"_r._row.{c}").alias(c) for c in cols])


def rank_within(df: DataFrame, group: list[str], measure: str, key: str | list[str],
                rank_col: str = "rank") -> DataFrame:
    """Number the rows of each group by ``measure`` descending, then ``key``."""
    w = Window.partitionBy(*group).orderBy(*_order(measure, key))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, measure: str,
                    key: str | list[str], rank_col: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """The top ``k`` rows of every group, numbered from 1.

    Done in two rounds so a hot group cannot land in one task: first each
    group is split into ``salt_buckets`` slices by a hash of the key and
    the top k of every slice survive; then at most ``k * salt_buckets``
    rows per group are ranked for the final k.
    """
    keys = [key] if isinstance(key, str) else list(key)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in keys]), F.lit(salt_buckets))
    sliced = df.withColumn("_slice", salt)
    w1 = Window.partitionBy(*group, "_slice").orderBy(*_order(measure, keys))
    survivors = (sliced.withColumn("_r1", F.row_number().over(w1))
                 .where(F.col("_r1") <= k).drop("_r1", "_slice"))
    w2 = Window.partitionBy(*group).orderBy(*_order(measure, keys))
    return (survivors.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..N in a total ``order`` without a single-task window.

    The rows are range-partitioned and sorted, and the sorted partitions are
    checkpointed so their contents stay fixed. Each row's position inside
    its partition comes from the generated id, whose upper bits hold the
    partition index; a prefix sum over the per-partition counts (one row per
    partition) gives each partition's offset, joined back by broadcast.
    ``order`` must be a total order (unique keys) for ranks to be stable.
    """
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    with_pos = (sorted_df.withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright(F.col("_mid"), 33))
                .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: the prefix sum is over a table of partition count size
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    joined = with_pos.join(F.broadcast(offsets), "_part")
    return (joined.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_mid", "_part", "_local", "_offset"))
