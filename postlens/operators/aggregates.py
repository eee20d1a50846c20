"""Counts and shares.

Every count is a hash aggregate with a map-side partial step, so a hot key
(one account, one viral post) is combined inside each task before the
shuffle and cannot overload a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.formatting import percent_text
from postlens.operators.filters import is_engaged, tag_matches


def post_counts(posts: DataFrame, tag) -> DataFrame:
    """One row ``(total, matched, engaged)`` computed in a single pass."""
    return posts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(tag_matches(tag)).alias("matched"),
        F.count_if(is_engaged()).alias("engaged"),
    )


def occurrence_counts(tokens: DataFrame, key: str, group: list[str] | None = None) -> DataFrame:
    """``(group..., key, n)``: occurrences of each distinct key."""
    return tokens.groupBy(*(group or []), key).agg(F.count(F.lit(1)).alias("n"))


def shares(df: DataFrame, key: str | list[str], with_pct: bool = True) -> DataFrame:
    """``(key..., n, share[, pct])``: rows per key over all rows of ``df``.

    The total is the sum of the group counts, taken as a scalar subquery
    over the same aggregate, so the input is scanned once and no window or
    cross join gathers the groups in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    out = counts.withColumn("share", F.col("n") / total)
    if with_pct:
        out = out.withColumn("pct", percent_text("share"))
    return out


def shares_within(df: DataFrame, group: list[str], key: str | list[str]) -> DataFrame:
    """``(group..., key..., n, share)``: rows per key over the rows of each group.

    Group totals are summed from the already aggregated counts (one row per
    group) and joined back on the group columns. The totals table is small
    enough for adaptive execution to broadcast in the usual case; when it is
    not, the join is a shuffle join whose skewed partitions adaptive
    execution splits, so a hot group never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*group, *keys).agg(F.count(F.lit(1)).alias("n"))
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]
    totals = counts.groupBy(*renamed).agg(F.sum("n").alias("_total"))
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    joined = counts.join(totals, cond)
    return joined.select(*group, *keys, "n", (F.col("n") / F.col("_total")).alias("share"))


def tag_pairs(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """``(tag_a, tag_b, n)``: posts carrying both tags, ``tag_a < tag_b``.

    Pairs are formed inside each post from its sorted distinct tags, so the
    work is bounded by the posts' own tag lists; the counts combine
    map-side before the shuffle.
    """
    items = F.col(items_col)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(items)),
        lambda i: F.transform(F.slice(items, i + 1, F.size(items)),
                              lambda b: F.struct(F.element_at(items, i).alias("tag_a"), b.alias("tag_b")))))
    return (baskets.where(F.size(items) > 1)
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("n")))
