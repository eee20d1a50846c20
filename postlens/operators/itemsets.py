"""Frequent hashtag sets: FP-Growth, level-wise Apriori, maximal sets, ranking.

Baskets are ``(id, items)`` with distinct items. Supports are absolute
basket counts; a set found in exactly ``min_count`` baskets is frequent.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.formatting import itemset_label
from postlens.operators.rankings import global_rank

ITEMSET_SCHEMA = "items array<string>, support bigint"

#: Frequent sets that one task compares with the subsets of others.
SETS_PER_TASK = 50_000


def _empty(baskets: DataFrame) -> DataFrame:
    return baskets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)


def itemsets_fpgrowth(baskets: DataFrame, min_count: int = 2,
                      num_partitions: int | None = None) -> DataFrame:
    """All sets in at least ``min_count`` baskets, by MLlib's parallel FP-Growth.

    MLlib gathers the frequent items on the driver, so it gets only items
    of a frequent pair: single items and pairs are counted by plain
    aggregates first, and an item outside every frequent pair is in no
    larger set either.

    MLlib takes a fraction and keeps sets whose count reaches
    ``ceil(fraction * n)``; passing ``(min_count - 0.5) / n`` makes that
    bound exactly ``min_count``.
    """
    small = itemsets_apriori(baskets, min_count, max_size=2)
    paired = small.where(F.size("items") == 2).select(F.explode("items").alias("item")).distinct()
    data = (baskets.select("id", F.explode(F.array_distinct("items")).alias("item"))
            .join(paired, "item", "left_semi").groupBy("id").agg(F.collect_list("item").alias("items"))
            .select("items").persist())
    n = data.count()
    if n == 0:
        return small
    fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    freq = fp.fit(data).freqItemsets.where(F.size("items") > 2)
    data.unpersist()
    return small.unionByName(
        freq.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("support")))


def _extended(held: DataFrame) -> DataFrame:
    """Each set with one more of its followers, and the followers of that; only sets that have any."""
    longer = held.select("items", "followers", F.explode("followers").alias("next"))
    return longer.select(F.concat("items", F.array("next")).alias("items"),
                         F.filter("followers", lambda item: item > F.col("next")).alias("followers")).where(F.size("followers") > 0)


def itemsets_apriori(baskets: DataFrame, min_count: int = 2,
                     max_size: int | None = None) -> DataFrame:
    """The same sets found level by level, optionally up to ``max_size`` items.

    Level 1 counts single items. Each basket then keeps its frequent items,
    and level k+1 extends every frequent k-set of a basket by each of them
    that is larger than the set's last item. These followers stay beside the
    set, so that the next level needs no look at the basket, and a set
    without followers is dropped. Each level is checkpointed to cut the
    lineage, and the search stops at the first empty level.
    """
    occ = (baskets.select("id", F.explode(F.array_distinct("items")).alias("item")))
    level = (occ.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
             .where(F.col("support") >= min_count).checkpoint())
    if level.isEmpty():
        return _empty(baskets)
    results = [level.select(F.array("item").alias("items"), "support")]
    if max_size == 1:
        return results[0]
    frequent = (occ.where(F.col("id").isNotNull()).join(level.select("item"), "item", "left_semi")
                .groupBy("id").agg(F.collect_list("item").alias("followers")).where(F.size("followers") > 1))
    held = _extended(frequent.select(F.array().cast("array<string>").alias("items"), "followers")).checkpoint()
    size = 1
    while max_size is None or size < max_size:
        counts = (held.select(F.col("items"), F.explode("followers").alias("next"))
                  .groupBy(F.concat("items", F.array("next")).alias("items")).agg(F.count(F.lit(1)).alias("support"))
                  .where(F.col("support") >= min_count).checkpoint())
        if counts.isEmpty():
            break
        results.append(counts)
        size += 1
        if size != max_size:
            held = _extended(held).join(counts.select("items"), "items", "left_semi").checkpoint()
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def itemsets_maximal(itemsets: DataFrame) -> DataFrame:
    """Frequent sets with no frequent proper superset.

    Frequent sets are closed under subsets, so a set is non-maximal exactly
    when it is a drop-one subset of some frequent set; those are removed by
    an anti-join on the sorted item array. The number of tasks follows the
    number of sets: similar sets compress so well that Spark, going by
    shuffled bytes, would put millions of them into one task.
    """
    # one table instead of a union of levels, each of which takes memory of its own in every task
    itemsets = itemsets.checkpoint()
    tasks = 1 + itemsets.count() // SETS_PER_TASK
    items = F.col("items")
    drop_one = F.transform(F.sequence(F.lit(0), F.size(items) - 1),
                           lambda i: F.filter(items, lambda x, j: j != i))
    covered = (itemsets.where(F.size(items) >= 2)
               .select(F.explode(drop_one).alias("items")).repartition(tasks, "items").distinct())
    return itemsets.repartition(tasks, "items").join(covered, "items", "left_anti")


def rank_itemsets(itemsets: DataFrame) -> DataFrame:
    """``(rank, itemset, size, support)``: labelled ``{a, b}``, by support then label."""
    labelled = itemsets.select(itemset_label("items").alias("itemset"),
                               F.size("items").cast("int").alias("size"), "support")
    ranked = global_rank(labelled, [F.col("support").desc(), F.col("itemset").asc()])
    return ranked.select("rank", "itemset", "size", "support")
