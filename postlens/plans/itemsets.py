"""Itemset jobs: frequent tag combinations of engaged posts.

The engagement pages mine the baskets of the ``k`` most retweeted engaged
posts; the other jobs mine the baskets of every engaged post. The SQL
statements enumerate every sub-multiset of each basket by a recursive CTE
and count them, a brute-force statement of the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.text import distinct_sorted
from postlens.operators import filters, itemsets, rankings
from postlens.plans.common import stored_posts

ENGAGED_BASKETS_SQL = """
posts AS (
  SELECT _id AS id,
         list_filter(string_split(coalesce(hashtag, ''), '#'), lambda t: t <> '') AS hashtags,
         coalesce(retweetCount, 0) AS retweet_count
  FROM posts_current
  WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL
),
engaged AS (
  SELECT id, retweet_count, list_sort(list_distinct(hashtags)) AS items
  FROM posts WHERE retweet_count <> 0 AND len(hashtags) > 0
)"""

SUBSETS_SQL = """,
occ AS (SELECT id, unnest(items) AS item FROM baskets),
sets(id, items, last) AS (
  SELECT id, [item], item FROM occ
  UNION ALL
  SELECT s.id, list_append(s.items, o.item), o.item
  FROM sets s JOIN occ o ON o.id = s.id AND o.item > s.last
),
frequent AS (
  SELECT items, count(*) AS support FROM sets GROUP BY items HAVING count(*) >= 2
)"""

ITEMSETS_SQL = ("WITH RECURSIVE " + ENGAGED_BASKETS_SQL
                + ",\nbaskets AS (SELECT id, items FROM engaged)" + SUBSETS_SQL
                + "\nSELECT items, support FROM frequent\n")

MAXIMAL_SQL = ("WITH RECURSIVE " + ENGAGED_BASKETS_SQL
               + ",\nbaskets AS (SELECT id, items FROM engaged)" + SUBSETS_SQL + """
SELECT f.items, f.support FROM frequent f
WHERE NOT EXISTS (
  SELECT 1 FROM frequent g
  WHERE len(g.items) > len(f.items) AND list_has_all(g.items, f.items)
)
""")

RANKED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY support DESC, itemset) AS INTEGER) AS rank,
       itemset, CAST(len(items) AS INTEGER) AS size, support
FROM (SELECT '{' || array_to_string(items, ', ') || '}' AS itemset, items, support FROM frequent)
"""

RANK_ITEMSETS_SQL = ("WITH RECURSIVE " + ENGAGED_BASKETS_SQL
                     + ",\nbaskets AS (SELECT id, items FROM engaged)" + SUBSETS_SQL + RANKED_SQL)

ENGAGEMENT_ITEMSETS_SQL = ("WITH RECURSIVE " + ENGAGED_BASKETS_SQL + """,
baskets AS (SELECT id, items FROM engaged ORDER BY retweet_count DESC, id LIMIT 10)"""
                           + SUBSETS_SQL + RANKED_SQL)


def engaged_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, retweet_count, items)`` of every engaged stored post."""
    posts = filters.filter_engaged(stored_posts(spark, data_dir, ["id", "hashtags", "retweet_count"]))
    return posts.select("id", "retweet_count", distinct_sorted("hashtags").alias("items"))


def top_engaged_baskets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Baskets of the ``k`` engaged posts with the most retweets, ties by id."""
    return rankings.top_k(engaged_baskets(spark, data_dir), k, "retweet_count", "id").select("id", "items")


def itemsets_fpgrowth(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Tag sets in at least ``min_count`` engaged baskets, by FP-Growth."""
    return itemsets.itemsets_fpgrowth(engaged_baskets(spark, data_dir), min_count)


def itemsets_apriori(spark: SparkSession, data_dir: str, min_count: int = 2,
                     max_size: int | None = None) -> DataFrame:
    """The same sets found level by level."""
    return itemsets.itemsets_apriori(engaged_baskets(spark, data_dir), min_count, max_size)


def itemsets_maximal(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Frequent tag sets of engaged posts that no other frequent set contains."""
    return itemsets.itemsets_maximal(itemsets_apriori(spark, data_dir, min_count))


def rank_itemsets(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """All frequent tag sets of engaged posts, labelled and ranked by support."""
    return itemsets.rank_itemsets(itemsets_apriori(spark, data_dir, min_count))


def engagement_itemsets_fpgrowth(spark: SparkSession, data_dir: str, k: int = 10,
                                 min_count: int = 2) -> DataFrame:
    """Ranked tag combinations of the ``k`` most retweeted engaged posts (FP-Growth)."""
    found = itemsets.itemsets_fpgrowth(top_engaged_baskets(spark, data_dir, k), min_count)
    return itemsets.rank_itemsets(found)


def engagement_itemsets_apriori(spark: SparkSession, data_dir: str, k: int = 10,
                                min_count: int = 2) -> DataFrame:
    """Ranked tag combinations of the ``k`` most retweeted engaged posts (Apriori)."""
    found = itemsets.itemsets_apriori(top_engaged_baskets(spark, data_dir, k), min_count)
    return itemsets.rank_itemsets(found)

