"""Further hashtags for tagged posts, from the tags that other posts use together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import distinct_sorted
from postlens.plans.common import stored_posts
from postlens.session import ensure_checkpoint_dir

SUGGESTIONS = 5
LEAST_TOGETHER = 2

SUGGEST_HASHTAGS_SQL = """
WITH tags AS (
  SELECT DISTINCT _id AS id, unnest(string_split(hashtag, '#')) AS tag FROM posts_current
  WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL
),
used AS (SELECT * FROM tags WHERE tag <> ''),
single AS (SELECT tag, count(*) AS n FROM used GROUP BY tag),
pairs AS (
  SELECT x.tag AS a, y.tag AS b, count(*) AS n FROM used x JOIN used y ON x.id = y.id AND x.tag <> y.tag
  GROUP BY 1, 2 HAVING count(*) >= 2
),
found AS (
  SELECT u.id, p.b, max(p.n / s.n) AS confidence
  FROM used u JOIN pairs p ON p.a = u.tag JOIN single s ON s.tag = p.a
  WHERE NOT EXISTS (SELECT 1 FROM used o WHERE o.id = u.id AND o.tag = p.b)
  GROUP BY u.id, p.b
)
SELECT f.id, CAST(row_number() OVER (PARTITION BY f.id ORDER BY f.confidence DESC, s.n DESC, f.b) AS INTEGER) AS rank,
       f.b AS hashtag, f.confidence
FROM found f JOIN single s ON s.tag = f.b
QUALIFY rank <= 5
"""


def tag_rules(sets: DataFrame, most: int, least_together: int = LEAST_TOGETHER) -> DataFrame:
    """For each tag those that go together with it: (tag, other, confidence, uses).

    Takes distinct tag sets and how many posts have them (tags, n). The
    confidence is the share of the tag's posts that carry the other one, and
    uses says how many posts carry the other. Of each tag's rules the best
    ``most`` are kept.
    """
    single = sets.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("uses"))
    pairs = (sets.where(F.size("tags") > 1).select("tags", "n", F.explode("tags").alias("tag"))
             .select("tag", "n", F.explode("tags").alias("other")).where(F.col("tag") != F.col("other"))
             .groupBy("tag", "other").agg(F.sum("n").alias("together")).where(F.col("together") >= least_together))
    rules = (pairs.join(single, "tag").select("tag", "other", (F.col("together") / F.col("uses")).alias("confidence"))
             .join(single.select(F.col("tag").alias("other"), "uses"), "other"))
    return _best(rules, "tag", most).select("tag", "other", "confidence", "uses")


def _best(rules: DataFrame, key: str, k: int) -> DataFrame:
    """The first k rules of each key in order of merit, numbered by rank."""
    order = Window.partitionBy(key).orderBy(F.desc("confidence"), F.desc("uses"), "other")
    return rules.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def suggested_tags(posts: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The k best further tags for each post (id, hashtags), as (id, rank, hashtag, confidence).

    Posts with the same tags get the same suggestions, so these are worked
    out once per set of tags. A set of t tags needs no more than the best
    k + t rules of each of its tags: at most t of them lead to tags it has,
    and each of the others ahead of a rule is a better suggestion than that
    rule's. So a tag that a third of all posts carry brings no more rows to
    a post than a rare one.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    tagged = posts.select("id", distinct_sorted("hashtags").alias("tags")).where(F.size("tags") > 0)
    sets = tagged.groupBy("tags").agg(F.count("*").alias("n")).checkpoint()
    largest = sets.agg(F.max(F.size("tags"))).first()[0] or 0
    rules = tag_rules(sets, k + largest)
    offered = (sets.select("tags", F.explode("tags").alias("tag")).join(rules, "tag")
               .where(~F.array_contains("tags", F.col("other")))
               .groupBy("tags", "other").agg(F.max("confidence").alias("confidence"), F.first("uses").alias("uses")))
    return (tagged.join(_best(offered, "tags", k), "tags")
            .select("id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("hashtag"), "confidence"))


def suggest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five further hashtags for every tagged post of the current collection."""
    return suggested_tags(stored_posts(spark, data_dir, ["id", "hashtags"]))
