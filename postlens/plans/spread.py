"""How originals and hashtags spread: over many accounts, or from few."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import dedup, extract, normalize
from postlens.plans.common import stored_posts
from postlens.sources.messages import RECORD_KEY, distinct_records, read_messages

VIRAL_ORIGINALS_SQL = """
WITH parsed AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
  FROM (SELECT DISTINCT * FROM post_messages)
),
firsts AS (
  SELECT arrival_ts, j FROM parsed
  WHERE json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.user') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(j, '$.id') AS BIGINT)
                             ORDER BY arrival_ts, msg_partition, msg_offset) = 1
),
retweets AS (
  SELECT arrival_ts, CAST(json_extract(j, '$.retweetedStatus.id') AS BIGINT) AS original_id,
         CAST(json_extract(j, '$.retweetedStatus.retweetCount') AS BIGINT) AS seen,
         CAST(json_extract(j, '$.user.id') AS BIGINT) AS account,
         coalesce(CAST(json_extract(j, '$.user.followersCount') AS BIGINT), 0) AS followers
  FROM firsts WHERE json_type(j, '$.retweetedStatus.id') IN ('UBIGINT', 'BIGINT')
),
reach AS (
  SELECT original_id, count(*) AS accounts, CAST(sum(followers) AS BIGINT) AS reach
  FROM (SELECT original_id, account, max(followers) AS followers FROM retweets WHERE account IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1
)
SELECT original_id, count(*) AS retweets, coalesce(any_value(accounts), 0) AS accounts, coalesce(any_value(reach), 0) AS reach,
       min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen, max(seen) - min(seen) AS growth
FROM retweets LEFT JOIN reach USING (original_id) GROUP BY original_id
"""

PUSHED_HASHTAGS_SQL = """
WITH tags AS (
  SELECT DISTINCT _id, "user"._id AS author, coalesce(text, '') AS text, unnest(string_split(hashtag, '#')) AS hashtag
  FROM posts_current WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL
),
authors AS (SELECT hashtag, author, count(*) AS n FROM tags GROUP BY 1, 2)
SELECT t.hashtag, count(*) AS posts, count(DISTINCT t.author) AS authors, count(DISTINCT t.text) AS texts,
       any_value(b.author) AS top_author, any_value(b.n) / count(*) AS top_share
FROM tags t
JOIN (SELECT * FROM authors QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY n DESC, author) = 1) b USING (hashtag)
WHERE t.hashtag <> '' GROUP BY t.hashtag
"""


def originals_spread(records: DataFrame) -> DataFrame:
    """One row per retweeted original, from distinct records of the live topic.

    A post id that comes again counts with its first record. Retweets are
    first summed up per original and account and then per original, so that
    one that draws an eighth of all retweets is shared out among tasks.
    """
    posts = normalize.parse_live(records).where("is_post").select(
        *RECORD_KEY, "arrival_ts", "msg.id", F.col("msg.user.id").alias("account"),
        F.coalesce("msg.user.followersCount", F.lit(0)).cast("long").alias("followers"),
        F.col("msg.retweetedStatus.id").alias("original_id"),
        F.col("msg.retweetedStatus.retweetCount").cast("long").alias("seen"))
    firsts = dedup.first_per_key(posts, "id", [F.col("arrival_ts"), *map(F.col, RECORD_KEY)])
    per_account = (firsts.where("original_id is not null").groupBy("original_id", "account").agg(
        F.count("*").alias("n"), F.max("followers").alias("followers"), F.min("arrival_ts").alias("first"),
        F.max("arrival_ts").alias("last"), F.min("seen").alias("least"), F.max("seen").alias("most")))
    reached = F.sum(F.when(F.col("account").isNotNull(), F.col("followers")))
    return per_account.groupBy("original_id").agg(
        F.sum("n").alias("retweets"), F.count("account").alias("accounts"), F.coalesce(reached, F.lit(0)).alias("reach"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), (F.max("most") - F.min("least")).alias("growth"))


def viral_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets, accounts, reach and growth of every original retweeted in the live topic."""
    return originals_spread(distinct_records(read_messages(spark, data_dir)))


def pushed_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors, distinct texts and the busiest author's share of every hashtag.

    Posts are counted per tag and author first, so a tag on a third of all
    posts reaches the last step as one row per author and task.
    """
    tagged = extract.explode_distinct_tags(stored_posts(spark, data_dir, ["id", "hashtags", "user_id", "text"]), ["user_id", "text"])
    authors = (tagged.groupBy("hashtag", "user_id").agg(F.count("*").alias("n")).groupBy("hashtag").agg(
        F.sum("n").alias("posts"), F.count("*").alias("authors"),
        F.min(F.struct((-F.col("n")).alias("less"), "user_id")).alias("top")))
    texts = tagged.select("hashtag", "text").distinct().groupBy("hashtag").agg(F.count("*").alias("texts"))
    return authors.join(texts, "hashtag").select(
        "hashtag", "posts", "authors", "texts", F.col("top.user_id").alias("top_author"),
        (-F.col("top.less") / F.col("posts")).alias("top_share"))
