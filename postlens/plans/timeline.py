"""Hashtags through time: use, change and mood per calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.extract import explode_distinct_tags
from postlens.operators.sentiment import SentimentModel, score_sentiment
from postlens.plans.common import sentiment_model, stored_posts
from postlens.plans.sentiment import SCORED_SQL
from postlens.sources.tables import TIMES, read_table

PERIODS = {"day": 86_400, "hour": 3_600}

HASHTAG_TIMELINE_SQL = "WITH " + SCORED_SQL + """,
timed AS (
  SELECT p.id, p.hashtags, s.score, date_trunc('day', t.created_at) AS period_start
  FROM posts p JOIN post_times t ON t.post_id = p.id LEFT JOIN scored s ON s.id = p.id WHERE t.created_at IS NOT NULL
),
totals AS (SELECT period_start, count(*) AS total FROM timed GROUP BY 1),
tags AS (
  SELECT period_start, hashtag, count(*) AS posts, avg(score) AS mean_score
  FROM (SELECT period_start, score, unnest(list_distinct(hashtags)) AS hashtag FROM timed) GROUP BY 1, 2
)
SELECT a.period_start, a.hashtag, a.posts, a.posts / total AS share, a.posts - coalesce(b.posts, 0) AS change, a.mean_score
FROM tags a JOIN totals USING (period_start)
LEFT JOIN tags b ON b.hashtag = a.hashtag AND b.period_start = a.period_start - INTERVAL 1 DAY
"""


def timeline(posts: DataFrame, times: DataFrame, model: SentimentModel, period: str = "day") -> DataFrame:
    """Use of each hashtag per UTC day or hour, from posts (id, text, hashtags) and times (post_id, created_at).

    The change is against the calendar period just before. Each period's
    count is also passed on to the period after it, with the sign turned, so
    that both meet in one aggregate, and a tag that skips a period starts
    again from 0. Posts without a time are left out.
    """
    length = PERIODS[period]
    created = F.unix_seconds(F.col("created_at").cast("timestamp"))
    dated = times.where(F.col("created_at").isNotNull()).select(F.col("post_id").alias("id"), F.floor(created / length).alias("at"))
    timed = posts.join(dated, "id")
    totals = timed.groupBy("at").agg(F.count("*").alias("total"))
    scored = score_sentiment(timed.where(F.size("hashtags") > 0), model, keep=["at", "hashtags"])
    counts = (explode_distinct_tags(scored, ["at", "score"]).groupBy("at", "hashtag")
              .agg(F.count("*").alias("n"), F.avg("score").alias("mean")))
    ends = F.array(F.struct(F.col("at"), F.col("n").alias("posts"), F.col("n").alias("change"), F.col("mean")),
                   F.struct((F.col("at") + 1).alias("at"), F.lit(None).cast("long").alias("posts"), (-F.col("n")).alias("change"),
                            F.lit(None).cast("double").alias("mean")))
    both = (counts.select("hashtag", F.explode(ends).alias("e")).select("hashtag", "e.*").groupBy("at", "hashtag")
            .agg(F.max("posts").alias("posts"), F.sum("change").alias("change"), F.max("mean").alias("mean_score")))
    return both.where("posts is not null").join(totals, "at").select(
        F.timestamp_seconds(F.col("at") * length).alias("period_start"), "hashtag", "posts",
        (F.col("posts") / F.col("total")).alias("share"), "change", "mean_score")


def hashtag_timeline(spark: SparkSession, data_dir: str, period: str = "day") -> DataFrame:
    """Use, change and mean sentiment of every hashtag of the current collection per day or hour."""
    return timeline(stored_posts(spark, data_dir, ["id", "text", "hashtags"]), read_table(spark, data_dir, TIMES),
                    sentiment_model(spark, data_dir), period)
