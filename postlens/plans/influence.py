"""Influence of accounts in the network of who mentions whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.plans.common import stored_posts
from postlens.session import ensure_checkpoint_dir

DAMPING = 0.85
#: Largest relative change of any score in the last pass. What is still missing then is at most
#: DAMPING / (1 - DAMPING) times as much, if changes go on shrinking by DAMPING a pass; they shrink faster.
LAST_CHANGE = 1e-4
MOST_PASSES = 150

NAME = "[A-Za-z0-9_]+"


def mentioned_names(text: str) -> Column:
    """Distinct account names, in lower case, that follow an '@' which no name character precedes."""
    names = F.regexp_extract_all(F.lower(text), F.lit(f"(?<![A-Za-z0-9_])@({NAME})"), F.lit(1))
    return F.array_distinct(names)


def mention_links(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts, and links (source, target, weight) counting the posts of one that mention the other.

    Takes screen_name and text. Posts whose author has no valid name are
    left out. An account doesn't link to itself.
    """
    named = (posts.where(F.col("screen_name").rlike(f"^{NAME}\\z"))
             .select(F.lower("screen_name").alias("source"), mentioned_names("text").alias("names")))
    mentions = (named.select("source", F.explode("names").alias("target"))
                .groupBy("source", "target").agg(F.count("*").alias("weight")))
    mentions = mentions.checkpoint()
    accounts = named.select(F.col("source").alias("account")).union(mentions.select("target")).distinct()
    return accounts, mentions.where("source != target")


def influence(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Score of each account by weighted PageRank; returns (account, score, mentioned_by).

    An account passes its score on to those it mentions, in proportion to
    the links' weights; what accounts without links hold goes to all alike.
    Passes repeat until no score changes by more than LAST_CHANGE of itself.
    Each pass adds up what an account gets inside the tasks first, so an
    account that everybody mentions costs no task more than others; only
    two numbers a pass reach the Spark driver.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    totals = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = links.join(totals, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    n = accounts.count()
    if not n:
        return accounts.select("account", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("mentioned_by"))
    seen = shares.groupBy(F.col("target").alias("account")).agg(F.count("*").alias("mentioned_by"))
    scores = (accounts.join(seen, "account", "left").join(totals.select(F.col("source").alias("account"), "total"), "account", "left")
              .select("account", F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"),
                      F.col("total").isNull().alias("ends"), F.lit(1 / n).alias("score")).checkpoint())
    held = F.sum(F.when(F.col("ends"), F.col("score")).otherwise(0.0))
    idle = scores.agg(held).first()[0]
    for _ in range(MOST_PASSES):
        given = (shares.join(scores.select(F.col("account").alias("source"), "score"), "source")
                 .groupBy(F.col("target").alias("account")).agg(F.sum(F.col("score") * F.col("share")).alias("given")))
        base = (1 - DAMPING + DAMPING * idle) / n
        scores = (scores.withColumnRenamed("score", "before").join(given, "account", "left")
                  .withColumn("score", F.lit(base) + DAMPING * F.coalesce("given", F.lit(0.0))).drop("given").checkpoint())
        idle, change = scores.agg(held, F.max(F.abs(F.col("score") / F.col("before") - 1))).first()
        scores = scores.drop("before")
        if change <= LAST_CHANGE:
            break
    return scores.select("account", "score", "mentioned_by")


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every account that writes or is mentioned in the current collection."""
    return influence(*mention_links(stored_posts(spark, data_dir, ["screen_name", "text"])))
