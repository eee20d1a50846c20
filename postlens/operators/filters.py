"""Row filters over flat posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_matches(tag, tags_col: str = "hashtags") -> Column:
    """True when ``tags`` holds an element equal to ``tag`` exactly.

    The empty tag matches every post. ``tag`` is given without ``#``; a tag
    given as ``"#a"`` therefore matches nothing. ``tag`` may be a column,
    such as a scalar subquery that picks the tag at run time.
    """
    t = tag if isinstance(tag, Column) else F.lit(tag)
    return F.coalesce((t == F.lit("")) | F.array_contains(F.col(tags_col), t), F.lit(False))


def filter_hashtag(posts: DataFrame, tag, tags_col: str = "hashtags") -> DataFrame:
    """Posts carrying ``tag`` as a whole, case-sensitive tag."""
    return posts.where(tag_matches(tag, tags_col))


def is_engaged(retweets: str = "retweet_count", tags: str = "hashtags") -> Column:
    """A post that was retweeted and carries at least one tag."""
    return (F.col(retweets) != 0) & (F.size(F.col(tags)) > 0)


def filter_engaged(posts: DataFrame) -> DataFrame:
    """Posts with a non-zero retweet count and at least one tag."""
    return posts.where(is_engaged())


def most_common_tag(posts: DataFrame, tags_col: str = "hashtags") -> Column:
    """The tag carried by the most posts, ties to the smallest, as a scalar column.

    Returned as a scalar subquery, so the choice runs inside the same plan
    and nothing passes through the driver. It is null when no post has a tag.
    """
    per_tag = (posts.select(F.explode(F.array_distinct(F.col(tags_col))).alias("tag"))
               .groupBy("tag").count())
    return per_tag.orderBy(F.desc("count"), F.asc("tag")).limit(1).select("tag").scalar()


def resolve_tag(posts: DataFrame, tag: str | None) -> Column:
    """A given tag as a literal, or the most common tag when none is given."""
    return most_common_tag(posts) if tag is None else F.lit(tag)
