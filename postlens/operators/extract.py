"""Hashtag and mention extraction: one row per occurrence.

"Hashtag" has three meanings in the analyses, each kept where it is used:

* entity tags - the ``hashtags`` array of a post (from the message entities),
* regex matches - ``#`` plus ASCII word characters anywhere in a text, as
  the live trend counter sees them,
* space tokens - pieces of the text split at single spaces that start
  with ``#`` (or ``@`` for mentions), punctuation and case kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import distinct_sorted, is_prefixed_token, regex_hashtags, space_tokens


def _prefixed_tokens(posts: DataFrame, prefix: str, out: str, id_col: str, text_col: str,
                     keep: list[str]) -> DataFrame:
    exploded = posts.select(*keep, F.col(id_col).alias("id"),
                            F.posexplode(space_tokens(text_col)).alias("pos0", out))
    return (exploded.where(is_prefixed_token(F.col(out), prefix))
            .select(*keep, "id", (F.col("pos0") + 1).cast("int").alias("pos"), out))


def extract_mentions(posts: DataFrame, id_col: str = "id", text_col: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """``(id, pos, mention)`` for every space token starting with ``@``.

    ``pos`` is the token's 1-based position among all pieces of the text.
    A lone ``@`` is no mention; ``@ann:`` differs from ``@ann``.
    """
    return _prefixed_tokens(posts, "@", "mention", id_col, text_col, keep or [])


def extract_hashtag_tokens(posts: DataFrame, id_col: str = "id", text_col: str = "text",
                           keep: list[str] | None = None) -> DataFrame:
    """``(id, pos, hashtag)`` for every space token starting with ``#``."""
    return _prefixed_tokens(posts, "#", "hashtag", id_col, text_col, keep or [])


def extract_hashtags(posts: DataFrame, id_col: str = "id", text_col: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """``(id, pos, hashtag)`` for every ``#word`` regex match, ``#`` and case kept."""
    keep = keep or []
    return posts.select(*keep, F.col(id_col).alias("id"),
                        F.posexplode(regex_hashtags(text_col)).alias("pos0", "hashtag")) \
        .select(*keep, "id", (F.col("pos0") + 1).cast("int").alias("pos"), "hashtag")


def hashtag_baskets(posts: DataFrame) -> DataFrame:
    """``(id, items)``: each tagged post's distinct tags, sorted by code point."""
    return (posts.where(F.size("hashtags") > 0)
            .select("id", distinct_sorted("hashtags").alias("items")))


def mention_baskets(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """``(id, items)``: each post's distinct mention tokens, sorted by code point."""
    mentions = F.filter(space_tokens(text_col), lambda t: is_prefixed_token(t, "@"))
    return posts.select(F.col(id_col).alias("id"), distinct_sorted(mentions).alias("items"))


def explode_distinct_tags(posts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per post and distinct entity tag, carrying ``keep`` columns."""
    return posts.select(*keep, F.explode(F.array_distinct("hashtags")).alias("hashtag"))
