"""Jobs over the stored current collection: filters, tokens, counts, rankings.

Every job takes ``(spark, data_dir)``, reads the tables it needs from the
folder and returns a DataFrame; nothing is collected. The ``*_SQL``
constants state the same results in DuckDB SQL over the same tables, and
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import aggregates, extract, filters, rankings
from postlens.operators.normalize import from_documents as documents_to_posts
from postlens.plans.common import both_periods, stored_posts
from postlens.sources.tables import read_posts

# Posts as every job here reads them, in DuckDB SQL.
POSTS_SQL = """
posts AS (
  SELECT _id AS id,
         coalesce(text, '') AS text,
         list_filter(string_split(coalesce(hashtag, ''), '#'), lambda t: t <> '') AS hashtags,
         coalesce(retweetCount, 0) AS retweet_count,
         coalesce("user".location, '') AS location
  FROM posts_current
  WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL
)"""


def _posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return stored_posts(spark, data_dir, list(columns))


# ---------------------------------------------------------------- mentions

SPACE_TOKENS_SQL = "WITH " + POSTS_SQL + """,
tokens AS (
  SELECT id, unnest(generate_series(1, len(string_split(text, ' ')))) AS pos,
         unnest(string_split(text, ' ')) AS tok
  FROM posts
)"""

EXTRACT_MENTIONS_SQL = SPACE_TOKENS_SQL + """
SELECT id, CAST(pos AS INTEGER) AS pos, tok AS mention
FROM tokens WHERE starts_with(tok, '@') AND length(tok) > 1
"""

MENTION_COUNTS_SQL = SPACE_TOKENS_SQL + """
SELECT tok AS mention, count(*) AS n
FROM tokens WHERE starts_with(tok, '@') AND length(tok) > 1
GROUP BY tok
"""

TOP_MENTIONED_SQL = SPACE_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tok) AS INTEGER) AS rank,
       tok AS mention, count(*) AS n
FROM tokens WHERE starts_with(tok, '@') AND length(tok) > 1
GROUP BY tok
ORDER BY rank
LIMIT 20
"""


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mention token of every stored post, with its position."""
    return extract.extract_mentions(_posts(spark, data_dir, "id", "text"))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each mention token over all stored posts."""
    tokens = extract.extract_mentions(_posts(spark, data_dir, "id", "text"))
    return aggregates.occurrence_counts(tokens, "mention")


def top_mentioned(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent mention tokens, ranked, ties by code point."""
    counts = mention_counts(spark, data_dir)
    return rankings.top_k(counts, k, "n", "mention").select("rank", "mention", "n")


# ---------------------------------------------------------------- hashtag tokens

EXTRACT_HASHTAG_TOKENS_SQL = SPACE_TOKENS_SQL + """
SELECT id, CAST(pos AS INTEGER) AS pos, tok AS hashtag
FROM tokens WHERE starts_with(tok, '#') AND length(tok) > 1
"""

HASHTAG_COUNTS_SQL = SPACE_TOKENS_SQL + """
SELECT tok AS hashtag, count(*) AS n
FROM tokens WHERE starts_with(tok, '#') AND length(tok) > 1
GROUP BY tok
"""

TOP_HASHTAGS_SQL = SPACE_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tok) AS INTEGER) AS rank,
       tok AS hashtag, count(*) AS n
FROM tokens WHERE starts_with(tok, '#') AND length(tok) > 1
GROUP BY tok
ORDER BY rank
LIMIT 20
"""

EXTRACT_HASHTAGS_SQL = "WITH " + POSTS_SQL + """,
matches AS (
  SELECT id, regexp_extract_all(text, '#[A-Za-z0-9_]+') AS m FROM posts
)
SELECT id, CAST(unnest(generate_series(1, len(m))) AS INTEGER) AS pos, unnest(m) AS hashtag
FROM matches
"""


def extract_hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space token starting with ``#``, with its position."""
    return extract.extract_hashtag_tokens(_posts(spark, data_dir, "id", "text"))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``#word`` regex match of every stored post, with its position."""
    return extract.extract_hashtags(_posts(spark, data_dir, "id", "text"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag token over all stored posts."""
    tokens = extract.extract_hashtag_tokens(_posts(spark, data_dir, "id", "text"))
    return aggregates.occurrence_counts(tokens, "hashtag")


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent hashtag tokens, ranked."""
    return rankings.top_k(hashtag_counts(spark, data_dir), k, "n", "hashtag").select("rank", "hashtag", "n")


# ---------------------------------------------------------------- entity tags

ENTITY_HASHTAG_COUNTS_SQL = "WITH " + POSTS_SQL + """
SELECT tag AS hashtag, count(*) AS posts
FROM (SELECT DISTINCT id, unnest(hashtags) AS tag FROM posts)
GROUP BY tag
"""

# The default tag: carried by the most posts, ties to the smallest.
TOP_TAG_SQL = """
top_tag AS (
  SELECT tag FROM (SELECT DISTINCT id, unnest(hashtags) AS tag FROM posts)
  GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1
)"""

FILTER_HASHTAG_SQL = "WITH " + POSTS_SQL + "," + TOP_TAG_SQL + """
SELECT id FROM posts WHERE list_contains(hashtags, (SELECT tag FROM top_tag))
"""

FILTER_ENGAGED_SQL = "WITH " + POSTS_SQL + """
SELECT id, CAST(retweet_count AS INTEGER) AS retweet_count
FROM posts WHERE retweet_count <> 0 AND len(hashtags) > 0
"""

POST_COUNTS_SQL = "WITH " + POSTS_SQL + "," + TOP_TAG_SQL + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE list_contains(hashtags, (SELECT tag FROM top_tag))) AS matched,
       count(*) FILTER (WHERE retweet_count <> 0 AND len(hashtags) > 0) AS engaged
FROM posts
"""


def entity_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored posts carrying each entity tag (once per post)."""
    tags = extract.explode_distinct_tags(_posts(spark, data_dir, "id", "hashtags"), ["id"])
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"))


def filter_hashtag(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    """Ids of stored posts carrying ``tag`` (default: the most carried tag)."""
    posts = _posts(spark, data_dir, "id", "hashtags")
    return filters.filter_hashtag(posts, filters.resolve_tag(posts, tag)).select("id")


def filter_engaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and retweet counts of engaged stored posts."""
    posts = _posts(spark, data_dir, "id", "hashtags", "retweet_count")
    return filters.filter_engaged(posts).select("id", "retweet_count")


def post_counts(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    """All, tag-matching and engaged posts counted in one pass."""
    posts = _posts(spark, data_dir, "id", "hashtags", "retweet_count")
    return aggregates.post_counts(posts, filters.resolve_tag(posts, tag))


# ---------------------------------------------------------------- engagement

TOP_RETWEETED_SQL = "WITH " + POSTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY retweet_count DESC, id) AS INTEGER) AS rank,
       id, CAST(retweet_count AS INTEGER) AS retweet_count, hashtags
FROM posts WHERE retweet_count <> 0 AND len(hashtags) > 0
ORDER BY rank LIMIT 10
"""

HASHTAG_BASKETS_SQL = "WITH " + POSTS_SQL + """
SELECT id, list_sort(list_distinct(hashtags)) AS items FROM posts WHERE len(hashtags) > 0
"""

HASHTAG_PAIRS_SQL = "WITH " + POSTS_SQL + """,
tags AS (SELECT DISTINCT id, unnest(hashtags) AS tag FROM posts)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""

TOP_RETWEETED_BY_HASHTAG_SQL = "WITH " + POSTS_SQL + """,
tags AS (
  SELECT DISTINCT id, retweet_count, unnest(hashtags) AS hashtag
  FROM posts WHERE retweet_count <> 0 AND len(hashtags) > 0
),
ranked AS (
  SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY retweet_count DESC, id) AS INTEGER) AS rank,
         id, CAST(retweet_count AS INTEGER) AS retweet_count
  FROM tags
)
SELECT * FROM ranked WHERE rank <= 10
"""


TOP_LOCATIONS_BY_HASHTAG_SQL = "WITH " + POSTS_SQL + """,
tags AS (SELECT DISTINCT id, location, unnest(hashtags) AS hashtag FROM posts),
counts AS (SELECT hashtag, location, count(*) AS n FROM tags GROUP BY hashtag, location),
ranked AS (
  SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY n DESC, location) AS INTEGER) AS rank,
         location, n
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

MENTION_PAIRS_SQL = SPACE_TOKENS_SQL + """,
mentions AS (SELECT DISTINCT id, tok FROM tokens WHERE starts_with(tok, '@') AND length(tok) > 1)
SELECT a.tok AS mention_a, b.tok AS mention_b, count(*) AS n
FROM mentions a JOIN mentions b ON a.id = b.id AND a.tok < b.tok
GROUP BY a.tok, b.tok
"""


def top_retweeted(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` engaged posts with the most retweets of their original."""
    posts = filters.filter_engaged(_posts(spark, data_dir, "id", "hashtags", "retweet_count"))
    return rankings.top_k(posts, k, "retweet_count", "id").select("rank", "id", "retweet_count", "hashtags")


def hashtag_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One transaction of distinct sorted tags per tagged stored post."""
    return extract.hashtag_baskets(_posts(spark, data_dir, "id", "hashtags"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts carrying each pair of tags together."""
    return aggregates.tag_pairs(hashtag_baskets(spark, data_dir))


def top_retweeted_by_hashtag(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every tag, the ``k`` engaged posts carrying it with the most retweets."""
    posts = filters.filter_engaged(_posts(spark, data_dir, "id", "hashtags", "retweet_count"))
    per_tag = extract.explode_distinct_tags(posts, ["id", "retweet_count"])
    ranked = rankings.top_k_per_group(per_tag, ["hashtag"], k, "retweet_count", "id")
    return ranked.select("hashtag", "rank", "id", "retweet_count")


def top_locations_by_hashtag(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every tag, the ``k`` author locations with the most posts carrying it.

    The location section of the hashtag page for every tag at once, cut to a
    top list. Counts per (tag, location) combine map-side; the per-tag
    ranking runs in two rounds over hash slices, so a tag carried by a third
    of all posts is still ranked by many tasks.
    """
    posts = _posts(spark, data_dir, "id", "hashtags", "location")
    counts = (extract.explode_distinct_tags(posts, ["location"])
              .groupBy("hashtag", "location").agg(F.count(F.lit(1)).alias("n")))
    ranked = rankings.top_k_per_group(counts, ["hashtag"], k, "n", "location")
    return ranked.select("hashtag", "rank", "location", "n")


def mention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning each pair of accounts together, ``mention_a < mention_b``.

    Each post's distinct mention tokens are gathered inside its own row (no
    shuffle by post), paired there, and the pair counts combine map-side.
    """
    baskets = extract.mention_baskets(_posts(spark, data_dir, "id", "text"))
    pairs = aggregates.tag_pairs(baskets)
    return pairs.select(F.col("tag_a").alias("mention_a"), F.col("tag_b").alias("mention_b"), "n")


# ---------------------------------------------------------------- documents

FROM_DOCUMENTS_SQL = """
SELECT _id AS id,
       coalesce(text, '') AS text,
       list_filter(string_split(coalesce(hashtag, ''), '#'), lambda t: t <> '') AS hashtags,
       coalesce(lang, '') AS lang,
       CAST(coalesce(retweetCount, 0) AS INTEGER) AS retweet_count,
       CAST(coalesce(favouriteCount, 0) AS INTEGER) AS favorite_count,
       "user"._id AS user_id,
       coalesce("user".name, '') AS user_name,
       coalesce("user".screenName, '') AS screen_name,
       coalesce("user".location, '') AS location,
       coalesce(TRY_CAST(trunc(TRY_CAST(trim("user".followersCount, ' ') AS DECIMAL(38, 6))) AS INTEGER), 0)
         AS followers_count
FROM posts_current
WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL
"""


def from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored current documents read into flat posts."""
    return documents_to_posts(read_posts(spark, data_dir))


# ---------------------------------------------------------------- periods

PERIOD_POSTS_SQL = """
docs AS (
  SELECT 'current' AS period, * FROM posts_current
  UNION ALL
  SELECT 'archive' AS period, * FROM posts_archive
),
posts AS (
  SELECT period, _id AS id, coalesce(text, '') AS text,
         list_filter(string_split(coalesce(hashtag, ''), '#'), lambda t: t <> '') AS hashtags
  FROM docs
  WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL
)"""

HASHTAG_COUNTS_BY_PERIOD_SQL = "WITH " + PERIOD_POSTS_SQL + """,
totals AS (SELECT period, count(*) AS total FROM posts GROUP BY period),
tags AS (SELECT DISTINCT period, id, unnest(hashtags) AS hashtag FROM posts)
SELECT t.period, t.hashtag, count(*) AS posts, count(*) / any_value(p.total) AS share
FROM tags t JOIN totals p USING (period)
GROUP BY t.period, t.hashtag
"""

MENTION_COUNTS_BY_PERIOD_SQL = "WITH " + PERIOD_POSTS_SQL + """,
tokens AS (SELECT period, unnest(string_split(text, ' ')) AS tok FROM posts)
SELECT period, tok AS mention, count(*) AS n
FROM tokens WHERE starts_with(tok, '@') AND length(tok) > 1
GROUP BY period, tok
"""


def hashtag_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts carrying each entity tag per period, and their share of the period's posts.

    The period totals are one small aggregate (a row per period) joined by
    broadcast; the tag counts combine map-side.
    """
    posts = both_periods(spark, data_dir, ["id", "hashtags"])
    totals = posts.groupBy("period").agg(F.count(F.lit(1)).alias("_total"))
    per_tag = (extract.explode_distinct_tags(posts, ["period"])
               .groupBy("period", "hashtag").agg(F.count(F.lit(1)).alias("posts")))
    # one row per period: two rows at most
    joined = per_tag.join(F.broadcast(totals), "period")
    return joined.select("period", "hashtag", "posts", (F.col("posts") / F.col("_total")).alias("share"))


def mention_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each mention token per period."""
    posts = both_periods(spark, data_dir, ["id", "text"])
    tokens = extract.extract_mentions(posts, keep=["period"])
    return aggregates.occurrence_counts(tokens, "mention", ["period"]).select("period", "mention", "n")


# ---------------------------------------------------------------- approximate mention ranking

# Frequent-items sketch size for mentions: count error at most 3.5 / size
# of all mention tokens, here about 0.005 %.
MENTION_SKETCH_ITEMS = 65536


def approx_top_mentions(spark: SparkSession, data_dir: str, min_share: float = 0.001,
                        max_share_unlisted: float = 0.0005, sketch_items: int = MENTION_SKETCH_ITEMS,
                        groups: int = 16) -> DataFrame:
    """Most-mentioned tokens from mergeable frequent-items sketches.

    Mentions are split into ``groups`` disjoint slices by a hash, so the
    final sketch merges run in parallel and each slice's error is bounded
    by its own (smaller) token count. Every partition builds partial
    sketches map-side; only sketches cross the shuffle. A mention is listed
    when its estimate reaches the midpoint of the two shares, so every
    mention at ``min_share`` of all tokens is listed and none below
    ``max_share_unlisted``.
    """
    threshold = (min_share + max_share_unlisted) / 2
    k = int(1 / threshold) + 1
    tokens = extract.extract_mentions(_posts(spark, data_dir, "id", "text"))
    sketches = tokens.groupBy(F.pmod(F.xxhash64("mention"), F.lit(groups)).alias("g")).agg(
        F.call_function("approx_top_k_accumulate", F.col("mention"), F.lit(sketch_items)).alias("sketch"),
        F.count(F.lit(1)).alias("m"))
    total = sketches.select(F.sum("m")).scalar()
    est = (sketches.select(F.explode(F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))).alias("e"))
           .select(F.col("e.item").alias("mention"), F.col("e.count").cast("long").alias("n_est")))
    listed = est.where(F.col("n_est") >= total * F.lit(threshold))
    # at most 1 / threshold mentions can reach the threshold, so k rows hold them all
    return rankings.top_k(listed, k, "n_est", "mention").select("rank", "mention", "n_est")
