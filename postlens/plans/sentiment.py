"""Sentiment jobs: scoring, shares by tag, location and period, the hashtag report.

Posts are scored once per job; where a job needs several aggregates of the
scores (the hashtag report), they are grouping sets of one aggregate over
the scored posts, so the posts are scored and shuffled once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.formatting import percent_text
from postlens.operators import aggregates, dedup, extract, filters, training
from postlens.operators.sentiment import load_model, model_from_weight_table, score_sentiment
from postlens.plans import ingest
from postlens.plans.common import both_periods, sentiment_model, stored_posts
from postlens.session import ensure_checkpoint_dir, work_path
from postlens.sources.archive import path_hour, read_archive_lines
from postlens.sources.tables import CLASSES, LABELS, read_table

# Scored current posts in DuckDB SQL: last sentence, lexicon sums, biases,
# largest class, softmax percentages.
SCORED_SQL = """
posts AS (
  SELECT _id AS id,
         coalesce(text, '') AS text,
         list_filter(string_split(coalesce(hashtag, ''), '#'), lambda t: t <> '') AS hashtags,
         coalesce("user".location, '') AS location
  FROM posts_current
  WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL
),
sentences AS (
  SELECT id, list_filter(regexp_split_to_array(text, '[.!?]+[ \\t\\r\\n]+'),
                         lambda p: regexp_matches(p, '\\S')) AS pieces
  FROM posts
),
last_sentence AS (
  SELECT id, CASE WHEN len(pieces) > 0 THEN pieces[len(pieces)] END AS sentence FROM sentences
),
tokens AS (
  SELECT id, unnest(regexp_extract_all(lower(sentence), '[a-z'']+')) AS token
  FROM last_sentence WHERE sentence IS NOT NULL
),
sums AS (
  SELECT id, sum(w0) AS s0, sum(w1) AS s1, sum(w2) AS s2, sum(w3) AS s3, sum(w4) AS s4
  FROM tokens JOIN sentiment_lexicon USING (token) GROUP BY id
),
biases AS (
  SELECT max(bias) FILTER (WHERE class_id = 0) AS b0, max(bias) FILTER (WHERE class_id = 1) AS b1,
         max(bias) FILTER (WHERE class_id = 2) AS b2, max(bias) FILTER (WHERE class_id = 3) AS b3,
         max(bias) FILTER (WHERE class_id = 4) AS b4
  FROM sentiment_classes
),
z AS (
  SELECT l.id, l.sentence IS NOT NULL AS has,
         coalesce(s0, 0) + b0 AS z0, coalesce(s1, 0) + b1 AS z1, coalesce(s2, 0) + b2 AS z2,
         coalesce(s3, 0) + b3 AS z3, coalesce(s4, 0) + b4 AS z4
  FROM last_sentence l LEFT JOIN sums USING (id) CROSS JOIN biases
),
zz AS (
  SELECT *, greatest(z0, z1, z2, z3, z4) AS m FROM z
),
e AS (
  SELECT *, exp((z0 - m) / 1000.0) AS e0, exp((z1 - m) / 1000.0) AS e1, exp((z2 - m) / 1000.0) AS e2,
         exp((z3 - m) / 1000.0) AS e3, exp((z4 - m) / 1000.0) AS e4,
         CASE WHEN z0 = m THEN 0 WHEN z1 = m THEN 1 WHEN z2 = m THEN 2 WHEN z3 = m THEN 3 ELSE 4 END AS best
  FROM zz
),
scored AS (
  SELECT e.id,
         CASE WHEN has THEN CAST(best AS INTEGER) END AS score,
         CASE WHEN has THEN c.label END AS label,
         CASE WHEN has THEN CAST(floor(100 * e0 / (e0 + e1 + e2 + e3 + e4) + 0.5) AS INTEGER) END AS pct_very_negative,
         CASE WHEN has THEN CAST(floor(100 * e1 / (e0 + e1 + e2 + e3 + e4) + 0.5) AS INTEGER) END AS pct_negative,
         CASE WHEN has THEN CAST(floor(100 * e2 / (e0 + e1 + e2 + e3 + e4) + 0.5) AS INTEGER) END AS pct_neutral,
         CASE WHEN has THEN CAST(floor(100 * e3 / (e0 + e1 + e2 + e3 + e4) + 0.5) AS INTEGER) END AS pct_positive,
         CASE WHEN has THEN CAST(floor(100 * e4 / (e0 + e1 + e2 + e3 + e4) + 0.5) AS INTEGER) END AS pct_very_positive
  FROM e JOIN sentiment_classes c ON c.class_id = e.best
),
scored_posts AS (
  SELECT p.*, s.score, s.label FROM posts p JOIN scored s USING (id)
)"""

# DuckDB twin of the share text: two decimals, trailing zeros and point dropped.
PCT_SQL = "regexp_replace(printf('%.2f', 100 * share), '\\.?0+$', '') || '%'"

SCORE_SENTIMENT_SQL = "WITH " + SCORED_SQL + """
SELECT * FROM scored
"""

SENTIMENT_SHARE_SQL = "WITH " + SCORED_SQL + """,
counts AS (SELECT label, count(*) AS n FROM scored_posts GROUP BY label),
shares AS (SELECT label, n, n / sum(n) OVER () AS share FROM counts)
SELECT label, n, share, """ + PCT_SQL + """ AS pct FROM shares
"""

LOCATION_SHARE_SQL = "WITH " + SCORED_SQL + """,
counts AS (SELECT location, count(*) AS n FROM posts GROUP BY location),
shares AS (SELECT location, n, n / sum(n) OVER () AS share FROM counts)
SELECT location, n, share, """ + PCT_SQL + """ AS pct FROM shares
"""

TEXT_SENTIMENTS_SQL = "WITH " + SCORED_SQL + """
SELECT DISTINCT text, label FROM scored_posts
"""

TOP_TAG_SQL = """,
top_tag AS (
  SELECT tag FROM (SELECT DISTINCT id, unnest(hashtags) AS tag FROM posts)
  GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1
),
matched AS (
  SELECT * FROM scored_posts WHERE list_contains(hashtags, (SELECT tag FROM top_tag))
)"""

HASHTAG_REPORT_SQL = "WITH " + SCORED_SQL + TOP_TAG_SQL + """,
total AS (SELECT count(*) AS t FROM matched),
texts AS (
  SELECT 'texts' AS section, text AS key, count(*) AS n, count(*) / (SELECT t FROM total) AS share,
         any_value(label) AS value
  FROM matched GROUP BY text
),
sentiments AS (
  SELECT 'sentiments' AS section, label AS key, count(*) AS n, count(*) / (SELECT t FROM total) AS share
  FROM matched GROUP BY label
),
locations AS (
  SELECT 'locations' AS section, location AS key, count(*) AS n, count(*) / (SELECT t FROM total) AS share
  FROM matched GROUP BY location
)
SELECT * FROM texts
UNION ALL SELECT section, key, n, share, """ + PCT_SQL + """ FROM sentiments
UNION ALL SELECT section, key, n, share, """ + PCT_SQL + """ FROM locations
"""

SENTIMENT_SHARE_BY_HASHTAG_SQL = "WITH " + SCORED_SQL + """,
tags AS (SELECT DISTINCT id, label, unnest(hashtags) AS hashtag FROM scored_posts),
counts AS (SELECT hashtag, label, count(*) AS n FROM tags GROUP BY hashtag, label)
SELECT hashtag, label, n, n / sum(n) OVER (PARTITION BY hashtag) AS share FROM counts
"""

LOCATION_SHARE_BY_HASHTAG_SQL = "WITH " + SCORED_SQL + """,
tags AS (SELECT DISTINCT id, location, unnest(hashtags) AS hashtag FROM posts),
counts AS (SELECT hashtag, location, count(*) AS n FROM tags GROUP BY hashtag, location)
SELECT hashtag, location, n, n / sum(n) OVER (PARTITION BY hashtag) AS share FROM counts
"""

SENTIMENT_BY_LOCATION_SQL = "WITH " + SCORED_SQL + """,
counts AS (SELECT location, label, count(*) AS n FROM scored_posts GROUP BY location, label)
SELECT location, label, n, n / sum(n) OVER (PARTITION BY location) AS share FROM counts
"""

HASHTAG_SENTIMENT_BY_LOCATION_SQL = "WITH " + SCORED_SQL + TOP_TAG_SQL + """,
counts AS (SELECT location, label, count(*) AS n FROM matched GROUP BY location, label)
SELECT location, label, n, n / sum(n) OVER (PARTITION BY location) AS share FROM counts
"""

SENTIMENT_CONFUSION_SQL = "WITH " + SCORED_SQL + """,
labels AS (SELECT DISTINCT * FROM post_labels WHERE label IS NOT NULL)
SELECT l.label, s.score, count(*) AS n
FROM labels l JOIN scored s ON s.id = l.post_id
GROUP BY l.label, s.score
"""


def _scored_current(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    posts = stored_posts(spark, data_dir, ["id", "text", *keep])
    return score_sentiment(posts, sentiment_model(spark, data_dir), keep=keep)


def score_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored post with its score, label and class percentages."""
    return _scored_current(spark, data_dir, [])


def _matched_scored(spark: SparkSession, data_dir: str, tag: str | None,
                    keep: list[str]) -> DataFrame:
    posts = stored_posts(spark, data_dir, ["id", "text", "hashtags", *keep])
    chosen = filters.resolve_tag(posts, tag)
    matched = filters.filter_hashtag(posts, chosen)
    return score_sentiment(matched, sentiment_model(spark, data_dir), keep=keep)


def sentiment_share(spark: SparkSession, data_dir: str, tag: str = "") -> DataFrame:
    """Share of each sentiment label among posts carrying ``tag`` (all by default)."""
    scored = _matched_scored(spark, data_dir, tag, [])
    return aggregates.shares(scored, "label").select("label", "n", "share", "pct")


def location_share(spark: SparkSession, data_dir: str, tag: str = "") -> DataFrame:
    """Share of each author location among posts carrying ``tag``."""
    posts = stored_posts(spark, data_dir, ["id", "hashtags", "location"])
    matched = filters.filter_hashtag(posts, F.lit(tag))
    return aggregates.shares(matched, "location").select("location", "n", "share", "pct")


def text_sentiments(spark: SparkSession, data_dir: str, tag: str = "") -> DataFrame:
    """One label per distinct text among posts carrying ``tag``."""
    scored = _matched_scored(spark, data_dir, tag, ["text"])
    return scored.select("text", "label").distinct()


def hashtag_report(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    """The hashtag page as one frame ``(section, key, n, share, value)``.

    Sections: ``texts`` (label per distinct text), ``sentiments`` and
    ``locations`` (shares as percentage text). Matched posts are scored once
    and the three sections are grouping sets of one aggregate.
    """
    scored = _matched_scored(spark, data_dir, tag, ["text", "location"])
    # one aggregate with three grouping sets: a single pass over the scored
    # posts and a single shuffle feed all three sections
    sets = (scored.groupingSets([["text", "label"], ["label"], ["location"]], "text", "label", "location")
            .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_set")))
    # grouping ids over (text, label, location): a set bit marks a rolled-up column
    by_text, by_label = F.col("_set") == F.lit(0b001), F.col("_set") == F.lit(0b101)
    # counted from the tags alone: a total over the sets would score and group all posts again
    tagged = stored_posts(spark, data_dir, ["hashtags"])
    total = filters.filter_hashtag(tagged, filters.resolve_tag(tagged, tag)).select(F.count(F.lit(1))).scalar()
    share = F.col("n") / total
    section = F.when(by_text, F.lit("texts")).when(by_label, F.lit("sentiments")).otherwise(F.lit("locations"))
    key = F.when(by_text, F.col("text")).when(by_label, F.col("label")).otherwise(F.col("location"))
    value = F.when(by_text, F.col("label")).otherwise(percent_text(share))
    return sets.select(section.alias("section"), key.alias("key"), "n", share.alias("share"), value.alias("value"))


def compare_trends(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    """Sentiment shares of ``tag`` in the current collection next to the archive."""
    posts = both_periods(spark, data_dir, ["id", "text", "hashtags"])
    current = posts.where(F.col("period") == "current")
    chosen = filters.resolve_tag(current, tag)
    matched = filters.filter_hashtag(posts, chosen)
    scored = score_sentiment(matched.withColumn("_key", F.struct("period", "id")),
                             sentiment_model(spark, data_dir), id_col="_key")
    scored = scored.select(F.col("_key.period").alias("period"), "label")
    shared = aggregates.shares_within(scored, ["period"], "label")
    return shared.select("period", "label", "n", "share", percent_text("share").alias("pct"))


def sentiment_share_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment shares among the posts of every tag at once."""
    scored = _scored_current(spark, data_dir, ["hashtags"])
    per_tag = extract.explode_distinct_tags(scored, ["label"])
    return aggregates.shares_within(per_tag, ["hashtag"], "label").select("hashtag", "label", "n", "share")


def location_share_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author location shares among the posts of every tag at once."""
    posts = stored_posts(spark, data_dir, ["id", "hashtags", "location"])
    per_tag = extract.explode_distinct_tags(posts, ["location"])
    return aggregates.shares_within(per_tag, ["hashtag"], "location").select("hashtag", "location", "n", "share")


def compare_trends_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versus archived sentiment shares for every tag at once."""
    posts = both_periods(spark, data_dir, ["id", "text", "hashtags"])
    scored = score_sentiment(posts.withColumn("_key", F.struct("period", "id")),
                             sentiment_model(spark, data_dir), id_col="_key", keep=["hashtags"])
    scored = scored.select(F.col("_key.period").alias("period"), "label", "hashtags")
    per_tag = extract.explode_distinct_tags(scored, ["period", "label"])
    return (aggregates.shares_within(per_tag, ["hashtag", "period"], "label")
            .select("hashtag", "period", "label", "n", "share"))


def sentiment_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment shares within each author location."""
    scored = _scored_current(spark, data_dir, ["location"])
    return aggregates.shares_within(scored, ["location"], "label").select("location", "label", "n", "share")


def hashtag_sentiment_by_location(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    """Sentiment shares within each author location among the posts of one tag.

    Joins the hashtag page's two sections: where the tag's posts come from
    and how each place feels about it. The tag defaults to the one carried
    by the most posts; matched posts are scored once and the shares are
    taken within each location.
    """
    scored = _matched_scored(spark, data_dir, tag, ["location"])
    return aggregates.shares_within(scored, ["location"], "label").select("location", "label", "n", "share")


def human_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human label rows: identical rows once, skipped (null) labels dropped."""
    return read_table(spark, data_dir, LABELS).where(F.col("label").isNotNull()).dropDuplicates()


def sentiment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each human label against each model score."""
    labels = human_labels(spark, data_dir)
    posts = stored_posts(spark, data_dir, ["id", "text"])
    labelled = posts.join(labels.select(F.col("post_id").alias("id")).distinct(), "id", "left_semi")
    scored = score_sentiment(labelled, sentiment_model(spark, data_dir)).select("id", "score")
    pairs = labels.join(scored, labels["post_id"] == scored["id"])
    return pairs.groupBy("label", "score").agg(F.count(F.lit(1)).alias("n"))



# Both collections, keyed by period and id, scored by the same statements.
PERIOD_SCORED_SQL = SCORED_SQL.replace('''posts AS (
  SELECT _id AS id,
         coalesce(text, '') AS text,
         list_filter(string_split(coalesce(hashtag, ''), '#'), lambda t: t <> '') AS hashtags,
         coalesce("user".location, '') AS location
  FROM posts_current
  WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL
)''', '''docs AS (
  SELECT 'current' AS period, * FROM posts_current
  UNION ALL
  SELECT 'archive' AS period, * FROM posts_archive
),
posts AS (
  SELECT period || ':' || CAST(_id AS VARCHAR) AS id, period,
         coalesce(text, '') AS text,
         list_filter(string_split(coalesce(hashtag, ''), '#'), lambda t: t <> '') AS hashtags,
         coalesce("user".location, '') AS location
  FROM docs
  WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL
)''')

COMPARE_TRENDS_SQL = "WITH " + PERIOD_SCORED_SQL + """,
top_tag AS (
  SELECT tag FROM (SELECT DISTINCT id, unnest(hashtags) AS tag FROM posts WHERE period = 'current')
  GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1
),
counts AS (
  SELECT period, label, count(*) AS n FROM scored_posts
  WHERE list_contains(hashtags, (SELECT tag FROM top_tag))
  GROUP BY period, label
),
shares AS (SELECT period, label, n, n / sum(n) OVER (PARTITION BY period) AS share FROM counts)
SELECT period, label, n, share, """ + PCT_SQL + """ AS pct FROM shares
"""

COMPARE_TRENDS_BY_HASHTAG_SQL = "WITH " + PERIOD_SCORED_SQL + """,
tags AS (SELECT DISTINCT id, period, label, unnest(hashtags) AS hashtag FROM scored_posts),
counts AS (SELECT hashtag, period, label, count(*) AS n FROM tags GROUP BY hashtag, period, label)
SELECT hashtag, period, label, n, n / sum(n) OVER (PARTITION BY hashtag, period) AS share FROM counts
"""


# Archived posts (first line per id) with their hour, scored by the same statements.
ARCHIVE_SCORED_SQL = ingest.ARCHIVE_SQL + "," + SCORED_SQL.replace('''posts AS (
  SELECT _id AS id,
         coalesce(text, '') AS text,
         list_filter(string_split(coalesce(hashtag, ''), '#'), lambda t: t <> '') AS hashtags,
         coalesce("user".location, '') AS location
  FROM posts_current
  WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL
)''', '''posts AS (
  SELECT id, text, CAST(split_part(file_path, '/', 4) AS INTEGER) AS hour FROM arch_first
)''')

HOURLY_SENTIMENT_ARCHIVE_SQL = "WITH " + ARCHIVE_SCORED_SQL + """,
counts AS (SELECT hour, label, count(*) AS n FROM scored_posts GROUP BY hour, label)
SELECT hour, label, n, n / sum(n) OVER (PARTITION BY hour) AS share FROM counts
"""


def hourly_sentiment_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment shares in every hour of the archived day, read from the archive files.

    Each archived post counts once, from its first line (by file path and
    line number); its hour is the hour folder of that file. Posts are scored
    in one pass and the shares are taken within each hour.
    """
    posts = ingest.first_archive_posts(read_archive_lines(spark, data_dir))
    hourly = posts.select("id", "text", path_hour("file_path").alias("hour"))
    scored = score_sentiment(hourly, sentiment_model(spark, data_dir), keep=["hour"])
    return aggregates.shares_within(scored, ["hour"], "label").select("hour", "label", "n", "share")


def sentiment_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a weight table from the human labels and write it.

    Returns the written table: one row per token with integer milli-logits
    ``w0..w4``, plus the ``""`` row holding the five class biases.
    """
    posts = stored_posts(spark, data_dir, ["id", "text"])
    rows = training.training_rows(posts, read_table(spark, data_dir, LABELS))
    table = training.train_weight_table(rows)
    target = work_path(spark, "sentiment_weights")
    table.write.parquet(target)
    return spark.read.parquet(target)


def majority_labels(labels: DataFrame) -> DataFrame:
    """Each post's most frequent human label, the lowest of equally frequent ones: (id, truth)."""
    votes = labels.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("votes"))
    majority = dedup.first_per_key(votes, "post_id", [F.col("votes").desc(), F.col("label").asc()])
    return majority.select(F.col("post_id").alias("id"), F.col("label").alias("truth"))


def cross_validated(posts: DataFrame, labels: DataFrame, classes: DataFrame, folds: int = 5) -> DataFrame:
    """Score labelled posts with weights learned from the other folds: (id, fold, label, score).

    A hash of the text picks a post's fold, so equal texts share one and no
    post is scored by weights that have seen its text. Labels have no part
    in it. Without any labels in the other folds all classes weigh the same.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    fold = F.pmod(F.xxhash64("text"), F.lit(folds)).cast("int")
    truth = majority_labels(labels)
    known = posts.join(truth, "id").select("id", "text", "truth", fold.alias("fold")).checkpoint()
    rows = (training.training_rows(known, labels).join(known.select("id", "fold"), "id")).checkpoint()

    def scored(held: int) -> DataFrame:
        others = rows.where(F.col("fold") != held)
        own = known.where(F.col("fold") == held)
        if others.isEmpty():
            model = load_model(posts.sparkSession.createDataFrame([], "token string, w0 int, w1 int, w2 int, w3 int, w4 int"), classes)
            model.biases = [0] * len(model.biases)
        else:
            model = model_from_weight_table(training.train_weight_table(others.drop("fold")), classes)
        return score_sentiment(own, model, keep=["fold", "truth"])

    with ThreadPoolExecutor(folds) as pool:  # a fit is many short passes: those of all folds run side by side
        parts = list(pool.map(inheritable_thread_target(posts.sparkSession)(scored), range(folds)))
    return reduce(DataFrame.unionByName, parts).select("id", "fold", F.col("truth").cast("int").alias("label"), "score")


def validate_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of learned sentiment weights over the human labels."""
    return cross_validated(stored_posts(spark, data_dir, ["id", "text"]), human_labels(spark, data_dir),
                           read_table(spark, data_dir, CLASSES))


def training_quality(spark: SparkSession, data_dir: str, weights: DataFrame) -> DataFrame:
    """Accuracy and class-averaged recall of a weight table on its training posts.

    Each distinct labelled post is scored with the table and compared with
    its most frequent human label (ties to the lowest class).
    """
    posts = stored_posts(spark, data_dir, ["id", "text"])
    labels = human_labels(spark, data_dir)
    model = model_from_weight_table(weights, read_table(spark, data_dir, CLASSES))
    labelled = posts.join(majority_labels(labels), "id")
    scored = score_sentiment(labelled, model, keep=["truth"])
    hit = F.coalesce((F.col("score") == F.col("truth")).cast("double"), F.lit(0.0))
    per_class = scored.groupBy("truth").agg(F.avg(hit).alias("recall"), F.count(F.lit(1)).alias("n"))
    return per_class.agg((F.sum(F.col("recall") * F.col("n")) / F.sum("n")).alias("accuracy"),
                         F.avg("recall").alias("mean_recall"))
