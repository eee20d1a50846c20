"""Ingest jobs: live records and archived lines into posts and stored documents.

The live topic is read as its table of records; copies of one record (same
partition and offset) count once. Writing jobs append to a collection
folder under the session's shared checkpoint folder and return what they
wrote; the read-only stored collections act as the already stored ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import dedup, extract, normalize
from postlens.session import work_path
from postlens.sources import sinks
from postlens.sources.archive import path_hour, path_minute, read_archive_lines
from postlens.sources.messages import distinct_records, publish_messages, read_messages
from postlens.sources.tables import ARCHIVE, CURRENT, read_posts

LIVE_POST_COLUMNS = ["msg_partition", "msg_offset", "id", "text", "hashtags", "lang", "retweet_count",
                     "favorite_count", "user_id", "user_name", "screen_name", "location", "followers_count"]

# Distinct live records and the ones that yield posts, in DuckDB SQL.
LIVE_SQL = """
recs AS (SELECT DISTINCT * FROM post_messages),
parsed AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
  FROM recs
),
live AS (
  SELECT msg_partition, msg_offset, arrival_ts, value,
         CAST(json_extract(j, '$.id') AS BIGINT) AS id,
         coalesce(json_extract_string(j, '$.text'), '') AS text,
         list_filter(coalesce(json_extract_string(j, '$.entities.hashTags[*].text'), []),
                     lambda t: t IS NOT NULL AND t <> '') AS hashtags,
         coalesce(json_extract_string(j, '$.languageCode'), '') AS lang,
         CAST(CASE WHEN json_type(j, '$.retweetedStatus') = 'OBJECT'
                   THEN coalesce(CAST(json_extract(j, '$.retweetedStatus.retweetCount') AS INTEGER), 0)
                   ELSE 0 END AS INTEGER) AS retweet_count,
         CAST(coalesce(CAST(json_extract(j, '$.favoriteCount') AS INTEGER), 0) AS INTEGER) AS favorite_count,
         CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id,
         coalesce(json_extract_string(j, '$.user.name'), '') AS user_name,
         coalesce(json_extract_string(j, '$.user.screenName'), '') AS screen_name,
         coalesce(json_extract_string(j, '$.user.location'), 'Unkown') AS location,
         CAST(coalesce(CAST(json_extract(j, '$.user.followersCount') AS INTEGER), 0) AS INTEGER) AS followers_count
  FROM parsed
  WHERE json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.user') = 'OBJECT'
)"""

NORMALIZE_LIVE_SQL = "WITH " + LIVE_SQL + """
SELECT msg_partition, msg_offset, id, text, hashtags, lang, retweet_count, favorite_count,
       user_id, user_name, screen_name, location, followers_count
FROM live
"""

MESSAGE_REJECTS_SQL = "WITH " + LIVE_SQL + """
SELECT r.msg_partition, r.msg_offset, r.arrival_ts,
       CASE WHEN json_valid(r.value) AND json_type(r.value) = 'OBJECT' THEN 'missing_fields' ELSE 'malformed' END
         AS reason,
       r.value
FROM recs r ANTI JOIN live l USING (msg_partition, msg_offset)
"""

DUPLICATE_POSTS_SQL = "WITH " + LIVE_SQL + """
SELECT id, count(*) AS copies, count(DISTINCT text) AS texts,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM live GROUP BY id HAVING count(*) >= 2
"""

PUBLISH_ENGLISH_POSTS_SQL = "WITH " + LIVE_SQL + """
SELECT msg_partition, msg_offset, id, value FROM live
WHERE json_extract_string(value, '$.languageCode') = 'en'
"""

NEW_LIVE_DOCUMENTS_SQL = """,
firsts AS (
  SELECT * FROM live WHERE lang = 'en'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, msg_partition, msg_offset) = 1
),
added AS (
  SELECT id AS _id, text, array_to_string(list_transform(hashtags, lambda t: '#' || t), '') AS hashtag,
         'en' AS lang, retweet_count AS retweetCount, favorite_count AS favouriteCount,
         struct_pack(_id := user_id, name := user_name, followersCount := CAST(followers_count AS VARCHAR),
                     location := location, screenName := screen_name) AS "user"
  FROM firsts
  WHERE id NOT IN (SELECT _id FROM posts_current WHERE _id IS NOT NULL)
)"""

LIVE_INGEST_SQL = "WITH " + LIVE_SQL + NEW_LIVE_DOCUMENTS_SQL + """
SELECT * FROM added
"""

APPEND_NEW_POSTS_SQL = "WITH " + LIVE_SQL + NEW_LIVE_DOCUMENTS_SQL + """
SELECT _id, text, hashtag, lang, retweetCount, favouriteCount, "user" FROM posts_current
UNION ALL
SELECT * FROM added
"""

TO_DOCUMENTS_SQL = "WITH " + LIVE_SQL + """
SELECT msg_partition, msg_offset, id AS _id, text,
       array_to_string(list_transform(hashtags, lambda t: '#' || t), '') AS hashtag, lang,
       retweet_count AS retweetCount, favorite_count AS favouriteCount,
       struct_pack(_id := user_id, name := user_name, followersCount := CAST(followers_count AS VARCHAR),
                   location := location, screenName := screen_name) AS "user"
FROM live
"""

# Archive lines that yield posts, in DuckDB SQL.
ARCHIVE_SQL = """
parsed AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END AS j
  FROM archive_lines
),
arch AS (
  SELECT file_path, line_no,
         CAST(json_extract(j, '$.id') AS BIGINT) AS id,
         json_extract_string(j, '$.text') AS text,
         list_filter(json_extract_string(j, '$.entities.hashtags[*].text'),
                     lambda t: t IS NOT NULL AND t <> '') AS hashtags,
         'N/D' AS lang, 0 AS retweet_count, 0 AS favorite_count,
         CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id,
         coalesce(json_extract_string(j, '$.user.name'), '') AS user_name,
         coalesce(json_extract_string(j, '$.user.screen_name'), '') AS screen_name,
         coalesce(json_extract_string(j, '$.user.location'), 'Unkown') AS location,
         CAST(coalesce(CAST(json_extract(j, '$.user.followers_count') AS INTEGER), 0) AS INTEGER)
           AS followers_count
  FROM parsed
  WHERE json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
    AND json_type(j, '$.text') = 'VARCHAR'
    AND json_type(j, '$.user') = 'OBJECT'
    AND json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT')
    AND json_type(j, '$.entities.hashtags') = 'ARRAY'
),
arch_first AS (
  SELECT * FROM arch QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path, line_no) = 1
)"""

READ_ARCHIVE_SQL = "WITH " + ARCHIVE_SQL + """
SELECT file_path, line_no, id, text, hashtags, lang, CAST(retweet_count AS INTEGER) AS retweet_count,
       CAST(favorite_count AS INTEGER) AS favorite_count, user_id, user_name, screen_name, location,
       followers_count
FROM arch
WHERE CAST(split_part(file_path, '/', 4) AS INTEGER) >= 21 AND CAST(split_part(file_path, '/', 4) AS INTEGER) < 24
  AND CAST(left(split_part(file_path, '/', 5), 2) AS INTEGER) >= 10
  AND CAST(left(split_part(file_path, '/', 5), 2) AS INTEGER) < 60
"""

ARCHIVE_REJECTS_SQL = "WITH " + ARCHIVE_SQL + """
SELECT p.file_path, p.line_no,
       CASE WHEN p.j IS NULL THEN 'malformed' ELSE 'missing_fields' END AS reason, p.line
FROM parsed p ANTI JOIN arch a USING (file_path, line_no)
"""

ARCHIVE_LOAD_SQL = "WITH " + ARCHIVE_SQL + """
SELECT id AS _id, text, array_to_string(list_transform(hashtags, lambda t: '#' || t), '') AS hashtag,
       'N/D' AS lang, 0 AS retweetCount, 0 AS favouriteCount,
       struct_pack(_id := user_id, name := user_name, followersCount := CAST(followers_count AS VARCHAR),
                   location := location, screenName := screen_name) AS "user"
FROM arch_first
WHERE id NOT IN (SELECT _id FROM posts_archive WHERE _id IS NOT NULL)
"""

LIVE_DUPLICATE_RATE_PER_WINDOW_SQL = "WITH " + LIVE_SQL + """,
recs_w AS (
  SELECT time_bucket(INTERVAL '15 seconds', arrival_ts) AS window_start, count(*) AS records
  FROM live GROUP BY 1
),
firsts AS (
  SELECT time_bucket(INTERVAL '15 seconds', min(arrival_ts)) AS window_start FROM live GROUP BY id
),
first_w AS (SELECT window_start, count(*) AS first_seen FROM firsts GROUP BY 1)
SELECT r.window_start, r.window_start + INTERVAL '15 seconds' AS window_end, r.records,
       r.records - coalesce(f.first_seen, 0) AS repeats,
       (r.records - coalesce(f.first_seen, 0)) / r.records AS repeat_share
FROM recs_w r LEFT JOIN first_w f USING (window_start)
"""

ARCHIVE_HASHTAG_COUNTS_PER_HOUR_SQL = "WITH " + ARCHIVE_SQL + """
SELECT CAST(split_part(file_path, '/', 4) AS INTEGER) AS hour, hashtag, count(*) AS n
FROM (SELECT DISTINCT id, file_path, unnest(hashtags) AS hashtag FROM arch_first)
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- live records

def _distinct_live_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.live_posts(distinct_records(read_messages(spark, data_dir)))


def normalize_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct live record that yields a post, as a flat post."""
    return _distinct_live_posts(spark, data_dir).select(*LIVE_POST_COLUMNS)


def to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized live posts reshaped into the stored document layout."""
    posts = _distinct_live_posts(spark, data_dir)
    return normalize.to_documents(posts, keep=["msg_partition", "msg_offset"])


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct live records that yield no post, with a reason, written to quarantine."""
    rejects = normalize.message_rejects(distinct_records(read_messages(spark, data_dir)))
    target = work_path(spark, "message_rejects")
    sinks.write_quarantine(rejects, target)
    return spark.read.parquet(target).select("msg_partition", "msg_offset", "arrival_ts", "reason", "value")


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids carried by several distinct records, with copy and text counts."""
    posts = _distinct_live_posts(spark, data_dir)
    return (posts.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("text").alias("texts"),
                 F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
            .where(F.col("copies") >= 2))


def live_duplicate_rate_per_window(spark: SparkSession, data_dir: str,
                                   length: str = "15 seconds") -> DataFrame:
    """Per window of record time: live posts, how many repeat an id seen before, and their share.

    A record repeats when an earlier record (by arrival time, partition and
    offset) carries the same post id. An id's first record lies in the
    window of its earliest arrival time, so the repeats of a window are its
    records minus the ids first seen there. Both counts are aggregates with
    map-side combining (per window, and per id for the first arrival), and
    the two per-window tables are joined: no per-id ordering is needed, and
    an id repeated in a third of all records is combined inside each task.
    """
    posts = _distinct_live_posts(spark, data_dir).select("id", "arrival_ts")
    records = (posts.groupBy(F.window("arrival_ts", length).alias("w"))
               .agg(F.count(F.lit(1)).alias("records")))
    firsts = posts.groupBy("id").agg(F.min("arrival_ts").alias("first_ts"))
    first_seen = (firsts.groupBy(F.window("first_ts", length).alias("w"))
                  .agg(F.count(F.lit(1)).alias("first_seen")))
    joined = records.join(first_seen, "w", "left")
    repeats = F.col("records") - F.coalesce(F.col("first_seen"), F.lit(0))
    return joined.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "records", repeats.alias("repeats"), (repeats / F.col("records")).alias("repeat_share"))


def english_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records yielding a live post whose language is exactly ``en``."""
    parsed = normalize.parse_live(distinct_records(read_messages(spark, data_dir))).where("is_post")
    english = parsed.where(F.col("msg.languageCode") == F.lit("en"))
    return english.select("msg_partition", "msg_offset", F.col("msg.id").alias("id"), "value")


def publish_english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English live messages republished whole and unkeyed to an output folder.

    The published value is the record's own JSON text, so it parses to the
    input object exactly. Returns the published records with their keys.
    """
    english = english_records(spark, data_dir)
    publish_messages(english, work_path(spark, "english_posts"))
    return english


def first_english_documents(records: DataFrame) -> DataFrame:
    """Documents of English live posts, the first record per id winning.

    Copies of a record count once; per id the first record by (arrival
    time, partition, offset) wins, later ones (edited or not) are ignored.
    """
    posts = normalize.filter_language(normalize.live_posts(distinct_records(records)))
    firsts = dedup.first_per_key(posts, "id", [F.col("arrival_ts"), F.col("msg_partition"),
                                               F.col("msg_offset")])
    return normalize.to_documents(firsts.withColumn("lang", F.lit("en")))


def append_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current collection after inserting English live posts with absent ids."""
    existing = read_posts(spark, data_dir, CURRENT)
    candidates = first_english_documents(read_messages(spark, data_dir))
    return dedup.merge_absent(existing, candidates)


# ---------------------------------------------------------------- archive lines

def read_archive(spark: SparkSession, data_dir: str, hours: tuple[int, int] = (21, 24),
                 minutes: tuple[int, int] = (10, 60)) -> DataFrame:
    """Archive posts of the minute files in ``[hours) x [minutes)``, one per good line."""
    lines = read_archive_lines(spark, data_dir)
    hour, minute = path_hour("file_path"), path_minute("file_path")
    chosen = lines.where((hour >= hours[0]) & (hour < hours[1]) & (minute >= minutes[0]) & (minute < minutes[1]))
    return normalize.archive_posts(chosen)


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines that yield no post, written with a reason to a quarantine table."""
    rejects = normalize.archive_rejects(read_archive_lines(spark, data_dir))
    target = work_path(spark, "archive_rejects")
    sinks.write_quarantine(rejects, target)
    return spark.read.parquet(target).select("file_path", "line_no", "reason", "line")


def first_archive_posts(lines: DataFrame) -> DataFrame:
    """One archive post per id: its first line by file path and line number."""
    return dedup.first_per_key(normalize.archive_posts(lines), "id",
                               [F.col("file_path"), F.col("line_no")])


def new_archive_documents(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Documents of archive posts whose ids the archive collection lacks."""
    docs = normalize.to_documents(first_archive_posts(lines))
    return dedup.new_documents(docs, sinks.ids_of(stored))


def load_archive(spark: SparkSession, lines: DataFrame, stored: DataFrame, target: str) -> DataFrame:
    """Append new archive documents to ``target``; a repeated run adds nothing.

    Ids already in ``stored`` or already appended to ``target`` are
    skipped. Returns the documents this run appended.
    """
    appended = sinks.read_documents_or_empty(spark, target)
    known = stored.select("_id").unionByName(appended.select("_id"))
    docs = new_archive_documents(lines, known).checkpoint()
    sinks.append_documents(docs, target)
    return docs


def archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every archive line into a fresh archive collection folder."""
    target = work_path(spark, "archive_collection")
    load_archive(spark, read_archive_lines(spark, data_dir), read_posts(spark, data_dir, ARCHIVE), target)
    return sinks.read_documents_or_empty(spark, target)


def archive_hashtag_counts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hour of the archived day carrying each tag (first line per id)."""
    posts = first_archive_posts(read_archive_lines(spark, data_dir)).withColumn("hour", path_hour("file_path"))
    per_tag = extract.explode_distinct_tags(posts, ["hour"])
    return per_tag.groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("n"))
