"""Streaming jobs over the live topic.

Each ``*_stream`` function builds and starts one Structured Streaming query
from a topic source (a Kafka topic, or a folder of record files) into a job
folder. The ``(spark, data_dir)`` jobs run them over the topic table of a
data folder until it is consumed, then return the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.formatting import trend_message
from postlens.functions.text import regex_hashtags
from postlens.operators import dedup, normalize, rankings
from postlens.operators.sentiment import SentimentModel, score_sentiment
from postlens.plans.common import sentiment_model
from postlens.schemas import DOCUMENT_SCHEMA, MESSAGE_SCHEMA
from postlens.session import ensure_checkpoint_dir, work_path
from postlens.sources import sinks
from postlens.sources.messages import (
    COPY_DELAY,
    RECORD_KEY,
    distinct_records,
    drop_copies,
    message_text,
    stream_messages,
)
from postlens.sources.tables import CURRENT, MESSAGES, read_posts
from postlens.streaming.windowed import WINDOW, WindowedJob, read_final, with_window

WINDOW_KEYS = ["window_id", "window_start", "window_end"]


def _final_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if sinks.path_exists(spark, f"{folder}/final"):
        return read_final(spark, folder, schema)
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- raw records

def read_messages_stream(spark: SparkSession, source: str, folder: str, fmt: str = "parquet",
                         options: dict | None = None, copy_delay: str | None = COPY_DELAY):
    """Copy the topic, one row per record, into ``folder/records`` (exactly once).

    The file sink's commit log and the checkpointed offsets make a restart
    resume after the last committed batch without writing a record twice;
    repeated deliveries are dropped (see ``drop_copies`` for ``copy_delay``).
    """
    stream = drop_copies(stream_messages(spark, source, fmt, options), copy_delay)
    query = (stream.writeStream.format("parquet")
             .option("path", f"{folder}/records")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record of the topic, read as a stream from the earliest offset."""
    folder = work_path(spark, "read_messages")
    read_messages_stream(spark, data_dir, folder)
    return (spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/records")
            .select("msg_partition", "msg_offset", "arrival_ts", "value"))


def publish_english_stream(spark: SparkSession, source: str, checkpoint: str, sink: str = "text",
                           sink_options: dict | None = None, available_now: bool = True, fmt: str = "parquet",
                           options: dict | None = None, table: str | None = MESSAGES,
                           copy_delay: str | None = COPY_DELAY):
    """Republish each English live message as it arrives, whole and unkeyed.

    ``sink="kafka"`` sends to a topic (``sink_options`` carry the servers and
    ``topic``); a file sink such as ``text`` writes one message per line
    under its ``path`` option. A restart resumes after the last batch.
    """
    records = drop_copies(stream_messages(spark, source, fmt, options, table=table), copy_delay)
    english = normalize.parse_live(records).where("is_post and msg.languageCode = 'en'")
    writer = (english.select(message_text()).writeStream.format(sink).options(**(sink_options or {}))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- counts and trends

def message_counts_job(length: str = WINDOW) -> WindowedJob:
    """Records per window of record time."""
    def extract(batch: DataFrame) -> DataFrame:
        return batch.select(*RECORD_KEY, "arrival_ts")

    def partial(records: DataFrame) -> DataFrame:
        return with_window(records, length).groupBy(*WINDOW_KEYS).agg(F.count(F.lit(1)).alias("n"))

    def finalize(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*WINDOW_KEYS).agg(F.sum("n").alias("n"))

    return WindowedJob("message_counts", extract, partial, finalize)


def _raw_tags(batch: DataFrame) -> DataFrame:
    tagged = batch.select(*RECORD_KEY, "arrival_ts", regex_hashtags("value").alias("hashtags"))
    return tagged.where(F.size("hashtags") > 0)


def _text_tags(batch: DataFrame) -> DataFrame:
    posts = normalize.parse_live(batch).where("is_post")
    tagged = posts.select(*RECORD_KEY, "arrival_ts", regex_hashtags(F.col("msg.text")).alias("hashtags"))
    return tagged.where(F.size("hashtags") > 0)


def _windowed_tags(tagged: DataFrame, length: str = WINDOW, slide: str | None = None) -> DataFrame:
    return with_window(tagged, length, slide).select(*WINDOW_KEYS, F.explode("hashtags").alias("hashtag"))


def trending_job(source: str = "value", length: str = WINDOW, slide: str | None = None,
                 messages: bool = False) -> WindowedJob:
    """Hashtag matches per window, every tag ranked by count then code point.

    ``source="value"`` scans the whole raw message (JSON field names, the
    nested retweet and profile text included); ``source="text"`` only the
    top-level text of records that yield posts.
    """
    extract = _raw_tags if source == "value" else _text_tags

    def partial(tagged: DataFrame) -> DataFrame:
        return (_windowed_tags(tagged, length, slide).groupBy(*WINDOW_KEYS, "hashtag")
                .agg(F.count(F.lit(1)).alias("n")))

    def finalize(parts: DataFrame) -> DataFrame:
        counts = parts.groupBy(*WINDOW_KEYS, "hashtag").agg(F.sum("n").alias("n"))
        ranked = rankings.rank_within(counts, ["window_id"], "n", "hashtag")
        if messages:
            ranked = ranked.withColumn("message", trend_message(F.col("hashtag"), F.col("n")))
        return ranked

    return WindowedJob("trending", extract, partial, finalize, final_per_window=messages)


TRENDING_SCHEMA = "window_start timestamp, window_end timestamp, rank int, hashtag string, n bigint"


def _run(spark: SparkSession, data_dir: str, job: WindowedJob) -> str:
    folder = work_path(spark, job.name)
    job.run(spark, data_dir, folder)
    return folder


def stream_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 15-second window of record time."""
    folder = _run(spark, data_dir, message_counts_job())
    return _final_or_empty(spark, folder, "window_start timestamp, window_end timestamp, n bigint") \
        .select("window_start", "window_end", "n")


def stream_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag of the raw messages of each 15-second window, ranked."""
    folder = _run(spark, data_dir, trending_job("value"))
    return _final_or_empty(spark, folder, TRENDING_SCHEMA).select("window_start", "window_end", "rank",
                                                                  "hashtag", "n")


def stream_trending_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of the parsed post text of each 15-second window, ranked."""
    folder = _run(spark, data_dir, trending_job("text"))
    return _final_or_empty(spark, folder, TRENDING_SCHEMA).select("window_start", "window_end", "rank",
                                                                  "hashtag", "n")


def trending_last_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of the last 60 seconds, refreshed every 15 seconds, ranked."""
    folder = _run(spark, data_dir, trending_job("value", "60 seconds", "15 seconds"))
    return _final_or_empty(spark, folder, TRENDING_SCHEMA).select("window_start", "window_end", "rank",
                                                                  "hashtag", "n")


def trend_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display lines ``' #tag (n)'`` per window in rank order, one folder per window."""
    folder = _run(spark, data_dir, trending_job("value", messages=True))
    return _final_or_empty(spark, folder, "window_start timestamp, rank int, message string") \
        .select("window_start", "rank", "message")


# ---------------------------------------------------------------- sentiment per window

def live_sentiment_job(model: SentimentModel, length: str = WINDOW) -> WindowedJob:
    """Sentiment labels of English live posts per window."""
    def extract(batch: DataFrame) -> DataFrame:
        posts = normalize.filter_language(normalize.live_posts(batch))
        return posts.select(*RECORD_KEY, "arrival_ts", "text")

    def partial(posts: DataFrame) -> DataFrame:
        keyed = with_window(posts, length).withColumn("_rec", F.struct(*RECORD_KEY))
        scored = score_sentiment(keyed, model, id_col="_rec", keep=WINDOW_KEYS)
        return scored.groupBy(*WINDOW_KEYS, "label").agg(F.count(F.lit(1)).alias("n"))

    def finalize(parts: DataFrame) -> DataFrame:
        counts = parts.groupBy(*WINDOW_KEYS, "label").agg(F.sum("n").alias("n"))
        total = F.sum("n").over(Window.partitionBy("window_id"))
        return counts.withColumn("share", F.col("n") / total)

    return WindowedJob("live_sentiment", extract, partial, finalize)


def live_sentiment_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment shares of English live posts in each 15-second window."""
    folder = _run(spark, data_dir, live_sentiment_job(sentiment_model(spark, data_dir)))
    return _final_or_empty(spark, folder, "window_start timestamp, label string, n bigint, share double") \
        .select("window_start", "label", "n", "share")


# ---------------------------------------------------------------- sketches per window

# Frequent-items sketch size: its count error is at most 3.5 / size of the
# window's matches, here under 0.05 %.
TOP_K_SKETCH_ITEMS = 8192


def approx_trending_job(min_share: float = 0.01, max_share_unlisted: float = 0.005,
                        sketch_items: int = TOP_K_SKETCH_ITEMS) -> WindowedJob:
    """Heavy-hitter hashtags per window from mergeable frequent-items sketches.

    Each micro-batch adds one sketch and one match count per window; the
    final rows merge a window's sketches. A tag is listed when its estimate
    reaches the midpoint of ``max_share_unlisted`` and ``min_share`` of the
    window's matches: with the sketch error far below half that gap, every
    tag at ``min_share`` is listed and none under ``max_share_unlisted``.
    """
    threshold = (min_share + max_share_unlisted) / 2
    k = int(1 / threshold) + 1

    def partial(tagged: DataFrame) -> DataFrame:
        return _windowed_tags(tagged).groupBy(*WINDOW_KEYS).agg(
            F.call_function("approx_top_k_accumulate", F.col("hashtag"), F.lit(sketch_items)).alias("sketch"),
            F.count(F.lit(1)).alias("m"))

    def finalize(parts: DataFrame) -> DataFrame:
        merged = parts.groupBy(*WINDOW_KEYS).agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(sketch_items)).alias("sketch"),
            F.sum("m").alias("m"))
        top = merged.select(*WINDOW_KEYS, "m", F.explode(
            F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))).alias("e"))
        listed = (top.select(*WINDOW_KEYS, "m", F.col("e.item").alias("hashtag"),
                             F.col("e.count").cast("long").alias("n_est"))
                  .where(F.col("n_est") >= F.col("m") * F.lit(threshold)))
        return rankings.rank_within(listed, ["window_id"], "n_est", "hashtag")

    return WindowedJob("approx_trending", _raw_tags, partial, finalize)


def approx_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate heavy-hitter hashtags of each 15-second window."""
    folder = _run(spark, data_dir, approx_trending_job())
    return _final_or_empty(spark, folder, "window_start timestamp, rank int, hashtag string, n_est bigint") \
        .select("window_start", "rank", "hashtag", "n_est")


# Theta sketch size (log2 of nominal entries): exact up to 16384 distinct
# tags per window, about 0.8 % relative standard error above.
THETA_LG_ENTRIES = 14


def approx_distinct_job(lg_entries: int = THETA_LG_ENTRIES) -> WindowedJob:
    """Distinct hashtags per window from mergeable theta sketches."""
    def partial(tagged: DataFrame) -> DataFrame:
        return _windowed_tags(tagged).groupBy(*WINDOW_KEYS).agg(F.theta_sketch_agg("hashtag", lg_entries).alias("sketch"))

    def finalize(parts: DataFrame) -> DataFrame:
        merged = parts.groupBy(*WINDOW_KEYS).agg(F.theta_union_agg("sketch", lg_entries).alias("sketch"))
        return merged.select(*WINDOW_KEYS, F.theta_sketch_estimate("sketch").cast("long").alias("distinct_est"))

    return WindowedJob("approx_distinct", _raw_tags, partial, finalize)


def approx_distinct_hashtags_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct hashtags in each 15-second window."""
    folder = _run(spark, data_dir, approx_distinct_job())
    return _final_or_empty(spark, folder, "window_start timestamp, distinct_est bigint") \
        .select("window_start", "distinct_est")


# ---------------------------------------------------------------- per-trigger and watermarked

def trending_per_trigger_stream(spark: SparkSession, source: str, folder: str,
                                processing_time: str | None = "15 seconds", available_now: bool = False,
                                fmt: str = "parquet", options: dict | None = None, table: str | None = MESSAGES):
    """Rank the hashtags of whatever each micro-batch receives, with no state.

    This is the original live job: a processing-time trigger every 15
    seconds, matches of the raw value counted per batch and all of them
    ranked. Each batch's ranking replaces the folder ``batch_id=...``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tags = distinct_records(batch).select(F.explode(regex_hashtags("value")).alias("hashtag"))
        counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
        ranked = rankings.global_rank(counts, [F.col("n").desc(), F.col("hashtag").asc()])
        sinks.overwrite_partitions(ranked.withColumn("batch_id", F.lit(batch_id).cast("long")),
                                   f"{folder}/final", "batch_id")

    ensure_checkpoint_dir(spark)
    writer = (stream_messages(spark, source, fmt, options, table=table).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_trending_per_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag ranking of each micro-batch of the topic (consumed once, here in one go)."""
    folder = work_path(spark, "trending_per_trigger")
    trending_per_trigger_stream(spark, data_dir, folder, available_now=True)
    return _final_or_empty(spark, folder, "batch_id bigint, rank int, hashtag string, n bigint") \
        .select("batch_id", "rank", "hashtag", "n")


def trending_watermarked_stream(spark: SparkSession, source: str, folder: str, lateness: str = "2 minutes",
                                length: str = WINDOW, available_now: bool = True, fmt: str = "parquet",
                                options: dict | None = None, table: str | None = MESSAGES):
    """Rank hashtags per window in append mode, each window emitted once.

    The watermark trails the largest record time by ``lateness``; a window
    is emitted when the watermark passes its end, and records older than
    the watermark are dropped. State (de-duplication keys and open window
    counts) is bounded by the watermark. The watermark is set before the
    explode so messages without tags still advance it.

    With ``available_now`` the windows still open when the topic ends are
    written too, from the counts the query holds. A later run on the same
    folder goes on counting them and replaces them once they close.
    """
    stream = (stream_messages(spark, source, fmt, options, table=table)
              .withWatermark("arrival_ts", lateness)
              .dropDuplicatesWithinWatermark(RECORD_KEY))
    tags = stream.select("arrival_ts", F.explode(regex_hashtags("value")).alias("hashtag"))
    counts = (tags.groupBy(F.window("arrival_ts", length).alias("w"), "hashtag")
              .agg(F.count(F.lit(1)).alias("n")))

    def write_windows(batch: DataFrame, _batch_id: int | None = None) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            F.unix_seconds(F.col("w.start")).alias("window_id"), "hashtag", "n")
        ranked = rankings.rank_within(rows, ["window_id"], "n", "hashtag")
        sinks.overwrite_partitions(ranked, f"{folder}/final", "window_id")

    writer = (counts.writeStream.outputMode("append").foreachBatch(write_windows)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=length)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        write_windows(_open_windows(spark, f"{folder}/checkpoint"))
    return query


def _open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts (w, hashtag, n) of the windows a stopped query has not emitted yet."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.where("operatorName = 'stateStoreSave'").select("operatorId").first()
    if counting is None:
        return spark.createDataFrame([], "w struct<start: timestamp, end: timestamp>, hashtag string, n bigint")
    state = spark.read.format("statestore").option("operatorId", counting["operatorId"]).load(checkpoint)
    window, _ = state.schema["key"].dataType.names
    return state.select(F.col("key")[window].alias("w"), F.col("key.hashtag"), F.col("value.count").alias("n"))


def stream_trending_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of each 15-second window, ranked, without records over two minutes late."""
    folder = work_path(spark, "trending_watermarked")
    trending_watermarked_stream(spark, data_dir, folder)
    return _final_or_empty(spark, folder, TRENDING_SCHEMA).select("window_start", "window_end", "rank",
                                                                  "hashtag", "n")


# ---------------------------------------------------------------- continuous ingest

def ingest_batch(batch: DataFrame, stored: DataFrame, target: str) -> None:
    """Store each new English post of one micro-batch once.

    Within the batch the first record per id by (arrival time, partition,
    offset) wins; ids in the stored collection or already appended to
    ``target`` are skipped, which also makes a replayed batch a no-op. A
    stored document is never changed: if a record with an earlier time is
    delivered in a later batch, the document stored first stays.
    """
    spark = batch.sparkSession
    posts = normalize.filter_language(normalize.live_posts(distinct_records(batch)))
    firsts = dedup.first_per_key(posts, "id", [F.col("arrival_ts"), F.col("msg_partition"), F.col("msg_offset")])
    docs = normalize.to_documents(firsts.withColumn("lang", F.lit("en"))).persist()
    try:
        appended = sinks.read_documents_or_empty(spark, target)
        known = dedup.ids_in_range_of(sinks.ids_of(stored).unionByName(sinks.ids_of(appended)), docs)
        sinks.append_documents(dedup.new_documents(docs, known), target)
    finally:
        docs.unpersist()


def live_ingest_stream(spark: SparkSession, source: str, stored: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True, fmt: str = "parquet", options: dict | None = None,
                       table: str | None = MESSAGES):
    """Continuously append new English posts of the topic to the collection ``target``."""
    writer = (stream_messages(spark, source, fmt, options, table=table).writeStream
              .foreachBatch(lambda b, _i: ingest_batch(b, stored, target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=WINDOW)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents a continuous ingest of the topic appends to the current collection."""
    folder = work_path(spark, "live_ingest")
    live_ingest_stream(spark, data_dir, read_posts(spark, data_dir, CURRENT), f"{folder}/collection",
                       f"{folder}/checkpoint")
    return sinks.read_documents_or_empty(spark, f"{folder}/collection").select(*DOCUMENT_SCHEMA.fieldNames())


# ---------------------------------------------------------------- statements of the results

# Distinct records and their 15-second windows, in DuckDB SQL.
WINDOWED_RECORDS_SQL = """
recs AS (SELECT DISTINCT * FROM post_messages),
windowed AS (
  SELECT *, time_bucket(INTERVAL '15 seconds', arrival_ts) AS window_start FROM recs
)"""

STREAM_MESSAGE_COUNTS_SQL = "WITH " + WINDOWED_RECORDS_SQL + """
SELECT window_start, window_start + INTERVAL '15 seconds' AS window_end, count(*) AS n
FROM windowed GROUP BY window_start
"""

RAW_TAGS_SQL = """,
tags AS (SELECT window_start, unnest(regexp_extract_all(value, '#[A-Za-z0-9_]+')) AS hashtag FROM windowed),
counts AS (SELECT window_start, hashtag, count(*) AS n FROM tags GROUP BY window_start, hashtag)"""

RANKED_TAGS_SQL = """
SELECT window_start, window_start + INTERVAL '15 seconds' AS window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag) AS INTEGER) AS rank,
       hashtag, n
FROM counts
"""

STREAM_TRENDING_SQL = "WITH " + WINDOWED_RECORDS_SQL + RAW_TAGS_SQL + RANKED_TAGS_SQL

TREND_MESSAGES_SQL = "WITH " + WINDOWED_RECORDS_SQL + RAW_TAGS_SQL + """
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag) AS INTEGER) AS rank,
       ' ' || hashtag || ' (' || CAST(n AS VARCHAR) || ')' AS message
FROM counts
"""

STREAM_TRENDING_TEXT_SQL = "WITH " + WINDOWED_RECORDS_SQL + """,
parsed AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j
  FROM windowed
),
live AS (
  SELECT window_start, json_extract_string(j, '$.text') AS text FROM parsed
  WHERE json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.user') = 'OBJECT'
),
tags AS (SELECT window_start, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS hashtag FROM live),
counts AS (SELECT window_start, hashtag, count(*) AS n FROM tags GROUP BY window_start, hashtag)
""" + RANKED_TAGS_SQL

TRENDING_LAST_MINUTE_SQL = """
WITH recs AS (SELECT DISTINCT * FROM post_messages),
windowed AS (
  SELECT r.*, time_bucket(INTERVAL '15 seconds', arrival_ts) - to_seconds(15 * k) AS window_start
  FROM recs r, (SELECT unnest(range(0, 4)) AS k)
),
tags AS (SELECT window_start, unnest(regexp_extract_all(value, '#[A-Za-z0-9_]+')) AS hashtag FROM windowed),
counts AS (SELECT window_start, hashtag, count(*) AS n FROM tags GROUP BY window_start, hashtag)
SELECT window_start, window_start + INTERVAL '60 seconds' AS window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag) AS INTEGER) AS rank,
       hashtag, n
FROM counts
"""

READ_MESSAGES_SQL = """
SELECT DISTINCT msg_partition, msg_offset, arrival_ts, value FROM post_messages
"""
