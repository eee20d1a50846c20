"""The whole live feed as one stream: publish, store and rank messages as they arrive.

Each micro-batch feeds three outputs: English messages go to a topic, posts
not yet stored go to the current collection, and hashtags are ranked per
window for a trend topic. Beside them it keeps a tally per window.

The outputs recover together. Spark repeats a batch that did not finish, with
the same number and records. Every output files what it gets under that
number, so a repetition replaces its rows, and what a batch counts as new is
judged by earlier batches only, so the repetition finds the same. A ledger
notes each output that has a batch; a connector, which can't replace what it
has sent, is then not given the batch again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from postlens.functions.formatting import trend_message
from postlens.functions.text import regex_hashtags
from postlens.operators import dedup, normalize, rankings
from postlens.schemas import DOCUMENT_SCHEMA
from postlens.session import work_path
from postlens.sources import sinks
from postlens.sources.messages import RECORD_KEY, message_text, stream_messages
from postlens.sources.sinks import ids_of, make_folder, path_exists
from postlens.sources.tables import CURRENT, MESSAGES, read_posts
from postlens.streaming.windowed import (
    WINDOW,
    file_by_span,
    read_spans,
    record_span,
    span_id,
    spans_of,
    unseen_records,
    with_window,
)

COUNTS = ["received", "published", "stored"]
TALLY_SCHEMA = "window_id long, window_start timestamp, received long, published long, stored long, span long, batch_id long"
TAGS_SCHEMA = "window_id long, window_start timestamp, hashtag string, n long, span long, batch_id long"
FILED_DOCUMENT = StructType([StructField("window_id", LongType()), StructField("window_start", TimestampType()),
                             *DOCUMENT_SCHEMA.fields, StructField("batch_id", LongType())])

RUN_LIVE_FEED_SQL = """
WITH recs AS (
  SELECT DISTINCT *, time_bucket(INTERVAL '15 seconds', arrival_ts) AS window_start FROM post_messages
),
parsed AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS j FROM recs
),
english AS (
  SELECT *, CAST(json_extract(j, '$.id') AS BIGINT) AS id FROM parsed
  WHERE json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.user') = 'OBJECT'
    AND json_extract_string(j, '$.languageCode') = 'en'
),
firsts AS (
  SELECT * FROM english WHERE id NOT IN (SELECT _id FROM posts_current WHERE _id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, msg_partition, msg_offset) = 1
),
tags AS (
  SELECT window_start, hashtag, count(*) AS n
  FROM (SELECT window_start, unnest(regexp_extract_all(value, '#[A-Za-z0-9_]+')) AS hashtag FROM english)
  GROUP BY window_start, hashtag
),
top AS (
  SELECT window_start, count(*) OVER (PARTITION BY window_start) AS trends, ' ' || hashtag || ' (' || n || ')' AS top_message
  FROM tags QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag) = 1
)
SELECT r.window_start, r.received, coalesce(p.n, 0) AS published, coalesce(s.n, 0) AS stored,
       coalesce(t.trends, 0) AS trends, t.top_message
FROM (SELECT window_start, count(*) AS received FROM recs GROUP BY 1) r
LEFT JOIN (SELECT window_start, count(*) AS n FROM english GROUP BY 1) p USING (window_start)
LEFT JOIN (SELECT window_start, count(*) AS n FROM firsts GROUP BY 1) s USING (window_start)
LEFT JOIN top t USING (window_start)
"""


@dataclass
class Output:
    """Where one output of the feed goes: its own folder, or a connector.

    With a connector such as ``fmt="kafka"`` or ``"mongodb"``, ``options``
    name the servers and the topic or collection. If the feed stops after a
    connector took a batch but before the ledger noted it, the batch is sent
    again: a document store replaces documents by ``_id``, and messages to a
    topic carry the batch number as a header for their readers.
    """

    fmt: str | None = None
    options: dict = field(default_factory=dict)


@dataclass
class LiveFeed:
    """A live feed and the folder that holds its outputs, ledger and checkpoint.

    In ``folder`` are ``published`` (one message per line), ``documents``,
    ``trends`` (window_start, rank, value: one message per window and
    hashtag, in rank order), and ``tally`` and ``tags`` (counts per window
    and batch). Late records change the messages of their window in place;
    a connector gets the window's messages again.
    """

    folder: str
    stored: DataFrame
    publish_to: Output = field(default_factory=Output)
    store_in: Output = field(default_factory=Output)
    trends_to: Output = field(default_factory=Output)

    def _once(self, name: str, batch_id: int, write) -> None:
        mark = f"{self.folder}/ledger/{name}/{batch_id}"
        if not path_exists(self.stored.sparkSession, mark):
            write()
            make_folder(self.stored.sparkSession, mark)

    def _send(self, rows: DataFrame, output: Output, batch_id: int) -> None:
        if output.fmt == "kafka":
            header = F.struct(F.lit("batch").alias("key"), F.lit(str(batch_id)).cast("binary").alias("value"))
            rows = rows.select("value", F.array(header).alias("headers"))
            output = Output("kafka", {"includeHeaders": "true"} | output.options)
        rows.write.format(output.fmt).mode("append").options(**output.options).save()

    def publish(self, english: DataFrame, batch_id: int) -> None:
        """Send each English message whole and unkeyed."""
        messages = english.select(message_text())
        if self.publish_to.fmt:
            self._send(messages, self.publish_to, batch_id)
        else:
            messages.write.mode("overwrite").text(f"{self.folder}/published/batch_id={batch_id}")

    def documents(self, spark: SparkSession) -> DataFrame:
        """All documents that the feed has stored."""
        return self._filed(spark, "documents", FILED_DOCUMENT).select(*DOCUMENT_SCHEMA.fieldNames())

    def _filed(self, spark: SparkSession, name: str, schema) -> DataFrame:
        path = f"{self.folder}/{name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema).limit(0)

    def store(self, english: DataFrame, batch_id: int) -> None:
        """File the batch's posts that are not stored yet, the first record of each id."""
        firsts = dedup.first_per_key(normalize.flat_live_posts(english.drop("value", "span")), "id",
                                     [F.col("arrival_ts"), *map(F.col, RECORD_KEY)])
        docs = normalize.to_documents(firsts, keep=["window_id", "window_start"])
        earlier = self._filed(docs.sparkSession, "documents", FILED_DOCUMENT).where(F.col("batch_id") < batch_id)
        # every id has a first record, so the records span the same ids as the documents made of them
        ids = english.select(F.col("msg.id").alias("_id"))
        known = dedup.ids_in_range_of(ids_of(self.stored).unionByName(ids_of(earlier)), ids)
        new = dedup.new_documents(docs, known)
        new.write.mode("overwrite").parquet(f"{self.folder}/documents/batch_id={batch_id}")

    def rank(self, english: DataFrame, batch_id: int) -> None:
        """Count the batch's hashtags and rank those of the windows it touches anew."""
        tags = english.select("window_id", "window_start", "span", F.explode(regex_hashtags("value")).alias("hashtag"))
        counts = (tags.groupBy("window_id", "window_start", "span", "hashtag").agg(F.count("*").alias("n"))
                  .withColumn("batch_id", F.lit(batch_id)).persist())
        try:
            earlier = read_spans(counts.sparkSession, f"{self.folder}/tags", spans_of(counts), TAGS_SCHEMA)
            file_by_span(counts.repartition("window_id"), f"{self.folder}/tags")
            merged = (earlier.where(F.col("batch_id") < batch_id).unionByName(counts)
                      .groupBy("span", "window_id", "window_start", "hashtag").agg(F.sum("n").alias("n")))
            if self.trends_to.fmt:  # only what has changed is sent
                merged = merged.join(counts.select("window_id").distinct(), "window_id", "left_semi")
            ranked = rankings.rank_within(merged, ["window_id"], "n", "hashtag")
            messages = (ranked.repartition("window_id").sortWithinPartitions("span", "window_id", "rank")
                        .select("span", "window_start", "rank", trend_message(F.col("hashtag"), F.col("n")).alias("value")))
            if self.trends_to.fmt:
                self._send(messages.select("value"), self.trends_to, batch_id)
            else:
                sinks.overwrite_partitions(messages, f"{self.folder}/trends", "span")
        finally:
            counts.unpersist()

    def count(self, records: DataFrame, batch_id: int) -> None:
        """File the batch's tally, and last of all the keys of its records."""
        spark = records.sparkSession
        path = f"{self.folder}/documents/batch_id={batch_id}"
        new = spark.read.schema(FILED_DOCUMENT).parquet(path).select(
            "window_id", "window_start", F.lit(0).alias("received"), F.lit(0).alias("published"), F.lit(1).alias("stored"))
        seen = records.select("window_id", "window_start", F.lit(1).alias("received"),
                              F.col("is_english").cast("int").alias("published"), F.lit(0).alias("stored"))
        tally = (seen.union(new).groupBy("window_id", "window_start").agg(*(F.sum(c).alias(c) for c in COUNTS))
                 .withColumn("span", span_id("window_id")).withColumn("batch_id", F.lit(batch_id)))
        file_by_span(tally, f"{self.folder}/tally")
        file_by_span(records.select(*RECORD_KEY, "span", F.lit(batch_id).alias("batch_id")), f"{self.folder}/keys")

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Feed one micro-batch to all outputs that don't have it yet."""
        parsed = normalize.parse_live(with_window(batch.distinct(), WINDOW).drop("window_end"))
        english = F.coalesce(F.col("is_post") & (F.col("msg.languageCode") == "en"), F.lit(False))
        received = parsed.withColumn("is_english", english).withColumn("span", record_span()).persist()
        records = unseen_records(received, f"{self.folder}/keys", batch_id)
        if records is not received:  # copies are taken out once, not again for each output
            records.persist()
        try:
            chosen = records.where("is_english").drop("is_english")
            self._once("published", batch_id, lambda: self.publish(chosen, batch_id))
            self._once("documents", batch_id, lambda: self.store(chosen, batch_id))
            if self.store_in.fmt:
                filed = batch.sparkSession.read.schema(FILED_DOCUMENT).parquet(f"{self.folder}/documents/batch_id={batch_id}")
                self._once("stored", batch_id, lambda: self._send(
                    filed.select(*DOCUMENT_SCHEMA.fieldNames()), self.store_in, batch_id))
            self._once("trends", batch_id, lambda: self.rank(chosen, batch_id))
            self._once("tally", batch_id, lambda: self.count(records, batch_id))
        finally:
            records.unpersist()
            received.unpersist()

    def run(self, spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
            table: str | None = MESSAGES, available_now: bool = True, max_files_per_trigger: int | None = None):
        """Start the feed at the earliest offset, or where it stopped; with ``available_now`` wait for its end."""
        stream = stream_messages(spark, source, fmt, options, table=table, max_files_per_trigger=max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.folder}/checkpoint")
        query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=WINDOW)).start()
        if available_now:
            query.awaitTermination()
        return query

    def tally(self, spark: SparkSession) -> DataFrame:
        """Per window: records received, published and stored, distinct hashtags, and the top trend message."""
        counts = self._filed(spark, "tally", TALLY_SCHEMA).groupBy("window_start").agg(*(F.sum(c).alias(c) for c in COUNTS))
        tags = (self._filed(spark, "tags", TAGS_SCHEMA).groupBy("window_start", "hashtag").agg(F.sum("n").alias("n"))
                .groupBy("window_start").agg(F.count("*").alias("trends"), F.min(F.struct((-F.col("n")).alias("less"), "hashtag")).alias("top")))
        return counts.join(tags, "window_start", "left").select(
            "window_start", *COUNTS, F.coalesce("trends", F.lit(0)).cast("long").alias("trends"),
            F.when(F.col("top").isNotNull(), trend_message(F.col("top.hashtag"), -F.col("top.less"))).alias("top_message"))


def run_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the whole topic to all outputs and tally it per 15-second window."""
    feed = LiveFeed(work_path(spark, "live_feed"), read_posts(spark, data_dir, CURRENT))
    feed.run(spark, data_dir)
    return feed.tally(spark)
