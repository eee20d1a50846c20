"""The live message topic: batch and streaming readers and the publisher.

In production the topic is Kafka (``format("kafka")``); the same jobs run
on a folder of Parquet or JSON record files with the same columns, which is
how they are tested. Either way a record is ``(msg_partition, msg_offset,
arrival_ts, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import MESSAGE_SCHEMA
from postlens.session import table_path
from postlens.sources.tables import MESSAGES

RECORD_KEY = ["msg_partition", "msg_offset"]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of the topic table, as stored (copies included)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, MESSAGES))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record key.

    Copies of one record are identical rows, so a whole-row distinct keeps
    exactly one per key. It plans as a hash aggregate with a map-side
    combine; de-duplicating on the key alone would have to pick the other
    columns with ``first()``, whose string buffers force a sort-based
    aggregate over the whole topic.
    """
    return messages.distinct()


# Default copy delay of the streams: None keeps every record key, so a
# record counts however late it arrives.
COPY_DELAY = None


def drop_copies(stream: DataFrame, delay: str | None = COPY_DELAY) -> DataFrame:
    """Drop repeated deliveries of a record (same partition and offset) from a stream.

    By default every record key stays in the de-duplication state for the
    life of the query, so a copy is recognised however late it comes and
    every record counts once. The state grows by one small key per record;
    sessions from ``build_session`` keep it in RocksDB on the executors'
    disks with incremental checkpoints, not on the heap.

    With a ``delay`` such as ``"1 hour"`` the state is bounded instead:
    copies of a record are identical rows sharing ``arrival_ts``, so keying
    on the record key plus that time lets Spark evict keys once the
    watermark (newest record time minus ``delay``) passes them. Records
    arriving more than ``delay`` behind the newest one are then dropped as
    late, so only use it where such lateness cannot occur or may be lost.
    """
    if delay is None:
        return stream.dropDuplicates(RECORD_KEY)
    return stream.withWatermark("arrival_ts", delay).dropDuplicates(RECORD_KEY + ["arrival_ts"])


def stream_messages(spark: SparkSession, source: str, fmt: str = "parquet",
                    options: dict | None = None, table: str | None = MESSAGES,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic as a streaming DataFrame, from the earliest offset.

    ``fmt="kafka"`` reads a real topic: ``options`` carry the bootstrap
    servers and ``subscribe``; the record value is cast to text and the
    Kafka timestamp becomes ``arrival_ts``. Any other format reads record
    files under the folder ``source``; ``table`` picks one table there,
    whether it is a single file or a folder of them. A stream started
    without a checkpoint begins at the earliest offset; with one it resumes
    where it stopped.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    # a pattern may match a file or a folder; as a plain path Spark streams folders only
    return reader.load(f"{source}/{{{table}.{fmt}}}" if table else source)


def message_text() -> F.Column:
    """A record's value on one line: raw line breaks are only white space in JSON, but split a text file's message."""
    return F.regexp_replace(F.col("value").cast("string"), r"[\r\n]+", " ").alias("value")


def publish_messages(records: DataFrame, target: str, fmt: str = "text",
                     options: dict | None = None, mode: str = "append") -> None:
    """Write each record's ``value`` as one unkeyed message.

    ``fmt="kafka"`` sends to a topic (``options`` carry the servers and
    ``topic``); no key column is written, so the messages are unkeyed.
    Otherwise the values are written as JSON lines under ``target``.
    """
    out = records.select(message_text())
    if fmt == "kafka":
        writer = out.write.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    out.write.mode(mode).text(target)
