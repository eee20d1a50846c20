"""Windowed aggregates over the live topic that count every record, however late.

Each micro-batch is cut to the columns the job needs, and copies of a
record (same partition and offset) are dropped: within the batch by a hash
distinct, across batches by the record keys filed under
``keys/span=.../batch_id=...``. Copies share their record time, so only
the keys of the five-minute spans a batch touches are read, and no state grows with the
life of the query. The batch is then reduced to *partial* aggregates per
window (counts, or mergeable sketches), written
under ``parts/span=.../batch_id=...`` with dynamic partition overwrite,
so a replayed batch replaces its own output instead of adding to it. The spans
the batch touched are then re-finalised from their own parts and written to
``final/span=...`` (or ``final/window_id=...`` for jobs whose output is
read a window at a time), again replacing only those folders.

Filing the parts by span rather than by window keeps a backfill batch, which
touches thousands of 15-second windows, from committing a folder for each;
the rows are still spread over tasks by window, so a busy span is written by
many tasks.

Every record counts whatever its delay, so after the stream has consumed
the topic the final table equals a batch run over it. Restarting on the
same checkpoint resumes after the last committed batch and emits no window
twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.messages import COPY_DELAY, RECORD_KEY, drop_copies, stream_messages
from postlens.sources.sinks import path_exists
from postlens.sources.tables import MESSAGES

WINDOW = "15 seconds"

# Keys, parts and final rows are filed by the five minutes (epoch seconds) their window starts in.
# A batch re-reads the spans it touches, so this bounds its work however long the stream has run.
SPAN_SECONDS = 300

KEY_SCHEMA = "msg_partition int, msg_offset bigint, span bigint, batch_id bigint"


def span_id(window_id) -> F.Column:
    """Start of the span holding a window start given in epoch seconds."""
    c = F.col(window_id) if isinstance(window_id, str) else window_id
    return c - F.pmod(c, F.lit(SPAN_SECONDS))


def with_window(df: DataFrame, length: str = WINDOW, slide: str | None = None,
                time_col: str = "arrival_ts") -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``window_id`` (epoch seconds).

    Windows are ``[start, start + length)`` aligned to the epoch; with a
    ``slide`` each record falls into ``length / slide`` windows.
    """
    w = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    return (df.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .withColumn("window_id", F.unix_seconds(F.col("_w.start")))
            .drop("_w"))


def record_span() -> F.Column:
    return span_id(F.unix_seconds("arrival_ts"))


def spans_of(rows: DataFrame) -> list[int]:
    return [r["span"] for r in rows.select("span").distinct().collect()]


def file_by_span(rows: DataFrame, folder: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("span", "batch_id").parquet(folder))


def read_spans(spark: SparkSession, folder: str, spans: list[int], schema) -> DataFrame:
    """Rows filed under some spans; folders of other spans are not even listed."""
    paths = [p for p in (f"{folder}/span={h}" for h in spans) if path_exists(spark, p)]
    if not paths:  # the limit lets Spark leave the empty side of a join or union out of the plan
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)


def unseen_records(rows: DataFrame, keys: str, batch_id: int) -> DataFrame:
    """Rows whose record no earlier batch has filed; the rows are read several times, so cache them.

    Most batches bring no record again. That is found from the keys alone,
    and the rows are then returned as they are.
    """
    spans = spans_of(rows.select(record_span().alias("span")))
    seen = read_spans(rows.sparkSession, keys, spans, KEY_SCHEMA).where(F.col("batch_id") < batch_id).select(*RECORD_KEY)
    if rows.select(*RECORD_KEY).join(seen, RECORD_KEY, "left_semi").isEmpty():
        return rows
    return rows.join(seen, RECORD_KEY, "left_anti")


@dataclass
class WindowedJob:
    """A windowed aggregate kept up to date by a streaming query.

    ``extract`` cuts raw records to the record key, ``arrival_ts`` and what
    the job counts, at most one row per record; ``partial`` turns such rows,
    free of copies, into partial rows keyed by ``window_id`` (plus any other
    keys); ``finalize`` merges all partial rows of some windows into their
    final rows, keeping ``window_id``.
    """

    name: str
    extract: Callable[[DataFrame], DataFrame]
    partial: Callable[[DataFrame], DataFrame]
    finalize: Callable[[DataFrame], DataFrame]
    final_per_window: bool = False

    def run(self, spark: SparkSession, source: str, folder: str, fmt: str = "parquet",
            options: dict | None = None, available_now: bool = True,
            processing_time: str | None = None, max_files_per_trigger: int | None = None,
            table: str | None = MESSAGES, copy_delay: str | None = COPY_DELAY):
        """Start the stream; with ``available_now`` wait until the topic is consumed.

        ``table`` names the record files of one table inside ``source``;
        ``None`` reads every file there. With a ``copy_delay`` records that
        far behind the newest one are dropped as late.
        """
        parts, final, keys = f"{folder}/parts", f"{folder}/final", f"{folder}/keys"
        stream = stream_messages(spark, source, fmt, options, table=table,
                                 max_files_per_trigger=max_files_per_trigger)
        if copy_delay:
            stream = drop_copies(stream, copy_delay)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            rows = self.extract(batch).where("arrival_ts is not null").distinct().persist()
            fresh = unseen_records(rows, keys, batch_id)
            partial = (self.partial(fresh).withColumn("span", span_id("window_id"))
                       .withColumn("batch_id", F.lit(batch_id)).persist())
            try:
                touched = spans_of(partial)
                if not touched:
                    return
                file_by_span(partial.repartition("window_id"), parts)
                file_by_span(fresh.select(*RECORD_KEY, record_span().alias("span"),
                                           F.lit(batch_id).alias("batch_id")), keys)
            finally:
                partial.unpersist()
                rows.unpersist()
            merged = self.finalize(read_spans(spark, parts, touched, partial.schema))
            folder_key = "window_id" if self.final_per_window else "span"
            if not self.final_per_window:
                merged = merged.withColumn("span", span_id("window_id"))
            (merged.repartition("window_id").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(folder_key).parquet(final))

        writer = (stream.writeStream.foreachBatch(write_batch)
                  .option("checkpointLocation", f"{folder}/checkpoint")
                  .queryName(f"{self.name}_{abs(hash(folder)) % 10**8}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query


def read_final(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """The finalised windows of a job folder; one that may hold none needs the schema."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/final")
