"""The live feed as a whole, and its recovery from a stop after any step."""

import datetime
import glob
import json
import os

import pytest

from postlens.schemas import MESSAGE_SCHEMA
from postlens.sources.messages import read_messages
from postlens.sources.tables import CURRENT, read_posts
from postlens.streaming import live_feed
from postlens.streaming.live_feed import LiveFeed
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, sf_dir, data):
    folder = os.path.join(os.path.dirname(sf_dir), data)
    assert_same(live_feed.run_live_feed(spark, folder), duck(folder), live_feed.RUN_LIVE_FEED_SQL)


def outputs(spark, feed):
    return {"tally": spark_rows(feed.tally(spark)), "documents": spark_rows(feed.documents(spark)),
            "published": spark_rows(spark.read.text(f"{feed.folder}/published")),
            "trends": spark_rows(spark.read.parquet(f"{feed.folder}/trends"))}


def test_a_feed_that_stops_at_every_step_loses_and_repeats_nothing(spark, small_dir, tmp_path, monkeypatch):
    records = read_messages(spark, small_dir).orderBy("msg_offset").limit(300).toPandas()
    for i in range(3):  # the files share a few records
        part = records[max(0, i * 100 - 5):(i + 1) * 100]
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/topic/{i}")

    def run(feed):
        feed.run(spark, f"{tmp_path}/topic/*", table=None, max_files_per_trigger=1)

    stored = read_posts(spark, small_dir, CURRENT)
    whole, broken = LiveFeed(f"{tmp_path}/whole", stored), LiveFeed(f"{tmp_path}/broken", stored)
    run(whole)
    for step in ("publish", "store", "rank", "count"):
        done = getattr(LiveFeed, step)
        for after in (False, True):
            def stop(self, rows, batch_id, done=done, after=after):
                if after or batch_id != 1:
                    done(self, rows, batch_id)
                if batch_id == 1:
                    raise RuntimeError("stopped for the test")

            with monkeypatch.context() as patched:
                patched.setattr(LiveFeed, step, stop)
                with pytest.raises(Exception, match="stopped for the test"):
                    run(broken)
    run(broken)
    assert outputs(spark, broken) == outputs(spark, whole)
    # the messages of a window are written in rank order
    for file in glob.glob(f"{whole.folder}/trends/span=*/*.parquet"):
        rows = [(r.window_start, r.rank) for r in spark.read.parquet(file).collect()]
        assert rows == sorted(rows)


def test_each_batch_is_read_once_and_odd_records_keep_their_fate(spark, small_dir, tmp_path):
    # the messages are made up for the test
    def record(offset, value, partition=0):
        return partition, offset, datetime.datetime(2020, 1, 1, 0, 0, offset or 0), value

    def post(i, tags, lang="en"):
        return json.dumps({"id": i, "text": tags, "languageCode": lang, "user": {"id": 1}})

    first = [record(1, post(1, "#a #a #b")), record(1, post(1, "#a #a #b")), record(2, post(1, "#b")), record(3, None),
             record(4, post(2, "#c", "it")), record(None, post(3, "")), record(5, "{}", None)]
    second = [first[0], first[5], record(6, post(1, "#b")), record(7, post(4, "#b"))]
    feed = LiveFeed(f"{tmp_path}/feed", read_posts(spark, small_dir, CURRENT))
    for batch_id, (rows, tally) in enumerate([(first, (6, 3, 2, 2, " #a (2)")), (second, (9, 6, 3, 2, " #b (4)"))]):
        read = spark.sparkContext.accumulator(0)

        def counted(batches, read=read):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        feed.take(spark.createDataFrame(rows, "msg_partition int, msg_offset long, arrival_ts timestamp, value string")
                  .mapInArrow(counted, "msg_partition int, msg_offset long, arrival_ts timestamp, value string"), batch_id)
        assert read.value == len(rows)
        assert [tuple(r)[1:] for r in feed.tally(spark).collect()] == [tally]
