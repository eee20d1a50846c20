from datetime import datetime

import pytest

from postlens.plans import ingest
from postlens.schemas import MESSAGE_SCHEMA
from postlens.streaming import jobs
from tests.oracle import assert_same, duck

CASES = [
    ("read_messages", jobs.read_messages, jobs.READ_MESSAGES_SQL),
    ("stream_message_counts", jobs.stream_message_counts, jobs.STREAM_MESSAGE_COUNTS_SQL),
    ("stream_trending", jobs.stream_trending, jobs.STREAM_TRENDING_SQL),
    ("stream_trending_text", jobs.stream_trending_text, jobs.STREAM_TRENDING_TEXT_SQL),
    ("trending_last_minute", jobs.trending_last_minute, jobs.TRENDING_LAST_MINUTE_SQL),
    ("trend_messages", jobs.trend_messages, jobs.TREND_MESSAGES_SQL),
    ("live_ingest", jobs.live_ingest, ingest.LIVE_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def topic(spark, folder, values):
    """A topic table in three files, from made-up messages a minute apart."""
    rows = [(i, 0, datetime(2020, 1, 1, 12, i), v) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "msg_offset long, msg_partition int, arrival_ts timestamp, value string")
    records.select([f.name for f in MESSAGE_SCHEMA]).repartition(3).write.parquet(f"{folder}/post_messages.parquet")
    return folder


def test_topic_table_in_several_files(spark, tmp_out):
    folder = topic(spark, tmp_out, ["#one #two", "#one #one", "none", "#two"])
    found = sorted((r.window_start.minute, r["rank"], r.hashtag, r.n) for r in jobs.stream_trending_watermarked(spark, folder).collect())
    assert found == [(0, 1, "#one", 1), (0, 2, "#two", 1), (1, 1, "#one", 2), (3, 1, "#two", 1)]
    assert jobs.stream_message_counts(spark, folder).count() == 4


def test_watermarked_trends_of_a_topic_without_tags(spark, tmp_out):
    assert jobs.stream_trending_watermarked(spark, topic(spark, tmp_out, ["none"])).collect() == []
