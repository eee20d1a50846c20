"""Properties over the sf0.01 tables: shares sum to one, loads are idempotent,
and results do not depend on how the input is partitioned."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlens.operators import dedup
from postlens.plans import ingest, posts, sentiment
from postlens.sources.archive import read_archive_lines
from postlens.sources.tables import ARCHIVE, CURRENT, read_posts


def _rows(df):
    return Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


@pytest.mark.parametrize("job,group", [
    (sentiment.sentiment_share_by_hashtag, ["hashtag"]),
    (sentiment.location_share_by_hashtag, ["hashtag"]),
    (sentiment.sentiment_by_location, ["location"]),
    (sentiment.compare_trends_by_hashtag, ["hashtag", "period"]),
    (sentiment.hourly_sentiment_archive, ["hour"]),
    (sentiment.hashtag_sentiment_by_location, ["location"]),
], ids=lambda x: getattr(x, "__name__", None))
def test_shares_sum_to_one(spark, sf_dir, job, group):
    sums = defaultdict(float)
    for r in job(spark, sf_dir).collect():
        sums[tuple(r[g] for g in group)] += r["share"]
    assert sums and all(abs(s - 1.0) < 1e-9 for s in sums.values())


def test_append_is_idempotent(spark, sf_dir):
    existing = read_posts(spark, sf_dir, CURRENT)
    candidates = ingest.first_english_documents(ingest.read_messages(spark, sf_dir))
    once = dedup.merge_absent(existing, candidates)
    twice = dedup.merge_absent(once, candidates)
    assert _rows(once) == _rows(twice)
    assert once.select("_id").distinct().count() == once.count()


def test_archive_load_twice_adds_nothing(spark, sf_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="postlens-load-"), "archive")
    lines = read_archive_lines(spark, sf_dir)
    stored = read_posts(spark, sf_dir, ARCHIVE)
    first = ingest.load_archive(spark, lines, stored, target).count()
    second = ingest.load_archive(spark, lines, stored, target).count()
    loaded = spark.read.parquet(target)
    assert first > 0 and second == 0
    assert loaded.count() == first == loaded.select("_id").distinct().count()


@pytest.mark.parametrize("job", [
    posts.top_mentioned, posts.hashtag_pairs, posts.top_retweeted_by_hashtag, sentiment.hashtag_report,
    ingest.duplicate_posts, ingest.live_duplicate_rate_per_window,
], ids=lambda f: f.__name__)
def test_partitioning_changes_nothing(spark, sf_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, sf_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(job(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and sum(one.values()) > 0


def test_first_write_wins_ignores_row_order(spark, sf_dir):
    docs = ingest.first_english_documents(ingest.read_messages(spark, sf_dir))
    shuffled = ingest.first_english_documents(
        ingest.read_messages(spark, sf_dir).repartition(7, F.rand(seed=3)))
    assert _rows(docs) == _rows(shuffled)
