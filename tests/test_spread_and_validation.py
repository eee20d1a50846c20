"""Spread of originals and hashtags against SQL, and what cross-validation may see."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postlens.plans import sentiment, spread
from postlens.plans.common import stored_posts
from postlens.sources.tables import CLASSES, read_table
from tests.oracle import assert_same, duck

JOBS = {"viral_originals": (spread.viral_originals, spread.VIRAL_ORIGINALS_SQL),
        "pushed_hashtags": (spread.pushed_hashtags, spread.PUSHED_HASHTAGS_SQL)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf_dir, name, data):
    folder = os.path.join(os.path.dirname(sf_dir), data)
    job, sql = JOBS[name]
    assert_same(job(spark, folder), duck(folder), sql)


def test_retweets_of_one_original(spark):
    def message(post, user, original, **seen):
        return f'{{"id": {post}, "user": {user}, "retweetedStatus": {{"id": {original}{"".join(f", {chr(34)}{k}{chr(34)}: {v}" for k, v in seen.items())}}}}}'

    # made-up messages: a repeated post id, an account seen twice, one without an id, and an original without counts
    values = [message(1, '{"id": 5, "followersCount": 10}', 100, retweetCount=3), message(1, '{"id": 6}', 100, retweetCount=99),
              message(2, '{"id": 5, "followersCount": 12}', 100, retweetCount=8), message(3, '{"name": "x"}', 100), message(4, '{"id": 7}', 200)]
    rows = [(0, i, datetime(2026, 3, 2, 18, i), v) for i, v in enumerate(values)]
    found = spread.originals_spread(spark.createDataFrame(rows, "msg_partition int, msg_offset long, arrival_ts timestamp, value string"))
    assert sorted(map(tuple, found.collect())) == [(100, 3, 1, 12, rows[0][2], rows[3][2], 5), (200, 1, 1, 0, rows[4][2], rows[4][2], None)]


def test_scores_of_a_fold_do_not_depend_on_its_labels(spark, small_dir):
    posts = stored_posts(spark, small_dir, ["id", "text"])
    labels, classes = sentiment.human_labels(spark, small_dir), read_table(spark, small_dir, CLASSES)
    before = {r.id: r for r in sentiment.cross_validated(posts, labels, classes, 2).collect()}
    own = posts.where(F.pmod(F.xxhash64("text"), F.lit(2)) == 0).select(F.col("id").alias("post_id"), F.lit(True).alias("own"))
    turned = (labels.join(own, "post_id", "left")
              .withColumn("label", F.when(F.col("own"), 4 - F.col("label")).otherwise(F.col("label"))).select(labels.columns))
    after = {r.id: r for r in sentiment.cross_validated(posts, turned, classes, 2).collect()}
    assert {r.fold for r in before.values()} == {0, 1}
    assert any(after[i].label != r.label for i, r in before.items())
    assert all(after[i].score == r.score for i, r in before.items() if r.fold == 0)
    texts = {r.id: r.text for r in posts.collect()}
    assert len({(texts[i], r.fold) for i, r in before.items()}) == len({texts[i] for i in before})


def test_validation_of_a_single_text(spark, small_dir):
    posts = spark.createDataFrame([(1, "Good."), (2, "Good."), (3, "")], "id long, text string")
    labels = spark.createDataFrame([(1, "a", 4), (2, "a", 4)], "post_id long, annotator string, label int")
    found = sentiment.cross_validated(posts, labels, read_table(spark, small_dir, CLASSES)).collect()
    assert sorted((r.id, r.label, r.score) for r in found) == [(1, 4, 0), (2, 4, 0)]
