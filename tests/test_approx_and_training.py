"""Approximate queries against exact counts, and the learned model's quality."""

from pyspark.sql import functions as F

from postlens.plans import posts, sentiment
from postlens.streaming import jobs
from tests.oracle import duck


def test_approx_trending_bounds(spark, sf_dir):
    got = {(r["window_start"], r["hashtag"]): r["n_est"] for r in jobs.approx_trending_hashtags(spark, sf_dir).collect()}
    con = duck(sf_dir)
    exact = con.execute("""
        WITH recs AS (SELECT DISTINCT * FROM post_messages),
        tags AS (SELECT time_bucket(INTERVAL '15 seconds', arrival_ts) AS w,
                        unnest(regexp_extract_all(value, '#[A-Za-z0-9_]+')) AS hashtag FROM recs)
        SELECT w, hashtag, count(*) AS n, sum(count(*)) OVER (PARTITION BY w) AS m
        FROM tags GROUP BY w, hashtag
    """).fetchall()
    for w, tag, n, m in exact:
        key = (w.replace(tzinfo=None), tag)
        if n >= 0.01 * m:
            assert key in got, key
        if n < 0.005 * m:
            assert key not in got, key
        if key in got:
            assert abs(got[key] - n) <= 0.001 * m
    assert got


def test_approx_distinct_within_bounds(spark, sf_dir):
    got = {r["window_start"]: r["distinct_est"]
           for r in jobs.approx_distinct_hashtags_per_window(spark, sf_dir).collect()}
    con = duck(sf_dir)
    exact = con.execute("""
        WITH recs AS (SELECT DISTINCT * FROM post_messages),
        tags AS (SELECT time_bucket(INTERVAL '15 seconds', arrival_ts) AS w,
                        unnest(regexp_extract_all(value, '#[A-Za-z0-9_]+')) AS hashtag FROM recs)
        SELECT w, count(DISTINCT hashtag) FROM tags GROUP BY w
    """).fetchall()
    assert len(got) == len(exact)
    for w, d in exact:
        est = got[w.replace(tzinfo=None)]
        if d <= 100:
            assert est == d
        assert abs(est - d) <= 0.05 * d


def test_approx_top_mentions_bounds(spark, sf_dir):
    got = {r["mention"]: r["n_est"] for r in posts.approx_top_mentions(spark, sf_dir).collect()}
    exact = {r["mention"]: r["n"] for r in posts.mention_counts(spark, sf_dir).collect()}
    m = sum(exact.values())
    for mention, n in exact.items():
        if n >= 0.001 * m:
            assert mention in got
        if n < 0.0005 * m:
            assert mention not in got
        if mention in got:
            assert abs(got[mention] - n) <= 0.0001 * m


def test_trained_weights_meet_quality_bar(spark, sf_dir):
    weights = sentiment.sentiment_model_train(spark, sf_dir)
    assert weights.where(F.col("token") == "").count() == 1
    assert weights.where(~F.col("token").rlike("^([a-z']+)?$")).count() == 0
    assert weights.groupBy("token").count().where("count > 1").count() == 0
    quality = sentiment.training_quality(spark, sf_dir, weights).first()
    assert quality["accuracy"] >= 0.6
    assert quality["mean_recall"] >= 0.4


def test_live_sentiment_equals_batch(spark, sf_dir):
    from postlens.operators import normalize
    from postlens.operators.sentiment import score_sentiment
    from postlens.plans.common import sentiment_model
    from postlens.sources.messages import distinct_records, read_messages
    from postlens.streaming.windowed import with_window

    live = normalize.filter_language(normalize.live_posts(distinct_records(read_messages(spark, sf_dir))))
    keyed = with_window(live).withColumn("_rec", F.struct("msg_partition", "msg_offset"))
    scored = score_sentiment(keyed, sentiment_model(spark, sf_dir), id_col="_rec", keep=["window_start"])
    batch = {(r["window_start"], r["label"]): r["count"] for r in scored.groupBy("window_start", "label").count().collect()}
    streamed = jobs.live_sentiment_per_window(spark, sf_dir).collect()
    assert {(r["window_start"], r["label"]): r["n"] for r in streamed} == batch
    totals = {}
    for r in streamed:
        totals[r["window_start"]] = totals.get(r["window_start"], 0.0) + r["share"]
    assert all(abs(t - 1.0) < 1e-9 for t in totals.values())
