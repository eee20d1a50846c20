"""Hand-worked cases on small frames built here, odd rows included."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from postlens.operators import aggregates, dedup, extract, filters, normalize, rankings
from postlens.operators.sentiment import load_model, score_sentiment
from postlens.schemas import MESSAGE_SCHEMA
from postlens.streaming import jobs

# Made-up posts for these tests: repeated texts, case variants, glued
# punctuation, an accented tag and an empty text.
POSTS = [
    (1, "Awful start. Superb finish @ann #a #b", ["a", "b"], 9, "Rome"),
    (2, "Awful start. Superb finish @ann #a #b", ["a", "b"], 9, "Rome"),
    (3, "Bad day @ann: @bob #a #b #c", ["a", "b", "c"], 5, "Unkown"),
    (4, "Good  @bob @ x@y.z #a #a #c", ["a", "a", "c"], 3, ""),
    (5, "Plain #A #ab!", ["A", "ab"], 1, "rome"),
    (6, "Good #caffè", ["caffè"], 0, "Rome"),
    (7, "", [], 7, "Rome"),
]
POST_SCHEMA = "id bigint, text string, hashtags array<string>, retweet_count int, location string"

# A made-up five-class model: one strong token per class.
LEXICON = [("awful", 2000, 500, 0, 0, 0), ("bad", 500, 2000, 500, 0, 0), ("plain", 0, 500, 2000, 500, 0),
           ("good", 0, 0, 500, 2000, 500), ("superb", 0, 0, 0, 500, 2000)]
CLASSES = [(0, "Very negative", 0), (1, "Negative", 0), (2, "Neutral", 1000), (3, "Positive", 0),
           (4, "Very positive", 0)]


@pytest.fixture()
def posts(spark):
    return spark.createDataFrame(POSTS, POST_SCHEMA)


@pytest.fixture()
def model(spark):
    lex = spark.createDataFrame(LEXICON, "token string, w0 int, w1 int, w2 int, w3 int, w4 int")
    classes = spark.createDataFrame(CLASSES, "class_id int, label string, bias int")
    return load_model(lex, classes)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_filter_hashtag(posts):
    assert ids(filters.filter_hashtag(posts, "a")) == [1, 2, 3, 4]
    assert ids(filters.filter_hashtag(posts, "A")) == [5]
    assert ids(filters.filter_hashtag(posts, "#a")) == []
    assert ids(filters.filter_hashtag(posts, "")) == [1, 2, 3, 4, 5, 6, 7]


def test_filter_engaged_and_top(posts):
    assert ids(filters.filter_engaged(posts)) == [1, 2, 3, 4, 5]
    top = rankings.top_k(filters.filter_engaged(posts), 3, "retweet_count", "id").orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 1), (2, 2), (3, 3)]


def test_most_common_tag(spark, posts):
    row = posts.select(filters.most_common_tag(posts).alias("t")).first()
    assert row["t"] == "a"


def test_mentions(posts):
    counts = aggregates.occurrence_counts(extract.extract_mentions(posts), "mention")
    top = rankings.top_k(counts, 20, "n", "mention").orderBy("rank").collect()
    assert [(r["mention"], r["n"]) for r in top] == [("@ann", 2), ("@bob", 2), ("@ann:", 1)]


def test_hashtag_tokens_and_regex(posts):
    tokens = aggregates.occurrence_counts(extract.extract_hashtag_tokens(posts), "hashtag").collect()
    assert {r["hashtag"]: r["n"] for r in tokens} == {"#a": 5, "#b": 3, "#c": 2, "#A": 1, "#ab!": 1, "#caffè": 1}
    regex = aggregates.occurrence_counts(extract.extract_hashtags(posts), "hashtag").collect()
    assert {r["hashtag"]: r["n"] for r in regex} == {"#a": 5, "#b": 3, "#c": 2, "#A": 1, "#ab": 1, "#caff": 1}


def test_positions_count_empty_pieces(spark):
    df = spark.createDataFrame([(1, "x  @a\t@b @"), (2, None)], "id bigint, text string")
    got = [(r["id"], r["pos"], r["mention"]) for r in extract.extract_mentions(df).collect()]
    assert got == [(1, 3, "@a\t@b")]


def test_score_sentiment(posts, model):
    scored = {r["id"]: r for r in score_sentiment(posts, model).collect()}
    assert [scored[i]["score"] for i in range(1, 8)] == [4, 4, 1, 3, 2, 3, None]
    one = scored[1]
    assert [one[c] for c in ("pct_very_negative", "pct_negative", "pct_neutral", "pct_positive",
                             "pct_very_positive")] == [7, 7, 20, 12, 54]
    assert scored[7]["label"] is None and scored[7]["pct_neutral"] is None


def test_no_known_token_is_neutral(spark, model):
    df = spark.createDataFrame([(1, "Nothing known here"), (2, "Good. \n\t "), (3, "ok?!  ")], "id bigint, text string")
    scored = {r["id"]: r for r in score_sentiment(df, model).collect()}
    assert scored[1]["label"] == "Neutral"
    assert [scored[1][c] for c in ("pct_very_negative", "pct_negative", "pct_neutral", "pct_positive",
                                   "pct_very_positive")] == [15, 15, 40, 15, 15]
    assert scored[2]["label"] == "Positive"
    assert scored[3]["label"] == "Neutral"


def test_shares(posts, model):
    matched = filters.filter_hashtag(posts, "a")
    labels = aggregates.shares(score_sentiment(matched, model), "label").collect()
    assert {r["label"]: r["pct"] for r in labels} == {"Very positive": "50%", "Negative": "25%", "Positive": "25%"}
    places = aggregates.shares(matched, "location").collect()
    assert {r["location"]: r["pct"] for r in places} == {"Rome": "50%", "Unkown": "25%", "": "25%"}
    assert abs(sum(r["share"] for r in places) - 1.0) < 1e-12


def test_percent_text_rounding(spark):
    from postlens.functions.formatting import percent_text
    df = spark.createDataFrame([(1 / 3,), (0.02675,), (0.005,), (1.0,), (0.125 / 100,)], "s double")
    got = [r[0] for r in df.select(percent_text("s")).collect()]
    assert got == ["33.33%", "2.67%", "0.5%", "100%", "0.12%"]


def test_tag_pairs(spark):
    baskets = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "b"]), (3, ["a"])], "id bigint, items array<string>")
    got = {(r["tag_a"], r["tag_b"]): r["n"] for r in aggregates.tag_pairs(baskets).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_top_k_per_group_and_global_rank(spark):
    rows = [(t, i, (i * 7) % 11) for t in ("x", "y") for i in range(40)]
    df = spark.createDataFrame(rows, "tag string, id bigint, score int")
    top = rankings.top_k_per_group(df, ["tag"], 3, "score", "id", salt_buckets=4).collect()
    for tag in ("x", "y"):
        want = sorted([(s, i) for t, i, s in rows if t == tag], key=lambda p: (-p[0], p[1]))[:3]
        got = sorted([(r["rank"], r["score"], r["id"]) for r in top if r["tag"] == tag])
        assert [(s, i) for _, s, i in got] == want
    ranked = rankings.global_rank(df.repartition(5), [F.col("score").desc(), F.col("tag"), F.col("id")]).collect()
    order = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))
    assert [(r["tag"], r["id"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [(t, i) for t, i, _ in order]
    assert sorted(r["rank"] for r in ranked) == list(range(1, 81))


def test_from_documents_defaults(spark):
    docs = spark.createDataFrame([
        (1, None, None, None, None, None, (10, None, " 12", None, None)),
        (2, "t", "#a#b#a", "en", 3, 4, (11, "N", "12.0", "Unkown", "s")),
        (3, "t", "#x", "en", 3, 4, None),
        (4, "t", "", "en", 3, 4, (None, "N", "x", "L", "s")),
        (5, "t", "", "en", 3, 4, (12, "N", "abc", "L", "s")),
    ], "_id bigint, text string, hashtag string, lang string, retweetCount int, favouriteCount int, "
       "user struct<_id:bigint,name:string,followersCount:string,location:string,screenName:string>")
    got = {r["id"]: r for r in normalize.from_documents(docs).collect()}
    assert sorted(got) == [1, 2, 5]
    assert got[1]["followers_count"] == 12 and got[1]["location"] == "" and got[1]["text"] == ""
    assert got[1]["hashtags"] == [] and got[1]["retweet_count"] == 0
    assert got[2]["followers_count"] == 12 and got[2]["hashtags"] == ["a", "b", "a"]
    assert got[2]["location"] == "Unkown"
    assert got[5]["followers_count"] == 0


def test_documents_round_trip(spark):
    posts = spark.createDataFrame([
        (1, "x", ["a", "B"], "en", 2, 3, 10, "n", "s", "Rome", 7),
        (2, "", [], "", 0, 0, 11, "", "", "Unkown", 0),
    ], "id bigint, text string, hashtags array<string>, lang string, retweet_count int, favorite_count int, "
       "user_id bigint, user_name string, screen_name string, location string, followers_count int")
    back = normalize.from_documents(normalize.to_documents(posts))
    assert sorted(back.collect()) == sorted(posts.collect())


def _message(**fields):
    return json.dumps(fields)


# Made-up live records: a resend with edited text, a retweet, languages in
# several spellings, malformed and incomplete values.
def _records():
    t0 = datetime.datetime(2026, 3, 2, 18, 0, 1)
    user = {"id": 7, "name": "N", "screenName": "s"}
    rows = [
        (0, 0, t0, _message(id=1, text="first #a", languageCode="en", retweetCount=50, user=user,
                            entities={"hashTags": [{"text": "a"}]})),
        (1, 0, t0 + datetime.timedelta(seconds=1),
         _message(id=1, text="edited #a", languageCode="en", user=user, entities={"hashTags": [{"text": "a"}]})),
        (2, 0, t0, _message(id=2, text="RT #a", languageCode="en", user={"id": 8, "location": None},
                            retweetedStatus={"text": "#a", "retweetCount": 4},
                            entities={"hashTags": None})),
        (3, 0, t0, _message(id=3, text="x", languageCode="EN", user=user)),
        (4, 0, t0, _message(id=4, text="x", languageCode="it", user=user)),
        (5, 0, t0, _message(id=5, text="x", user=user)),
        (6, 0, t0, '{"id": 6, "user": {"id": 1}, "text": "cut'),
        (7, 0, t0, None),
        (8, 0, t0, _message(limit={"track": 3})),
        (9, 0, t0, _message(id=9, text="no author")),
    ]
    return rows + [rows[0]]


def test_live_parsing(spark):
    msgs = spark.createDataFrame(_records(), MESSAGE_SCHEMA)
    posts = {(r["msg_offset"]): r for r in normalize.live_posts(msgs.dropDuplicates(["msg_partition", "msg_offset"])).collect()}
    assert sorted(posts) == [0, 1, 2, 3, 4, 5]
    assert posts[0]["retweet_count"] == 0 and posts[0]["location"] == "Unkown"
    assert posts[2]["retweet_count"] == 4 and posts[2]["hashtags"] == [] and posts[2]["location"] == "Unkown"
    assert posts[5]["lang"] == ""
    rejects = {r["msg_offset"]: r["reason"] for r in normalize.message_rejects(msgs).collect()}
    assert rejects == {6: "malformed", 7: "malformed", 8: "missing_fields", 9: "missing_fields"}
    english = normalize.filter_language(normalize.live_posts(msgs))
    firsts = dedup.first_per_key(english, "id", [F.col("arrival_ts"), F.col("msg_partition"), F.col("msg_offset")])
    assert {r["id"]: r["text"] for r in firsts.collect()} == {1: "first #a", 2: "RT #a"}


def _write_records(spark, folder, rows, name):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_restart_emits_nothing_twice(spark, tmp_out):
    """Two files arrive across two runs on one checkpoint; counts equal a batch run."""
    topic = os.path.join(tmp_out, "topic")
    folder = os.path.join(tmp_out, "job")
    rows = _records()
    _write_records(spark, topic, rows[:5], "part1")
    job = jobs.trending_job("value")
    job.run(spark, topic, folder, options={"recursiveFileLookup": "true"}, table=None)
    _write_records(spark, topic, rows[5:], "part2")
    job.run(spark, topic, folder, options={"recursiveFileLookup": "true"}, table=None)
    got = {(r["hashtag"]): r["n"] for r in jobs.read_final(spark, folder).collect()}
    # '#a' in the nested retweet counts as well as in the text (offset 2 gives
    # two); the copy of offset 0 in the second file is dropped as already seen
    assert got == {"#a": 4}


def test_per_trigger_batches_are_independent(spark, tmp_out):
    topic = os.path.join(tmp_out, "topic")
    folder = os.path.join(tmp_out, "job")
    t0 = datetime.datetime(2026, 3, 2, 18, 0, 1)
    _write_records(spark, topic, [(0, 0, t0, "#a #b #a")], "part1")
    jobs.trending_per_trigger_stream(spark, topic, folder, available_now=True,
                                     options={"recursiveFileLookup": "true"}, table=None)
    _write_records(spark, topic, [(1, 0, t0, "#a")], "part2")
    jobs.trending_per_trigger_stream(spark, topic, folder, available_now=True,
                                     options={"recursiveFileLookup": "true"}, table=None)
    rows = spark.read.parquet(os.path.join(folder, "final")).orderBy("batch_id", "rank").collect()
    lines = [(r["batch_id"], f" {r['hashtag']} ({r['n']})") for r in rows]
    assert lines == [(0, " #a (2)"), (0, " #b (1)"), (1, " #a (1)")]


def test_trend_messages_one_folder_per_window(spark, tmp_out):
    """Messages land in one folder per window; a late record rewrites its window's folder."""
    topic = os.path.join(tmp_out, "topic")
    folder = os.path.join(tmp_out, "job")
    t0 = datetime.datetime(2026, 3, 2, 18, 0, 1)
    t1 = t0 + datetime.timedelta(seconds=15)
    job = jobs.trending_job("value", messages=True)
    _write_records(spark, topic, [(0, 0, t0, "#a #b #a"), (0, 1, t1, "#b")], "part1")
    job.run(spark, topic, folder, options={"recursiveFileLookup": "true"}, table=None)
    final = os.path.join(folder, "final")
    windows = sorted(n for n in os.listdir(final) if n.startswith("window_id="))
    assert len(windows) == 2
    # a record of the first window arrives late, in a later micro-batch
    _write_records(spark, topic, [(1, 0, t0, "#b #b")], "part2")
    job.run(spark, topic, folder, options={"recursiveFileLookup": "true"}, table=None)
    assert sorted(n for n in os.listdir(final) if n.startswith("window_id=")) == windows
    first = spark.read.parquet(os.path.join(final, windows[0])).orderBy("rank").collect()
    assert [r["message"] for r in first] == [" #b (3)", " #a (2)"]
    second = spark.read.parquet(os.path.join(final, windows[1])).collect()
    assert [r["message"] for r in second] == [" #b (1)"]


def test_ids_in_range_keeps_anti_join_result(spark, sf_dir):
    from postlens.plans import ingest
    from postlens.sources import sinks
    from postlens.sources.tables import CURRENT, read_posts

    stored = sinks.ids_of(read_posts(spark, sf_dir, CURRENT))
    docs = ingest.first_english_documents(ingest.read_messages(spark, sf_dir))
    ranged = dedup.ids_in_range_of(stored, docs)
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(_id" in plan and "LessThanOrEqual(_id" in plan
    full = {r["_id"] for r in dedup.new_documents(docs, stored).select("_id").collect()}
    part = {r["_id"] for r in dedup.new_documents(docs, ranged).select("_id").collect()}
    assert full == part and full
    assert dedup.ids_in_range_of(stored, docs.limit(0)).count() == 0


def test_bounded_copy_state(spark, tmp_out):
    """With a copy delay, copies within it count once; records later than it are dropped."""
    topic = os.path.join(tmp_out, "topic")
    folder = os.path.join(tmp_out, "job")
    t0 = datetime.datetime(2026, 3, 2, 18, 0, 1)
    later = t0 + datetime.timedelta(hours=3)
    job = jobs.message_counts_job()
    opts = {"recursiveFileLookup": "true"}
    _write_records(spark, topic, [(0, 0, t0, "a"), (0, 1, later, "b")], "part1")
    job.run(spark, topic, folder, options=opts, table=None, copy_delay="1 hour")
    # a copy of the newest record, and a new record two hours behind it
    _write_records(spark, topic, [(0, 1, later, "b"), (0, 2, t0 + datetime.timedelta(hours=1), "c")], "part2")
    job.run(spark, topic, folder, options=opts, table=None, copy_delay="1 hour")
    got = {r["window_start"]: r["n"] for r in jobs.read_final(spark, folder).collect()}
    assert got == {datetime.datetime(2026, 3, 2, 18, 0, 0): 1, datetime.datetime(2026, 3, 2, 21, 0, 0): 1}


def test_watermarked_trends_drop_late_records_and_end_whole(spark, tmp_out):
    """Windows still open when the topic ends are written; records behind the watermark are not counted."""
    topic = os.path.join(tmp_out, "topic")
    folder = os.path.join(tmp_out, "job")
    t0 = datetime.datetime(2026, 3, 2, 18, 0, 1)
    later = t0 + datetime.timedelta(minutes=10)
    opts = {"recursiveFileLookup": "true"}

    def ranked():
        rows = spark.read.parquet(os.path.join(folder, "final")).collect()
        return {(r["window_start"].minute, r["rank"], r["hashtag"], r["n"]) for r in rows}

    _write_records(spark, topic, [(0, 0, t0, "#a"), (0, 1, later, "#b #c #c")], "part1")
    jobs.trending_watermarked_stream(spark, topic, folder, options=opts, table=None)
    assert ranked() == {(0, 1, "#a", 1), (10, 1, "#c", 2), (10, 2, "#b", 1)}
    _write_records(spark, topic, [(0, 2, t0, "#a"), (0, 3, later, "#b #b")], "part2")
    jobs.trending_watermarked_stream(spark, topic, folder, options=opts, table=None)
    assert ranked() == {(0, 1, "#a", 1), (10, 1, "#b", 3), (10, 2, "#c", 2)}


def test_english_messages_are_published_once_across_restarts(spark, tmp_out):
    topic, out = os.path.join(tmp_out, "topic"), os.path.join(tmp_out, "published")
    rows = _records()
    broken = (9, 1, rows[0][2], '{"id": 9,\n "user": {"id": 1},\r\n "languageCode": "en"}')  # made up

    def publish():
        jobs.publish_english_stream(spark, topic, os.path.join(tmp_out, "checkpoint"), sink_options={"path": out},
                                    options={"recursiveFileLookup": "true"}, table=None)
        return sorted(json.loads(r["value"])["id"] for r in spark.read.text(out).collect())

    _write_records(spark, topic, rows[:5], "part1")
    assert publish() == [1, 1, 2]
    _write_records(spark, topic, [*rows[5:], broken], "part2")
    assert publish() == [1, 1, 2, 9]


def test_live_ingest_restart_keeps_stored_documents(spark, tmp_out):
    """A restarted ingest adds only new ids; a copy delivered later never changes a stored document."""
    topic = os.path.join(tmp_out, "topic")
    target, checkpoint = os.path.join(tmp_out, "collection"), os.path.join(tmp_out, "checkpoint")
    t0 = datetime.datetime(2026, 3, 2, 18, 0, 1)
    stored = spark.createDataFrame([], "_id long")

    def post(offset, seconds, post_id, text):  # made-up posts
        value = {"id": post_id, "text": text, "languageCode": "en", "user": {"id": 1}}
        return (offset, 0, t0 + datetime.timedelta(seconds=seconds), json.dumps(value))

    def ingest():
        jobs.live_ingest_stream(spark, topic, stored, target, checkpoint,
                                options={"recursiveFileLookup": "true"}, table=None)
        return sorted((r["_id"], r["text"]) for r in spark.read.parquet(target).collect())

    _write_records(spark, topic, [post(0, 5, 1, "first")], "part1")
    assert ingest() == [(1, "first")]
    _write_records(spark, topic, [post(1, 0, 1, "stamped earlier"), post(2, 9, 2, "second")], "part2")
    assert ingest() == [(1, "first"), (2, "second")]
    assert ingest() == [(1, "first"), (2, "second")]


def test_read_archive_files_from_minute_folders(spark, tmp_out):
    """Minute files under yyyy/MM/dd/HH/mm.json are read line by line; other files are not."""
    from postlens.sources.archive import path_hour, path_minute, read_archive_files

    # made-up archive lines: two posts, a notice and a cut line
    files = {
        "2026/03/02/21/10.json": ['{"id": 1, "text": "a", "user": {"id": 5}, "entities": {"hashtags": []}}',
                                  '{"limit": {"track": 2}}',
                                  '{"id": 2, "text": "b #x", "user": {"id": 6}, "entities": {"hashtags": [{"text": "x"}]}}'],
        "2026/03/02/22/05.json": ['{"id": 3, "text": "cut'],
    }
    for rel, lines in files.items():
        path = os.path.join(tmp_out, "archive", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
    with open(os.path.join(tmp_out, "archive", "README.txt"), "w") as fh:
        fh.write("not an archive file\n")
    lines = read_archive_files(spark, os.path.join(tmp_out, "archive"))
    rows = lines.select("file_path", "line_no", "line", path_hour("file_path").alias("h"),
                        path_minute("file_path").alias("m")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_path"], []).append((r["line_no"], r["line"], r["h"], r["m"]))
    assert set(by_file) == set(files)
    for rel, got in by_file.items():
        assert [line for _, line, _, _ in sorted(got)] == files[rel]
    assert {(h, m) for got in by_file.values() for _, _, h, m in got} == {(21, 10), (22, 5)}
    posts = normalize.archive_posts(lines)
    assert sorted((r["id"], r["hashtags"]) for r in posts.collect()) == [(1, []), (2, ["x"])]
    evening = read_archive_files(spark, os.path.join(tmp_out, "archive"), hours=(22, 24), minutes=(0, 10))
    assert [os.path.basename(f) for f in evening.inputFiles()] == ["05.json"]


def test_published_english_records_round_trip(spark, sf_dir, tmp_out):
    """Every published message is the whole record value, once, and parses to the same object."""
    from postlens.plans import ingest
    from postlens.sources.messages import publish_messages

    english = ingest.english_records(spark, sf_dir)
    target = os.path.join(tmp_out, "published")
    publish_messages(english, target)
    published = [r["value"] for r in spark.read.text(target).collect()]
    values = [r["value"] for r in english.collect()]
    assert published and sorted(published) == sorted(values)
    assert all(json.loads(v).get("languageCode") == "en" for v in published)
