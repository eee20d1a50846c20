"""Strict JSON checks, whole vocabularies and truncated counts, on made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from postlens.operators import normalize
from postlens.operators.training import train_weight_table

GOOD = '{"id": 7, "text": "hi", "user": {"id": 1}}'
# deliberately corrupted messages
BAD = [GOOD + " junk", GOOD + GOOD, GOOD + ", " + GOOD, GOOD + ", null", GOOD + "]", GOOD + "}", GOOD[:-2], "null", GOOD.replace('"', "'"), GOOD.replace("hi", "h\ti"), "[1]", "", None]


def test_only_single_json_objects_are_messages(spark):
    rows = [(0, i, datetime(2026, 3, 2), v) for i, v in enumerate([GOOD, '{"id": 7}', *BAD])]
    records = spark.createDataFrame(rows, "msg_partition int, msg_offset long, arrival_ts timestamp, value string")
    assert [r.id for r in normalize.live_posts(records).collect()] == [7]
    reasons = {r.msg_offset: r.reason for r in normalize.message_rejects(records).collect()}
    assert reasons == {1: "missing_fields"} | {i + 2: "malformed" for i in range(len(BAD))}


def test_only_single_json_objects_are_archive_lines(spark):
    line = '{"id": 7, "text": "hi", "user": {"id": 1}, "entities": {"hashtags": []}}'
    rows = [("f", i, v) for i, v in enumerate([line, line + " junk", line + line, line.replace('"', "'")])]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    assert normalize.archive_posts(lines).count() == 1
    assert {r.reason for r in normalize.archive_rejects(lines).collect()} == {"malformed"}


def test_repeated_keys_and_bad_tags_cost_no_post(spark):
    tags = '"entities": {"hashTags": [{"text": "a"}, 5, null, {"text": "\\u00e8 \\"b"}, {"text": null}, {"text": ""}, {}, {"text": "a"}]}'
    values = [GOOD[:-1] + ', "source": {"x": 1, "x": 2}, ' + tags + "}", GOOD[:-1] + ', "entities": {"hashTags": {"text": "a"}}}']
    rows = [(0, i, datetime(2026, 3, 2), v) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "msg_partition int, msg_offset long, arrival_ts timestamp, value string")
    assert {r.msg_offset: r.hashtags for r in normalize.live_posts(records).collect()} == {0: ["a", 'è "b', "a"], 1: []}


def test_follower_fractions_are_dropped(spark):
    texts = ["12.9999999", "0.9999999", " 12", "12.0", "-3.99999999", None, "many"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(normalize.followers_from_text(F.col("t"))).collect()]
    assert found == [12, 0, 12, 12, -3, 0, 0]


def test_every_training_token_has_a_weight(spark):
    rows = spark.createDataFrame([(i, float(i % 2), [f"t{i}", "same"]) for i in range(40)],
                                 "id long, label double, words array<string>")
    assert {r.token for r in train_weight_table(rows, max_iter=5).collect()} == {"", "same", *(f"t{i}" for i in range(40))}
