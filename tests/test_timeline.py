"""Hashtags through time, against SQL and over gaps."""

import os
from datetime import datetime, timezone

import pytest

from postlens.plans import timeline
from postlens.plans.common import sentiment_model
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, sf_dir, data):
    folder = os.path.join(os.path.dirname(sf_dir), data)
    assert_same(timeline.hashtag_timeline(spark, folder), duck(folder), timeline.HASHTAG_TIMELINE_SQL)


def test_a_tag_starts_again_after_a_gap(spark, small_dir):
    hours = {1: 0, 2: 0, 3: 1, 4: 3, 5: 4, 6: 4, 7: None}
    posts = spark.createDataFrame([(i, "", ["a", "a"] if i != 2 else ["a", "b"]) for i in hours] + [(8, "", ["a"])],
                                  "id long, text string, hashtags array<string>")
    times = spark.createDataFrame([(i, None if h is None else datetime(2026, 3, 1, h, 59, tzinfo=timezone.utc)) for i, h in hours.items()],
                                  "post_id long, created_at timestamp")
    found = timeline.timeline(posts, times, sentiment_model(spark, small_dir), "hour").collect()
    assert sorted((r.hashtag, r.period_start.hour, r.posts, r.share, r.change, r.mean_score) for r in found) == [
        ("a", 0, 2, 1.0, 2, None), ("a", 1, 1, 1.0, -1, None), ("a", 3, 1, 1.0, 1, None), ("a", 4, 2, 1.0, 1, None), ("b", 0, 1, 0.5, 1, None)]
