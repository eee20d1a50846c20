import pytest

from postlens.plans import sentiment
from tests.oracle import assert_same, duck

CASES = [
    ("score_sentiment", sentiment.score_sentiments, sentiment.SCORE_SENTIMENT_SQL),
    ("sentiment_share", sentiment.sentiment_share, sentiment.SENTIMENT_SHARE_SQL),
    ("location_share", sentiment.location_share, sentiment.LOCATION_SHARE_SQL),
    ("text_sentiments", sentiment.text_sentiments, sentiment.TEXT_SENTIMENTS_SQL),
    ("hashtag_report", sentiment.hashtag_report, sentiment.HASHTAG_REPORT_SQL),
    ("sentiment_share_by_hashtag", sentiment.sentiment_share_by_hashtag,
     sentiment.SENTIMENT_SHARE_BY_HASHTAG_SQL),
    ("location_share_by_hashtag", sentiment.location_share_by_hashtag,
     sentiment.LOCATION_SHARE_BY_HASHTAG_SQL),
    ("sentiment_by_location", sentiment.sentiment_by_location, sentiment.SENTIMENT_BY_LOCATION_SQL),
    ("compare_trends", sentiment.compare_trends, sentiment.COMPARE_TRENDS_SQL),
    ("compare_trends_by_hashtag", sentiment.compare_trends_by_hashtag,
     sentiment.COMPARE_TRENDS_BY_HASHTAG_SQL),
    ("sentiment_confusion", sentiment.sentiment_confusion, sentiment.SENTIMENT_CONFUSION_SQL),
    ("hourly_sentiment_archive", sentiment.hourly_sentiment_archive, sentiment.HOURLY_SENTIMENT_ARCHIVE_SQL),
    ("hashtag_sentiment_by_location", sentiment.hashtag_sentiment_by_location,
     sentiment.HASHTAG_SENTIMENT_BY_LOCATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)
