import pytest

from postlens.plans import posts
from tests.oracle import assert_same, duck

CASES = [
    ("extract_mentions", posts.extract_mentions, posts.EXTRACT_MENTIONS_SQL),
    ("mention_counts", posts.mention_counts, posts.MENTION_COUNTS_SQL),
    ("top_mentioned", posts.top_mentioned, posts.TOP_MENTIONED_SQL),
    ("extract_hashtag_tokens", posts.extract_hashtag_tokens, posts.EXTRACT_HASHTAG_TOKENS_SQL),
    ("extract_hashtags", posts.extract_hashtags, posts.EXTRACT_HASHTAGS_SQL),
    ("hashtag_counts", posts.hashtag_counts, posts.HASHTAG_COUNTS_SQL),
    ("top_hashtags", posts.top_hashtags, posts.TOP_HASHTAGS_SQL),
    ("entity_hashtag_counts", posts.entity_hashtag_counts, posts.ENTITY_HASHTAG_COUNTS_SQL),
    ("filter_hashtag", posts.filter_hashtag, posts.FILTER_HASHTAG_SQL),
    ("filter_engaged", posts.filter_engaged, posts.FILTER_ENGAGED_SQL),
    ("post_counts", posts.post_counts, posts.POST_COUNTS_SQL),
    ("top_retweeted", posts.top_retweeted, posts.TOP_RETWEETED_SQL),
    ("hashtag_baskets", posts.hashtag_baskets, posts.HASHTAG_BASKETS_SQL),
    ("hashtag_pairs", posts.hashtag_pairs, posts.HASHTAG_PAIRS_SQL),
    ("top_retweeted_by_hashtag", posts.top_retweeted_by_hashtag, posts.TOP_RETWEETED_BY_HASHTAG_SQL),
    ("from_documents", posts.from_documents, posts.FROM_DOCUMENTS_SQL),
    ("hashtag_counts_by_period", posts.hashtag_counts_by_period, posts.HASHTAG_COUNTS_BY_PERIOD_SQL),
    ("mention_counts_by_period", posts.mention_counts_by_period, posts.MENTION_COUNTS_BY_PERIOD_SQL),
    ("top_locations_by_hashtag", posts.top_locations_by_hashtag, posts.TOP_LOCATIONS_BY_HASHTAG_SQL),
    ("mention_pairs", posts.mention_pairs, posts.MENTION_PAIRS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)
