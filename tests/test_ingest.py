import pytest

from postlens.plans import ingest
from tests.oracle import assert_same, duck

CASES = [
    ("normalize_live", ingest.normalize_live, ingest.NORMALIZE_LIVE_SQL),
    ("to_documents", ingest.to_documents, ingest.TO_DOCUMENTS_SQL),
    ("message_rejects", ingest.message_rejects, ingest.MESSAGE_REJECTS_SQL),
    ("duplicate_posts", ingest.duplicate_posts, ingest.DUPLICATE_POSTS_SQL),
    ("publish_english_posts", ingest.publish_english_posts, ingest.PUBLISH_ENGLISH_POSTS_SQL),
    ("append_new_posts", ingest.append_new_posts, ingest.APPEND_NEW_POSTS_SQL),
    ("read_archive", ingest.read_archive, ingest.READ_ARCHIVE_SQL),
    ("archive_rejects", ingest.archive_rejects, ingest.ARCHIVE_REJECTS_SQL),
    ("archive_load", ingest.archive_load, ingest.ARCHIVE_LOAD_SQL),
    ("archive_hashtag_counts_per_hour", ingest.archive_hashtag_counts_per_hour,
     ingest.ARCHIVE_HASHTAG_COUNTS_PER_HOUR_SQL),
    ("live_duplicate_rate_per_window", ingest.live_duplicate_rate_per_window,
     ingest.LIVE_DUPLICATE_RATE_PER_WINDOW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)
