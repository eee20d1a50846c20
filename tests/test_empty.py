"""Every batch job over empty tables: no error, and no rows but the post counts' zero row."""

import os
import tempfile

import pytest

from tests.batch_jobs import READ_ONLY_JOBS
from tests.conftest import TABLES

# The sentiment model is configuration, not input: it stays whole.
MODEL_TABLES = {"sentiment_lexicon", "sentiment_classes"}


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="postlens-empty-")
    for table in TABLES:
        df = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
        if table not in MODEL_TABLES:
            df = df.limit(0)
        df.coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_empty_tables(spark, empty_dir, name):
    rows = READ_ONLY_JOBS[name](spark, empty_dir).collect()
    if name == "post_counts":
        assert [tuple(r) for r in rows] == [(0, 0, 0)]
    else:
        assert rows == []
