"""Moving old posts to the archive, and stops on the way."""

import os
from datetime import datetime, timezone

import pytest

from postlens.plans import retention
from postlens.plans.retention import PostCollections
from postlens.schemas import DOCUMENT_SCHEMA
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, sf_dir, data):
    folder = os.path.join(os.path.dirname(sf_dir), data)
    assert_same(retention.archive_old_posts(spark, folder), duck(folder), retention.ARCHIVE_OLD_POSTS_SQL)


def documents(spark, ids, text):
    return spark.createDataFrame([(i, text, None, "en", None, 0, None) for i in ids], DOCUMENT_SCHEMA)


def times(spark, days):
    rows = [(i, day and datetime(2026, 3, day, 12, tzinfo=timezone.utc)) for i, day in days.items()]
    return spark.createDataFrame(rows, "post_id long, created_at timestamp")


def contents(collections):
    return spark_rows(collections.current().select("_id", "text")), spark_rows(collections.archive().select("_id", "text"))


def test_no_stop_loses_a_post(spark, tmp_path, monkeypatch):
    collections = PostCollections(str(tmp_path), documents(spark, range(6), "current"), documents(spark, [1, 9], "archive"))
    created = times(spark, {0: 1, 1: 1, 2: 5, 3: None, 5: 3, 77: 1})
    cutoff = datetime(2026, 3, 4, tzinfo=timezone.utc)
    before = contents(collections)

    for writes in range(3):  # stopped before the first, second and last write
        left = [writes]

        def stop(*args, left=left, **options):
            if not left[0]:
                raise RuntimeError("stopped for the test")
            left[0] -= 1
            return write(*args, **options)

        with monkeypatch.context() as patched:
            writer = type(collections.first_current.write)
            write = writer.parquet
            patched.setattr(writer, "parquet", stop)
            if writes == 2:
                patched.setattr(retention, "make_folder", stop)
            with pytest.raises(RuntimeError, match="stopped for the test"):
                collections.move_old(created, cutoff)
        assert contents(collections) == before

    assert collections.move_old(created, cutoff)
    moved = contents(collections)
    assert sorted(i for i, _ in moved[0]) == [2, 3, 4]
    assert sorted(moved[1]) == [(0, "current"), (1, "archive"), (5, "current"), (9, "archive")]
    assert not collections.move_old(created, cutoff)
    assert contents(collections) == moved
    assert collections.move_old(created, datetime(2026, 3, 6, tzinfo=timezone.utc))
    assert sorted(i for i, _ in contents(collections)[0]) == [3, 4]
    assert sorted(i for i, _ in contents(collections)[1]) == [0, 1, 2, 5, 9]


def test_nothing_moves_without_times(spark):
    assert retention.start_of_last_day(times(spark, {1: None})) is None
