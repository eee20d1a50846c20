"""Withdrawing deleted posts: the right ones, from the files that hold them only."""

import os

import pytest

from postlens.plans import withdrawals
from postlens.schemas import DOCUMENT_SCHEMA
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, sf_dir, data):
    folder = os.path.join(os.path.dirname(sf_dir), data)
    assert_same(withdrawals.apply_deletions(spark, folder), duck(folder), withdrawals.APPLY_DELETIONS_SQL)


def ids(spark, *wanted):
    return spark.createDataFrame([(i,) for i in wanted], "_id long")


def test_only_files_with_a_named_post_are_written_anew(spark, tmp_path, monkeypatch):
    first, folder = str(tmp_path / "posts"), str(tmp_path / "withdrawals")
    for start in (0, 10, 20):  # three files of ten posts
        rows = [(i, f"post {i}", None, "en", 0, 0, None) for i in range(start, start + 10)]
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1).write.mode("append").parquet(first)
    collection = withdrawals.Collection(spark, first, folder)

    def left():
        return sorted(r._id for r in collection.documents().collect())

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(withdrawals, "make_folder", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            collection.withdraw(ids(spark, 3))
    assert left() == list(range(30))

    assert collection.withdraw(ids(spark, 3, 15, 99))
    assert left() == [i for i in range(30) if i not in (3, 15)]
    assert spark.read.parquet(f"{folder}/documents/1").count() == 18
    assert not collection.withdraw(ids(spark, 3, 15, 99))
    assert os.listdir(f"{folder}/documents") == ["1"]
    assert collection.withdraw(ids(spark, *range(10)))
    assert left() == [i for i in range(10, 30) if i != 15]


def test_notices(spark):
    lines = ['{"delete":{"status":{"id":9007199254740993,"user_id":4}}}', '{"delete":{"status":{"id":"5"}}}', "{}", "",
             '{"delete":{"status":{"id":9007199254740993}}}', '{"delete":{"status":{"id":6}}} x', '{"id":7}', '{"delete":8}']
    found = withdrawals.withdrawn_ids(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [r._id for r in found.collect()] == [9007199254740993]
