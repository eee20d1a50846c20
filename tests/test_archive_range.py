"""Loading minute files of a range, and the count of each line's fate."""

import json
import os

from postlens.plans.archive_range import load_archive_range
from postlens.schemas import DOCUMENT_SCHEMA


def post(i, text="made up for the test"):
    return json.dumps({"id": i, "text": text, "user": {"id": 7}, "entities": {"hashtags": [{"text": "a"}]}})


def write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))


def test_every_line_has_one_fate(spark, tmp_path):
    root, target = str(tmp_path / "files"), str(tmp_path / "collection")
    notice = '{"delete":{"status":{"id":1}}}'
    write(root, "2026/02/14/21/10.json", [post(1), "", post(2, "first"), notice, post(2), post(3)])
    write(root, "2026/02/14/23/59.json", [post(2), "{broken", post(4)])
    write(root, "2026/02/15/21/10.json", [post(4), post(4)])
    write(root, "2026/02/14/21/09.json", [post(5)])
    write(root, "2026/02/14/20/10.json", [post(6)])
    unreadable = os.path.join(root, "2026/02/14/20/11.json")
    os.symlink(os.path.join(root, "nowhere"), unreadable)  # fails if it is opened
    stored = spark.createDataFrame([(3, "old", None, "en", 0, 0, None)] * 2, DOCUMENT_SCHEMA)

    def load():
        return sorted(tuple(r) for r in load_archive_range(spark, root, stored, target).collect())

    # file, lines, rejected, already stored, loaded, repeated
    assert load() == [("2026/02/14/21/10.json", 6, 2, 1, 2, 1), ("2026/02/14/23/59.json", 3, 1, 0, 1, 1),
                      ("2026/02/15/21/10.json", 2, 0, 0, 0, 2)]
    documents = {r._id: r.text for r in spark.read.parquet(target).collect()}
    assert sorted(documents) == [1, 2, 4] and documents[2] == "first"
    again = load()
    assert all(loaded == repeated == 0 for *_, loaded, repeated in again)
    assert spark.read.parquet(target).count() == 3
