"""Hot keys: one tag on a third of the posts, one id on a third of the records.

The frames are made up for the test; every result is compared with a brute
force over the same rows in Python.
"""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postlens.operators import aggregates, dedup, rankings

N = 3000


def _tag_rows():
    rng = random.Random(7)
    rows = []
    for i in range(N):
        tag = "hot" if i % 3 == 0 else f"t{rng.randrange(40)}"
        # ties in the measure are frequent on purpose
        rows.append((i, tag, rng.randrange(25), rng.choice(["Rome", "", "Unkown", None])))
    return rows


def test_top_k_per_group_with_hot_group(spark):
    rows = _tag_rows()
    df = spark.createDataFrame(rows, "id long, hashtag string, retweet_count int, location string")
    got = {(r["hashtag"], r["rank"]): r["id"]
           for r in rankings.top_k_per_group(df.repartition(9), ["hashtag"], 10, "retweet_count", "id").collect()}
    by_tag = defaultdict(list)
    for i, tag, n, _ in rows:
        by_tag[tag].append((-n, i))
    want = {(tag, rank): i for tag, items in by_tag.items()
            for rank, (_, i) in enumerate(sorted(items)[:10], start=1)}
    assert got == want


def test_shares_within_hot_group(spark):
    rows = _tag_rows()
    df = spark.createDataFrame(rows, "id long, hashtag string, retweet_count int, location string")
    got = {(r["hashtag"], r["location"]): (r["n"], round(r["share"], 12))
           for r in aggregates.shares_within(df.repartition(9), ["hashtag"], "location").collect()}
    counts = Counter((tag, loc) for _, tag, _, loc in rows)
    totals = Counter(tag for _, tag, _, _ in rows)
    want = {k: (n, round(n / totals[k[0]], 12)) for k, n in counts.items()}
    assert got == want


def test_first_per_key_with_hot_id(spark):
    rng = random.Random(11)
    rows = []
    for off in range(N):
        post = 1 if off % 3 == 0 else rng.randrange(2, 500)
        # arrival times collide so the partition and offset decide
        rows.append((post, rng.randrange(0, 4), off, rng.randrange(100), f"v{off}"))
    df = spark.createDataFrame(rows, "id long, msg_partition int, msg_offset long, t int, value string")
    order = [F.col("t"), F.col("msg_partition"), F.col("msg_offset")]
    got = {r["id"]: r["value"] for r in dedup.first_per_key(df.repartition(9), "id", order).collect()}
    want = {}
    for post, part, off, t, value in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        want.setdefault(post, value)
    assert got == want
