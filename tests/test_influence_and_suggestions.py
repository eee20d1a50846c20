"""Account influence against an exact solve, and tag suggestions against SQL and brute force."""

import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from postlens.plans import influence, suggestions
from tests.oracle import assert_same, duck


def solved(posts):
    """Exact scores of (screen_name, text) rows, by one linear system."""
    weights, accounts = Counter(), set()
    for name, text in posts:
        if re.fullmatch(r"[A-Za-z0-9_]+", name or ""):
            names = {n.lower() for n in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text or "")}
            accounts |= {name.lower()} | names
            weights.update((name.lower(), n) for n in names if n != name.lower())
    place = {a: i for i, a in enumerate(sorted(accounts))}
    n = len(place)
    move = np.zeros((n, n))
    for (a, b), w in weights.items():
        move[place[b], place[a]] = w
    total = move.sum(axis=0)
    move = np.where(total > 0, move / np.where(total > 0, total, 1), 1 / max(n, 1))
    scores = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / max(n, 1)))
    into = Counter(b for _, b in weights)
    return {a: (scores[i], into[a]) for a, i in place.items()}


def assert_scores(found, expected):
    got = {r.account: (r.score, r.mentioned_by) for r in found.collect()}
    assert {a: v[1] for a, v in got.items()} == {a: v[1] for a, v in expected.items()}
    assert all(abs(got[a][0] / expected[a][0] - 1) < 1e-3 for a in expected)
    assert not got or abs(sum(v[0] for v in got.values()) - 1) < 1e-6


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_influence_on_tables(spark, sf_dir, data):
    folder = os.path.join(os.path.dirname(sf_dir), data)
    rows = duckdb.sql(f"""SELECT coalesce("user".screenName, ''), text FROM '{folder}/posts_current.parquet'
                          WHERE "user" IS NOT NULL AND "user"._id IS NOT NULL""").fetchall()
    assert_scores(influence.mention_influence(spark, folder), solved(rows))


@pytest.mark.parametrize("rows", [
    # a chain, a circle of two, and an account that a third of all posts mention; names are made up
    [("a", "@b"), ("b", "@c"), ("c", "@d x@e @@f .@G! @g"), ("x", "@y @y"), ("y", "@X @y"), ("no name", "@z"), ("q\n", "@z"), (None, "@z")],
    [(f"u{i}", "@star" if i % 3 == 0 else f"@u{i * 7 % 60}") for i in range(60)], [("alone", None)], []])
def test_influence_on_small_networks(spark, rows):
    posts = spark.createDataFrame(rows, "screen_name string, text string")
    assert_scores(influence.influence(*influence.mention_links(posts)), solved(rows))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_suggestions_match_sql(spark, sf_dir, data):
    folder = os.path.join(os.path.dirname(sf_dir), data)
    assert_same(suggestions.suggest_hashtags(spark, folder), duck(folder), suggestions.SUGGEST_HASHTAGS_SQL)


def test_suggestions_match_brute_force(spark):
    rng = random.Random(4)
    posts = [(i, ["hot"] * (i % 3 == 0) + [f"t{int(rng.paretovariate(0.7)) % 30}" for _ in range(rng.randrange(6))]) for i in range(300)]
    posts += [(1000, [f"t{i}" for i in range(28)]), (1001, []), (1002, None)]
    carry = defaultdict(set)
    for i, tags in posts:
        for t in set(tags or []):
            carry[t].add(i)
    expected = set()
    for i, tags in posts:
        best = {}
        for a in set(tags or []):
            for b in set(carry) - set(tags):
                both = len(carry[a] & carry[b])
                if both >= 2:
                    best[b] = max(best.get(b, 0), both / len(carry[a]))
        order = sorted(best, key=lambda b: (-best[b], -len(carry[b]), b))[:3]
        expected |= {(i, r, b, best[b]) for r, b in enumerate(order, 1)}
    table = spark.createDataFrame(posts, "id long, hashtags array<string>")
    assert {tuple(r) for r in suggestions.suggested_tags(table, 3).collect()} == expected
