import itertools

import pytest

from postlens.operators import itemsets as ops
from postlens.plans import itemsets
from tests.oracle import assert_same, duck, spark_rows

CASES = [
    ("itemsets_fpgrowth", itemsets.itemsets_fpgrowth, itemsets.ITEMSETS_SQL),
    ("itemsets_apriori", itemsets.itemsets_apriori, itemsets.ITEMSETS_SQL),
    ("itemsets_maximal", itemsets.itemsets_maximal, itemsets.MAXIMAL_SQL),
    ("rank_itemsets", itemsets.rank_itemsets, itemsets.RANK_ITEMSETS_SQL),
    ("engagement_itemsets_fpgrowth", itemsets.engagement_itemsets_fpgrowth, itemsets.ENGAGEMENT_ITEMSETS_SQL),
    ("engagement_itemsets_apriori", itemsets.engagement_itemsets_apriori, itemsets.ENGAGEMENT_ITEMSETS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


# Hand-made baskets: repeated, case-variant and accented tags.
BASKETS = [(1, ["a", "b"]), (2, ["a", "b"]), (3, ["a", "b", "c"]), (4, ["a", "c"]),
           (5, ["A", "ab"]), (6, ["caffè"])]


def brute_force(baskets, min_count):
    counts = {}
    for _, items in baskets:
        s = sorted(set(items))
        for r in range(1, len(s) + 1):
            for combo in itertools.combinations(s, r):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


@pytest.mark.parametrize("miner", ["fpgrowth", "apriori"])
def test_miners_equal_brute_force(spark, miner):
    df = spark.createDataFrame(BASKETS, "id bigint, items array<string>")
    fn = ops.itemsets_fpgrowth if miner == "fpgrowth" else ops.itemsets_apriori
    got = {tuple(r["items"]): r["support"] for r in fn(df, 2).collect()}
    assert got == brute_force(BASKETS, 2)
    assert got[("a",)] == 4 and got[("a", "b")] == 3 and got[("a", "c")] == 2


def test_apriori_max_size(spark):
    df = spark.createDataFrame(BASKETS, "id bigint, items array<string>")
    got = {tuple(r["items"]) for r in ops.itemsets_apriori(df, 2, max_size=1).collect()}
    assert got == {("a",), ("b",), ("c",)}


def test_maximal(spark):
    df = spark.createDataFrame(BASKETS, "id bigint, items array<string>")
    got = spark_rows(ops.itemsets_maximal(ops.itemsets_fpgrowth(df, 2)))
    assert set(got) == {(("a", "b"), 3), (("a", "c"), 2)}


def test_too_few_baskets(spark):
    df = spark.createDataFrame([(1, ["a"])], "id bigint, items array<string>")
    assert ops.itemsets_fpgrowth(df, 2).count() == 0
    assert ops.itemsets_apriori(df, 2).count() == 0


def test_rank_labels(spark):
    df = spark.createDataFrame(BASKETS, "id bigint, items array<string>")
    ranked = ops.rank_itemsets(ops.itemsets_fpgrowth(df, 2)).orderBy("rank").collect()
    assert [(r["rank"], r["itemset"], r["size"], r["support"]) for r in ranked] == [
        (1, "{a}", 1, 4), (2, "{a, b}", 2, 3), (3, "{b}", 1, 3), (4, "{a, c}", 2, 2), (5, "{c}", 1, 2)]


def test_maximal_sets_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(ops, "SETS_PER_TASK", 10)
    sets = spark.createDataFrame([([f"a{i}"], 3) for i in range(40)] + [([f"a{i}", f"b{i}"], 2) for i in range(25)],
                                 ops.ITEMSET_SCHEMA)
    found = ops.itemsets_maximal(sets)
    assert found.rdd.getNumPartitions() == 7
    assert sorted(map(tuple, found.collect())) == sorted([([f"a{i}"], 3) for i in range(25, 40)]
                                                         + [([f"a{i}", f"b{i}"], 2) for i in range(25)])


def test_odd_baskets_count_as_they_stand(spark):
    rows = [(1, ["a", "b", "c"]), (1, ["c", "b", "a", "a"]), (None, ["a", "b"]), (None, ["a", "b"]), (2, ["a", "b", None]),
            (3, [None, "d"]), (4, []), (5, None), (6, ["d"])]
    found = ops.itemsets_apriori(spark.createDataFrame(rows, "id bigint, items array<string>"), 2)
    # rows of one id are one basket in which each item occurs several times; those without an id count for single items only
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(["a"], 5), (["b"], 5), (["c"], 2), (["d"], 2), ([None], 2), (["a", "b"], 5), (["a", "c"], 4), (["b", "c"], 4),
         (["a", "b", "c"], 8)], key=str)


def test_only_sets_that_can_grow_are_carried_on(spark):
    held = spark.createDataFrame([(["a"], ["c", "b", "d"]), (["b"], ["d"])], "items array<string>, followers array<string>")
    assert sorted((r["items"], sorted(r["followers"])) for r in ops._extended(held).collect()) == [
        (["a", "b"], ["c", "d"]), (["a", "c"], ["d"])]
