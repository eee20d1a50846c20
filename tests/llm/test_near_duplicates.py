import re
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.llm import near_duplicates as nd
from postlens.llm.components import connected_components
from tests.llm.rows import ODD, prose, table


def expected(texts):
    """Class and links of each text by comparing all pairs."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [[j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
             for i in range(len(sets))]
    classes = list(range(len(sets)))
    for _ in sets:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(sets))]
    return {i: (classes[i], len(links[i])) for i in range(len(sets))}


def test_classes_match_all_pairs(spark):
    texts = list(ODD)
    for seed in range(12):
        words = prose(seed, 150).split()
        texts += [" ".join(words)] * (seed % 3 + 1)
        for edit in range(seed % 5):
            changed = list(words)
            changed[10 + 30 * edit:12 + 30 * edit] = ["new", str(edit)]
            texts.append(" ".join(changed))
    found = {r.doc_id: (r.class_id, r.n_links) for r in nd.near_duplicate_classes(table(spark, texts)).collect()}
    assert found == expected(texts)


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "FAMILY_ROWS", 16)
    monkeypatch.setattr(nd, "BUCKET_ROWS", 8)
    words = prose(3, 120).split()
    texts = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(60)]
    found = {r.doc_id: (r.class_id, r.n_links) for r in nd.near_duplicate_classes(table(spark, texts)).collect()}
    assert found == expected(texts)


def test_all_texts_of_a_crowded_node_meet(spark):
    paths = [(i, [1], [2], [3]) for i in range(50)] + [(i, [1], [2], [4]) for i in range(50, 55)]
    buckets = {}
    for r in nd._buckets(spark.createDataFrame(paths, "text_id long, p0 array<long>, p1 array<long>, p2 array<long>"), 3, 8).collect():
        buckets.setdefault(r.bucket, []).append(r.text_id)
    assert max(map(len, buckets.values())) < 50
    met = {pair for texts in buckets.values() for pair in combinations(sorted(texts), 2)}
    assert met == {*combinations(range(50), 2), *combinations(range(50, 55), 2)}


def test_crowded_group_is_joined_by_few_links(spark):
    paths = spark.range(128).selectExpr("id text_id", "array(1L) p0", "array(2L) p1", "array(3L) p2")
    buckets = nd._buckets(paths, 3, 16).withColumn("signature", F.lit(bytearray([1] * nd.SIGNATURE_BINS)))
    links = buckets.repartition("bucket").sortWithinPartitions("bucket", "text_id").mapInArrow(nd._alike(0.8), "a long, b long")
    found = connected_components(links).collect()
    assert len(found) == 128 and {r.component for r in found} == {0}
    assert links.count() < 2 * 128


def test_one_of_each_group_stays(spark):
    text = prose(5, 60)
    docs = table(spark, [text, text, prose(6, 60), None, "", text + " end"])
    again = docs.union(docs.where("doc_id = 0"))
    kept = nd.keep_one_of_each(again)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_texts_that_share_an_id_are_different_documents(spark):
    a, b = prose(7, 60), prose(8, 60)
    docs = spark.createDataFrame([(1, a), (5, a), (5, b), (5, b), (7, b + " end"), (None, a)], "doc_id long, text string")
    assert sorted(nd.keep_one_of_each(docs).collect(), key=str) == sorted([(1, a), (5, b), (None, a)], key=str)


def test_empty_table(spark):
    assert nd.keep_one_of_each(table(spark, ["a"]).limit(0)).count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1, max_size=30))
def test_components(spark, edges):
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    root = {x: x for e in edges for x in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    assert found == root
