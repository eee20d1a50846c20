from collections import Counter

import pytest

from postlens.llm import mixture
from tests.llm.rows import prose, table


def filled(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by resharing the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {n: weights[i % 3] for i, n in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = share * sum(sizes.values()) - sum(target.values())
        level = left / sum(weight[n] for n in free)
        over = {n for n in free if level * weight[n] > most * sizes[n]}
        target |= {n: most * sizes[n] for n in over} or {n: level * weight[n] for n in free}
        free -= over or free
    return target


def test_targets_are_met(spark):
    sources = [["b", "a", None, "c", "é", "b", "b"][i % 7] for i in range(700)]
    docs = table(spark, [prose(i, 5 + i % 60) for i in range(700)], sources)
    rows = mixture.mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.row.source] += r["size"]
        taken[r.row.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 2
    target = filled(sizes)
    for r in rows:
        assert r.target == pytest.approx(target[r.row.source])
    assert all(abs(taken[s] - target[s]) <= 33 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixture.mix_sources(docs.repartition(3)).collect()))


def test_choice_is_a_plain_pareto_sample(spark):
    """Sort each source by random odds over inclusion odds, and take documents until its words are reached."""
    docs = table(spark, [prose(i, 3 + i * i % 211) for i in range(600)], ["aabbbc"[i % 6] for i in range(600)])
    rows = mixture.mix_sources(docs).selectExpr(
        "row.source", "size", "source_size", "target", "copies",
        f"(shiftrightunsigned(xxhash64({mixture.SEED}, row.doc_id, row.source, size), 11) + 0.5) / {1 << 53}D as u").collect()
    unequal = 0
    for source in "abc":
        own = [r for r in rows if r.source == source]
        whole, part = divmod(own[0].target / own[0].source_size, 1)
        chance = {r: (r["size"] + 1) / (r["size"] + mixture.SHORT_WORDS) for r in own}
        mean = sum(r["size"] * c for r, c in chance.items()) / own[0].source_size

        def rank(r, part=part, chance=chance, mean=mean):
            p = min(1.0, part * chance[r] / mean)
            return r.u / (1 - r.u) * (1 - p) / p if p else 2.0, r.u

        words, taken = 0, set()
        for r in sorted(own, key=rank) if part else []:
            if words + r["size"] / 2 <= part * r.source_size:
                taken.add(r)
            words += r["size"]
        assert {r for r in own if r.copies > whole} == taken
        unequal += taken != set(sorted(own, key=lambda r: r.u)[:len(taken)])
    assert unequal


def test_chance_favours_documents(spark):
    from pyspark.sql import functions as F
    docs = table(spark, [prose(i, 20) for i in range(900)], ["abc"[i % 3] for i in range(900)])
    likely = F.when(F.col("doc_id") < 450, 4.0).otherwise(1.0)
    copies = {r.row.doc_id: r.copies for r in mixture.mix_sources(docs, chance=likely).collect() if r.row.source == "b"}
    likely_ones, others = ([c for i, c in copies.items() if (i < 450) == first] for first in (True, False))
    assert all(likely_ones) and not all(others)


def test_odd_rows(spark):
    docs = table(spark, [None, "", "a", "a b c"], [None, "x", "x", None])
    found = mixture.mixed_documents(docs.union(docs))
    assert found.columns == [*docs.columns, "copies"]
    assert len(mixture.mix_sources(docs).collect()) == 4
    assert mixture.mix_sources(docs.limit(0)).count() == 0
