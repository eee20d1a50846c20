import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import embedding_duplicates as ed

SCHEMA = "vec_id long, embedding array<float>, id string, copies int, task string"


def expected(rows, cosine=0.9):
    """Links and components by comparing all pairs."""
    length = max((len(r) for r in rows if r), default=0)
    good = [i for i, r in enumerate(rows) if r and len(r) == length and all(v is not None and np.isfinite(v) for v in r) and any(r)]
    out = {i: (0, i, True) for i in range(len(rows))}
    if good:
        u = np.array([rows[i] for i in good], dtype=float)
        u /= np.linalg.norm(u, axis=1, keepdims=True)
        linked = u @ u.T >= cosine
        component = np.arange(len(good))
        for _ in good:
            component = np.where(linked, component, len(good)).min(axis=1)
        for i, c, n in zip(good, component, linked.sum(axis=1) - 1, strict=True):
            out[i] = (int(n), good[c], good[c] == i)
    return out


def found(spark, rows):
    table = spark.createDataFrame([(i, r, "a", 9, "b") for i, r in enumerate(rows)], SCHEMA)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in ed.duplicate_embeddings(table).collect()}


def clusters(n, length, seed, spread):
    """Groups of vectors whose cosines lie on both sides of the limit, and one large group."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 8, length))
    centres[0] *= 1.5
    which = np.where(rng.random(n) < 0.3, 0, rng.integers(0, len(centres), n))
    rows = centres[which] + rng.normal(size=(n, length)) * spread
    return (rows * rng.uniform(0.01, 100, size=(n, 1))).astype(np.float32).astype(float).tolist()


@pytest.mark.parametrize(("length", "part_entries"), [(64, 1 << 20), (64, 64 * 40), (40, 40 * 25), (5, 5 * 30), (1, 20), (2, 60)])
def test_links_match_all_pairs(spark, monkeypatch, length, part_entries):
    monkeypatch.setattr(ed, "PART_ENTRIES", part_entries)
    monkeypatch.setattr(ed, "TILE", 32)
    rows = clusters(400, length, length, 0.3)
    rows += rows[:20] + [rows[5]] * 30
    assert found(spark, rows) == expected(rows)


def test_odd_vectors_link_with_nothing(spark):
    good = [[1.0, 0.0, 0.5], [1.0, 0.1, 0.5], [-1.0, 0.0, -0.5], [1e-30, 0.0, 5e-31], [1e14, 0.0, 5e13]]
    odd = [None, [], [0.0] * 3, [1.0, None, 0.5], [float("nan"), 0.0, 0.5], [float("inf"), 0.0, 0.5], [1.0, 0.0]]
    assert found(spark, odd + good + odd) == expected(odd + good + odd)


def test_tables_without_vectors(spark):
    assert found(spark, []) == {}
    assert found(spark, [None, []]) == {0: (0, 0, True), 1: (0, 1, True)}


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (None, [0.0, 1.0]), (4, [-1.0, 0.0])]
    got = ed.duplicate_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True), (4, 0, 4, True)], key=str)


def test_each_group_of_vectors_has_a_task_of_its_own(spark, monkeypatch):
    def groups(*_):
        def count(batches):
            n = len({task for batch in batches for task in batch.column("task").to_pylist()})
            yield pa.RecordBatch.from_arrays([pa.array([n])] * 3, names=["a", "b", "n_links"])
        return count

    monkeypatch.setattr(ed, "_compare", groups)
    monkeypatch.setattr(ed, "PART_ENTRIES", 16 * 40)
    vectors = spark.createDataFrame([(i, 1, row) for i, row in enumerate(clusters(400, 16, 3, 0.3))],
                                    "id long, copies long, vector array<double>")
    found = [r.a for r in ed.linked_vectors(vectors, 16).collect()]
    assert len(found) > 10
    assert max(found) == 1
