import numpy as np
import pytest

from postlens.llm import whitening as wh

SCHEMA = "vec_id long, embedding array<float>, x string, deviation string, n int"


def vectors(n, length=6, seed=0):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, length)) * np.arange(1, length + 1)).astype(np.float32).astype(float).tolist()


def whitened(spark, rows, most=16):
    table = wh.in_steps(spark.createDataFrame([(i, r, "a", "b", 1) for i, r in enumerate(rows)], SCHEMA))
    fit = table.select("x").distinct()
    model = wh.fit_whitening(fit, most)
    return {r.vec_id: r for r in wh.whiten(table, model).collect()}, model, fit


def test_equals_a_plain_computation(spark):
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    rows = vectors(300)
    rows += rows[:50] * 3 + odd
    found, model, fit = whitened(spark, rows, 4)
    x = np.floor(64 * np.array(rows[:300])).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    z = (n * distinct - sums) / n
    values, components = np.linalg.eigh(z.T @ z / n)
    expected = (n * x - sums) / n @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert sorted(found) == list(range(450))
    for i in range(450):
        row = found[i]
        assert np.allclose(np.abs(row.whitened), np.abs(expected[i % 300 if i < 300 else (i - 300) % 50]), atol=1e-9)
        assert row.n == 1
    assert found[7].deviation == sum(int(v) ** 2 for v in n * x[7] - sums)
    assert wh.identity_error(fit, model) < 1e-12
    assert model.total_variance == pytest.approx(values.sum())


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None, []]])
def test_tables_without_variance_have_no_components(spark, rows):
    found, model, fit = whitened(spark, rows)
    assert len(model.values) == 0
    assert all(r.whitened == [] for r in found.values())
    assert wh.identity_error(fit, model) == 0


def test_directions_without_variance_are_left_out(spark):
    rows = [[a, 2 * a, b] for a, b, _ in vectors(100, 3)]
    rows = [[round(v * 64) / 64 for v in r] for r in rows]
    rows = [[a, 2 * a, b] for a, _, b in rows]
    assert len(whitened(spark, rows)[1].values) == 2


@pytest.mark.parametrize("values", [
    [5, 5, 5 + 1e-9, 5 - 1e-7, 3, 3 + 1e-12, *np.linspace(1, 2, 20)], [1] * 12, [1] * 6 + [0] * 6, [7], [1e-20, 3e-20]])
def test_eigenvectors_with_clustered_values(values):
    rng = np.random.default_rng(1)
    turn, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, x = wh.precise_eigenvectors(a)
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-14
    assert np.abs(a @ x - x * found).max() < 2e-15 * max(values)
    assert (np.diff(found) <= 0).all()
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=5e-15 * max(values))
