"""Whitened vectors against a plain decomposition."""

import numpy as np

from feedframe.llm import whitening
from feedframe.llm.whitening import whiten


def made_vectors():
    random = np.random.default_rng(7)
    mixing = random.normal(size=(12, 12)) * np.geomspace(1, 0.05, 12)
    rows = [(k, v.tolist()) for k, v in enumerate(random.normal(size=(700, 12)) @ mixing)]
    rows += rows[:5]
    odd = [None, [], [1.0] * 3, [1.0, None] * 6, [float("nan")] * 12, [float("-inf")] + [0.0] * 11]
    return rows + [(9000 + k, v) for k, v in enumerate(odd)]


def test_matches_a_plain_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 12 * 100)
    rows = made_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = whiten(df).collect()
    good = rows[:705]
    assert sorted(r.id for r in found) == sorted(i for i, _ in good)

    x = np.floor(np.array([v for _, v in good]) * 1024).astype(int) + 100000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    expected = dict(zip((i for i, _ in good), (x - x.mean(axis=0)) @ vectors / np.sqrt(values)))
    exact = {i: sum((705 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for (i, _), row in zip(good, x)}
    signs = np.sign(np.array(found[0].whitened) * expected[found[0].id])
    for r in found:
        assert np.allclose(r.whitened, signs * expected[r.id], atol=1e-8)
        assert (r.n, int(r.deviation)) == (705, exact[r.id]) and r.identity_error < 1e-9
        assert np.allclose(r.explained, values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)


def test_without_variance_or_rows(spark):
    df = spark.createDataFrame([(1, [0.5, 2.0])] * 3, "vec_id int, embedding array<float>")
    assert [(r.id, r.n, int(r.deviation), r.whitened) for r in whiten(df).collect()] == [(1, 3, 0, [])] * 3
    assert whiten(df.limit(0)).count() == 0
    line = spark.createDataFrame([(k, [float(k), 1.0], 5) for k in range(4)], "vec_id int, embedding array<float>, row int")
    assert {len(r.whitened) for r in whiten(line).collect()} == {1}
