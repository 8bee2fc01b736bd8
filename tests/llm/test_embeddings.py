"""Links between vectors against all pairs compared."""

import numpy as np
import pytest

from feedframe.llm import embeddings
from feedframe.llm.embeddings import similar_vectors


def made_vectors():
    random = np.random.default_rng(4)
    rows = []
    for group in range(60):
        centre = random.normal(size=24)
        for _ in range(random.integers(1, 9)):
            vector = centre + random.normal(size=24) * random.choice([0, 0.1, 0.25, 0.4])
            rows.append((len(rows), vector.tolist(), int(group % 3)))
    rows += [(len(rows) + k, rows[0][1], None) for k in range(2)]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] + [1.0] * 23, [float("inf")] * 24]
    return rows + [(9000 + k, v, 0) for k, v in enumerate(odd * 2)]


def usable(row):
    return row[2] is not None and row[1] and None not in row[1] and np.isfinite(row[1]).all() and any(row[1])


def expected(rows):
    root, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    good = [r for r in rows if usable(r)]
    for x in good:
        for y in good:
            if x[0] < y[0] and x[2] == y[2]:
                a, b = np.array(x[1]), np.array(y[1])
                if a @ b >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b):
                    links[x[0]] += 1
                    links[y[0]] += 1
                    low, high = sorted((root[x[0]], root[y[0]]))
                    root = {k: low if v == high else v for k, v in root.items()}
    return {i: (links[i], root[i], root[i] == i) for i in root}


@pytest.mark.parametrize("tile", [2048, 3])
def test_matches_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rows = made_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(df).collect()}
    assert found == expected(rows)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (None, [2.0, 4.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = sorted((r.id or 0, r.n_links, r.component_id, r.kept) for r in similar_vectors(df).collect())
    assert found == [(0, 1, 3, False), (3, 1, 3, True), (3, 1, 3, True)]
    assert similar_vectors(df.limit(0)).count() == 0
