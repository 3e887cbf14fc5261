"""Vector search and near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import vector_duplicates, vector_search

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [None, 1.0], [NAN, 1.0], [INF, 1.0], [0.0, 0.0]]


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, place int")


def clusters(seed: int, dim: int = 16) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    out = []
    for size, noise in ((1, 0), (2, 0.05), (40, 0.02), (60, 0.12), (90, 0.1), (30, 0)):
        centre = rng.standard_normal(dim)
        out += [(centre + noise * np.linalg.norm(centre) * rng.standard_normal(dim) / 2).astype("f4") for _ in range(size)]
    out += list(rng.standard_normal((150, dim)).astype("f4"))
    rng.shuffle(out)
    return [v.tolist() for v in out]


def test_search_finds_the_best(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    vectors = [[int(64 * x) for x in v] for v in clusters(1)]
    vectors[5:7] = [vectors[10], vectors[10]]  # ties
    all_rows = table(spark, vectors + ODD[:-1])
    got = vector_search.largest_inner_products(all_rows, F.col("vec_id") % 10 == 0, 5).collect()
    data = np.array(vectors)
    want = set()
    for q in range(0, len(vectors), 10):
        scores = data @ data[q]
        best = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, r + 1, i, float(scores[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_in_large_integers(spark):
    """Scores that double precision would round, and some beyond 64 bits."""
    rng = np.random.default_rng(4)
    vectors = rng.integers(-(2**28), 2**28, (60, 16)).tolist()
    vectors += [[x + (i == 0) for i, x in enumerate(vectors[3])], [2**62] * 16, [-(2**63)] * 16]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<long>")
    want = []
    for q in range(0, len(vectors), 3):
        scores = {i: sum(a * b for a, b in zip(v, vectors[q])) for i, v in enumerate(vectors) if i != q}
        scores = {i: max(1 - 2**63, min(2**63 - 1, s)) for i, s in scores.items()}
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:5])]
    got = vector_search.largest_inner_products(rows, F.col("vec_id") % 3 == 0, 5).collect()
    assert sorted(map(tuple, got)) == want


def test_search_in_small_tables(spark):
    assert vector_search.largest_inner_products(table(spark, []), F.lit(True), 5).collect() == []
    got = vector_search.largest_inner_products(table(spark, [[1, 2], [3, 4], [1]]), F.lit(True), 5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 11.0), (1, 1, 0, 11.0)]


@pytest.mark.parametrize("sizes", [(256, 4096), (32, 20)])
def test_links_and_groups(spark, monkeypatch, sizes):
    monkeypatch.setattr(vector_duplicates, "WINDOW", sizes[0])
    monkeypatch.setattr(vector_duplicates, "BLOCK", sizes[1])
    vectors = clusters(2)
    rows = vector_duplicates.near_duplicate_vectors(table(spark, vectors + ODD)).collect()
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    least = np.arange(len(vectors))
    for _ in vectors:
        least = np.minimum(least, np.where(near, least, len(vectors)).min(axis=1))
    n = len(vectors)
    got = {r.vec_id: r for r in rows}
    assert len(rows) == n + len(ODD)
    found = np.array([got[i].n_links for i in range(n)])
    assert (found <= near.sum(axis=1)).all()
    assert found.sum() >= 0.97 * near.sum()
    assert np.mean([got[i].component_id == least[i] for i in range(n)]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(n, n + len(ODD)))


def test_pairs_among_dense_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "WINDOW", 16)
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    dense = unit(np.sqrt(3) * unit(rng.standard_normal(64)) + unit(rng.standard_normal((1000, 64))))  # cosines of about 0.75
    other = unit(rng.standard_normal((2000, 64)))
    twins = unit(dense[:300] + 0.45 * unit(rng.standard_normal((300, 64))))
    data = np.concatenate([dense, other, twins])
    near = np.triu(data @ data.T >= 0.9, 1)
    assert near.sum() > 200
    component = {r.vec_id: r.component_id for r in vector_duplicates.near_duplicate_vectors(table(spark, data)).collect()}
    assert np.mean([component[a] == component[b] for a, b in np.argwhere(near).tolist()]) >= 0.97


def test_no_vectors(spark):
    assert vector_duplicates.near_duplicate_vectors(table(spark, [])).collect() == []
    rows = vector_duplicates.near_duplicate_vectors(table(spark, [[1, 2], [1, 2], [2, 4], [5]])).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in rows) == [(0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 0, 3)]
