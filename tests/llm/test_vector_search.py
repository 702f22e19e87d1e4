"""Recall, exact scores and ties of the vector search against brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from cellarbook.llm import vector_search
from cellarbook.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr("cellarbook.llm.vector_search.BLOCK_ROWS", 300)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    vectors = (centres[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[1000:1900] = vectors[1000]
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    odd = [(5000, None, ""), (5001, [0.0] * 24, ""), (5002, [None] + [1.0] * 23, ""), (5020, [float("nan")] * 24, ""), (None, [1.0] * 24, "")]
    table = spark.createDataFrame(rows + odd + rows[:5], SCHEMA)
    found = nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 3000, 20):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        scores = exact @ exact[query]
        assert np.allclose([r.score for r in mine], scores[[r.vec_id for r in mine]], rtol=1e-12)
        assert all((a.score, -a.vec_id) > (b.score, -b.vec_id) for a, b in zip(mine, mine[1:]))
        scores[query] = -np.inf
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(3000), -(exact * exact[query]).sum(1) + 1e99 * (np.arange(3000) == query)))[:20]))
    assert len(found) == 150 * 20
    assert hits / len(found) >= 0.9


def test_recall_with_many_lists(spark, monkeypatch):
    """Vectors without clusters have their neighbours spread over many lists."""
    monkeypatch.setattr("cellarbook.llm.vector_search.LIST_ROWS", 8)
    vectors = np.random.default_rng(2).normal(size=(8000, 48))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score string")
    found = nearest_vectors(table, table.where("vec_id % 40 = 0")).collect()
    scores = vectors[::40] @ vectors.T
    scores[np.arange(200), np.arange(0, 8000, 40)] = -np.inf
    true = {(40 * q, i) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()) for i in row}
    assert len(found) == len(true) == 200 * 20
    assert len({(r.query_id, r.vec_id) for r in found} & true) / len(true) >= 0.95


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [1.0, 0.0], ""), (2, [3.0, 0.0], "")], SCHEMA)
    found = nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 3.0), (0, 2, 1, 1.0)]
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_memory_of_fitting_and_limits():
    """No matrix of all sampled vectors by all lists or queries (64 MB each here) is held at once."""
    vectors = np.random.default_rng(3).normal(size=(8000, 8))
    sample = pd.DataFrame({"vec_id": range(8000), "vector": list(vectors)})
    radius = np.linalg.norm(vectors, axis=1).max()
    tracemalloc.start()
    try:
        centroids = vector_search.fit_centroids(vector_search._lifted(vectors, radius), 1000, radius, rounds=2)
        vector_search.search_limits(centroids, sample, sample[:1000], 10**7, 20)
        centroids.lists_of(vectors)
        assert tracemalloc.get_traced_memory()[1] < 48e6
    finally:
        tracemalloc.stop()


def test_drawn_vectors_have_the_smallest_hashes(spark):
    table = spark.range(5000).selectExpr("id AS vec_id", "array(double(id), 1D) AS vector")
    hashed = table.selectExpr("vec_id", "xxhash64(vec_id) AS hash").toPandas().sort_values("hash")["vec_id"].tolist()
    for most in (100, 2499, 2500, 6000):
        drawn = vector_search.drawn_vectors(table, 5000, most)
        assert drawn["vec_id"].tolist() == hashed[:most]
        assert [v.tolist() for v in drawn["vector"]] == [[i, 1.0] for i in hashed[:most]]
