"""Nearest neighbours against all distances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from basketlens.llm import neighbours


def test_recall_and_order(spark):
    random = np.random.default_rng(8)
    points = random.standard_normal((3000, 16))
    points[5:25] = points[4]        # many equal vectors
    rows = [(i, p.tolist(), None) for i, p in enumerate(points)]
    rows += [(3001, None, 1), (3002, [0.0] * 16, 1), (3003, [float("nan")] * 16, 1), (3004, [None] * 16, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key int")
    found = neighbours.search(vectors, F.col("vec_id") % 50 == 4).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(np.square(points - points[query]).sum(axis=1))
        best = [i for i in np.lexsort([np.arange(3000), distance]) if i != query][:10]
        assert list(own.sort_values("rank").vec_id) == [v for _, v in sorted(zip(own.score, own.vec_id))] and len(own) == 10
        assert np.allclose(own.score, distance[own.vec_id], atol=1e-12)
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 10 * found.query_id.nunique()
    assert set(found[found.query_id == 4].vec_id) == set(range(5, 15))


def test_few_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0])]
    found = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 0.0), (0, 2, 2, 2.0)]


def test_copies_at_the_head_do_not_narrow_the_slots(spark):
    """Vectors that lie close together, of which the first thousand are equal."""
    random = np.random.default_rng(9)
    points = 0.4 * random.standard_normal((4000, 16))
    points[:1100] = points[0]
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.search(vectors.coalesce(1), F.col("vec_id") % 40 == 0).toPandas()
    hits, wanted = 0, 0
    for query, own in found[found.query_id >= 1100].groupby("query_id"):
        distance = np.sqrt(np.square(points - points[query]).sum(axis=1))
        best = [i for i in np.lexsort([np.arange(4000), distance]) if i != query][:10]
        hits, wanted = hits + len(set(best) & set(own.vec_id)), wanted + 10
    assert hits >= 0.9 * wanted > 0
