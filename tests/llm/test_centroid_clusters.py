import hashlib

import numpy as np

from headway.llm import centroid_clusters
from headway.llm.centroid_clusters import cluster_vectors, embedding_clusters, first_centroids, whole_vectors


def _lloyd(rows, centroids, rounds):
    """Assign and average in plain NumPy."""
    x, centroids = np.array([v for _, v in rows]), centroids.copy()
    nearest = lambda: ((x[:, None] - centroids) ** 2).sum(2)
    for _ in range(rounds):
        cluster = nearest().argmin(1)
        for k in set(cluster.tolist()):
            centroids[k] = x[cluster == k].sum(0) // (cluster == k).sum()
    return sorted((i, int(d.argmin()), int(d.min())) for (i, _), d in zip(rows, nearest())), centroids


def test_given_embeddings_match_numpy(spark, odd):
    found = embedding_clusters(spark, odd).collect()
    rows = []
    for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect():
        v = r.embedding
        if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v):
            rows.append((r.vec_id, [int(np.floor(1024 * x)) for x in v]))
    start = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:8]
    expected, centroids = _lloyd(rows, np.array([v for _, v in start]), 10)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == expected
    for r in found:
        assert r.cluster_inertia == sum(d for _, k, d in expected if k == r.cluster)
        assert r.inertia == sum(d for _, _, d in expected)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_blocks_ties_and_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(centroid_clusters, "CHUNK", 7)
    rng = np.random.default_rng(1)
    rows = [(i % 50, rng.integers(-5, 5, 70).tolist()) for i in range(100)] + [(3, [0] * 70)] * 20
    start = np.array([[0] * 70, [0] * 70, [10**6] * 70, [1] * 70])
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    found, centroids = cluster_vectors(vectors, start, 4)
    expected, moved = _lloyd(rows, start, 4)
    assert sorted(map(tuple, found.collect())) == expected
    assert (centroids == moved).all() and (centroids[2] == 10**6).all()


def test_vectors_that_are_not_whole_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.0001]), (2, [1.0]), (3, None), (4, [1.0, None]), (5, [nan, 1.0]), (6, [1.0, -inf]), (None, [1.0, 2.0]), (7, [])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumnRenamed("x", "vector")
    found = whole_vectors(embeddings, 2)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, [512, -1]), (None, [1024, 2048])]
    assert len(first_centroids(found, 8)) == 2
    assert cluster_vectors(found, first_centroids(found, 1), 3)[0].count() == 2


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert embedding_clusters(spark, scratch).collect() == []
