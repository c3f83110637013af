"""Clusters of whole-number vectors against distances computed directly."""

import numpy as np
from pyspark.sql import functions as F

from cardflow.llm.integer_kmeans import cluster


def direct(vectors, starts, rounds):
    centroids = np.array(starts, np.int64)
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        home = distances.argmin(axis=1)
        if step < rounds:
            centroids = np.array([vectors[home == k].sum(axis=0) // (home == k).sum() if (home == k).any() else c
                                  for k, c in enumerate(centroids)])
    return home, distances.min(axis=1), centroids


def test_equals_distances_computed_directly(spark):
    chance = np.random.default_rng(4)
    vectors = chance.integers(-50, 50, (400, 6))
    vectors[200:] = vectors[:200]
    starts = [*vectors[:4].tolist(), vectors[0].tolist(), [9_000] * 6]
    table = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "id long, vector array<long>")
    got = {r.id: r for r in cluster(table.repartition(5), starts, rounds=4).collect()}
    home, distance, centroids = direct(vectors, starts, 4)
    assert len(got) == 400
    for k, row in got.items():
        assert (row.cluster, row.distance, row.centroid) == (home[k], distance[k], centroids[home[k]].tolist())
        assert (row.cluster_inertia, row.inertia) == (distance[home == home[k]].sum(), distance.sum())


def test_odd_vectors_and_empty_tables(spark):
    rows = [("a", [1, 2]), ("a", [1, 2]), (None, [5, 5]), ("b", None), ("c", [1, None]), ("d", [1]), ("e", [2**40, 0]), ("f", [])]
    table = spark.createDataFrame(rows, "cluster string, vector array<long>")
    got = cluster(table.withColumnRenamed("cluster", "name"), [[1, 2], [5, 6]], rounds=1).collect()
    assert sorted((str(r.name), r.cluster, r.distance) for r in got) == [("None", 1, 0), ("a", 0, 0), ("a", 0, 0)]
    assert cluster(table.withColumnRenamed("cluster", "name"), [], rounds=1).collect() == []
    assert cluster(table.select(F.lit(1).alias("id"), "vector").limit(0), [[1, 2]], rounds=2).collect() == []
