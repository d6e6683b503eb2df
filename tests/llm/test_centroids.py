"""Integer k-means against a plain Python version on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tickframe.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(rows, clusters, rounds, components):
    """vec_id to (cluster, distance), and the final centroids."""
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [p for _, p in sorted(points, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))][:clusters]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, p in points:
            members[nearest(p)[1]].append(p)
        centroids = [[sum(xs) // len(xs) for xs in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return [(i, *nearest(p)) for i, p in points], centroids


@pytest.mark.parametrize("count, clusters", [(150, 7), (3, 7)])
def test_clusters_equal_the_plain_version(spark, count, clusters):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, -0.0049, 0.0, 0.25, rng.uniform(-3, 3)]) for _ in range(4)]) for i in range(count)]
    rows += [rows[0], (900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [math.nan] * 4), (904, [math.inf] * 4)]
    # Spark stores single precision; the plain version must see the same numbers.
    df = spark.createDataFrame([(i, v, "mine", 1) for i, v in rows], SCHEMA)
    stored = [(r.vec_id, r.embedding) for r in df.collect()]
    expected, centroids = plain_clusters(stored, clusters, 3, 4)
    found = cluster_vectors(df, clusters, 3, components=4).collect()
    assert sorted((r.vec_id, r.distance, r.cluster) for r in found) == sorted(expected)
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    inertia = {k: sum(d for _, d, c in expected if c == k) for k in range(clusters)}
    for r in found:
        assert (r.centroid_sha256, r.cluster_inertia, r.inertia) == (
            digest(centroids[r.cluster]), inertia[r.cluster], sum(inertia.values()))


def test_no_usable_vector_gives_no_rows(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None, "a", 1)], SCHEMA)).collect() == []
