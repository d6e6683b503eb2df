"""K-means clustering of vectors in whole numbers, so that every run gives the same clusters.

Distances are column expressions: ``zip_with`` and ``aggregate`` measure a vector against each
centroid, a literal array, and ``array_min`` of (distance, number) picks the nearest. A round's
new centroids are sums of columns, one row per cluster; nothing else reaches the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import materialize

CLUSTERS = 40
ROUNDS = 5
SCALE = 256             # steps per unit that components are cut to
COMPONENTS = 64
SEED = "2"


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, point, norm)`` of the vectors with the right length and only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = vectors.where((F.size("embedding") == components) & F.forall("embedding", finite))
    points = kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point"))
    return points.withColumn("norm", _total(F.transform("point", lambda x: x * x)))


def nearest(centroids: list[list[int]]) -> Column:
    """A struct ``(distance, cluster)`` of the centroid nearest to ``point``; the smaller number wins a tie.

    The squared distance is the point's own norm, less twice the product of both, plus the centroid's norm.
    """

    size = len(centroids[0])
    flat = F.lit(np.array(centroids, np.int64).ravel())         # the plan holds the arrays as one constant
    arrays = F.transform(F.sequence(F.lit(0), F.lit(len(centroids) - 1)), lambda k: F.slice(flat, k * size + 1, F.lit(size)))
    norms = F.lit(np.array([sum(x * x for x in centroid) for centroid in centroids], np.int64))

    def measured(centroid: Column, number: Column) -> Column:
        product = _total(F.zip_with("point", centroid, lambda a, b: a * b))
        return F.struct((F.col("norm") - 2 * product + F.get(norms, number)).alias("distance"), number.alias("cluster"))

    return F.array_min(F.transform(arrays, measured))


def first_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: str = SEED) -> list[list[int]]:
    """The points whose seeded id hashes are smallest, in this order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    return [list(row["point"]) for row in rows]


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the mean of its points, rounded down; one without points stays."""
    sums = [F.sum(F.get("point", F.lit(at))).alias(f"s{at}") for at in range(len(centroids[0]))]
    assigned = points.select("point", nearest(centroids)["cluster"].alias("cluster"))
    out = list(centroids)
    for cluster, rows, *totals in assigned.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        out[cluster] = [total // rows for total in totals]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    components: int = COMPONENTS, scale: int = SCALE, seed: str = SEED) -> DataFrame:
    """Cluster the vectors of ``embedding``. Returns a row per vector kept.

    Columns: ``vec_id``, ``cluster``, ``distance`` (squared, in whole steps), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``.
    Vectors that are null, have another length or hold a null or non-finite component are left
    out. Repeated rows count each. With fewer vectors than clusters, every vector starts one;
    without any, the result is empty. Components beyond 2**27 steps can overflow, which is an error.
    """
    points = materialize(whole_vectors(vectors, components, scale))
    centroids = first_centroids(points, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(points, centroids)
    spark = vectors.sparkSession
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids)]
    best = nearest(centroids or [[0] * components])
    assigned = materialize(points.select("vec_id", best.alias("best")).select("vec_id", "best.*"))
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    about = (spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(inertia, "cluster")
                  .withColumn("inertia", F.lit(total).cast("long")))
    return assigned.join(F.broadcast(about), "cluster").select(         # a row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable vector of the embeddings table."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
