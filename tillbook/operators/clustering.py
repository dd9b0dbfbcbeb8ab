"""K-means that guarantees the requested number of clusters and fully converged centroids."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    inline,
    lit,
    max_by,
    struct,
)

from tillbook.functions.vectors import distance, vector_literal
from tillbook.workspace import checkpoint

Centroids = list[list[float]]

_INIT_MAX_ITERATIONS = 50


def k_means(
    points: DataFrame, k: int, starts: int = 3, max_steps: int = 1000
) -> DataFrame:
    """Add each point's ``cluster`` and the ``distance`` from its ``vector`` to the centroid.

    Returns fewer than ``k`` clusters only if there are fewer than ``k`` distinct vectors. Initial
    centroids come from the best of ``starts`` MLlib runs. MLlib may leave a cluster empty or stop
    before convergence, so further iterations reseed and update centroids until assignments are
    stable.

    Raises:
        RuntimeError: If the centroids have not converged after ``max_steps`` iterations.
    """
    points = checkpoint(points)
    centroids = [row.vector for row in points.select("vector").distinct().take(k + 1)]
    if not centroids:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    if len(centroids) > k:
        centroids = _iterate_until_converged(
            points, _best_initial_centroids(points, k, starts), k, max_steps
        )
    return points.select("*", inline(array(_nearest_centroid(centroids))))


def _best_initial_centroids(points: DataFrame, k: int, starts: int) -> Centroids:
    vectors = points.select(array_to_vector(col("vector")).alias("features"))
    models = [
        KMeans(k=k, seed=seed, maxIter=_INIT_MAX_ITERATIONS).fit(vectors)
        for seed in range(starts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _iterate_until_converged(
    points: DataFrame, centroids: Centroids, k: int, max_steps: int
) -> Centroids:
    mean_vector = array(*[avg(col("vector")[dim]) for dim in range(len(centroids[0]))])
    for _ in range(max_steps):
        cluster_means = (
            points.groupBy(_nearest_centroid(centroids).cluster)
            .agg(mean_vector)
            .collect()
        )
        new_centroids = [centroid for _, centroid in sorted(cluster_means)]
        if len(new_centroids) < k:
            new_centroids.append(
                points.agg(
                    max_by("vector", _nearest_centroid(new_centroids).distance)
                ).first()[0]
            )
        elif np.allclose(new_centroids, centroids, rtol=0, atol=1e-12):
            return centroids
        centroids = new_centroids
    raise RuntimeError(f"the centres had not settled after {max_steps} steps")


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = [
        struct(
            distance(col("vector"), vector_literal(centroid)).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))
