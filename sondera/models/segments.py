"""Cluster shops by score distribution using k-means.

MLlib computes the initial fit, but it may return empty clusters or centroids that are not the means
of their members. Neither is acceptable for segments, so the result is checked and refined if needed.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from sondera.functions.scores import HISTOGRAM, SCORES, histogram
from sondera.operators.layout import compute_once
from sondera.runtime import materialize
from sondera.surveys.shops import filter_known_shops

# Maximum centroid shift at convergence. A shop can then be closer to another centroid than to its
# own by at most twice this value.
_CONVERGENCE_TOLERANCE = 4e-4

# Profiles that are closer than this differ only by floating-point error.
_DISTANCE_EPSILON = 1e-12


def _euclidean_distance(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _centroids_literal(centroids: list[np.ndarray]) -> Column:
    return array(*map(lit, centroids))


def _assign_clusters(shops: DataFrame, centroids: list[np.ndarray]) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster`` and the distance to it as ``gap``."""
    distances_df = compute_once(
        shops, gaps=transform(_centroids_literal(centroids), _euclidean_distance)
    )
    nearest_idx = array_position("gaps", array_min("gaps")).cast("int") - 1
    return distances_df.withColumns({"cluster": nearest_idx, "gap": array_min("gaps")})


def _compute_centroids(assignments: DataFrame) -> list[np.ndarray]:
    """Compute the centroid of each non-empty cluster."""
    mean_profile = array(*(avg(col("profile")[i]) for i in range(len(HISTOGRAM))))
    return [
        np.array(row[1])
        for row in sorted(assignments.groupBy("cluster").agg(mean_profile).collect())
    ]


def _add_farthest_centroids(
    shops: DataFrame, centroids: list[np.ndarray], k: int
) -> list[np.ndarray]:
    """Add the farthest profiles as centroids until there are ``k`` or no distinct profile remains."""
    while len(centroids) < k:
        max_distance, profile = (
            _assign_clusters(shops, centroids)
            .agg(F.max(struct("gap", "profile")))
            .first()[0]
        )
        if max_distance <= _DISTANCE_EPSILON:
            break
        centroids = [*centroids, np.array(profile)]
    return centroids


def _fit_kmeans(shops: DataFrame, k: int) -> tuple[DataFrame, list[np.ndarray]]:
    """Fit k-means and return the shops with their ``cluster``, along with the centroids."""
    if shops.isEmpty():
        return shops.withColumn("cluster", lit(0)), [np.zeros(len(HISTOGRAM))]
    features_df = shops.select(array_to_vector("profile").alias("features"))
    # Only the row solver handles having fewer distinct profiles than clusters.
    kmeans = KMeans(k=k, seed=0, tol=_CONVERGENCE_TOLERANCE, maxIter=100, solver="row")
    means = kmeans.fit(features_df).clusterCenters()
    while True:
        centroids = _add_farthest_centroids(shops, means, k)
        assignments = _assign_clusters(shops, centroids)
        means = _compute_centroids(assignments)
        centroid_shifts = (
            np.linalg.norm(mean - centroid) for mean, centroid in zip(means, centroids)
        )
        if (
            len(means) == len(centroids)
            and max(centroid_shifts) <= _CONVERGENCE_TOLERANCE
        ):
            return assignments, means


def segment_shops(clean: DataFrame, k: int = 4, min_responses: int = 30) -> DataFrame:
    """Assign shops with at least ``min_responses`` to ``k`` segments, numbered by ascending score.

    ``distance`` is the Euclidean distance from a shop's score distribution to its segment centroid.
    """
    profile = array(*(col(name) / col("encuestas") for name in HISTOGRAM))
    shops = materialize(
        filter_known_shops(clean)
        .groupBy("tienda")
        .agg(*histogram("satisfaccion"), count("*").alias("encuestas"))
        .filter(col("encuestas") >= min_responses)
        .select("tienda", "encuestas", profile.alias("profile"))
    )
    assignments, centroids = _fit_kmeans(shops, k)
    ranks = (
        np.argsort(
            np.argsort([centroid[: len(SCORES)] @ SCORES for centroid in centroids])
        )
        + 1
    )
    return assignments.select(
        "tienda",
        "encuestas",
        lit(ranks.tolist())[col("cluster")].alias("segment"),
        _euclidean_distance(_centroids_literal(centroids)[col("cluster")]).alias(
            "distance"
        ),
    )
