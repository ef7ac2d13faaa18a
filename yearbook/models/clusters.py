"""Deterministic k-means clustering of economies.

MLlib initialises k-means from a sample that depends on partitioning. The initialisations here are fixed, so
results are reproducible. One of them is an equal-frequency binning of a single measure, so the result is never
worse than that baseline. Each iteration over all countries is one aggregation that returns a row per cluster.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    count_if,
    element_at,
    expr,
    lit,
    sqrt,
    struct,
    transform,
)

from yearbook.errors import ConvergenceError
from yearbook.functions.numeric import count_true
from yearbook.models.profiles import PROFILE_MEASURES
from yearbook.operators.groups import with_rank

Centroid = tuple[float, ...]

# Round centroids so that floating-point summation order cannot affect the result.
CENTROID_DECIMALS = 12
SAME_PROFILE_TOLERANCE = 1e-10

# These thresholds give the grid four bins per standardised dimension, regardless of the number of countries.
NORMAL_QUARTILES = (-0.6745, 0.0, 0.6745)
MAX_GRID_ITERATIONS = 50
NUM_RESTARTS = 20


def cluster_economies(
    profiles_df: DataFrame,
    num_clusters: int = 5,
    dimensions: int = len(PROFILE_MEASURES),
    seed_dimension: int = PROFILE_MEASURES.index("life_expectancy"),
    tolerance: float = 0.01,
    max_steps: int = 200,
) -> DataFrame:
    """Return each country's ``cluster_no`` and its ``distance`` from that cluster's centroid.

    The algorithm converges when the fraction of countries closer to another centroid is at most ``tolerance``.
    Raises ``ConvergenceError`` if it does not converge within ``max_steps`` iterations.
    """
    centroids = _init_centroids(profiles_df, num_clusters, dimensions, seed_dimension)
    if not centroids:
        return profiles_df.select(
            "country_code", lit(1).alias("cluster_no"), lit(0.0).alias("distance")
        )

    # Invariant: after each iteration, the centroids are the means of the clusters defined by the assignment.
    assignment = lit(0)
    for _ in range(max_steps):
        candidates = _reseed_empty_clusters(profiles_df, centroids, num_clusters)
        cluster_stats = _run_kmeans_step(profiles_df, candidates, assignment)
        num_reassigned = sum(row.moved for row in cluster_stats)
        num_countries = sum(row.members for row in cluster_stats)
        if (
            len(candidates) == len(centroids)
            and num_reassigned <= tolerance * num_countries
        ):
            break
        assignment = _nearest_cluster(
            [candidates[row.cluster_no - 1] for row in cluster_stats]
        )
        centroids = [tuple(row.centre) for row in cluster_stats]
    else:
        raise ConvergenceError(f"The clusters had not settled after {max_steps} steps")

    distance = sqrt(element_at(_squared_distances(centroids), col("cluster_no"))).alias(
        "distance"
    )
    return profiles_df.withColumn("cluster_no", assignment).select(
        "country_code", "cluster_no", distance
    )


def _run_kmeans_step(
    profiles_df: DataFrame, centroids: list[Centroid], assignment: Column
) -> list[Row]:
    """Assign countries to their nearest centroid and return each cluster's mean, size and reassignment count."""
    cluster_stats_df = (
        profiles_df.withColumn("cluster_no", _nearest_cluster(centroids))
        .groupBy("cluster_no")
        .agg(
            _centroid_agg(len(centroids[0])),
            count("*").alias("members"),
            count_if(col("cluster_no") != assignment).alias("moved"),
        )
    )
    return sorted(cluster_stats_df.collect())


def _init_centroids(
    profiles_df: DataFrame, num_clusters: int, dimensions: int, seed_dimension: int
) -> list[Centroid]:
    """Run k-means on the cell means of a coarse grid with several restarts and return the best centroids."""
    sort_key = struct(col("profile")[seed_dimension], "country_code")
    ranked_df = with_rank(
        profiles_df, "place", [], sort_key, {"total": lit(1)}, dtype="long"
    )
    quartiles = transform(
        "profile",
        lambda value: count_true(value >= threshold for threshold in NORMAL_QUARTILES),
    )
    cells = sorted(
        ranked_df.groupBy(
            expr(f"(place - 1) * {num_clusters} DIV total AS label"), quartiles
        )
        .agg(_centroid_agg(dimensions), count("*").alias("members"))
        .collect()
    )
    if not cells:
        return []
    labels, means, weights = (
        np.array([cell[name] for cell in cells])
        for name in ("label", "centre", "members")
    )
    rng = np.random.default_rng(0)
    random_centroids = (
        means[rng.permutation(len(means))[:num_clusters]] for _ in range(NUM_RESTARTS)
    )
    initialisations = [
        labels,
        *(
            _pairwise_distances(means, seeds).argmin(axis=1)
            for seeds in random_centroids
        ),
    ]
    _, centroids = min(
        (_fit_weighted_kmeans(means, weights, init) for init in initialisations),
        key=lambda result: result[0],
    )
    return sorted(
        {tuple(centroid) for centroid in centroids.round(CENTROID_DECIMALS).tolist()}
    )


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from the given labels and return the sum of squared distances and the centroids."""
    for _ in range(MAX_GRID_ITERATIONS):
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        distances = _pairwise_distances(points, centroids)
        labels, previous_labels = distances.argmin(axis=1), labels
        if np.array_equal(labels, previous_labels):
            break
    return weights @ distances.min(axis=1) ** 2, centroids


def _pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def _reseed_empty_clusters(
    profiles_df: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed each empty cluster at the profile farthest from its nearest centroid, while distinct profiles remain."""
    while len(centroids) < num_clusters:
        max_sq_distance, profile = profiles_df.agg(
            F.max(struct(array_min(_squared_distances(centroids)), "profile"))
        ).first()[0]
        if max_sq_distance <= SAME_PROFILE_TOLERANCE**2:
            break
        centroids = [*centroids, tuple(profile)]
    return centroids


def _centroid_agg(dimensions: int) -> Column:
    mean_exprs = ", ".join(
        f"round(avg(profile[{axis}]), {CENTROID_DECIMALS})"
        for axis in range(dimensions)
    )
    return expr(f"array({mean_exprs}) AS centre")


def _squared_distances(centroids: list[Centroid]) -> Column:
    """Return the squared distance from ``profile`` to each centroid.

    The centroids form a single array constant, so every iteration reuses the generated code without recompiling.
    """
    terms = " + ".join(
        f"pow(profile[{axis}] - centre[{axis}], 2)" for axis in range(len(centroids[0]))
    )
    return expr(
        f"transform(cast(parse_json('{json.dumps(centroids)}') AS array<array<double>>), centre -> {terms})"
    )


def _nearest_cluster(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")
