"""Organ failure profiles from k-means clustering of each patient's worst SOFA component scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.frames import create_local_df
from wardlake.plans.sofa import SOFA, compute_hourly_scores
from wardlake.session import materialize
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake
from wardlake.sources.table import TableSpec

PROFILE_COUNT = 4
ORGAN_PROFILES_TABLE = TableSpec("models.organ_profiles")

_RESTARTS, _SEED = 24, 7


def learned_organ_profiles(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster patients into four profiles, and save each cluster's centroid and size.

    Spark aggregates the cohort to distinct vectors and their counts. Clustering those few
    thousand weighted points on the driver is equivalent, and cheap enough to restart many times.
    """
    organ_cols = SOFA.component_columns
    patients_df = materialize(
        compute_hourly_scores(Sources(spark, source_dir))
        .groupBy("subject_id")
        .agg(*(F.max(name).alias(name) for name in organ_cols))
    )
    # Safe to collect at any cohort size: six components form at most 5^5 * 3 distinct vectors.
    vector_counts = sorted(patients_df.groupBy(organ_cols).count().collect())
    matrix = np.array(vector_counts, dtype=np.int64).reshape(-1, len(organ_cols) + 1)
    vectors, weights = matrix[:, :-1], matrix[:, -1]
    labels, centroids = weighted_kmeans(
        vectors, weights, min(PROFILE_COUNT, len(vectors))
    )

    profiles_df = create_local_df(
        spark,
        [
            (n, int(weights[labels == n].sum()), *centroid)
            for n, centroid in enumerate(centroids.tolist())
        ],
        ", ".join(
            [
                "cluster_no int",
                "patient_count bigint",
                *(f"{o} double" for o in organ_cols),
            ]
        ),
    )
    Lake.at(spark, lake_dir).table(ORGAN_PROFILES_TABLE).replace(
        profiles_df.coalesce(1)
    )

    distances = np.linalg.norm(vectors - centroids[labels], axis=1)
    assignments_df = create_local_df(
        spark,
        zip(*vectors.T.tolist(), labels.tolist(), distances.tolist(), strict=True),
        ", ".join(
            [*(f"{o} int" for o in organ_cols), "cluster_no int", "distance double"]
        ),
    )
    clustered_df = patients_df.join(F.broadcast(assignments_df), organ_cols)
    return clustered_df.select("subject_id", *assignments_df.columns)


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster distinct points into ``n_clusters`` non-empty clusters; return labels and centroids.

    Selects the lowest-cost result of several runs of Lloyd's algorithm, initialized by k-means++.
    """
    if n_clusters == len(points):
        return np.arange(n_clusters), points.astype(float)
    rng = np.random.default_rng(_SEED)
    initializations = (
        _init_centroids(points, weights, n_clusters, rng) for _ in range(_RESTARTS)
    )
    runs = (_run_lloyd(points, weights, centroids) for centroids in initializations)
    return min(
        runs, key=lambda run: weights @ ((points - run[1][run[0]]) ** 2).sum(axis=1)
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    indices = []
    sampling_weights = weights.astype(float)
    for _ in range(n_clusters):
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        ).astype(float)
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, initial_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def compute_centroids(labels: np.ndarray) -> np.ndarray:
        member_weights = (
            labels == np.arange(len(initial_centroids))[:, None]
        ) * weights
        return member_weights @ points / member_weights.sum(axis=1, keepdims=True)

    labels = _squared_distances(points, initial_centroids).argmin(axis=1)
    # Each iteration reduces the total squared distance, so the loop terminates.
    while True:
        new_labels = _squared_distances(points, compute_centroids(labels)).argmin(
            axis=1
        )
        if (new_labels == labels).all() or len(np.unique(new_labels)) < len(
            initial_centroids
        ):
            return labels, compute_centroids(labels)
        labels = new_labels
