"""Deterministic k-means for a small number of standardised features."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, struct

from mansard.workspace import cached

_POINTS_PER_TASK = 500_000
_ROUNDING_DIGITS = 8
_CONVERGENCE_TOLERANCE = 1e-2

_log = logging.getLogger(__name__)


def nearest_cluster(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    *,
    restarts: int = 6,
    max_passes: int = 100,
) -> Column:
    """Fit up to ``k`` clusters on all rows and return an expression for each row's 1-based cluster ID.

    K-means can end in a poor local optimum, so the best of ``restarts`` runs with fixed seeds is used. A warning
    is logged if it has not converged after ``max_passes`` iterations. Cluster IDs are ordered by the first feature.
    """
    points = df.groupBy(
        array(*(F.round(name, _ROUNDING_DIGITS) for name in features)).alias("point")
    ).count()
    n_points = points.count()
    if n_points <= k:
        centroids = sorted(row.point for row in points.collect())
        return (
            _nearest_centroid(features, centroids)
            if centroids
            else lit(None).cast("long")
        )

    # Initialisation samples by partition and row order, so derive both from the values to keep it deterministic.
    partitioned_df = points.repartition(
        n_points // _POINTS_PER_TASK + 1, "point"
    ).sortWithinPartitions("point")
    with cached(
        partitioned_df.select(array_to_vector(col("point")).alias("features"), "count")
    ) as vectors:
        kmeans = KMeans(
            k=k, maxIter=max_passes, tol=_CONVERGENCE_TOLERANCE, weightCol="count"
        )
        models = [kmeans.setSeed(seed).fit(vectors) for seed in range(restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_passes:
        _log.warning("The clusters have not settled after %d passes", max_passes)
    return _nearest_centroid(
        features, sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    )


def _nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    candidates = []
    for cluster_id, centroid in enumerate(centroids, start=1):
        squared_distance = sum(
            (col(name) - value) ** 2
            for name, value in zip(features, centroid, strict=True)
        )
        candidates.append(
            struct(squared_distance.alias("distance"), lit(cluster_id).alias("number"))
        )
    return array_min(array(*candidates))["number"].cast("long")
