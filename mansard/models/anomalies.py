"""Anomaly scoring to flag sales for review.

Only the fitted model is broadcast: one row of robust statistics per district, and one inverse covariance matrix for
each of the 128 missing-value patterns.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    zeroifnull,
)

from mansard.functions.numbers import clip_to_bounds, weighted_sum
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.least_squares import cross_products
from mansard.operators.quantiles import exact_quantiles
from mansard.register.transactions import repeat_sales
from mansard.workspace import checkpoint


class AnomalyFeature(NamedTuple):
    """A feature of a sale, with its SQL expression and a lower bound on the scale used to standardize it."""

    name: str
    sql: str
    least_spread: float


# Coordinates are converted to kilometres at the city's latitude.
ANOMALY_FEATURES = (
    AnomalyFeature("price", "ln(prix_m2)", 0.05),
    AnomalyFeature("area", "ln(surface_reelle_bati)", 0.1),
    AnomalyFeature("rooms", "ln(nombre_pieces_principales)", 0.3),
    AnomalyFeature("longitude", "longitude * 73", 0.6),
    AnomalyFeature("latitude", "latitude * 111", 0.6),
    AnomalyFeature("resale_speed", "-ln(days_held + 7)", 0.3),
    AnomalyFeature("resale_gain", "ln(price_ratio)", 0.05),
)

_FEATURE_NAMES = [feature.name for feature in ANOMALY_FEATURES]
_OUTPUT_COLUMNS = (
    "id_mutation",
    "district",
    "sale_date",
    "prix_m2",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "days_held",
)
_QUARTILES = {"low": 0.25, "median": 0.5, "high": 0.75}
_NORMAL_INTERQUARTILE_RANGE = 1.349
_MAX_INLIER_Z_SCORE = 3
_MAX_Z_SCORE = 20
_MIN_VARIANCE = 0.05


def score_unusual_sales(
    dwelling_sales: DataFrame, *, review_threshold: float = 6.0
) -> DataFrame:
    """Return each sale's anomaly ``score``, top contributing feature (``main_reason``) and ``needs_review`` flag.

    Each feature is standardized by its district's median and interquartile range, which are robust to outliers.
    The score is the Mahalanobis distance under the inlier covariance, so it also detects unusual combinations in
    which no single value is extreme, such as one room with 150 square metres. Each sale is scored on its non-null
    features, and a typical sale scores about 2.
    """
    sales = checkpoint(dwelling_sales)
    resales = repeat_sales(sales).select("id_mutation", "days_held", "price_ratio")
    features = array(*(expr(feature.sql) for feature in ANOMALY_FEATURES)).alias(
        "traits"
    )
    z_scores = _with_robust_z_scores(
        checkpoint(
            sales.join(resales, "id_mutation", "left").select(
                *_OUTPUT_COLUMNS, features
            )
        )
    )

    contributions = _mahalanobis_contributions(z_scores, _inlier_covariance(z_scores))
    score = F.round(sqrt(F.abs(sum(map(col, _FEATURE_NAMES)))), 4)
    top_contributor = greatest(
        *(
            struct(col(name).alias("share"), lit(name).alias("trait"))
            for name in _FEATURE_NAMES
        )
    )
    scored = contributions.select(
        *_OUTPUT_COLUMNS,
        score.alias("score"),
        top_contributor["trait"].alias("main_reason"),
    )
    return scored.withColumn("needs_review", col("score") > review_threshold)


def _with_robust_z_scores(sales: DataFrame) -> DataFrame:
    """Add one column per feature with its clipped robust z-score relative to the district median."""
    feature_values = sales.select(
        "district", posexplode("traits").alias("trait", "value")
    )
    robust_stats = struct(
        "median",
        ((col("high") - col("low")) / _NORMAL_INTERQUARTILE_RANGE).alias("spread"),
    )
    district_stats = (
        exact_quantiles(
            feature_values.filter(F.abs("value") < float("inf")),
            ["district", "trait"],
            "value",
            _QUARTILES,
        )
        .groupBy("district")
        .agg(
            map_from_entries(collect_list(struct("trait", robust_stats))).alias("norms")
        )
    )
    z_score_cols = {}
    for index, feature in enumerate(ANOMALY_FEATURES):
        value = col("traits")[index]
        stats = col("norms")[index]
        z_score = (value - stats["median"]) / greatest(
            stats["spread"], lit(feature.least_spread)
        )
        z_score_cols[feature.name] = clip_to_bounds(
            z_score, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
    return with_columns_evaluated_once(
        sales.join(broadcast(district_stats), "district"), **z_score_cols
    )


def _inlier_covariance(z_scores: DataFrame) -> np.ndarray:
    """Estimate the covariance of each feature pair from the inlier sales in which both features are non-null."""
    n_features = len(ANOMALY_FEATURES)
    inliers = z_scores.filter(
        greatest(*map(F.abs, _FEATURE_NAMES)) <= _MAX_INLIER_Z_SCORE
    )
    gram_matrix = cross_products(
        inliers, [*map(zeroifnull, _FEATURE_NAMES), *map(isnotnull, _FEATURE_NAMES)]
    )
    products = gram_matrix[:n_features, :n_features]
    pair_counts = gram_matrix[n_features:, n_features:]
    # Add one pseudo-observation with independent features so the estimate stays defined for small samples.
    eigenvalues, eigenvectors = np.linalg.eigh(
        (products + np.eye(n_features)) / (pair_counts + 1)
    )
    return eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE) @ eigenvectors.T


def _mahalanobis_contributions(
    z_scores: DataFrame, covariance: np.ndarray
) -> DataFrame:
    """Replace each z-score with its contribution to the squared Mahalanobis distance over the non-null features."""
    inverses = [
        (feature_mask, _masked_inverse_covariance(feature_mask, covariance).tolist())
        for feature_mask in range(2 ** len(ANOMALY_FEATURES))
    ]
    inverse_lookup = z_scores.sparkSession.createDataFrame(
        inverses, "pattern int, inverse array<array<double>>"
    )
    feature_mask = sum(
        isnotnull(name).cast("int") * 2**index
        for index, name in enumerate(_FEATURE_NAMES)
    )

    feature_cols = list(map(col, _FEATURE_NAMES))
    contributions = {}
    for index, name in enumerate(_FEATURE_NAMES):
        inverse_row = col("inverse")[index]
        contributions[name] = feature_cols[index] * weighted_sum(
            [inverse_row[j] for j in range(len(feature_cols))], feature_cols
        )
    filled = z_scores.withColumn("pattern", feature_mask).fillna(0, _FEATURE_NAMES)
    return with_columns_evaluated_once(
        filled.join(broadcast(inverse_lookup), "pattern"), **contributions
    )


def _masked_inverse_covariance(feature_mask: int, covariance: np.ndarray) -> np.ndarray:
    """Return the inverse covariance of the features whose bits are set in ``feature_mask``, with zeros elsewhere."""
    observed_indices = np.flatnonzero(feature_mask >> np.arange(len(covariance)) & 1)
    inverse = np.zeros_like(covariance)
    inverse[np.ix_(observed_indices, observed_indices)] = np.linalg.inv(
        covariance[np.ix_(observed_indices, observed_indices)]
    )
    return inverse
