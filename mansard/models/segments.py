"""Rental market segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from mansard.cleaning.rents import FURNISHED, UNFURNISHED
from mansard.indicators.rents import MAX_ROOM_CLASS
from mansard.operators.clustering import nearest_cluster
from mansard.workspace import checkpoint_with_metrics

_FEATURES = ("mean_rent", "small_ratio", "furnished_ratio")
_ROUNDING_DIGITS = 10


def segment_neighbourhoods(rents: DataFrame, *, segments: int = 4) -> DataFrame:
    """Cluster the neighbourhoods by rent level, one-room premium and furnished premium.

    Features are standardised, and segments are numbered in ascending order of rent. Neighbourhoods with a
    missing feature are dropped.
    """
    rooms = col("nombre_pieces")
    rental_type = col("type_location")
    features_df = rents.groupBy("id_quartier").agg(
        avg("loyer_reference_m2").alias("mean_rent"),
        (_mean_rent(rooms == 1) / _mean_rent(rooms == MAX_ROOM_CLASS)).alias(
            "small_ratio"
        ),
        (
            _mean_rent(rental_type == FURNISHED)
            / _mean_rent(rental_type == UNFURNISHED)
        ).alias("furnished_ratio"),
    )
    features_df, metrics = checkpoint_with_metrics(
        features_df.dropna(),
        **{f"{name}_mean": avg(name) for name in _FEATURES},
        **{f"{name}_spread": stddev_pop(name) for name in _FEATURES},
    )

    def standardise(name: str) -> Column:
        # Round off floating-point noise from summation order, which would give a constant feature non-zero variance.
        mean, stddev = (
            round(metrics[f"{name}_{stat}"] or 0.0, _ROUNDING_DIGITS)
            for stat in ("mean", "spread")
        )
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    z_scores = {f"{name}_score": standardise(name) for name in _FEATURES}
    scaled_df = features_df.withColumns(z_scores)
    return scaled_df.select(
        "id_quartier",
        *_FEATURES,
        nearest_cluster(scaled_df, list(z_scores), segments).alias("segment"),
    )


def _mean_rent(condition: Column) -> Column:
    return avg(when(condition, col("loyer_reference_m2")))
