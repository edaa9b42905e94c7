"""End-to-end pipeline for all six datasets, from source files through the raw layer to the clean layer."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mansard.cleaning.boundaries import BOUNDARY_PROPERTY_KEYS
from mansard.plans.cleaning import clean_dataset
from mansard.plans.concurrency import run_concurrently
from mansard.plans.landing import land_dataset
from mansard.sources.csv_files import scan_csv_semicolon
from mansard.sources.geojson import explode_features, parse_documents, read_geojson

DATASETS = ("sales", "rents", "social_housing", "population", "income", "boundaries")


class LayerShapes(NamedTuple):
    """Raw and clean row counts and the clean column count for one dataset. Boundary features count as rows."""

    dataset: str
    raw_rows: int
    clean_rows: int
    clean_columns: int


def rebuild_all_layers(
    spark: SparkSession, source_dir: str, raw_dir: str, clean_dir: str
) -> DataFrame:
    """Land and clean every dataset, and return one row of :class:`LayerShapes` for each."""
    layer_stats = run_concurrently(
        spark,
        lambda dataset: rebuild_dataset(spark, dataset, source_dir, raw_dir, clean_dir),
        DATASETS,
    )
    return spark.createDataFrame(layer_stats)


def rebuild_dataset(
    spark: SparkSession, dataset: str, source_dir: str, raw_dir: str, clean_dir: str
) -> LayerShapes:
    """Land and clean one dataset, then count the rows written. Income is cleaned directly from its source."""
    if dataset == "income":
        src = f"{source_dir}/income.csv"
        raw_df = scan_csv_semicolon(spark, src)
    else:
        src = f"{raw_dir}/{dataset}"
        raw_df = land_dataset(spark, dataset, source_dir, raw_dir).table
    dst = f"{clean_dir}/{dataset}"
    clean_report = clean_dataset(spark, dataset, src, dst)

    if dataset == "boundaries":
        raw_features = explode_features(parse_documents(raw_df))
        clean_features = read_geojson(spark, dst)
        return LayerShapes(
            dataset,
            raw_features.count(),
            clean_features.count(),
            len(BOUNDARY_PROPERTY_KEYS) + 1,
        )
    return LayerShapes(
        dataset, raw_df.count(), clean_report.table.count(), clean_report.n_columns
    )
