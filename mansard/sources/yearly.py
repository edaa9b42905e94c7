"""Parquet tables partitioned by year and updated with dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr

from mansard.sources.partitioned import unsorted_writes
from mansard.sources.tables import PARQUET_OPTIONS


def overwrite_year_partitions(
    df: DataFrame, path: str, years: Iterable[int] = ()
) -> None:
    """Overwrite every ``annee`` partition present in ``df``, and truncate any of ``years`` that have no rows in it.

    Rows are written without a shuffle or sort, so a large year is spread over many tasks. They become visible when
    the job commits, and an interrupted job can simply be rerun.
    """
    observation = Observation()
    writer = df.observe(
        observation, collect_set("annee").alias("years")
    ).write.partitionBy("annee")
    with unsorted_writes(df.sparkSession):
        writer.options(**PARQUET_OPTIONS, partitionOverwriteMode="dynamic").parquet(
            path, mode="overwrite"
        )
    for year in set(years) - set(observation.get["years"]):
        df.drop("annee").limit(0).write.parquet(
            f"{path}/annee={year}", mode="overwrite"
        )


def read_year_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the table, merging schemas across years. Filters on ``annee`` benefit from partition pruning."""
    return spark.read.parquet(path, mergeSchema=True).withColumn(
        "annee", expr("bigint(annee)")
    )
