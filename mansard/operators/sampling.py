"""Exact-size stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from mansard.operators.joins import join_lookup
from mansard.workspace import checkpoint

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows from each stratum of size ``n``; add ``stratum_size`` and ``weight``.

    Selects the rows with the smallest hashes of the unique ``key``, so the sample does not depend on row order.
    Rows are bucketed by the leading hash bits, and the bucket counts determine the cutoff. Only buckets up to the
    cutoff are shuffled, and each is sorted independently. The strata columns must not be null.
    """
    hashed_df = df.withColumn("_draw", xxhash64(key, lit(seed)))
    hashed_df = checkpoint(
        hashed_df.withColumn("_bucket", shiftright("_draw", 64 - _BUCKET_BITS))
    )
    stratum_window = Window.partitionBy(*strata)
    sample_size = expr(f"(stratum_size + {one_in - 1}) DIV {one_in}")
    buckets = (
        hashed_df.groupBy(*strata, "_bucket")
        .agg(count("*").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(stratum_window.orderBy("_bucket")) - col("_size"),
        )
        .withColumn("stratum_size", F.sum("_size").over(stratum_window))
        .filter(col("_before") < sample_size)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_draw", key)
    )
    return (
        join_lookup(hashed_df, buckets, [*strata, "_bucket"])
        .withColumn("_position", col("_before") + rank_in_bucket)
        .filter(col("_position") <= sample_size)
        .select(
            *df.columns,
            "stratum_size",
            (col("stratum_size") / sample_size).alias("weight"),
        )
    )
