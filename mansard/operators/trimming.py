"""Exact iterative outlier trimming (sigma clipping), using far fewer scans than iterations.

An iteration only needs the mean and variance of a value range, which a histogram with per-bucket moments provides,
so all iterations run on the histogram. The input rows are rescanned only to split the few buckets that contain a
trimming threshold, and they are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    inline,
    ln,
    size,
    struct,
    var_pop,
)
from pyspark.sql.types import StructType

from mansard.kernels.trimming import TRIM_RESULT_SCHEMA, trim_histogram
from mansard.operators.joins import join_lookup
from mansard.workspace import cached, checkpoint, checkpoint_with_metrics

# Initial number of buckets per unit of ln(value), and the number of sub-buckets an unresolved bucket is split into.
BUCKETS = 1024


def trim_log_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, n_stddevs: float
) -> DataFrame:
    """Trim each group until every ``ln(value_col)`` is within ``n_stddevs`` standard deviations of the log mean.

    Returns one row per group with ``n_values``, ``n_kept``, ``n_rounds`` (iterations that removed values), and the
    ``lowest``, ``highest`` and ``mean`` of the retained values. Values must be positive and keys must not be null.
    """
    if n_stddevs < 1:
        raise ValueError(
            "Trimming at less than one standard deviation can remove every value"
        )
    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(TRIM_RESULT_SCHEMA)]
    )
    value = col(value_col)
    low = col("low")
    high = col("high")
    with cached(df.select(*keys, value_col)) as rows:
        buckets = _histogram(rows, keys, value, floor(ln(value) * BUCKETS))
        while True:
            buckets = checkpoint(buckets)
            result = buckets.groupBy(*keys).applyInArrow(
                lambda group: trim_histogram(group, keys, n_stddevs), schema
            )
            result, metrics = checkpoint_with_metrics(
                result, undecided=F.sum(size("undecided"))
            )
            if not metrics["undecided"]:
                return result.drop("undecided")

            unresolved_groups = result.select(*keys, "undecided").filter(
                size("undecided") > 0
            )
            candidate_rows = join_lookup(rows, unresolved_groups, keys).select(
                *keys, value_col, inline("undecided")
            )
            sub_bucket_key = struct(low, floor((value - low) / (high - low) * BUCKETS))
            sub_buckets = _histogram(
                candidate_rows.filter(value.between(low, high)),
                keys,
                value,
                sub_bucket_key,
            )
            unsplit_buckets = buckets.join(
                unresolved_groups.select(*keys, inline("undecided")),
                [*keys, "low"],
                "left_anti",
            )
            buckets = unsplit_buckets.unionByName(sub_buckets)


def _histogram(
    rows: DataFrame, keys: Sequence[str], value: Column, bucket: Column
) -> DataFrame:
    moments = rows.groupBy(*keys, bucket.alias("_bucket")).agg(
        count("*").alias("n"),
        F.sum(value).alias("total"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        avg(ln(value)).alias("log_mean"),
        var_pop(ln(value)).alias("log_variance"),
    )
    return moments.drop("_bucket")
