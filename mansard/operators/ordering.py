"""Deterministic sorting, independent of input partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from mansard.operators.columns import quoted

ROWS_PER_SORT = 500_000


def sort_rows(df: DataFrame, keys: Sequence[str], n_rows: int = 0) -> DataFrame:
    """Sort by ``keys`` ascending with nulls last, using the remaining columns as tie-breakers.

    Duplicate rows are ordered by source partition ID. This does not affect the result, but lets the range
    partitioner spread duplicates across tasks. If the row count ``n_rows`` is given, each task sorts at most about
    ``ROWS_PER_SORT`` rows, which avoids spills even when the session has few shuffle partitions.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    sort_cols = [*_total_sort_order(df, keys), "_origin"]
    n_tasks = math.ceil(n_rows / ROWS_PER_SORT)
    if n_tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return (
            tagged_df.repartitionByRange(n_tasks, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("_origin")
        )
    return tagged_df.orderBy(*sort_cols).drop("_origin")


def preview_rows(
    df: DataFrame, n: int = 5, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows. If ``keys`` is given, return the top ``n`` in sort order without a full sort."""
    return (df.orderBy(*_total_sort_order(df, keys)) if keys else df).limit(n)


def numbered_preview(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in sort order, with the row number ``row_no`` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*_total_sort_order(df, keys)))
    return preview_rows(df, n, keys).select(
        row_number.cast("long").alias("row_no"), "*"
    )


def _total_sort_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    col_names = [*keys, *(name for name in df.columns if name not in keys)]
    return [asc_nulls_last(quoted(name)) for name in col_names]
