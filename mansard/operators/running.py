"""Ordered window functions for groups that are too large for a single task.

Rows are range-partitioned into equal-sized slices, so a large group spans many partitions. The window runs within
each partition, and one summary row per group and partition propagates the result across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from mansard.functions.keys import null_safe_key
from mansard.operators.joins import join_lookup
from mansard.workspace import checkpoint


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``<weight>_through`` and the group total ``<weight>_total`` for each weight.

    ``order_by`` must be unique within a group, so aggregate ties first. Null keys are grouped like any other value.
    """
    keyed_df = df.withColumn("_group", null_safe_key(keys))
    partitioned_df = _with_range_partition_id(keyed_df, [*keys, *order_by])
    partition_sums = partitioned_df.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    offsets = partition_sums.selectExpr(
        "_group",
        "_slice",
        *(
            f"sum({name}) OVER (PARTITION BY _group ORDER BY _slice) - {name} AS {name}_through"
            for name in weights
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group) AS {name}_total"
            for name in weights
        ),
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(offsets.hint("merge"), ["_group", "_slice"])
        .withColumns(
            {
                f"{name}_through": F.col(f"{name}_through")
                + F.sum(name).over(running_window)
                for name in weights
            }
        )
        .drop("_group", "_slice")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Add lagged columns from the previous row in each group, or null for the group's first row.

    ``lag_cols`` maps each output column to its source column. ``order_by`` must be unique within a group.
    """
    partitioned_df = _with_range_partition_id(df, [*keys, *order_by]).withColumns(
        {
            "_group": struct(*keys),
            "_own": struct(*(F.col(col).alias(name) for name, col in lag_cols.items())),
        }
    )
    # One row per partition, so the broadcast size is bounded by the number of shuffle partitions.
    last_rows = partitioned_df.groupBy("_slice").agg(
        F.max(struct("_group", *order_by, "_own")).alias("_end")
    )
    boundary_values = last_rows.select(
        lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
        "_end._group",
        F.col("_end._own").alias("_carried"),
    )
    local_lag = lag("_own").over(Window.partitionBy("_slice", *keys).orderBy(*order_by))
    return (
        partitioned_df.withColumn("_before", local_lag)
        .join(broadcast(boundary_values), ["_slice", "_group"], "left")
        .withColumn("_before", coalesce("_before", "_carried"))
        .select(*df.columns, "_before.*")
    )


def with_group_row_number(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 0-based row number ``_number`` within each group, shuffling per-partition counts instead of rows."""
    sorted_df = df.sortWithinPartitions(*keys) if keys else df
    index_cols = {
        "_group": null_safe_key(keys),
        "_partition": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    indexed_df = checkpoint(sorted_df.withColumns(index_cols))
    join_keys = ["_group", "_partition"]
    partition_stats = indexed_df.groupBy(*join_keys).agg(
        count("*").alias("size"), F.min("_row").alias("first")
    )
    offset = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_partition")
    ) - F.col("size")
    joined_df = join_lookup(
        indexed_df,
        partition_stats.select(*join_keys, (offset - F.col("first")).alias("_shift")),
        join_keys,
    )
    return joined_df.withColumn("_number", expr("_row + _shift")).drop(
        *index_cols, "_shift"
    )


def _with_range_partition_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the range partition ID as ``_slice``. Checkpointing pins the sampled range boundaries for all consumers."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
