"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task's memory, and a window sorts them in one task.
This module only sorts groups below a size threshold. Larger groups are compressed first: a histogram, aggregated
map-side, identifies the narrow buckets containing the target ranks, and every other bucket becomes one weighted row.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log1p, signum

from mansard.functions.keys import null_safe_key
from mansard.operators.joins import join_lookup
from mansard.workspace import cached, checkpoint, checkpoint_with_metrics

SORTABLE_ROWS = 200_000

# Buckets per unit of ln(1 + |value|) in each pass, from 0.4% wide in the first to near double precision in the last.
_RESOLUTIONS = (2**8, 2**20, 2**32, 2**44)
_BUCKET_KEY = ("_group", "_bucket")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *,
    count: str = "n",
    sums: Mapping[str, str] | None = None,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per group with its ``count`` of non-null values and one column per entry in ``probabilities``.

    Quantiles are linearly interpolated at position ``p * (n - 1)`` of the sorted values, which must be finite.
    Null keys are grouped like any other value. ``sums`` maps output columns to SQL expressions to sum over the
    same rows. ``regroup`` may rewrite the key columns to assign a row to several groups, e.g. for subtotals or
    rolling windows; its output is not cached.
    """
    sums = sums or {}
    sum_exprs = [f"{expression} AS {name}" for name, expression in sums.items()]
    with cached(
        df.selectExpr(*keys, f"double({value_col}) AS _value", *sum_exprs)
    ) as projected_df:
        values = (regroup(projected_df) if regroup else projected_df).filter(
            "_value IS NOT NULL"
        )
        rows = values.select(
            null_safe_key(keys).alias("_group"), "_value", lit(1).alias("_size"), *sums
        )
        if (
            not values.groupBy(*keys)
            .count()
            .filter(col("count") > SORTABLE_ROWS)
            .isEmpty()
        ):
            rows = _compress_to_weighted_rows(rows, probabilities.values(), list(sums))

        quantiles = [
            quantile_of_ranked("_value", "_through", "_total", p).alias(q)
            for q, p in probabilities.items()
        ]
        group_stats = (
            _with_cumulative_counts(rows)
            .groupBy("_group")
            .agg(F.sum("_size").alias(count), *_sum_aggregates(sums), *quantiles)
        )
        return checkpoint(
            group_stats.select(
                *(f"_group.{key}" for key in keys), count, *sums, *probabilities
            )
        )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str, **options
) -> DataFrame:
    """Compute the median with :func:`exact_quantiles`, averaging the two middle values when the count is even."""
    return exact_quantiles(df, keys, value_col, {output_col: 0.5}, **options)


def quantile_of_ranked(
    value_col: str, cumulative_col: str, total: str, probability: float
) -> Column:
    """Build an aggregate that interpolates a quantile from rows with a cumulative count and a group total."""
    position = f"{probability!r}D * ({total} - 1)"
    lower = f"min({value_col}) FILTER (WHERE {cumulative_col} > floor({position}))"
    upper = f"min({value_col}) FILTER (WHERE {cumulative_col} > ceil({position}))"
    fraction = f"max({position} - floor({position}))"
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
    )


def _compress_to_weighted_rows(
    rows: DataFrame, probabilities: Collection[float], sums: list[str]
) -> DataFrame:
    """Reduce each group to a small set of weighted rows with the same quantiles and totals as ``rows``.

    A bucket is marked ``_open`` if it contains a target rank and more than one distinct value. Open buckets are
    split at finer resolutions while any of them is too large to sort.
    """
    sum_aggs = _sum_aggregates(["_size", *sums])
    positions = [f"{probability!r}D * (_total - 1)" for probability in probabilities]
    contains_rank = " OR ".join(
        f"(_through - _size <= ceil({pos}) AND _through > floor({pos}))"
        for pos in positions
    )
    closed_buckets = None
    for resolution in _RESOLUTIONS:
        rows = rows.withColumn(
            "_bucket", floor(signum("_value") * log1p(F.abs("_value")) * resolution)
        )
        buckets = rows.groupBy(*_BUCKET_KEY).agg(
            F.min("_value").alias("_value"), F.max("_value").alias("_top"), *sum_aggs
        )
        if closed_buckets is not None:
            buckets = buckets.unionByName(closed_buckets.select(*buckets.columns))
        buckets = _with_cumulative_counts(buckets).withColumn(
            "_open", expr(f"_value < _top AND ({contains_rank})")
        )
        buckets, metrics = checkpoint_with_metrics(
            buckets, largest=expr("max(if(_open, _size, 0))")
        )

        closed_buckets = buckets.filter("NOT _open")
        open_bucket_rows = join_lookup(
            rows, buckets.filter("_open").select(*_BUCKET_KEY), _BUCKET_KEY
        )
        rows = open_bucket_rows.groupBy("_group", "_value").agg(*sum_aggs)
        if metrics["largest"] <= SORTABLE_ROWS:
            break
        rows = checkpoint(rows)
    return rows.unionByName(closed_buckets.select(*rows.columns))


def _with_cumulative_counts(rows: DataFrame) -> DataFrame:
    """Add the cumulative count ``_through`` and the group total ``_total`` to each weighted row."""
    value_window = Window.partitionBy("_group").orderBy("_value")
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "_through": F.sum("_size").over(running_window),
            "_total": F.sum("_size").over(group_window),
        }
    )


def _sum_aggregates(col_names: Collection[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]
