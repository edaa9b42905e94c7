"""Reports on the sales register: rejected, duplicate and late-arriving lines, and price drift."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, trunc, try_divide

from mansard.cleaning.sales import with_cleaning_outcome
from mansard.functions.dates import to_day
from mansard.functions.keys import DIGEST_COLUMNS, row_digest
from mansard.kernels.counting import count_copies
from mansard.operators.columns import null_missing_words
from mansard.operators.running import running_totals
from mansard.operators.scoping import filter_postal_districts, filter_yearly_files

LINES_PER_TASK = 250_000


def sales_rejection_report(lines: DataFrame) -> DataFrame:
    """Count the lines of each yearly file that are kept, and those that each cleaning rule rejects."""
    outcome_counts = (
        with_cleaning_outcome(lines)
        .groupBy("annee", "outcome")
        .agg(count("*").alias("n_lines"))
    )
    return outcome_counts.selectExpr(
        "*", "n_lines / sum(n_lines) OVER (PARTITION BY annee) AS line_share"
    )


def repeated_sale_lines(lines: DataFrame) -> DataFrame:
    """Find the transactions in each file that contain exact duplicate lines, which cleaning does not remove.

    Nearly all lines are distinct, so a map-side aggregate would buffer a task's whole input. Instead, duplicates are
    counted per Arrow batch, then in partitions of about ``LINES_PER_TASK`` lines. Lines are partitioned by digest and
    pre-aggregated before the shuffle by transaction, so neither a frequent line nor a huge transaction causes skew.
    """
    transaction_key = ("source_file", "id_mutation")
    n_partitions = max(
        math.ceil(lines.count() / LINES_PER_TASK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    digests = null_missing_words(lines).select(
        *transaction_key, *row_digest(lines.columns)
    )
    batch_counts = digests.mapInArrow(
        count_copies, f"{digests.schema.toDDL()}, count long"
    )
    partitioned = batch_counts.withColumn(
        "_task", expr(f"int(pmod({DIGEST_COLUMNS[0]}, {n_partitions}))")
    ).repartitionById(n_partitions, "_task")
    line_counts = partitioned.groupBy("_task", *transaction_key, *DIGEST_COLUMNS).agg(
        F.sum("count").alias("count")
    )
    partial_stats = line_counts.groupBy("_task", *transaction_key).agg(
        F.sum("count").alias("n_lines"),
        count("*").alias("n_distinct_lines"),
        F.max("count").alias("max_copies"),
    )
    by_transaction = partial_stats.repartition(n_partitions, *transaction_key).groupBy(
        *transaction_key
    )
    transactions = by_transaction.agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_distinct_lines").alias("n_distinct_lines"),
        F.max("max_copies").alias("max_copies"),
    )
    return transactions.filter("max_copies > 1")


def late_sales_by_file(lines: DataFrame) -> DataFrame:
    """Count lines and transactions by file year and sale month, flagging months outside the file's year."""
    month = trunc(to_day(col("date_mutation")), "month").alias("sale_month")
    monthly_counts = (
        filter_yearly_files(null_missing_words(lines))
        .groupBy("annee", month)
        .agg(
            count("*").alias("n_lines"),
            count_distinct("id_mutation").alias("n_mutations"),
        )
    )
    return monthly_counts.selectExpr(
        "annee",
        "sale_month",
        """CASE WHEN sale_month IS NULL THEN 'undated'
                WHEN year(sale_month) < annee THEN 'late'
                WHEN year(sale_month) > annee THEN 'early'
                ELSE 'on_time' END AS timing""",
        "n_lines",
        "n_mutations",
    )


def price_distribution_drift(sales: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each district's prices in consecutive years.

    Every sale counts as current in its own year and as previous in the next, which aligns the two
    distributions without a join.
    """
    stacked = filter_postal_districts(sales).selectExpr(
        "district",
        "prix_m2",
        "stack(2, annee, 1, 0, annee + 1, 0, 1) AS (annee, current, previous)",
    )
    price_counts = stacked.groupBy("district", "annee", "prix_m2").agg(
        F.sum("current").alias("current"), F.sum("previous").alias("previous")
    )
    cdf_diff = F.abs(
        try_divide("current_through", "current_total")
        - try_divide("previous_through", "previous_total")
    )
    return (
        running_totals(
            price_counts, ["district", "annee"], ["prix_m2"], ["current", "previous"]
        )
        .groupBy("district", "annee")
        .agg(
            F.sum("current").alias("n_sales"),
            F.sum("previous").alias("n_previous"),
            F.max(cdf_diff).alias("ks_distance"),
        )
        .filter("n_sales > 0 AND n_previous > 0")
    )
