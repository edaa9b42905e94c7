"""Row-level diff (inserts and deletes) between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mansard.operators.columns import quoted


def net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the signed difference as ``n_change``.

    No key is required, and the comparison is null-safe. Map-side aggregation keeps duplicates from causing skew.
    """
    deltas = before.withColumn("n_change", lit(-1)).unionByName(
        after.withColumn("n_change", lit(1))
    )
    return (
        deltas.groupBy(*map(quoted, before.columns))
        .agg(F.sum("n_change").alias("n_change"))
        .filter("n_change != 0")
    )
