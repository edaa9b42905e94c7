"""Table-level summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``n_rows`` and ``n_columns``."""
    return df.selectExpr(
        "count(*) AS n_rows", f"bigint({len(df.columns)}) AS n_columns"
    )


def list_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, name and non-null count."""
    renamed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    counts = renamed_df.selectExpr(
        f"array({', '.join(f'count({c})' for c in renamed_df.columns)}) AS filled"
    )
    return counts.select(posexplode("filled").alias("position", "n_filled")).select(
        (col("position") + 1).cast("long").alias("column_no"),
        get(lit(df.columns), "position").alias("column_name"),
        "n_filled",
    )
