"""Incrementally update stored tables when the sales register is reissued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from mansard.cleaning.sales import clean_sales
from mansard.operators.scoping import filter_yearly_files
from mansard.register.transactions import single_dwelling_sales
from mansard.sources.keyed import KeyedTable
from mansard.sources.yearly import overwrite_year_partitions


def file_years(raw_df: DataFrame) -> list[int]:
    """Return the sorted years of the source extracts. Years have four digits, so the result is safe to collect."""
    years = filter_yearly_files(raw_df.select("source_file").distinct()).select("annee")
    return sorted(row.annee for row in years.collect())


def refresh_clean_sales(raw_df: DataFrame, path: str) -> DataFrame:
    """Clean a download into the year-partitioned clean sales table, and return the full table.

    Exactly the years in the download are overwritten, so a year whose rows are all rejected ends up empty.
    The first download creates the table.
    """
    sales = clean_sales(filter_yearly_files(raw_df))
    overwrite_year_partitions(sales, path, file_years(raw_df))
    return (
        raw_df.sparkSession.read.schema(sales.schema)
        .parquet(path)
        .selectExpr(*sales.columns)
    )


def dwelling_sales_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table of single-dwelling sales, which tracks each row's ``merge_state``."""
    return KeyedTable(spark, path, ["id_mutation"])


def store_dwelling_sales(raw_df: DataFrame, table: KeyedTable) -> None:
    """Create the table from the initial download."""
    table.upsert(
        single_dwelling_sales(raw_df).withColumn("merge_state", lit("unchanged")),
        version=0,
    )


def upsert_sales_reissue(raw_df: DataFrame, table: KeyedTable) -> None:
    """Upsert a reissued download into the table, writing only the changed rows.

    A new id is marked 'inserted', and an id with changed values 'updated'. An id missing from a reissued year is
    soft-deleted: it keeps its values and is marked 'withdrawn', then 'updated' if it reappears, even with the same
    values. All other rows keep their state, so the upsert is idempotent.
    """
    reissued_df = single_dwelling_sales(raw_df)
    row_struct = struct(*reissued_df.columns)
    old, new = col("old"), col("new")
    was_withdrawn = col("old_state") == "withdrawn"
    merge_state = (
        when(old.isNull(), "inserted")
        .when(
            new.isNull(),
            when(old.annee.isin(file_years(raw_df)) & ~was_withdrawn, "withdrawn"),
        )
        .when((old != new) | was_withdrawn, "updated")
    )
    table.upsert(
        table.read()
        .select(
            "id_mutation",
            row_struct.alias("old"),
            col("merge_state").alias("old_state"),
        )
        .join(
            reissued_df.select("id_mutation", row_struct.alias("new")),
            "id_mutation",
            "full",
        )
        .withColumns({"merge_state": merge_state, "kept": coalesce(new, old)})
        .filter("merge_state IS NOT NULL")
        .select("kept.*", "merge_state")
    )
