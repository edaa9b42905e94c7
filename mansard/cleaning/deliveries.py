"""File-level validation for batches of small CSV deliveries.

Each validator takes one row per file (``file_path``, ``sep``, ``file_text``) and returns the parsed files for
its dataset. Rejected files have the reason in ``problem`` and no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    size,
    when,
)

from mansard.cleaning.social_housing import PROGRAMME_FIELDS
from mansard.functions.dates import base_name, year_from_filename
from mansard.sources.csv_text import parse_files


def is_sales_extract_filename(filename: Column) -> Column:
    """Check whether a filename matches the sales extract pattern, with or without a year."""
    return filename.startswith("dvf_paris_") & filename.endswith(".csv.gz")


def validate_sales_extracts(files: DataFrame) -> DataFrame:
    """Parse sales extracts and derive ``annee`` from the filename, rejecting files whose name has no year."""
    filename = base_name(col("file_path"))
    parsed_df = parse_files(
        files.filter(is_sales_extract_filename(filename)).withColumn(
            "annee", year_from_filename(filename)
        )
    )
    return _reject_invalid_files(parsed_df, when(isnull("annee"), "no_year"))


def validate_social_housing_exports(files: DataFrame) -> DataFrame:
    """Parse semicolon-delimited files, rejecting those that lack required columns and listing each missing column."""
    missing_columns = array_except(lit(list(PROGRAMME_FIELDS)), "header")
    reason = when(
        size(missing_columns) > 0,
        concat(lit("missing_columns: "), array_join(missing_columns, ", ")),
    )
    return _reject_invalid_files(parse_files(files.filter("sep = ';'")), reason)


def _reject_invalid_files(parsed_df: DataFrame, reason: Column) -> DataFrame:
    flagged_df = parsed_df.withColumn("problem", coalesce("problem", reason))
    return flagged_df.withColumns(
        {
            name: expr(f"if(problem IS NULL, {name}, NULL)")
            for name in ("header", "records")
        }
    )
