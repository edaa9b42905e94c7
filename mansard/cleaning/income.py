"""Clean median income and poverty rate data for the city's census blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mansard.functions.districts import INSEE_CODE_PREFIX
from mansard.functions.text import code_prefix
from mansard.operators.columns import (
    NumberColumns,
    evaluate_once,
    parse_numbers,
    rename_columns,
    select_required,
    with_constant,
)
from mansard.operators.filters import drop_missing, filter_prefix

# Raw columns to keep, mapped to their clean names. The source file uses upper-case column names.
INCOME_COLUMN_MAPPING = {
    "iris": "code_iris",
    "dec_med21": "revenu_median",
    "dec_tp6021": "taux_pauvrete",
}
INCOME_NUMERIC_COLUMNS = NumberColumns(
    decimal_comma=True, fractional=("dec_med21", "dec_tp6021")
)

# Reference year of the data; the source file has no year column.
INCOME_YEAR = 2021


def select_raw_income_columns(source_df: DataFrame) -> DataFrame:
    """Select the required upper-case source columns and rename them to match the raw table schema."""
    return select_required(
        source_df, [name.upper() for name in INCOME_COLUMN_MAPPING]
    ).toDF(*INCOME_COLUMN_MAPPING)


def clean_income(
    blocks: DataFrame,
    year: int = INCOME_YEAR,
    *,
    prefix: str = INSEE_CODE_PREFIX,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Filter to the city's census blocks with a published median income. Suppressed poverty rates become null.

    ``carry`` lists extra columns to pass through.
    """
    return (
        select_required(blocks, [*INCOME_COLUMN_MAPPING, *carry])
        .transform(filter_prefix, "iris", prefix)
        .transform(parse_numbers, INCOME_NUMERIC_COLUMNS)
        .transform(evaluate_once, "dec_med21")
        .transform(drop_missing, ["dec_med21"])
        .withColumn("code_arrondissement", code_prefix(col("iris")))
        .transform(with_constant, "annee", year)
        .transform(rename_columns, INCOME_COLUMN_MAPPING)
    )
