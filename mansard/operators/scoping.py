"""Filters that restrict a cleaned table to rows with a valid district, date or coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from mansard.functions.dates import to_day, year_from_filename
from mansard.functions.districts import (
    district_of_postal_code,
    district_of_statistical_code,
)
from mansard.functions.geometry import is_valid_coordinate
from mansard.operators.columns import with_columns_evaluated_once, evaluate_once


def filter_yearly_files(df: DataFrame) -> DataFrame:
    """Keep register rows whose ``source_file`` is a yearly extract, and add the year as ``annee``."""
    return with_columns_evaluated_once(
        df, annee=year_from_filename(col("source_file"))
    ).filter("annee IS NOT NULL")


def filter_postal_districts(df: DataFrame) -> DataFrame:
    """Keep sales or programmes whose ``code_postal`` maps to a district, and add ``district``."""
    return with_columns_evaluated_once(
        df, district=district_of_postal_code(col("code_postal"))
    ).filter("district IS NOT NULL")


def filter_statistical_districts(
    df: DataFrame, code_col: str = "code_arrondissement"
) -> DataFrame:
    """Keep rows whose statistical code maps to a district, and add ``district``."""
    return with_columns_evaluated_once(
        df, district=district_of_statistical_code(col(code_col))
    ).filter("district IS NOT NULL")


def filter_valid_sale_dates(sales: DataFrame) -> DataFrame:
    """Keep sales whose ``date_mutation`` is a valid date, and add ``sale_date`` and ``sale_month``."""
    valid_sales = with_columns_evaluated_once(
        sales, sale_date=to_day(col("date_mutation"))
    ).filter("sale_date IS NOT NULL")
    return valid_sales.withColumn("sale_month", trunc("sale_date", "month"))


def located(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``longitude`` and ``latitude``."""
    return evaluate_once(df, "longitude", "latitude").filter(
        is_valid_coordinate(col("longitude"), col("latitude"))
    )
