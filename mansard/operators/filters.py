"""Row filters. Null values never pass a filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, raise_error, when

from mansard.operators.columns import quoted


def filter_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Keep exact matches; the comparison is case- and whitespace-sensitive."""
    return df.filter(F.col(quoted(col)) == value)


def filter_in(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose value is exactly one of ``values``."""
    return df.filter(F.col(quoted(col)).isin(*values))


def filter_equals_ignore_case(df: DataFrame, col: str, value: str) -> DataFrame:
    """Keep case-insensitive matches. Values are not trimmed and retain their original case."""
    return df.filter(lower(quoted(col)) == value.lower())


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Keep rows whose untrimmed value starts with ``prefix``."""
    return df.filter(F.col(quoted(col)).startswith(prefix))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which any of the columns is null or NaN."""
    return df.dropna(how="any", subset=list(map(quoted, cols)))


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows in which all of the columns are positive. NaN, which Spark orders above any number, is excluded."""
    return df.filter(
        " AND ".join(f"{name} > 0 AND NOT isnan({name})" for name in map(quoted, cols))
    )


def filter_closed_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep values between ``lo`` and ``hi``, inclusive."""
    return df.filter(F.col(quoted(col)).between(lo, hi))


def filter_open_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep values strictly between ``lo`` and ``hi``."""
    value = F.col(quoted(col))
    return df.filter((value > lo) & (value < hi))


def filter_has_geometry(df: DataFrame) -> DataFrame:
    """Drop features whose geometry is null or missing; an empty object is kept."""
    return df.filter("geometry IS NOT NULL")


def require_rows(df: DataFrame, condition: Column, error_message: Column) -> DataFrame:
    """Fail the job with ``error_message`` if a row violates ``condition``. The check survives column pruning."""
    return df.filter(when(condition, True).otherwise(raise_error(error_message)))
