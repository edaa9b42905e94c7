"""Helpers for selecting, renaming and casting columns.

Column names are matched exactly here. Spark itself is case-insensitive and silently skips renaming or dropping
a missing column, which would hide schema drift in the source files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, size, split, when

from mansard.functions.numbers import NumberKind, comma_number, to_number
from mansard.functions.text import nullify_missing_sql


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Required columns are absent: {', '.join(missing)}")
        self.missing = list(missing)


@dataclass(frozen=True)
class NumberColumns:
    """The numeric columns of a dataset, and whether the source uses a decimal comma."""

    decimal_comma: bool
    fractional: Sequence[str] = ()
    whole: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        """All numeric column names."""
        return [*self.fractional, *self.whole]

    def parse(self, column: Column, dtype: NumberKind = "double") -> Column:
        """Parse a string column using the source's number format."""
        return (
            comma_number(column, dtype)
            if self.decimal_comma
            else to_number(column, dtype)
        )


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` listing any of ``cols`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in cols if name not in existing]
    if missing:
        raise MissingColumnsError(missing)


def select_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select the given columns in order; all of them must exist."""
    require_columns(df, cols)
    return df.selectExpr(*map(quoted, cols))


def select_existing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    existing = set(df.columns)
    return df.selectExpr(*(quoted(name) for name in cols if name in existing))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, preserving column order."""
    require_columns(df, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the given columns; all of them must exist."""
    require_columns(df, cols)
    return df.drop(*cols)


def with_constant(df: DataFrame, name: str, value: str | int | float) -> DataFrame:
    """Add a literal column. Integers are cast to ``bigint``, like every year and count in this project."""
    literal = lit(value)
    return df.withColumn(name, literal.cast("long") if type(value) is int else literal)


def copy_column(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add a copy of column ``src`` named ``dst``."""
    require_columns(df, [src])
    return df.withColumn(dst, F.col(quoted(src)))


def if_column_present(
    df: DataFrame, col: str, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` only if ``df`` has the column."""
    return step(df) if col in df.columns else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Duplicate rows are kept.

    Names that differ only in case raise an error, because Spark would merge them and cannot resolve them separately.
    """
    tables = list(dfs)
    seen_names: dict[str, str] = {}
    for name in (name for table in tables for name in table.columns):
        if seen_names.setdefault(name.lower(), name) != name:
            raise ValueError(
                f"The columns {seen_names[name.lower()]} and {name} differ only in case"
            )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def null_missing_words(df: DataFrame) -> DataFrame:
    """Replace empty strings and missing-value markers such as 'NA' with null in every string column."""
    return df.selectExpr(
        *(
            (
                f"{nullify_missing_sql(quoted(name))} AS {quoted(name)}"
                if dtype == "string"
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def parse_numbers(df: DataFrame, numbers: NumberColumns) -> DataFrame:
    """Parse the numeric columns present in ``df``; malformed values become null."""
    dtypes = {
        name: "long" if name in numbers.whole else "double"
        for name in numbers.names
        if name in df.columns
    }
    return df.withColumns(
        {name: numbers.parse(F.col(name), dtype) for name, dtype in dtypes.items()}
    )


def split_lat_lon(df: DataFrame, col: str) -> DataFrame:
    """Add ``latitude`` and ``longitude`` columns parsed from a 'latitude, longitude' string.

    Each coordinate is parsed independently. Both are null unless the string has exactly one comma.
    """
    parts = split(quoted(col), ",")
    coords = when(size(parts) == 2, parts)
    return df.withColumns(
        {"latitude": to_number(get(coords, 0)), "longitude": to_number(get(coords, 1))}
    )


def evaluate_once(df: DataFrame, *cols: str) -> DataFrame:
    """Block predicate pushdown through the projection that computes the given expensive columns.

    Catalyst inlines a column's expression into each predicate it pushes down, so a parsed price used in three
    predicates would be parsed four times. It cannot push a filter through a generator, and a generator that
    emits a single row stays inside whole-stage code generation. The rows are unchanged.
    """
    exploded_df = df.selectExpr(
        "*", f"explode(array(struct({', '.join(map(quoted, cols))}))) AS _once"
    )
    return exploded_df.selectExpr(
        *(
            f"_once.{quoted(name)}" if name in cols else quoted(name)
            for name in df.columns
        )
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without recomputing them in downstream filters; see :func:`evaluate_once`."""
    return evaluate_once(df.withColumns(columns), *columns)
