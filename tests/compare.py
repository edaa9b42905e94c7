"""Helpers for comparing Spark results with rows from DuckDB or a brute-force reference implementation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from mansard.sql_twins import expand_includes

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


class DuckDBClient:
    """An in-process DuckDB connection that exposes the Parquet tables in a directory as views."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self.connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )

    def rows(self, sql: str) -> list[tuple]:
        return self.connection.sql(expand_includes(sql)).fetchall()

    def frame(self, sql: str):
        return self.connection.sql(expand_includes(sql)).df()

    def assert_matches(self, df: DataFrame, sql: str) -> None:
        """Assert that the DataFrame and the query have the same column names, types and rows, ignoring row order."""
        expected = self.connection.sql(expand_includes(sql))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance for rounding error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(0.0 if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
