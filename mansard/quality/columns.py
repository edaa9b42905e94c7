"""Column-level profiling of the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from mansard.cleaning.income import INCOME_NUMERIC_COLUMNS
from mansard.cleaning.population import POPULATION_NUMERIC_COLUMNS
from mansard.cleaning.rents import RENT_NUMERIC_COLUMNS
from mansard.cleaning.sales import SALES_NUMERIC_COLUMNS
from mansard.cleaning.social_housing import PROGRAMME_NUMERIC_COLUMNS
from mansard.functions.numbers import comma_number
from mansard.functions.text import NULL_TOKENS, nullify_missing_sql
from mansard.operators.columns import (
    NumberColumns,
    with_columns_evaluated_once,
    quoted,
    union_by_name,
)

NUMERIC_COLUMNS_BY_TABLE = {
    "mutation_lines": SALES_NUMERIC_COLUMNS,
    "rent_grid": RENT_NUMERIC_COLUMNS,
    "social_programmes": PROGRAMME_NUMERIC_COLUMNS,
    "commune_populations": POPULATION_NUMERIC_COLUMNS,
    "block_incomes": INCOME_NUMERIC_COLUMNS,
}

# Most values are short integers that every parser accepts, so they can skip parsing.
_PLAIN_INTEGER_PATTERN = r"\A[0-9]{1,15}\z"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the missing count, exact distinct count, maximum length and numeric range of every string column.

    Values are pre-aggregated on the map side, so each is shuffled and parsed once however often it occurs.
    """
    value_counts = [_value_counts(name, table) for name, table in tables.items()]
    placeholders = [
        _zero_count_placeholders(name, table) for name, table in tables.items()
    ]
    values = union_by_name([*value_counts, *placeholders]).withColumn(
        "value", expr(nullify_missing_sql("value"))
    )
    return (
        with_columns_evaluated_once(values, number=comma_number(col("value")))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
            count("value").alias("n_distinct"),
            expr("bigint(max(length(value))) AS max_length"),
            expr("sum(if(number IS NULL, 0, n)) AS n_numbers"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def unparsed_numbers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values that each cleaning job fails to parse, grouped by pattern with digit runs masked as '9'."""
    unparseable = union_by_name(
        _unparseable_values(name, table, NUMERIC_COLUMNS_BY_TABLE[name])
        for name, table in tables.items()
    )
    value_pattern = regexp_replace("value", "[0-9]+", "9").alias("value_form")
    return unparseable.groupBy("table_name", "column_name", value_pattern).agg(
        count("*").alias("n_values"), F.min("value").alias("example")
    )


def _value_counts(name: str, table: DataFrame) -> DataFrame:
    """Count the occurrences of each value per column. Groups by column position, which is cheaper to hash."""
    cells = table.select(
        posexplode(array(*map(quoted, table.columns))).alias("position", "value")
    )
    counts = cells.groupBy("position", "value").agg(count("*").alias("n"))
    column_name = get(lit(table.columns), "position")
    return counts.select(
        lit(name).alias("table_name"), column_name.alias("column_name"), "value", "n"
    )


def _zero_count_placeholders(name: str, table: DataFrame) -> DataFrame:
    """Return a zero-count row per column, so that the columns of an empty table are still reported."""
    columns = table.sparkSession.tvf.explode(lit(table.columns)).toDF("column_name")
    return columns.withColumns({"table_name": lit(name), "n": lit(0)})


def _unparseable_values(
    name: str, table: DataFrame, numeric_columns: NumberColumns
) -> DataFrame:
    """Return the non-missing values of the numeric columns that fail to parse as their column's type."""
    value = col("value")
    is_integer_column = col("column_name").isin(list(numeric_columns.whole))
    is_unparseable = when(
        is_integer_column, numeric_columns.parse(value, "long").isNull()
    ).otherwise(numeric_columns.parse(value).isNull())
    cells = table.unpivot([], numeric_columns.names, "column_name", "value").withColumn(
        "table_name", lit(name)
    )
    return cells.filter(
        ~value.rlike(_PLAIN_INTEGER_PATTERN)
        & ~value.isin(*NULL_TOKENS)
        & is_unparseable
    )
