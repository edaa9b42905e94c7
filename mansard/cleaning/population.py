"""Clean yearly population data for the city's districts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mansard.functions.districts import INSEE_CODE_PREFIX
from mansard.operators.columns import (
    NumberColumns,
    evaluate_once,
    null_missing_words,
    parse_numbers,
    rename_columns,
    select_required,
)
from mansard.operators.filters import drop_missing, filter_prefix

# Source columns to keep, in output order, mapped to their clean names.
POPULATION_COLUMN_MAPPING = {
    "com_arm_code": "code_arrondissement",
    "com_arm_name": "nom_arrondissement",
    "com_arm_pop_mun": "population",
    "geo_year": "annee",
}
POPULATION_NUMERIC_COLUMNS = NumberColumns(
    decimal_comma=False, whole=("com_arm_pop_mun", "geo_year")
)
POPULATION_SORT_COLUMNS = ("annee", "code_arrondissement")


def clean_population(
    places: DataFrame, *, prefix: str = INSEE_CODE_PREFIX
) -> DataFrame:
    """Filter the regional export to the city's rows with a non-null population and year.

    This export does not use decimal commas. Duplicate and conflicting rows are kept.
    """
    return (
        select_required(places, list(POPULATION_COLUMN_MAPPING))
        .transform(filter_prefix, "com_arm_code", prefix)
        .transform(parse_numbers, POPULATION_NUMERIC_COLUMNS)
        .transform(evaluate_once, *POPULATION_NUMERIC_COLUMNS.names)
        .transform(drop_missing, POPULATION_NUMERIC_COLUMNS.names)
        .transform(null_missing_words)
        .transform(rename_columns, POPULATION_COLUMN_MAPPING)
    )
