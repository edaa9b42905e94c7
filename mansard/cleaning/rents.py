"""Clean the city's reference rents, expressed in euros per square metre per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mansard.operators.columns import (
    NumberColumns,
    drop_columns,
    evaluate_once,
    null_missing_words,
    parse_numbers,
    rename_columns,
    select_required,
    split_lat_lon,
)
from mansard.operators.filters import (
    drop_missing,
    filter_equals_ignore_case,
    filter_open_range,
)

# Source columns to keep, in output order, followed by the renames to apply.
RENT_FIELDS = (
    "annee",
    "id_zone",
    "id_quartier",
    "nom_quartier",
    "piece",
    "epoque",
    "meuble_txt",
    "ref",
    "max",
    "min",
    "ville",
    "code_grand_quartier",
    "geo_point_2d",
)
RENT_COLUMN_MAPPING = {
    "piece": "nombre_pieces",
    "meuble_txt": "type_location",
    "ref": "loyer_reference_m2",
    "max": "loyer_max_m2",
    "min": "loyer_min_m2",
    "code_grand_quartier": "code_quartier",
}
RENT_NUMERIC_COLUMNS = NumberColumns(
    decimal_comma=True,
    fractional=("ref", "max", "min"),
    whole=("annee", "id_zone", "id_quartier", "piece", "code_grand_quartier"),
)
RENT_SORT_COLUMNS = ("annee", "id_zone", "id_quartier")

# Composite key of the rent grid: neighbourhood, room count, construction period and rental type.
RENT_GRID_KEY = ("id_quartier", "nombre_pieces", "epoque", "type_location")

# City filter value, valid rent range (exclusive), and source values for the two rental types.
CITY = "paris"
RENT_BOUNDS = (0, 100)
FURNISHED = "meublé"
UNFURNISHED = "non meublé"

_REQUIRED_COLUMNS = ("annee", "ref", "max", "min")


def clean_rents(
    grid: DataFrame,
    *,
    city: str = CITY,
    rent_bounds: tuple[float, float] = RENT_BOUNDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Filter to the city's rows with a year, all three rent values and a reference rent within ``rent_bounds``.

    The maximum and minimum rents are not range-checked. Rows with invalid coordinates are kept, as are duplicate
    and conflicting rows. ``carry`` lists extra columns to pass through. Sorting is deferred until write time.
    """
    return (
        select_required(grid, [*RENT_FIELDS, *carry])
        .transform(filter_equals_ignore_case, "ville", city)
        .transform(parse_numbers, RENT_NUMERIC_COLUMNS)
        .transform(evaluate_once, *_REQUIRED_COLUMNS)
        .transform(drop_missing, _REQUIRED_COLUMNS)
        .transform(filter_open_range, "ref", *rent_bounds)
        .transform(split_lat_lon, "geo_point_2d")
        .transform(drop_columns, ["geo_point_2d"])
        .transform(null_missing_words)
        .transform(rename_columns, RENT_COLUMN_MAPPING)
    )
