"""Clean data on social housing programmes funded in the city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mansard.functions.text import code_prefix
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
from mansard.operators.filters import drop_missing, filter_prefix

FUNDING_CLASSES = ("plai", "plus", "pluscd", "pls")

# Source columns to keep, in output order, followed by the renames to apply.
PROGRAMME_FIELDS = (
    "id_livraison",
    "adresse_programme",
    "code_postal",
    "ville",
    "annee",
    "nb_logmt_total",
    "nb_plai",
    "nb_plus",
    "nb_pluscd",
    "nb_pls",
    "mode_real",
    "arrdt",
    "nature_programme",
    "geo_point_2d",
)
PROGRAMME_COLUMN_MAPPING = {
    "id_livraison": "id_programme",
    "adresse_programme": "adresse",
    "nb_logmt_total": "nb_logements_total",
    "nb_plai": "nb_logements_plai",
    "nb_plus": "nb_logements_plus",
    "nb_pluscd": "nb_logements_pluscd",
    "nb_pls": "nb_logements_pls",
    "mode_real": "mode_realisation",
    "arrdt": "arrondissement",
}
PROGRAMME_NUMERIC_COLUMNS = NumberColumns(
    decimal_comma=False,
    whole=("annee", "nb_logmt_total", "nb_plai", "nb_plus", "nb_pluscd", "nb_pls"),
)
PROGRAMME_SORT_COLUMNS = ("annee", "code_arrondissement")

# Prefix shared by the city's postal codes.
POSTAL_PREFIX = "75"

_REQUIRED_COLUMNS = ("annee", "nb_logmt_total")


def clean_social_housing(
    programmes: DataFrame, *, postal_prefix: str = POSTAL_PREFIX
) -> DataFrame:
    """Filter to the city's programmes with a non-null year and total dwelling count.

    This export does not use decimal commas, so '12,0' fails to parse. Rows with zero, negative or inconsistent
    totals are kept, as are duplicates and rows with invalid coordinates.
    """
    return (
        select_required(programmes, PROGRAMME_FIELDS)
        .transform(filter_prefix, "code_postal", postal_prefix)
        .transform(parse_numbers, PROGRAMME_NUMERIC_COLUMNS)
        .transform(evaluate_once, *_REQUIRED_COLUMNS)
        .transform(drop_missing, _REQUIRED_COLUMNS)
        .withColumn("code_arrondissement", code_prefix(col("code_postal")))
        .transform(split_lat_lon, "geo_point_2d")
        .transform(drop_columns, ["geo_point_2d"])
        .transform(null_missing_words)
        .transform(rename_columns, PROGRAMME_COLUMN_MAPPING)
    )
