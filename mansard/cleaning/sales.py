"""Clean residential sales and filter out price-per-square-metre outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, least, lit, when

from mansard.functions.dates import year_from_filename
from mansard.functions.numbers import comma_number, unit_price
from mansard.operators.columns import (
    NumberColumns,
    copy_column,
    with_columns_evaluated_once,
    evaluate_once,
    if_column_present,
    null_missing_words,
    parse_numbers,
    require_columns,
    select_existing,
)
from mansard.operators.filters import (
    filter_closed_range,
    filter_equals,
    filter_in,
    filter_positive,
)

# Register columns to keep, in output order.
SALES_FIELDS = (
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_numero",
    "adresse_nom_voie",
    "code_postal",
    "code_commune",
    "nom_commune",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
    "longitude",
    "latitude",
)
REQUIRED_SALES_FIELDS = ("valeur_fonciere", "surface_reelle_bati", "code_postal")
SALES_NUMERIC_COLUMNS = NumberColumns(
    decimal_comma=True,
    fractional=(
        "valeur_fonciere",
        "surface_reelle_bati",
        "surface_terrain",
        "longitude",
        "latitude",
    ),
    whole=("nombre_pieces_principales",),
)

# Source values for ordinary sales and dwelling types, and the valid price range in euros per square metre.
SALE_TRANSACTION_TYPE = "Vente"
FLAT = "Appartement"
HOUSE = "Maison"
DWELLING_TYPES = (FLAT, HOUSE)
PRICE_BOUNDS = (1000, 50000)

OUTCOME_KEPT = "kept"


def clean_sales(
    lines: DataFrame,
    *,
    nature: str = SALE_TRANSACTION_TYPE,
    dwelling_types: Sequence[str] = DWELLING_TYPES,
    price_bounds: tuple[float, float] = PRICE_BOUNDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Filter batch or streaming register lines to dwelling sales with ``prix_m2`` within ``price_bounds``.

    ``lines`` contains the raw string columns plus the source file's year as ``annee``. The price, built area
    and postal code columns are required. Other register columns are optional; if absent, they are neither
    filtered on nor returned. The unit price is computed per line, and duplicates are kept. ``carry`` lists
    extra columns to pass through.
    """
    require_columns(lines, [*REQUIRED_SALES_FIELDS, "annee", *carry])
    return (
        select_existing(lines, [*SALES_FIELDS, "annee", *carry])
        .transform(
            if_column_present,
            "nature_mutation",
            lambda df: filter_equals(df, "nature_mutation", nature),
        )
        .transform(
            if_column_present,
            "type_local",
            lambda df: filter_in(df, "type_local", dwelling_types),
        )
        .transform(parse_numbers, SALES_NUMERIC_COLUMNS)
        .transform(evaluate_once, "valeur_fonciere", "surface_reelle_bati")
        .transform(filter_positive, ["valeur_fonciere", "surface_reelle_bati"])
        .withColumn(
            "prix_m2", unit_price(col("valeur_fonciere"), col("surface_reelle_bati"))
        )
        .transform(filter_closed_range, "prix_m2", *price_bounds)
        .transform(null_missing_words)
        .transform(copy_column, "code_postal", "code_arrondissement")
    )


def create_empty_sales(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the full clean sales schema."""
    null_exprs = [f"string(NULL) AS {name}" for name in SALES_FIELDS]
    return clean_sales(spark.range(0).selectExpr(*null_exprs, "id AS annee")).limit(0)


def get_cleaning_outcome(price: Column, area: Column) -> Column:
    """Return the reason code of the first cleaning rule a line fails, or ``OUTCOME_KEPT`` if all rules pass."""
    min_unit_price, max_unit_price = PRICE_BOUNDS
    pass_conditions = {
        "no_year": isnotnull("annee"),
        "not_sale": col("nature_mutation") == SALE_TRANSACTION_TYPE,
        "not_dwelling": col("type_local").isin(*DWELLING_TYPES),
        "no_price": isnotnull(price),
        "no_area": isnotnull(area),
        "not_positive": least(price, area) > 0,
        "too_low": unit_price(price, area) >= min_unit_price,
        "too_high": unit_price(price, area) <= max_unit_price,
    }
    failure_reasons = [
        when(condition, None).otherwise(reason)
        for reason, condition in pass_conditions.items()
    ]
    return coalesce(*failure_reasons, lit(OUTCOME_KEPT))


def with_cleaning_outcome(lines: DataFrame) -> DataFrame:
    """Add the source file's ``annee`` and an ``outcome`` to each raw line; see :func:`get_cleaning_outcome`."""
    parsed_df = with_columns_evaluated_once(
        lines,
        annee=year_from_filename(col("source_file")),
        _price=comma_number(col("valeur_fonciere")),
        _area=comma_number(col("surface_reelle_bati")),
    )
    return parsed_df.withColumn(
        "outcome", get_cleaning_outcome(col("_price"), col("_area"))
    ).drop("_price", "_area")
