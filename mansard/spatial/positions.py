"""Impute and correct sale coordinates using other register records for the same parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, max_by, when

from mansard.cleaning.sales import SALES_NUMERIC_COLUMNS
from mansard.functions.geometry import distance_m, is_valid_coordinate
from mansard.operators.columns import null_missing_words, parse_numbers
from mansard.operators.filters import drop_missing
from mansard.operators.joins import join_lookup
from mansard.operators.scoping import located
from mansard.workspace import checkpoint

_COORDINATE_COLS = ("longitude", "latitude")


def resolve_parcel_positions(lines: DataFrame) -> DataFrame:
    """Resolve ``parcel_longitude`` and ``parcel_latitude`` by majority vote, dropping parcels with no strict majority.

    Each transaction counts once per distinct position, so one with many lines cannot outweigh the others.
    """
    valid_lines = drop_missing(
        null_missing_words(lines), ["id_mutation", "id_parcelle"]
    )
    positions = located(
        parse_numbers(
            valid_lines.select("id_mutation", "id_parcelle", *_COORDINATE_COLS),
            SALES_NUMERIC_COLUMNS,
        )
    )
    return (
        positions.groupBy("id_parcelle", *_COORDINATE_COLS)
        .agg(count_distinct("id_mutation").alias("votes"))
        .groupBy("id_parcelle")
        .agg(
            *(
                max_by(name, "votes").alias(f"parcel_{name}")
                for name in _COORDINATE_COLS
            ),
            (2 * F.max("votes") > F.sum("votes")).alias("has_majority"),
        )
        .filter("has_majority")
        .drop("has_majority")
    )


def repair_sale_positions(
    dwelling_sales: DataFrame, lines: DataFrame, *, tolerance_m: float = 100.0
) -> DataFrame:
    """Return each sale with its best available coordinates and a ``repair`` status.

    Missing or invalid coordinates are 'filled' from the parcel, or remain 'unknown'. A sale more than ``tolerance_m``
    from its parcel, for example because of swapped coordinates, is 'moved' to the parcel. All others are 'kept'.
    """
    sales = checkpoint(
        dwelling_sales.select("id_mutation", "id_parcelle", *_COORDINATE_COLS)
    )
    coords = [col(name) for name in _COORDINATE_COLS]
    parcel_coords = [col(f"parcel_{name}") for name in _COORDINATE_COLS]
    is_outlier = distance_m(*coords, *parcel_coords) > tolerance_m
    status = (
        when(is_valid_coordinate(*coords), when(is_outlier, "moved").otherwise("kept"))
        .when(isnotnull("parcel_longitude"), "filled")
        .otherwise("unknown")
    )
    classified = join_lookup(
        sales, resolve_parcel_positions(lines), ["id_parcelle"], "left"
    ).withColumn("repair", status)
    repaired_coords = [
        f"if(repair = 'kept', {name}, parcel_{name}) AS {name}"
        for name in _COORDINATE_COLS
    ]
    return classified.selectExpr(
        "id_mutation", "id_parcelle", *repaired_coords, "repair"
    )
