"""Reference rent indicators: district statistics, gross rental yield and rent history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lag, lit, when

from mansard.cleaning.rents import FURNISHED, RENT_GRID_KEY, UNFURNISHED
from mansard.cleaning.sales import FLAT
from mansard.operators.filters import drop_missing, filter_equals
from mansard.operators.quantiles import exact_median
from mansard.operators.scoping import (
    filter_postal_districts,
    filter_statistical_districts,
)
from mansard.workspace import checkpoint_with_metrics

# The rent grid's highest room class covers dwellings with this many rooms or more.
MAX_ROOM_CLASS = 4


def room_class(rooms: Column) -> Column:
    """Cap a room count at ``MAX_ROOM_CLASS`` to match the rent grid, preserving nulls."""
    return when(rooms > MAX_ROOM_CLASS, MAX_ROOM_CLASS).otherwise(rooms)


def rent_by_district(rents: DataFrame) -> DataFrame:
    """Compute the min, max and mean rent and the furnished-to-unfurnished ratio by district, year and room count."""
    rent = col("loyer_reference_m2")
    avg_furnished, avg_unfurnished = (
        avg(when(col("type_location") == rental_type, rent))
        for rental_type in (FURNISHED, UNFURNISHED)
    )
    return (
        filter_statistical_districts(rents, "code_quartier")
        .groupBy("district", "annee", "nombre_pieces")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id_quartier").alias("n_neighbourhoods"),
            avg(rent).alias("mean_rent"),
            F.min(rent).alias("lowest_rent"),
            F.max(rent).alias("highest_rent"),
            (avg_furnished / avg_unfurnished).alias("furnished_ratio"),
        )
    )


def rental_yield(sales: DataFrame, rents: DataFrame) -> DataFrame:
    """Divide the annual unfurnished reference rent by the median flat price, per district, year and room class."""
    join_keys = ["district", "annee", "rooms"]
    flats = filter_equals(filter_postal_districts(sales), "type_local", FLAT)
    flats = flats.withColumn("rooms", room_class(col("nombre_pieces_principales")))
    median_prices = exact_median(
        flats, join_keys, "prix_m2", "median_prix_m2", count="n_sales"
    ).filter("rooms >= 1")
    mean_rents = (
        filter_statistical_districts(
            filter_equals(rents, "type_location", UNFURNISHED), "code_quartier"
        )
        .groupBy("district", "annee", col("nombre_pieces").alias("rooms"))
        .agg(count("*").alias("n_rents"), avg("loyer_reference_m2").alias("mean_rent"))
    )
    return median_prices.join(mean_rents, join_keys).selectExpr(
        *join_keys,
        "n_sales",
        "n_rents",
        "median_prix_m2",
        "mean_rent",
        "12 * mean_rent / median_prix_m2 AS gross_yield",
    )


def rent_history(rents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per rent grid key. A new version starts when the rent changes or after a gap year.

    Conflicting rows within a year resolve to the highest rent, so the window runs over one row per key and year.
    """
    yearly_rents = rents.groupBy(*RENT_GRID_KEY, "annee").agg(
        F.max("loyer_reference_m2").alias("rent")
    )
    yearly_rents, metrics = checkpoint_with_metrics(
        drop_missing(yearly_rents, RENT_GRID_KEY), latest=F.max("annee")
    )
    history_window = Window.partitionBy(*RENT_GRID_KEY).orderBy("annee")
    prev_year = lag("annee").over(history_window)
    prev_rent = lag("rent").over(history_window)
    is_same_version = (col("annee") == prev_year + 1) & (col("rent") == prev_rent)
    return (
        yearly_rents.withColumn("starts", when(is_same_version, 0).otherwise(1))
        .withColumn("version_no", F.sum("starts").over(history_window))
        .groupBy(*RENT_GRID_KEY, "version_no")
        .agg(
            F.min("annee").alias("valid_from"),
            F.max("annee").alias("valid_to"),
            F.max("rent").alias("loyer_reference_m2"),
            (F.max("annee") == lit(metrics["latest"])).alias("is_current"),
        )
    )
