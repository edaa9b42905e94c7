"""Automated valuation model for dwellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, ln, make_date

from mansard.cleaning.sales import HOUSE, PRICE_BOUNDS
from mansard.functions.dates import years_between
from mansard.functions.districts import DISTRICT_CODES
from mansard.functions.numbers import clip_to_bounds, deterministic_sum, weighted_sum
from mansard.models.hedonic import BASE_AREA_M2
from mansard.operators.joins import join_lookup
from mansard.operators.least_squares import cross_products, solve_ridge
from mansard.workspace import checkpoint, checkpoint_with_metrics

# Grid cells of about 570 by 430 metres.
_CELL_KEY = ("cell_x", "cell_y")
_CELL_SQL = ("floor(longitude * 128) AS cell_x", "floor(latitude * 256) AS cell_y")

_RIDGE_PENALTY = 1.0
_TREND_DAMPING = 0.7
# Log-price residuals from the citywide model are clipped to this bound to limit an outlier's effect on its parcel.
_MAX_RESIDUAL = 0.5
# Shrinkage strength: the sales per parcel, and parcels per cell, at which the data and the prior have equal weight.
_PRIOR_SALES = 2.0
_PRIOR_PARCELS = 2.0


def value_dwellings(dwelling_sales: DataFrame) -> DataFrame:
    """Estimate the price of each sale in the latest year, training only on earlier years.

    A citywide regression models log price per square metre by district, size, type and date. Its residuals
    give a building premium: the parcel mean, shrunk towards the grid cell mean, which is in turn shrunk
    towards zero. Sales without a parcel or coordinates therefore still get an estimate.
    """
    gridded_df = dwelling_sales.selectExpr("*", *_CELL_SQL).drop(
        "longitude", "latitude", "lot1_numero"
    )
    sales, year_range = checkpoint_with_metrics(
        gridded_df, first=F.min("annee"), last=F.max("annee")
    )
    output_cols = ["id_mutation", "district", "valeur_fonciere"]
    if year_range["first"] == year_range["last"]:
        return sales.select(
            *output_cols, lit(None).cast("double").alias("estimated_value")
        )

    is_latest_year = col("annee") == year_range["last"]
    train_df = sales.filter(~is_latest_year)
    test_df = sales.filter(is_latest_year)
    terms = _regression_terms(
        training_ends=make_date(lit(year_range["last"]), lit(1), lit(1))
    )
    coefficients = solve_ridge(
        cross_products(train_df, [*terms, ln("prix_m2")]), _RIDGE_PENALTY
    )
    baseline = weighted_sum(coefficients, terms)

    residuals = train_df.withColumn("residual", ln("prix_m2") - baseline)
    scored_df = _with_building_premium(test_df, residuals).withColumn(
        "per_m2", F.round(exp(baseline + col("premium")), 2)
    )
    estimate = clip_to_bounds(col("per_m2"), *PRICE_BOUNDS) * col("surface_reelle_bati")
    return scored_df.select(*output_cols, estimate.alias("estimated_value"))


def _regression_terms(training_ends: Column) -> list[Column]:
    """Build the regression terms. The time trend has one slope for each of the last two years and one before that."""
    years = years_between(training_ends, col("sale_date"))
    return [
        lit(1),
        *((col("district") == district).cast("int") for district in DISTRICT_CODES),
        clip_to_bounds(ln(col("surface_reelle_bati") / BASE_AREA_M2), -3, 3),
        (col("type_local") == HOUSE).cast("int"),
        clip_to_bounds(years, -10, -2) + 2,
        clip_to_bounds(years, -2, -1) + 1,
        clip_to_bounds(years, -1, 0) + clip_to_bounds(years, 0, 1) * _TREND_DAMPING,
    ]


def _with_building_premium(sales: DataFrame, residuals: DataFrame) -> DataFrame:
    """Add each sale's building ``premium``, estimated from the training residuals."""
    total, n = col("total"), col("n")
    clipped_residual = clip_to_bounds(col("residual"), -_MAX_RESIDUAL, _MAX_RESIDUAL)
    building_stats = checkpoint(
        residuals.groupBy("id_parcelle", *_CELL_KEY).agg(
            deterministic_sum(clipped_residual).alias("total"), count("*").alias("n")
        )
    )
    parcel_stats = building_stats.groupBy("id_parcelle").agg(
        F.sum(total).alias("total"), F.sum(n).alias("n")
    )
    # Each building's weight stays below one, so a large estate cannot dominate its cell's premium.
    weighted_total = deterministic_sum(total / (n + _PRIOR_SALES))
    weight = deterministic_sum(n / (n + _PRIOR_SALES))
    cell_premiums = building_stats.groupBy(*_CELL_KEY).agg(
        (weighted_total / (weight + _PRIOR_PARCELS)).alias("cell_premium")
    )

    with_cell_premium = checkpoint(join_lookup(sales, cell_premiums, _CELL_KEY, "left"))
    enriched_df = join_lookup(with_cell_premium, parcel_stats, ["id_parcelle"], "left")
    premium = (total + col("cell_premium") * _PRIOR_SALES) / (n + _PRIOR_SALES)
    return enriched_df.fillna(0, ["total", "n", "cell_premium"]).withColumn(
        "premium", premium
    )
