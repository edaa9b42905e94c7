"""Hedonic regression of dwelling price on floor area and sale date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit, ln, var_pop, when

from mansard.functions.dates import years_between

# Reference floor area and date for each district's base price.
BASE_AREA_M2 = 50
BASE_DAY = date(2021, 1, 1)

_COLLINEARITY_TOLERANCE = 1e-12


def hedonic_price_model(dwelling_sales: DataFrame, *, min_sales: int = 10) -> DataFrame:
    """Fit ln(price) = a + b * ln(area / 50) + c * years in each district, by ordinary least squares.

    The closed-form solution needs only means and covariances, which one aggregation computes for all districts.
    Estimates are null for districts with fewer than ``min_sales`` sales, or with constant or collinear predictors.
    """
    regression_df = dwelling_sales.select(
        "district",
        ln("valeur_fonciere").alias("price"),
        ln(col("surface_reelle_bati") / BASE_AREA_M2).alias("area"),
        years_between(lit(BASE_DAY), col("sale_date")).alias("years"),
    )
    moments = regression_df.groupBy("district").agg(
        count("*").alias("n_sales"),
        *(avg(name).alias(f"mean_{name}") for name in ("price", "area", "years")),
        *(_variance(name).alias(f"var_{name}") for name in ("price", "area", "years")),
        covar_pop("area", "years").alias("area_years"),
        covar_pop("area", "price").alias("area_price"),
        covar_pop("years", "price").alias("years_price"),
    )
    variance_product = col("var_area") * col("var_years")
    determinant = variance_product - col("area_years") ** 2
    is_estimable = (col("n_sales") >= min_sales) & (
        determinant > variance_product * _COLLINEARITY_TOLERANCE
    )
    slopes = moments.withColumn(
        "determinant", when(is_estimable, determinant)
    ).selectExpr(
        "*",
        "(area_price * var_years - years_price * area_years) / determinant AS b",
        "(years_price * var_area - area_price * area_years) / determinant AS c",
    )
    return slopes.selectExpr(
        "district",
        "n_sales",
        "exp(mean_price - b * mean_area - c * mean_years) AS base_price",
        "b AS area_elasticity",
        "exp(c) AS yearly_factor",
        "try_divide(b * area_price + c * years_price, var_price) AS r_squared",
    )


def _variance(column: str) -> Column:
    """Return the population variance, or exactly zero for a constant column to avoid floating-point error."""
    return when(F.min(column) < F.max(column), var_pop(column)).otherwise(0.0)
