"""Damped-trend forecasts of monthly prices by district."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    exp,
    explode,
    greatest,
    lit,
    ln,
    months_between,
    sequence,
    zeroifnull,
)

from mansard.cleaning.sales import PRICE_BOUNDS
from mansard.functions.numbers import clip_to_bounds
from mansard.operators.quantiles import exact_median
from mansard.operators.scoping import filter_valid_sale_dates, filter_postal_districts

# Ridge penalty: log price variance divided by the prior variance of the monthly trend. It prevents spurious trends
# when there are few sales.
_TREND_PENALTY = 1000
# Cap the decay at this many half-lives so that weights never underflow to zero.
_MAX_HALF_LIVES = 100


def forecast_district_prices(
    sales: DataFrame,
    actual_sales: DataFrame,
    *,
    first_month: date = date(2025, 1, 1),
    months: int = 6,
    half_life_months: float = 6.0,
    damping: float = 0.95,
) -> DataFrame:
    """Forecast each district's monthly median price from historical ``sales``, alongside that of ``actual_sales``.

    Log medians are fitted with a level per district and a single citywide trend, since per-district trends are
    mostly noise. Recent months are weighted more heavily, and the trend decays by a factor of ``damping`` per month.
    """
    month_no = col("month_no")
    history = _prices_with_month_index(sales, first_month).filter(month_no < 0)
    actuals = _prices_with_month_index(actual_sales, first_month).filter(
        month_no.between(0, months - 1)
    )
    medians = exact_median(
        history.union(actuals), ["district", "month_no"], "prix_m2", "median"
    )

    moments = _weighted_moments(medians.filter(month_no < 0), half_life_months)
    trend = moments.select(
        F.sum("covariation") / (F.sum("variation") + _TREND_PENALTY)
    ).scalar()
    effective_months = (
        col("last_month")
        - col("mean_month")
        + _damped_horizon(month_no - col("last_month"), damping)
    )
    forecast = F.round(exp(col("mean_log_price") + col("trend") * effective_months), 2)
    return (
        moments.withColumn("trend", trend)
        .withColumn("month_no", explode(sequence(lit(0), lit(months - 1))))
        .join(medians, ["district", "month_no"], "left")
        .select(
            "district",
            add_months(lit(first_month), month_no).alias("sale_month"),
            clip_to_bounds(forecast, *PRICE_BOUNDS).alias("forecast_prix_m2"),
            zeroifnull("n").alias("n_actual"),
            col("median").alias("actual_prix_m2"),
        )
    )


def _prices_with_month_index(sales: DataFrame, origin: date) -> DataFrame:
    month_no = months_between("sale_month", lit(origin)).cast("int").alias("month_no")
    return filter_valid_sale_dates(filter_postal_districts(sales)).select(
        "district", month_no, "prix_m2"
    )


def _weighted_moments(medians: DataFrame, half_life_months: float) -> DataFrame:
    """Compute each district's weighted mean month and log price, and the centered sums of products for the trend."""
    month = col("month_no")
    log_price = ln("median")
    weight = col("n") * F.pow(
        2.0, greatest(month / half_life_months, lit(-_MAX_HALF_LIVES))
    )
    weight_sum = F.sum(weight)
    month_sum = F.sum(weight * month)
    log_price_sum = F.sum(weight * log_price)
    return medians.groupBy("district").agg(
        F.max(month).alias("last_month"),
        (month_sum / weight_sum).alias("mean_month"),
        (log_price_sum / weight_sum).alias("mean_log_price"),
        (F.sum(weight * month * month) - month_sum * month_sum / weight_sum).alias(
            "variation"
        ),
        (
            F.sum(weight * month * log_price) - month_sum * log_price_sum / weight_sum
        ).alias("covariation"),
    )


def _damped_horizon(months_ahead: Column, damping: float) -> Column:
    """Return the number of undamped trend months equivalent to ``months_ahead`` months of damped trend."""
    if damping == 1:
        return months_ahead
    return (1 - F.pow(float(damping), months_ahead)) * (damping / (1 - damping))
