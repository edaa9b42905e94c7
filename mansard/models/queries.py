"""Entry points that run each model on a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mansard.datasets import Datasets
from mansard.models import (
    anomalies,
    forecast,
    hedonic,
    holding,
    poverty,
    price_index,
    segments,
    valuation,
)
from mansard.register.transactions import repeat_sales


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quarterly city price index from resales of the same dwellings."""
    return price_index.repeat_sales_index(
        repeat_sales(Datasets(spark, folder).dwelling_sales())
    )


def resale_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each district's survival curve: the share of buyers who have not yet resold, over time."""
    return holding.resale_survival(Datasets(spark, folder).dwelling_sales())


def hedonic_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a hedonic regression of price on dwelling size and time for each district."""
    return hedonic.hedonic_price_model(Datasets(spark, folder).dwelling_sales())


def forecast_district_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast monthly district prices for the first half of 2025, alongside actuals from the reissued data."""
    datasets = Datasets(spark, folder)
    return forecast.forecast_district_prices(
        datasets.sales(), datasets.reissued_sales()
    )


def value_dwellings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price of each dwelling sold in the latest year from the earlier sales."""
    return valuation.value_dwellings(Datasets(spark, folder).dwelling_sales())


def segment_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the neighbourhoods into four rental market segments."""
    return segments.segment_neighbourhoods(Datasets(spark, folder).rents())


def impute_poverty_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the suppressed poverty rates of census blocks from their income distribution."""
    return poverty.impute_poverty_rate(Datasets(spark, folder).raw("block_incomes"))


def score_unusual_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each sale from its price, area, rooms, location and time to resale."""
    return anomalies.score_unusual_sales(Datasets(spark, folder).dwelling_sales())
