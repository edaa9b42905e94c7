"""Entry points that compute each indicator from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mansard.datasets import Datasets
from mansard.indicators import (
    change,
    estimates,
    outliers,
    overview,
    prices,
    rents,
    residents,
)
from mansard.plans.publishing import publish_district_indicators
from mansard.spatial.areas import district_shapes
from mansard.workspace import checkpoint, create_scratch_folder


def district_price_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each district's yearly sales count, price quartiles, year-over-year change and rank."""
    return prices.district_price_by_year(Datasets(spark, input_dir).sales())


def price_change_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each district's year-over-year price change into price and mix effects."""
    return change.price_change_breakdown(Datasets(spark, input_dir).sales())


def rolling_price_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a gap-filled monthly price series per district with a trailing 12-month median."""
    return prices.rolling_price_trend(Datasets(spark, input_dir).sales())


def sales_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sales for every combination of district, year and dwelling type."""
    return prices.sales_cube(Datasets(spark, input_dir).dwelling_sales())


def dwelling_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the room counts, types and areas of dwellings sold by district and year."""
    return prices.dwelling_mix(Datasets(spark, input_dir).sales())


def top_streets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the five most expensive streets in each district."""
    return prices.top_streets(Datasets(spark, input_dir).sales())


def sale_price_percentile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each sale's price percentile citywide and within its district and year."""
    return prices.sale_price_percentile(Datasets(spark, input_dir).dwelling_sales())


def clip_price_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute price bounds per district and year by iteratively removing outliers until none remain."""
    return outliers.clip_price_outliers(Datasets(spark, input_dir).sales())


def approx_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 prices by district and year, including subtotals."""
    return estimates.approx_price_quantiles(Datasets(spark, input_dir).sales())


def approx_distinct_parcels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct transaction and parcel counts by district and year, including subtotals."""
    return estimates.approx_distinct_parcels(Datasets(spark, input_dir).lines())


def approx_frequent_streets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent street names in the sales register."""
    return estimates.approx_frequent_streets(Datasets(spark, input_dir).lines())


def stratified_sales_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 5% sample stratified by district and year."""
    return estimates.stratified_sales_sample(
        Datasets(spark, input_dir).dwelling_sales()
    )


def rent_by_district(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize reference rents by district, year and room count."""
    return rents.rent_by_district(Datasets(spark, input_dir).rents())


def rental_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the gross rental yield of flats by district, year and room count."""
    datasets = Datasets(spark, input_dir)
    return rents.rental_yield(datasets.sales(), datasets.rents())


def rent_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the yearly rent grids into SCD Type 2 validity periods."""
    return rents.rent_history(Datasets(spark, input_dir).rents())


def housing_affordability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each district's price-to-income ratio, in years of income."""
    datasets = Datasets(spark, input_dir)
    return residents.housing_affordability(datasets.dwelling_sales(), datasets.income())


def social_housing_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count funded social housing units by district and year, in total and per 1,000 residents."""
    datasets = Datasets(spark, input_dir)
    return residents.social_housing_stock(
        datasets.social_housing(), datasets.population()
    )


def income_inequality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure income inequality across census blocks, by district and citywide."""
    return residents.income_inequality(Datasets(spark, input_dir).income())


def population_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each district's yearly population, growth and residents per square kilometre."""
    datasets = Datasets(spark, input_dir)
    return residents.population_density(
        datasets.population(), district_shapes(datasets.boundaries())
    )


def district_indicators(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join all six datasets by district and year, and publish the result as a table and as map layers."""
    datasets = Datasets(spark, input_dir)
    shapes = checkpoint(district_shapes(datasets.boundaries()).drop("shape"))
    indicators = overview.district_indicators(
        sales=datasets.sales(),
        rents=datasets.rents(),
        programmes=datasets.social_housing(),
        population=datasets.population(),
        income=datasets.income(),
        shapes=shapes,
    )
    output_dir = output_dir or create_scratch_folder(spark, "indicators")
    return publish_district_indicators(
        indicators, shapes, f"{output_dir}/indicators", f"{output_dir}/indicator_maps"
    )
