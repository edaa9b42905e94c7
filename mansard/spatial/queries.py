"""Entry points that run the spatial jobs on a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mansard.datasets import Datasets
from mansard.spatial import areas, grid, positions, surroundings


def locate_sales_in_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each sale to a district by its coordinates, and validate the result against its postal code."""
    data = Datasets(spark, folder)
    return areas.locate_sales_in_districts(
        data.dwelling_sales(), areas.district_shapes(data.boundaries())
    )


def repair_sale_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing sale coordinates and correct outliers using other sales on the same parcel."""
    data = Datasets(spark, folder)
    return positions.repair_sale_positions(data.dwelling_sales(), data.lines())


def sale_reference_rent(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sold dwelling's rent neighbourhood, reference rent and gross yield."""
    data = Datasets(spark, folder)
    return areas.sale_reference_rent(
        data.dwelling_sales(), data.rents(carry=["geo_shape"])
    )


def district_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the districts that share a border, and compare their prices."""
    data = Datasets(spark, folder)
    return areas.find_district_neighbours(
        areas.district_shapes(data.boundaries()), data.sales()
    )


def price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sale prices into grid cells of about 250 metres."""
    return grid.price_grid(Datasets(spark, folder).sales())


def price_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster adjacent high-price grid cells into zones."""
    return grid.find_price_hotspots(Datasets(spark, folder).sales())


def nearest_social_housing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sale's distance to the nearest programme funded in or before the sale year."""
    data = Datasets(spark, folder)
    return surroundings.nearest_social_housing(
        data.dwelling_sales(), data.social_housing()
    )


def social_units_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """Count the programmes and social housing units within 100 metres of each sale."""
    data = Datasets(spark, folder)
    return surroundings.social_units_nearby(
        data.dwelling_sales(), data.social_housing()
    )


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sale's five nearest sales of the same type in the preceding year."""
    return surroundings.find_comparable_sales(Datasets(spark, folder).dwelling_sales())


def simplify_map_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify district and neighbourhood polygons for several zoom levels, preserving shared borders."""
    data = Datasets(spark, folder)
    return areas.simplify_map_shapes(
        areas.district_shapes(data.boundaries()), data.rents(carry=["geo_shape"])
    )


def apportion_population(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each rent neighbourhood's population from its area of overlap with each district."""
    data = Datasets(spark, folder)
    shapes = areas.district_shapes(data.boundaries())
    return areas.apportion_population(
        data.rents(carry=["geo_shape"]), shapes, data.population()
    )


def social_housing_price_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price change near each social housing site after funding, relative to a surrounding control ring."""
    data = Datasets(spark, folder)
    return surroundings.estimate_social_housing_price_effect(
        data.dwelling_sales(), data.social_housing()
    )
