"""Queries that run individual cleaning steps on their raw tables, for inspecting a rule before changing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mansard.cleaning.boundaries import BOUNDARY_PROPERTY_KEYS
from mansard.cleaning.income import INCOME_NUMERIC_COLUMNS, INCOME_YEAR
from mansard.cleaning.population import POPULATION_SORT_COLUMNS
from mansard.cleaning.rents import (
    CITY,
    RENT_BOUNDS,
    RENT_FIELDS,
    RENT_NUMERIC_COLUMNS,
    RENT_SORT_COLUMNS,
)
from mansard.cleaning.sales import (
    DWELLING_TYPES,
    PRICE_BOUNDS,
    SALE_TRANSACTION_TYPE,
    SALES_FIELDS,
    SALES_NUMERIC_COLUMNS,
)
from mansard.cleaning.social_housing import (
    POSTAL_PREFIX,
    PROGRAMME_COLUMN_MAPPING,
    PROGRAMME_SORT_COLUMNS,
)
from mansard.datasets import Datasets
from mansard.functions.dates import year_from_filename
from mansard.functions.geojson import build_feature, geometry_type, property_or_default
from mansard.functions.numbers import decimal_comma_to_point, to_number, unit_price
from mansard.functions.text import code_prefix, trimmed_text
from mansard.operators import columns, filters, ordering, summary
from mansard.sources.geojson import collect_features
from mansard.sources.tables import read_table


def required_rent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the rent columns required for cleaning."""
    return columns.select_required(
        read_table(spark, data_dir, "rent_grid"), RENT_FIELDS
    )


def available_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the clean sales columns that are present in the raw register."""
    return columns.select_existing(
        Datasets(spark, data_dir).lines(), [*SALES_FIELDS, "annee"]
    )


def renamed_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw programme columns to their clean names."""
    return columns.rename_columns(
        read_table(spark, data_dir, "social_programmes"), PROGRAMME_COLUMN_MAPPING
    )


def rents_without_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the shape and centre point columns from the raw rents."""
    return columns.drop_columns(
        read_table(spark, data_dir, "rent_grid"), ["geo_shape", "geo_point_2d"]
    )


def incomes_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reference year to the raw incomes."""
    return columns.with_constant(
        read_table(spark, data_dir, "block_incomes"), "annee", INCOME_YEAR
    )


def line_district_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each line's postal code to its district code."""
    lines = Datasets(spark, data_dir).lines().select("id_mutation", "code_postal")
    return columns.copy_column(lines, "code_postal", "code_arrondissement")


def both_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and reissued register downloads, flagging the reissued rows."""
    datasets = Datasets(spark, data_dir)
    return columns.union_by_name(
        [
            datasets.lines(),
            columns.with_constant(datasets.reissued_lines(), "reissued", True),
        ]
    )


def ordinary_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the register to ordinary sales."""
    return filters.filter_equals(
        Datasets(spark, data_dir).lines(), "nature_mutation", SALE_TRANSACTION_TYPE
    )


def dwelling_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the register to flats and houses."""
    return _filter_dwellings(Datasets(spark, data_dir).lines())


def reissued_dwelling_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the reissued register to dwellings, or return all lines if the property type column is missing."""
    return columns.if_column_present(
        Datasets(spark, data_dir).reissued_lines(), "type_local", _filter_dwellings
    )


def city_rent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw rents by city name, ignoring case."""
    return filters.filter_equals_ignore_case(
        read_table(spark, data_dir, "rent_grid"), "ville", CITY
    )


def city_programme_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw programmes by the city's postal code prefix."""
    return filters.filter_prefix(
        read_table(spark, data_dir, "social_programmes"), "code_postal", POSTAL_PREFIX
    )


def readable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to lines whose price and built area both parse as numbers."""
    return filters.drop_missing(
        _load_parsed_amounts(spark, data_dir),
        ["valeur_fonciere", "surface_reelle_bati"],
    )


def positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to lines whose price and built area are both positive."""
    return filters.filter_positive(
        _load_parsed_amounts(spark, data_dir),
        ["valeur_fonciere", "surface_reelle_bati"],
    )


def line_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's price per square metre of built area."""
    price_per_m2 = unit_price(col("valeur_fonciere"), col("surface_reelle_bati"))
    return _load_parsed_amounts(spark, data_dir).withColumn("prix_m2", price_per_m2)


def plausible_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to lines whose price per square metre is within the valid range (inclusive)."""
    return filters.filter_closed_range(
        line_unit_prices(spark, data_dir), "prix_m2", *PRICE_BOUNDS
    )


def plausible_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to reference rents within the valid range (exclusive)."""
    rents = read_table(spark, data_dir, "rent_grid").select(
        "annee", "id_quartier", "ref"
    )
    return filters.filter_open_range(
        columns.parse_numbers(rents, RENT_NUMERIC_COLUMNS), "ref", *RENT_BOUNDS
    )


def line_file_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's year from its source filename."""
    lines = Datasets(spark, data_dir).lines().select("id_mutation", "source_file")
    return lines.withColumn("annee", year_from_filename(col("source_file")))


def incomes_with_decimal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace decimal commas with decimal points in the income columns."""
    normalised_columns = [
        decimal_comma_to_point(col(name)).alias(name)
        for name in INCOME_NUMERIC_COLUMNS.names
    ]
    return read_table(spark, data_dir, "block_incomes").select(
        "iris", *normalised_columns
    )


def population_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw population value as both a fractional number and an integer."""
    raw_value = col("com_arm_pop_mun")
    population_df = read_table(spark, data_dir, "commune_populations").select(
        "com_arm_code", raw_value
    )
    return population_df.withColumns(
        {"as_number": to_number(raw_value), "as_whole": to_number(raw_value, "long")}
    )


def block_town_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the district or town code prefix from each census block code."""
    return read_table(spark, data_dir, "block_incomes").select(
        "iris", code_prefix(col("iris")).alias("town_code")
    )


def programme_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each programme's coordinates into latitude and longitude."""
    points = read_table(spark, data_dir, "social_programmes").select(
        "id_livraison", "geo_point_2d"
    )
    return columns.split_lat_lon(points, "geo_point_2d")


def features_with_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the boundary features that have a geometry, along with the geometry type."""
    features = filters.filter_has_geometry(Datasets(spark, data_dir).features())
    return features.select(
        "file_name", "feature_no", geometry_type(col("geometry")).alias("geometry_type")
    )


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each boundary feature's name, defaulting to an empty string if the property is absent."""
    name = property_or_default(col("properties"), "l_ar", "")
    return (
        Datasets(spark, data_dir)
        .features()
        .select("file_name", "feature_no", name.alias("name"))
    )


def feature_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and trim each boundary feature's INSEE code."""
    code = trimmed_text(col("properties")["c_arinsee"])
    return (
        Datasets(spark, data_dir)
        .features()
        .select("file_name", "feature_no", code.alias("code"))
    )


def boundary_feature_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each clean boundary as a GeoJSON Feature."""
    feature = build_feature(col("geometry"), BOUNDARY_PROPERTY_KEYS)
    return (
        Datasets(spark, data_dir)
        .boundaries()
        .select("file_name", "feature_no", feature.alias("feature"))
    )


def boundary_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gather each file's clean boundaries into a FeatureCollection, in their order."""
    return collect_features(
        boundary_feature_texts(spark, data_dir), ["file_name"], ["feature_no"]
    )


def sorted_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the clean programmes by the sort keys used on write."""
    return ordering.sort_rows(
        Datasets(spark, data_dir).social_housing(), PROGRAMME_SORT_COLUMNS
    )


def preview_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the clean population table in sort key order."""
    return ordering.preview_rows(
        Datasets(spark, data_dir).population(), keys=POPULATION_SORT_COLUMNS
    )


def preview_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the clean rents table in sort key order, with row numbers."""
    return ordering.numbered_preview(
        Datasets(spark, data_dir).rents(), RENT_SORT_COLUMNS
    )


def clean_sales_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the clean sales table."""
    return summary.table_shape(Datasets(spark, data_dir).sales())


def register_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw register's columns with the number of populated rows in each."""
    return summary.list_columns(Datasets(spark, data_dir).lines())


def _filter_dwellings(lines: DataFrame) -> DataFrame:
    return filters.filter_in(lines, "type_local", DWELLING_TYPES)


def _load_parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    amount_columns = ("valeur_fonciere", "surface_reelle_bati")
    lines = columns.null_missing_words(
        Datasets(spark, data_dir).lines().select("id_mutation", *amount_columns)
    )
    return columns.evaluate_once(
        columns.parse_numbers(lines, SALES_NUMERIC_COLUMNS), *amount_columns
    )
