"""Spatial joins, overlays and adjacency for district and rent neighbourhood polygons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    max_by,
    min_by,
    struct,
)

from mansard.cleaning.rents import UNFURNISHED
from mansard.functions.geometry import is_valid_coordinate, ring_edges, to_shape
from mansard.indicators.rents import room_class
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.containment import with_containing_shape
from mansard.operators.filters import filter_equals
from mansard.operators.joins import join_lookup
from mansard.operators.overlay import intersection_areas
from mansard.operators.quantiles import exact_median
from mansard.operators.scoping import (
    filter_postal_districts,
    filter_statistical_districts,
)
from mansard.operators.simplify import simplify_outlines


def district_shapes(boundaries: DataFrame) -> DataFrame:
    """Return each district's name, ``geometry`` and ``shape`` from its first valid feature, by file and feature number."""
    features = with_columns_evaluated_once(
        filter_statistical_districts(boundaries), shape=to_shape(col("geometry"))
    )
    feature = struct(
        col("nom_arrondissement").alias("district_name"), "geometry", "shape"
    )
    first_feature = min_by(feature, struct("file_name", "feature_no")).alias("first")
    return (
        features.filter("shape IS NOT NULL")
        .groupBy("district")
        .agg(first_feature)
        .select("district", "first.*")
    )


def get_most_frequent_shapes(rents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent valid ``geo_shape`` for each group of ``keys``, as ``geometry`` and ``shape``.

    Ties go to the lexicographically smallest string. Strings are deduplicated before parsing, and rows with a null key
    are dropped.
    """
    shape_counts = (
        rents.dropna(subset=list(keys))
        .groupBy(*keys, col("geo_shape").alias("geometry"))
        .count()
    )
    shapes = with_columns_evaluated_once(
        shape_counts, shape=to_shape(col("geometry"))
    ).filter("shape IS NOT NULL")
    most_frequent = expr(
        "min_by(struct(geometry, shape), struct(-count, geometry)) AS usual"
    )
    return shapes.groupBy(*keys).agg(most_frequent).select(*keys, "usual.*")


def apportion_population(
    rents: DataFrame,
    shapes: DataFrame,
    population: DataFrame,
    *,
    min_share: float = 0.001,
) -> DataFrame:
    """Estimate ``residents`` per neighbourhood and district by areal weighting, assuming uniform density per district.

    ``rents`` must include ``geo_shape``. Areas are matched by geometry rather than by code. Overlaps of up to
    ``min_share`` of the neighbourhood are dropped as slivers caused by digitizing a border twice. Each district uses
    its latest population, taking the maximum if rows conflict; this lookup has one row per district and is broadcast.
    """
    neighbourhoods = get_most_frequent_shapes(rents, ["id_quartier"]).select(
        "id_quartier", "shape"
    )
    overlaps = intersection_areas(
        neighbourhoods, shapes.select("district", "shape")
    ).selectExpr(
        "id_quartier",
        "district",
        "try_divide(common_area, shape_area) AS outline_share",
        "try_divide(common_area, zone_area) AS district_share",
    )
    overlaps = overlaps.filter(col("outline_share") > min_share)
    latest_population = F.max(struct("annee", "population"))["population"].alias(
        "population"
    )
    district_population = (
        filter_statistical_districts(population)
        .groupBy("district")
        .agg(latest_population)
    )
    joined = overlaps.join(broadcast(district_population), "district", "left")
    return joined.selectExpr(
        *overlaps.columns, "district_share * population AS residents"
    )


def locate_sales_in_districts(
    dwelling_sales: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Validate each sale's postal code district against the district polygon that contains its coordinates."""
    sales = dwelling_sales.select("id_mutation", "district", "longitude", "latitude")
    joined = with_containing_shape(
        sales,
        shapes.selectExpr("district AS shape_district", "shape"),
        "shape_district",
    )
    return joined.withColumn(
        "located", is_valid_coordinate(col("longitude"), col("latitude"))
    ).selectExpr(
        "id_mutation",
        "district",
        "shape_district",
        """CASE WHEN located IS NOT TRUE THEN 'unlocated'
                WHEN shape_district IS NULL THEN 'outside'
                WHEN shape_district = district THEN 'match'
                ELSE 'mismatch' END AS verdict""",
    )


def sale_reference_rent(dwelling_sales: DataFrame, rents: DataFrame) -> DataFrame:
    """Return each sale's rent neighbourhood, unfurnished reference rent for the sale year, and gross yield.

    ``rents`` must include ``geo_shape``. The geometry is repeated on every row, so it is deduplicated before parsing.
    Where polygons overlap, the lowest neighbourhood ID is used.
    """
    geometries = rents.groupBy("geo_shape").agg(
        F.min("id_quartier").alias("id_quartier")
    )
    shapes = with_columns_evaluated_once(
        geometries.filter("id_quartier IS NOT NULL"), shape=to_shape(col("geo_shape"))
    )
    sales = dwelling_sales.withColumn(
        "nombre_pieces", room_class(col("nombre_pieces_principales"))
    ).select(
        "id_mutation",
        "annee",
        "nombre_pieces",
        "surface_reelle_bati",
        "valeur_fonciere",
        "longitude",
        "latitude",
    )
    join_keys = ["id_quartier", "annee", "nombre_pieces"]
    rent_groups = filter_equals(rents, "type_location", UNFURNISHED).groupBy(*join_keys)
    joined = with_containing_shape(sales, shapes, "id_quartier")
    return join_lookup(
        joined,
        rent_groups.agg(avg("loyer_reference_m2").alias("rent_m2")),
        join_keys,
        "left",
    ).selectExpr(
        "id_mutation",
        "id_quartier",
        "rent_m2",
        "rent_m2 * surface_reelle_bati AS monthly_rent",
        "12 * monthly_rent / valeur_fonciere AS gross_yield",
    )


def find_district_neighbours(shapes: DataFrame, sales: DataFrame) -> DataFrame:
    """Return district pairs that share border segments, in both directions, with the ratio of their median prices.

    Segments are grouped by endpoints rather than compared pairwise, and each collected set is bounded by the number
    of districts. The medians have one row per district, so they are broadcast.
    """
    rings = shapes.select("district", explode(flatten("shape")).alias("ring"))
    segments = (
        rings.select("district", inline(ring_edges(col("ring"))))
        .filter("x1 != x2 OR y1 != y2")
        .groupBy(expr("sort_array(array(array(x1, y1), array(x2, y2))) AS ends"))
        .agg(collect_set("district").alias("owners"))
    )
    borders = (
        segments.selectExpr("owners", "explode(owners) AS district")
        .selectExpr("district", "explode(array_remove(owners, district)) AS neighbour")
        .groupBy("district", "neighbour")
        .agg(count("*").alias("n_segments"))
    )
    median_prices = exact_median(
        filter_postal_districts(sales), ["district"], "prix_m2", "median"
    ).drop("n")
    return (
        borders.join(broadcast(median_prices), "district", "left")
        .join(
            broadcast(median_prices.toDF("neighbour", "median_across")),
            "neighbour",
            "left",
        )
        .selectExpr(
            "district",
            "neighbour",
            "n_segments",
            "median / median_across AS price_ratio",
        )
    )


def simplify_map_shapes(
    shapes: DataFrame, rents: DataFrame, zoom_levels: Sequence[int] = (8, 10, 12, 14)
) -> DataFrame:
    """Build the 'district' and 'neighbourhood' web map layers, simplified to a one-pixel tolerance per zoom level.

    ``rents`` must include ``geo_shape``. Each neighbourhood uses its latest valid geometry, with ties going to the
    most frequent one.
    """
    candidates = (
        rents.filter("id_quartier IS NOT NULL")
        .groupBy("id_quartier", "geo_shape")
        .agg(expr("struct(max(annee), count(*), geo_shape) AS preference"))
    )
    neighbourhoods = (
        with_columns_evaluated_once(candidates, shape=to_shape(col("geo_shape")))
        .filter("shape IS NOT NULL")
        .groupBy("id_quartier")
        .agg(max_by("shape", "preference").alias("shape"))
        .selectExpr(
            "'neighbourhood' AS layer", "string(id_quartier) AS shape_id", "shape"
        )
    )
    districts = shapes.selectExpr(
        "'district' AS layer", "district AS shape_id", "shape"
    )
    return simplify_outlines(districts.union(neighbourhoods), zoom_levels)
