"""Publish outputs for analysts and map tools: rejected rows, point layers, area maps and the indicator layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    regexp_extract,
    substring_index,
)

from mansard.cleaning.boundaries import clean_boundaries
from mansard.cleaning.sales import with_cleaning_outcome
from mansard.functions.geojson import build_feature, build_point_geometry
from mansard.functions.geometry import count_positions, to_shape
from mansard.operators.columns import union_by_name
from mansard.operators.scoping import filter_postal_districts, located
from mansard.plans.reports import REJECTIONS_DIR, write_rejections
from mansard.sources import filesystem
from mansard.sources.documents import read_whole_files, write_documents
from mansard.sources.geojson import (
    collect_features,
    explode_features,
    parse_documents,
    write_geojson,
)
from mansard.sources.replacing import list_previous_outputs, sink_parquet
from mansard.spatial.areas import district_shapes, get_most_frequent_shapes
from mansard.workspace import checkpoint

SALE_PROPERTIES = ("id_mutation", "adresse_nom_voie", "type_local", "prix_m2")
# Limit the file size: each geometry takes a few kilobytes, and map tools load a whole file at once.
AREAS_PER_FILE = 2_000

# SQL equivalent of the area map features, with each geometry parsed as a shape; see :mod:`mansard.sql_twins`.
AREA_FEATURES_SQL = """
    WITH rents AS (
        SELECT annee, id_quartier, geo_shape AS geometry,
               avg(loyer_reference_m2) OVER (PARTITION BY annee, id_quartier) AS mean_rent
        FROM @kept_rents
        WHERE id_quartier IS NOT NULL
    ), versions AS (SELECT *, count(*) AS n_rows FROM rents GROUP BY ALL)
    SELECT 'districts' AS layer, NULL AS annee, district AS area_id, NULL AS mean_rent, shape FROM @district_shapes
    UNION ALL
    SELECT 'rents', annee, id_quartier::VARCHAR, mean_rent, shape
    FROM @only_shapes(versions)
    QUALIFY row_number() OVER (PARTITION BY annee, id_quartier ORDER BY n_rows DESC, geometry) = 1
"""

_SALES_EXPORT_SCHEMA = """
    features array<struct<
        geometry: struct<coordinates: array<double>>,
        properties: struct<adresse_nom_voie: string, prix_m2: double>>>,
    annee long,
    district string
"""


def quarantine_rejected_lines(raw_df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table with the unmodified rows rejected by sales cleaning and their rejection reasons."""
    sink_parquet(with_cleaning_outcome(raw_df).filter("outcome != 'kept'"), path)


def export_sales_geojson(sales: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the geolocated sales as GeoJSON points, partitioned by year and district."""
    point = build_point_geometry(col("longitude"), col("latitude")).alias("geometry")
    points = filter_postal_districts(located(sales)).select(
        "annee", "district", point, *SALE_PROPERTIES
    )
    write_geojson(points, path, shard_by=["annee", "district"])


def describe_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back the exported files and return each layer's feature count, bounding box and mean price."""
    documents = spark.read.json(path, schema=_SALES_EXPORT_SCHEMA, mode="FAILFAST")
    points = documents.selectExpr("annee", "district", "inline(features)").selectExpr(
        "annee",
        "district",
        "geometry.coordinates[0] AS x",
        "geometry.coordinates[1] AS y",
        "properties.*",
    )
    return points.groupBy("annee", "district").agg(
        count("*").alias("n_features"),
        F.min("x").alias("west"),
        F.min("y").alias("south"),
        F.max("x").alias("east"),
        F.max("y").alias("north"),
        avg("prix_m2").alias("mean_prix_m2"),
        count_if(isnull("adresse_nom_voie")).alias("n_null_streets"),
    )


def publish_area_maps(
    boundary_files: DataFrame,
    rents: DataFrame,
    path: str,
    areas_per_file: int = AREAS_PER_FILE,
) -> DataFrame:
    """Overwrite ``path`` with ``.geojson`` files: the districts, and each year's neighbourhoods with their mean rent.

    ``rents`` must include ``geo_shape``. Each neighbourhood uses its most frequent geometry of that year, while its mean
    covers all its rows. Each map is written to a partition such as ``map=districts`` or ``map=rents_2021``. Everything is
    computed before the previous maps are replaced. Boundary files that are not FeatureCollections are rejected and
    returned. Previous maps are kept as ``.geojson.replaced``, so map tools that scan the parent folder ignore them.
    """
    parsed_df = checkpoint(parse_documents(boundary_files).drop("file_text"))
    districts = district_shapes(clean_boundaries(explode_features(parsed_df)))
    area_keys = ["annee", "id_quartier"]
    mean_rents = rents.groupBy(*area_keys).agg(
        avg("loyer_reference_m2").alias("mean_rent")
    )
    neighbourhoods = (
        get_most_frequent_shapes(rents, area_keys)
        .join(mean_rents, area_keys)
        .withColumn("map", expr("'rents_' || annee"))
    )
    layers = [
        neighbourhoods.selectExpr(
            "map", "geometry", "string(id_quartier) AS area_id", "annee", "mean_rent"
        ),
        districts.selectExpr("'districts' AS map", "geometry", "district AS area_id"),
    ]
    write_geojson(union_by_name(layers), path, ["map"], areas_per_file)
    _mark_replaced_maps(rents.sparkSession, path)
    rejected_df = parsed_df.filter("problem IS NOT NULL").select("file_name", "problem")
    return write_rejections("boundaries", rejected_df, f"{path}/{REJECTIONS_DIR}")


def _mark_replaced_maps(spark: SparkSession, path: str) -> None:
    for previous_output in list_previous_outputs(spark, path):
        for layer in filesystem.list_folder(spark, previous_output, "map=*"):
            for file in filesystem.list_folder(spark, layer.path, "*.geojson"):
                filesystem.rename(spark, file.path, f"{file.path}.replaced")


def read_area_maps(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per published area map feature, with its ``layer`` and its file name relative to ``path``."""
    files = read_whole_files(spark, path, "*.geojson").withColumn(
        "file_name", substring_index("file_path", "/", -2)
    )
    return explode_features(parse_documents(files)).select(
        regexp_extract("file_name", "map=([a-z]+)", 1).alias("layer"),
        expr("bigint(properties.annee) AS annee"),
        expr("properties.area_id AS area_id"),
        expr("double(properties.mean_rent) AS mean_rent"),
        count_positions(to_shape(col("geometry"))).alias("n_positions"),
        "geometry",
        "file_name",
    )


def publish_district_indicators(
    indicators: DataFrame, shapes: DataFrame, table_path: str, maps_dir: str
) -> DataFrame:
    """Overwrite the indicator table and one map layer per year in ``maps_dir``, and return the table.

    A layer has one feature per district. A district without a shape gets a null geometry.
    """
    sink_parquet(indicators, table_path)
    stored_df = indicators.sparkSession.read.schema(indicators.schema).parquet(
        table_path
    )
    features = stored_df.join(
        shapes.select("district", "geometry"), "district", "left"
    ).select(
        format_string("indicators_%d.geojson", "annee").alias("file_name"),
        "district",
        build_feature(col("geometry"), stored_df.columns).alias("feature"),
    )
    write_documents(collect_features(features, ["file_name"], ["district"]), maps_dir)
    return stored_df
