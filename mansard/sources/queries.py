"""Ad hoc exports of cleaned tables. Each writes under ``output_dir``, or a scratch folder, and reads the output back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from mansard.datasets import Datasets
from mansard.functions.geojson import build_point_geometry
from mansard.operators.scoping import located
from mansard.sources.csv_files import read_csv_typed, write_csv
from mansard.sources.geojson import read_geojson, write_geojson
from mansard.workspace import create_scratch_folder


def export_sales_csv(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned sales as CSV."""
    sales = Datasets(spark, folder).sales()
    path = f"{output_dir or create_scratch_folder(spark, 'export')}/sales_csv"
    write_csv(sales, path)
    return read_csv_typed(spark, path, sales.schema)


def export_programmes_geojson(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Export the geolocated social housing programmes as a GeoJSON point layer."""
    point = build_point_geometry(col("longitude"), col("latitude")).alias("geometry")
    path = f"{output_dir or create_scratch_folder(spark, 'export')}/programme_map"
    write_geojson(
        located(Datasets(spark, folder).social_housing()).select(
            point, "id_programme", "adresse"
        ),
        path,
    )
    coords = from_json("geometry", "coordinates array<double>")["coordinates"]
    return read_geojson(spark, path).select(
        "properties.id_programme",
        "properties.adresse",
        coords[0].alias("longitude"),
        coords[1].alias("latitude"),
    )
