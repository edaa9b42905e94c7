"""Entry points for jobs that read a folder of raw tables and write output.

Each job writes under ``output_dir``, or a scratch folder by default, and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mansard.datasets import Datasets
from mansard.plans import cleaning, deliveries, landing, publishing, reissue
from mansard.sources.tables import read_table
from mansard.workspace import create_scratch_folder


def land_boundaries(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Land every boundary file that is valid JSON, and count its features and properties."""
    documents = read_table(spark, folder, "boundary_files")
    report = landing.land_boundary_documents(
        documents, f"{output_dir or create_scratch_folder(spark, 'raw')}/boundaries"
    )
    return landing.describe_landed_boundaries(report)


def clean_boundaries(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the boundary files into features with their geometry and three properties."""
    documents = read_table(spark, folder, "boundary_files")
    return cleaning.clean_boundary_documents(
        documents, f"{output_dir or create_scratch_folder(spark, 'clean')}/boundaries"
    ).table


def union_sales_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Union the delivered sales extracts into one table of strings, even if their headers differ."""
    rejections_path = f"{output_dir or create_scratch_folder(spark, 'deliveries')}/refused_sales_files"
    return deliveries.union_sales_files(
        read_table(spark, folder, "csv_files"), rejections_path
    )


def read_semicolon_exports(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Read the delivered social housing exports that have all the required columns."""
    rejections_path = f"{output_dir or create_scratch_folder(spark, 'deliveries')}/refused_social_housing_files"
    return deliveries.read_semicolon_exports(
        read_table(spark, folder, "csv_files"), rejections_path
    )


def clean_sales_mixed_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the delivered sales extracts together, rejecting malformed files."""
    output_dir = output_dir or create_scratch_folder(spark, "deliveries")
    files = read_table(spark, folder, "csv_files")
    return deliveries.clean_sales_deliveries(
        files, f"{output_dir}/delivered_sales", f"{output_dir}/refused_sales_files"
    ).table


def export_sales_geojson(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean sales as point layers by year and district, and return summary statistics per layer."""
    path = f"{output_dir or create_scratch_folder(spark, 'export')}/sales_maps"
    publishing.export_sales_geojson(Datasets(spark, folder).sales(), path)
    return publishing.describe_sales_export(spark, path)


def publish_area_maps(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the district boundaries and the yearly neighbourhood rent maps as GeoJSON files."""
    datasets = Datasets(spark, folder)
    path = f"{output_dir or create_scratch_folder(spark, 'maps')}/area_maps"
    publishing.publish_area_maps(
        datasets.raw("boundary_files"), datasets.rents(carry=["geo_shape"]), path
    )
    return publishing.read_area_maps(spark, path)


def refresh_clean_sales(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean sales partitioned by year, then reprocess only the years in the reissued download."""
    datasets = Datasets(spark, folder)
    path = f"{output_dir or create_scratch_folder(spark, 'refresh')}/sales_by_year"
    reissue.refresh_clean_sales(datasets.lines(), path)
    return reissue.refresh_clean_sales(datasets.reissued_lines(), path)


def upsert_sales_reissue(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Create the single-dwelling sales table if needed, then upsert the reissued download into it."""
    datasets = Datasets(spark, folder)
    table = reissue.dwelling_sales_table(
        spark, f"{output_dir or create_scratch_folder(spark, 'upsert')}/dwelling_sales"
    )
    if table.latest_version() is None:
        reissue.store_dwelling_sales(datasets.lines(), table)
    reissue.upsert_sales_reissue(datasets.reissued_lines(), table)
    return table.read()
