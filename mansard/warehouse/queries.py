"""Entry points that run the database exports on a folder of raw tables. Each writes under ``store`` and reads its output back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mansard.datasets import Datasets
from mansard.warehouse import documents, sales
from mansard.warehouse.star import StarSchema
from mansard.workspace import create_scratch_folder


def load_sales_warehouse(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Load cleaned sales into fact and dimension tables, then load the reissued download, preserving surrogate keys."""
    return sales.read_sales_facts(_load_both_downloads(spark, folder, store))


def export_mutation_documents(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Export one nested JSON document per transaction and return one row per document item."""
    path = f"{store or create_scratch_folder(spark, 'export')}/mutation_documents"
    documents.export_mutation_documents(Datasets(spark, folder).lines(), path)
    return documents.explode_document_items(
        documents.read_mutation_documents(spark, path)
    )


def sync_sales_warehouse(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return the fact inserts and deletes that sync a database from the initial load to the latest one."""
    return sales.read_sales_changes(_load_both_downloads(spark, folder, store), since=1)


def sync_mutation_documents(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Export only the documents that the reissued download adds or changes, and the IDs of those it deletes."""
    datasets = Datasets(spark, folder)
    path = (
        f"{store or create_scratch_folder(spark, 'export')}/mutation_document_changes"
    )
    documents.export_document_changes(datasets.lines(), datasets.reissued_lines(), path)
    return documents.read_document_changes(spark, path).selectExpr(
        "operation",
        *documents.TRANSACTION_FIELDS,
        "bigint(zeroifnull(array_size(parcels))) AS n_parcels",
        "bigint(zeroifnull(array_size(flatten(parcels.items)))) AS n_items",
    )


def _load_both_downloads(
    spark: SparkSession, folder: str, store: str | None
) -> StarSchema:
    datasets = Datasets(spark, folder)
    warehouse = sales.sales_warehouse(
        spark, f"{store or create_scratch_folder(spark, 'warehouse')}/sales_warehouse"
    )
    if not warehouse.years():
        sales.load_download(datasets.lines(), warehouse)
    sales.load_download(datasets.reissued_lines(), warehouse)
    return warehouse
