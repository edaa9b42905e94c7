"""Entry points that run the register jobs on a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mansard.datasets import Datasets
from mansard.register import addresses, parcels, transactions


def consolidate_mutations(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the register's lines into one row per transaction."""
    return transactions.consolidate_mutations(Datasets(spark, folder).lines())


def single_dwelling_sales(spark: SparkSession, folder: str) -> DataFrame:
    """List the transactions that sold exactly one dwelling."""
    return Datasets(spark, folder).dwelling_sales()


def repeat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each resale of a dwelling with its previous sale."""
    return transactions.repeat_sales(Datasets(spark, folder).dwelling_sales())


def sales_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the transactions that the later release adds, removes or changes."""
    datasets = Datasets(spark, folder)
    return transactions.sales_release_diff(datasets.lines(), datasets.reissued_lines())


def parcel_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the parcels that were sold together into connected components."""
    return parcels.parcel_groups(Datasets(spark, folder).lines())


def match_programme_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Match social housing addresses to the sales at the same normalized address."""
    datasets = Datasets(spark, folder)
    return addresses.match_programme_addresses(
        datasets.social_housing(), datasets.sales()
    )


def link_addresses_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Find the likely sales address for each misspelt social housing address."""
    datasets = Datasets(spark, folder)
    return addresses.link_addresses_fuzzy(datasets.social_housing(), datasets.sales())
