"""Entry points that run the data quality reports on a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mansard.datasets import Datasets
from mansard.plans.publishing import quarantine_rejected_lines
from mansard.quality import columns, consistency, extracts, files, repairs, sales
from mansard.sources.replacing import sink_parquet
from mansard.sources.tables import RECORD_TABLES, read_table
from mansard.workspace import create_scratch_folder


def file_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records and columns of every delivered CSV file, or report why it is malformed."""
    return files.file_shapes(read_table(spark, folder, "csv_files"))


def list_file_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List each delivered file's columns, and how many files with the same separator lack them."""
    return files.list_file_columns(read_table(spark, folder, "csv_files"))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type that a typed landing would assign to each column of each delivered file."""
    return files.infer_column_types(read_table(spark, folder, "csv_files"))


def resent_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find the delivered files that duplicate the records of another file."""
    return files.resent_deliveries(read_table(spark, folder, "csv_files"))


def audit_sales_extracts(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write and return an audit of each sales extract's columns and its row counts before and after cleaning."""
    datasets = Datasets(spark, folder)
    path = f"{store or create_scratch_folder(spark, 'audit')}/extract_audit"
    sink_parquet(
        extracts.audit_sales_extracts(datasets.lines(), datasets.raw("csv_files")), path
    )
    return spark.read.parquet(path)


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column: missing and distinct values, length and numeric range."""
    return columns.profile_columns(
        {name: read_table(spark, folder, name) for name in RECORD_TABLES}
    )


def unparsed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Report the value patterns that the cleaning jobs cannot parse as numbers."""
    return columns.unparsed_numbers(
        {name: read_table(spark, folder, name) for name in RECORD_TABLES}
    )


def sales_rejection_report(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Quarantine the rejected sales lines, and count all lines by cleaning outcome."""
    lines = Datasets(spark, folder).lines()
    quarantine_rejected_lines(
        lines, f"{store or create_scratch_folder(spark, 'rejections')}/quarantine"
    )
    return sales.sales_rejection_report(lines)


def recover_rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the sales that were rejected only because of case, padding, units or separators."""
    return repairs.recover_rejected_sales(Datasets(spark, folder).lines())


def repeated_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find the transactions that contain exact duplicate lines."""
    return sales.repeated_sale_lines(Datasets(spark, folder).lines())


def late_sales_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sales file's year with its sale dates."""
    return sales.late_sales_by_file(Datasets(spark, folder).lines())


def price_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift in each district's price distribution between consecutive yearly files."""
    return sales.price_distribution_drift(Datasets(spark, folder).sales())


def social_housing_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """List the programmes whose total is not positive or differs from the sum of their funding classes."""
    return consistency.social_housing_total_check(
        Datasets(spark, folder).social_housing()
    )


def rent_grid_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each neighbourhood's yearly rent grid for out-of-range rents, conflicts and missing cells."""
    return consistency.rent_grid_check(Datasets(spark, folder).rents())


def district_code_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map the postal and statistical codes of the clean tables to a common district key."""
    datasets = Datasets(spark, folder)
    return consistency.district_code_crosswalk(
        postal={"sales": datasets.sales(), "social_housing": datasets.social_housing()},
        statistical={
            "population": datasets.population(),
            "income": datasets.income(),
            "boundaries": datasets.boundaries(),
        },
    )
