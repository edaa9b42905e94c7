"""Ingest the publishers' files into the Parquet tables that the reports, indicators and models read.

In addition to the inputs of :mod:`mansard.plans.landing`, the source folder may contain ``sales_reissue/``, a later
release of the register, and ``deliveries/``, with small sales extracts (``*.csv.gz``) and social housing exports
(``*.csv``) at any depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mansard.operators.columns import union_by_name
from mansard.plans.concurrency import run_concurrently
from mansard.plans.reports import REJECTIONS_DIR, log, write_rejections
from mansard.sources import filesystem
from mansard.sources.csv_checks import inspect_datasets
from mansard.sources.csv_files import read_csv, read_csv_with_source_file
from mansard.sources.csv_text import read_raw_files
from mansard.sources.documents import read_documents
from mansard.sources.tables import (
    REGISTER_COLUMNS,
    REGISTER_FIELDS,
    read_table,
    table_path,
    text_schema,
    write_table,
)

# Maps each raw table to its path relative to the source folder.
TABLE_SOURCES = {
    "mutation_lines": "sales",
    "mutation_reissue": "sales_reissue",
    "rent_grid": "rents.csv",
    "social_programmes": "social_housing.csv",
    "commune_populations": "population.csv",
    "block_incomes": "income.csv",
    "boundary_files": "boundaries",
    "csv_files": "deliveries",
}
DELIVERIES_PER_PART = 500

_REGISTER_TABLES = ("mutation_lines", "mutation_reissue")


def tabulate_sources(spark: SparkSession, source: str, tables: str) -> DataFrame:
    """Overwrite the raw table of each available source, values unchanged, and return the row and column counts.

    CSV is parsed only once, here, so downstream jobs benefit from column pruning and predicate pushdown.
    """

    def ingest_table(name: str) -> tuple[str, int, int]:
        path = f"{source}/{TABLE_SOURCES[name]}"
        if name in _REGISTER_TABLES:
            _ingest_register_table(spark, path, tables, name)
        else:
            write_table(_read_source(spark, name, path), tables, name)
        written_df = read_table(spark, tables, name)
        return name, written_df.count(), len(written_df.columns)

    available = [
        name
        for name, subpath in TABLE_SOURCES.items()
        if filesystem.exists(spark, f"{source}/{subpath}")
    ]
    for name in sorted(TABLE_SOURCES.keys() - available):
        log.warning(
            "%s: %s has no %s, so the table is left as it is",
            name,
            source,
            TABLE_SOURCES[name],
        )
    shapes = run_concurrently(spark, ingest_table, available)
    return spark.createDataFrame(
        shapes, "table_name string, n_rows long, n_columns long"
    )


def _read_source(spark: SparkSession, name: str, path: str) -> DataFrame:
    match name:
        case "boundary_files":
            return read_documents(spark, path)
        case "csv_files":
            return _read_all_deliveries(spark, path)
    raw_df = read_csv(spark, path, ";", verbatim=True)
    return (
        raw_df.toDF(*map(str.lower, raw_df.columns))
        if name == "block_incomes"
        else raw_df
    )


def _read_all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read all delivered files, coalescing partitions to avoid small output files.

    Spark assigns only a few dozen files to a task however small they are, so each task would write a tiny part file.
    """
    files = read_raw_files(spark, folder, "*.csv.gz", ",").union(
        read_raw_files(spark, folder, "*.csv", ";")
    )
    n_partitions = len(filesystem.list_input_files(files)) // DELIVERIES_PER_PART
    return files.coalesce(max(n_partitions, spark.sparkContext.defaultParallelism))


def _ingest_register_table(
    spark: SparkSession, folder: str, tables: str, name: str
) -> None:
    """Write the lines of every extract, regardless of file name, with all register columns. Reject other files.

    The quality reports must also see leftover and misnamed extracts. Cleaning filters them out by file name.
    """
    entries = filesystem.list_folder(spark, folder)
    files = inspect_datasets(spark, [entry.path for entry in entries])
    extract_paths = {
        file.dataset for file in files if set(file.header) & set(REGISTER_FIELDS)
    }
    dfs = [spark.createDataFrame([], text_schema(REGISTER_COLUMNS)).limit(0)]
    if extract_files := [file for file in files if file.dataset in extract_paths]:
        dfs.append(
            read_csv_with_source_file(spark, extract_files, columns=REGISTER_FIELDS)
        )
    write_table(union_by_name(dfs), tables, name)
    if rejected_rows := [
        (entry.name, "no_register_header")
        for entry in entries
        if entry.path not in extract_paths
    ]:
        rejections = spark.createDataFrame(rejected_rows, ["file_name", "problem"])
        write_rejections(
            name, rejections, f"{table_path(tables, name)}/{REJECTIONS_DIR}"
        )
