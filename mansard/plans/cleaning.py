"""Cleaning jobs from the raw layer to the clean layer: one per dataset, each overwriting its output folder."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from mansard.cleaning.boundaries import BOUNDARY_PROPERTY_KEYS, clean_boundaries
from mansard.cleaning.income import clean_income, select_raw_income_columns
from mansard.cleaning.population import POPULATION_SORT_COLUMNS, clean_population
from mansard.cleaning.rents import RENT_SORT_COLUMNS, clean_rents
from mansard.cleaning.sales import SALES_FIELDS, clean_sales, create_empty_sales
from mansard.cleaning.social_housing import PROGRAMME_SORT_COLUMNS, clean_social_housing
from mansard.functions.dates import EXTRACT_FILENAME_PATTERN
from mansard.functions.geojson import build_feature
from mansard.operators.columns import union_by_name
from mansard.operators.ordering import sort_rows
from mansard.operators.scoping import filter_yearly_files
from mansard.plans.reports import (
    REJECTIONS_DIR,
    ExtractShape,
    WriteReport,
    log,
    write_csv_with_report,
    write_rejections,
)
from mansard.sources import filesystem
from mansard.sources.csv_checks import inspect_datasets
from mansard.sources.csv_files import (
    read_csv,
    scan_csv_semicolon,
    read_csv_with_source_file,
)
from mansard.sources.documents import read_documents, write_documents
from mansard.sources.geojson import collect_features, explode_features, parse_documents
from mansard.sources.yearly import read_year_partitions
from mansard.workspace import cached, checkpoint, checkpoint_with_metrics

EXTRACT_PATTERN = "dvf_paris_*.csv.gz"


def clean_sales_extracts(
    spark: SparkSession, folder: str, dst: str, reissue: str | None = None
) -> WriteReport:
    """Clean every yearly gzip extract in a folder, reading each with its own header.

    Extracts in the sibling folder ``reissue`` are included and override those with the same name. The report lists each
    extract's columns and its raw and clean row counts. Matching file names without a year are rejected. If there are no
    extracts, the table in ``dst`` is unchanged and the report is empty. The rejections always reflect the latest run.
    """
    listings = (
        filesystem.list_folder(spark, path, EXTRACT_PATTERN)
        for path in (folder, reissue)
        if path
    )
    candidates = {
        entry.name: entry for entries in listings for entry in entries
    }.values()
    extracts = {
        int(match[1]): entry
        for entry in candidates
        if (match := re.fullmatch(EXTRACT_FILENAME_PATTERN, entry.name))
    }
    if extracts:
        report = _clean_extracts(spark, extracts, dst)
    else:
        log.warning("sales: no yearly extract in %s", folder)
        report = WriteReport("sales", create_empty_sales(spark), 0)

    files_without_year = [
        (entry.name, "no_year")
        for entry in candidates
        if entry not in extracts.values()
    ]
    if files_without_year or filesystem.exists(spark, f"{dst}/{REJECTIONS_DIR}"):
        rejected_df = spark.createDataFrame(
            files_without_year, "file_name string, problem string"
        )
        return replace(
            report,
            refused=write_rejections("sales", rejected_df, f"{dst}/{REJECTIONS_DIR}"),
        )
    return report


def clean_landed_sales(spark: SparkSession, src: str, dst: str) -> WriteReport:
    """Clean the year-partitioned raw sales table written by the landing job."""
    return write_csv_with_report(
        "sales", clean_sales(read_year_partitions(spark, src)), dst
    )


def clean_rent_files(
    spark: SparkSession, src: str, dst: str, multiline: bool = True, sep: str = ","
) -> WriteReport:
    """Clean the raw rents and write them sorted by year, zone and neighbourhood."""
    rents = clean_rents(read_csv(spark, src, sep, verbatim=True, multiline=multiline))
    return _write_sorted_csv("rents", rents, RENT_SORT_COLUMNS, dst)


def clean_social_housing_files(
    spark: SparkSession, src: str, dst: str, multiline: bool = True, sep: str = ","
) -> WriteReport:
    """Clean the raw social housing programmes and write them sorted by year and district code."""
    programmes = clean_social_housing(
        read_csv(spark, src, sep, verbatim=True, multiline=multiline)
    )
    return _write_sorted_csv("social_housing", programmes, PROGRAMME_SORT_COLUMNS, dst)


def clean_population_files(
    spark: SparkSession, src: str, dst: str, multiline: bool = True, sep: str = ","
) -> WriteReport:
    """Clean the raw population data and write it sorted by year and district code."""
    population = clean_population(
        read_csv(spark, src, sep, verbatim=True, multiline=multiline)
    )
    return _write_sorted_csv("population", population, POPULATION_SORT_COLUMNS, dst)


def clean_income_files(
    spark: SparkSession, src: str, dst: str, multiline: bool = True
) -> WriteReport:
    """Clean the semicolon-delimited income file directly from the source, since it has no landing job."""
    raw_income = select_raw_income_columns(
        scan_csv_semicolon(spark, src, multiline=multiline)
    )
    return write_csv_with_report("income", clean_income(raw_income), dst)


def clean_boundary_files(spark: SparkSession, src: str, dst: str) -> WriteReport:
    """Clean the raw boundary file or folder at ``src``; see :func:`clean_boundary_documents`."""
    return clean_boundary_documents(read_documents(spark, src), dst)


def clean_boundary_documents(documents: DataFrame, dst: str) -> WriteReport:
    """Write one clean FeatureCollection per valid document, preserving its file name and feature order.

    Invalid JSON and documents without a features array are rejected. A document with no features left after
    cleaning is written as an empty collection. The report's table has one row per retained feature.
    """
    parsed_df = checkpoint(parse_documents(documents).drop("file_text"))
    boundaries, metrics = checkpoint_with_metrics(
        clean_boundaries(explode_features(parsed_df))
    )

    features = boundaries.withColumn(
        "feature", build_feature(col("geometry"), BOUNDARY_PROPERTY_KEYS)
    )
    valid_df = parsed_df.filter("problem IS NULL").select("file_name")
    write_documents(
        collect_features(
            union_by_name([features, valid_df]), ["file_name"], ["feature_no"]
        ),
        dst,
    )
    invalid_df = parsed_df.filter("problem IS NOT NULL").select("file_name", "problem")
    rejected_df = write_rejections("boundaries", invalid_df, f"{dst}/{REJECTIONS_DIR}")
    log.info("boundaries: stored %d features in %s", metrics["rows"], dst)
    return WriteReport("boundaries", boundaries, metrics["rows"], refused=rejected_df)


def clean_dataset(
    spark: SparkSession, dataset: str, src: str, dst: str, multiline: bool = True
) -> WriteReport:
    """Clean one dataset by name. ``src`` is its folder in the raw layer, or the source file for income."""
    jobs = {
        "sales": clean_landed_sales,
        "rents": partial(clean_rent_files, multiline=multiline),
        "social_housing": partial(clean_social_housing_files, multiline=multiline),
        "population": partial(clean_population_files, multiline=multiline),
        "income": partial(clean_income_files, multiline=multiline),
        "boundaries": clean_boundary_files,
    }
    return jobs[dataset](spark, src, dst)


def _clean_extracts(
    spark: SparkSession, extracts: Mapping[int, filesystem.FileEntry], dst: str
) -> WriteReport:
    """Clean and write the sales extracts, recording each year's row count before and after cleaning."""
    raw_obs, clean_obs = Observation(), Observation()
    year_counts = [count_if(col("annee") == year).alias(str(year)) for year in extracts]
    files = inspect_datasets(spark, [entry.path for entry in extracts.values()])
    raw_df = filter_yearly_files(
        read_csv_with_source_file(spark, files, columns=SALES_FIELDS)
    )
    report = write_csv_with_report(
        "sales",
        clean_sales(raw_df.observe(raw_obs, *year_counts)).observe(
            clean_obs, *year_counts
        ),
        dst,
    )

    raw_counts = raw_obs.get
    clean_counts = clean_obs.get
    headers = {file.dataset: file.header for file in files}
    extract_stats = [
        ExtractShape(
            entry.name,
            headers[entry.path],
            raw_counts[str(year)],
            clean_counts[str(year)],
        )
        for year, entry in extracts.items()
    ]
    for stats in extract_stats:
        log_fn = log.info if stats.n_kept_rows else log.warning
        log_fn("sales: %s has the columns %s and %d rows, of which %d are kept", *stats)
    return replace(report, extracts=extract_stats)


def _write_sorted_csv(
    dataset: str, table: DataFrame, order: Sequence[str], dst: str
) -> WriteReport:
    # Cache so the CSV is parsed only once: the rows are counted and sampled for range partitioning before the sort.
    with cached(table):
        return write_csv_with_report(
            dataset, sort_rows(table, order, table.count()), dst
        )
