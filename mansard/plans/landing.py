"""Landing jobs that ingest source files into the raw layer, preserving every row and value.

A source folder contains ``sales/dvf_paris_<year>.csv.gz``, ``rents.csv``, ``social_housing.csv``,
``population.csv``, ``income.csv`` and ``boundaries/``. Each CSV may also be a folder of part files. The raw
layer has one subfolder per dataset.

``multiline=False`` rejects exports with multiline records, which are more expensive to read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_size,
    col,
    count_if,
    expr,
    lit,
    map_keys,
    transform,
)

from mansard.functions.dates import EXTRACT_FILENAME_PATTERN
from mansard.functions.geojson import (
    extract_properties,
    extract_features,
    is_json,
    unescape_json_unicode,
)
from mansard.operators.columns import union_by_name, with_constant
from mansard.plans.concurrency import run_concurrently
from mansard.plans.reports import (
    REJECTIONS_DIR,
    WriteReport,
    log,
    write_csv_with_report,
    write_rejections,
)
from mansard.sources import filesystem
from mansard.sources.csv_files import (
    read_csv_gzip,
    scan_csv_inferred,
    scan_csv_semicolon,
)
from mansard.sources.documents import read_documents, write_documents
from mansard.sources.yearly import read_year_partitions, overwrite_year_partitions
from mansard.workspace import checkpoint_with_metrics

SALES_YEARS = (2021, 2022, 2023, 2024)
EXTRACT_TEMPLATE = "dvf_paris_{year}.csv.gz"

# Transport is planned but has no source yet. It stays listed so that every run reports it as missing.
LANDING_ORDER = ("sales", "social_housing", "rents", "population", "transport")


def land_sales(
    spark: SparkSession, path_template: str, years: Iterable[int], dst: str
) -> WriteReport:
    """Land the gzip extracts for ``years`` with values unchanged, substituting ``{year}`` in ``path_template``.

    Gzip is not splittable, so it is converted once to year-partitioned Parquet, which later jobs read in parallel.
    Only the requested years are overwritten, and nothing is written unless all of them are present and well-formed.
    """
    extracts = {year: path_template.replace("{year}", f"{year:04d}") for year in years}
    missing_years = [
        str(year)
        for year, path in extracts.items()
        if not filesystem.exists(spark, path)
    ]
    if missing_years or not extracts:
        raise FileNotFoundError(
            f"No sales extract at {path_template} for: {', '.join(missing_years) or 'any year'}"
        )

    yearly_dfs = run_concurrently(
        spark,
        lambda path: read_csv_gzip(spark, path, verbatim=True),
        list(extracts.values()),
    )
    raw_df = union_by_name(
        with_constant(df, "annee", year)
        for year, df in zip(extracts, yearly_dfs, strict=True)
    )
    observation = Observation()
    overwrite_year_partitions(
        raw_df.observe(observation, expr("count(*) AS rows")), dst, extracts
    )
    log.info(
        "sales: stored %d lines of %s in %s",
        observation.get["rows"],
        list(extracts),
        dst,
    )
    return WriteReport(
        "sales", read_year_partitions(spark, dst), observation.get["rows"]
    )


def reland_sales_years(spark: SparkSession, download_dir: str, dst: str) -> WriteReport:
    """Overwrite the raw sales partition of each yearly extract in ``download_dir``; other years are unchanged."""
    matches = (
        re.fullmatch(EXTRACT_FILENAME_PATTERN, entry.name)
        for entry in filesystem.list_folder(spark, download_dir)
    )
    years = [int(match[1]) for match in matches if match]
    if not years:
        log.warning("sales: no yearly extract in %s", download_dir)
        return WriteReport("sales", read_year_partitions(spark, dst), 0)
    return land_sales(spark, f"{download_dir}/{EXTRACT_TEMPLATE}", years, dst)


def land_rents(
    spark: SparkSession, src: str, dst: str, infer: bool = False, multiline: bool = True
) -> WriteReport:
    """Convert the reference rents CSV from semicolon- to comma-delimited, as strings unless ``infer`` is set."""
    return _land_export(spark, "rents", src, dst, infer, multiline)


def land_social_housing(
    spark: SparkSession, src: str, dst: str, infer: bool = False, multiline: bool = True
) -> WriteReport:
    """Convert the social housing CSV from semicolon- to comma-delimited, as strings unless ``infer`` is set."""
    return _land_export(spark, "social_housing", src, dst, infer, multiline)


def land_population(
    spark: SparkSession, src: str, dst: str, multiline: bool = True
) -> WriteReport:
    """Convert the regional population export to comma-delimited CSV, as strings to preserve leading zeros."""
    return _land_export(spark, "population", src, dst, False, multiline)


def land_boundaries(spark: SparkSession, src: str, dst: str) -> WriteReport:
    """Land the boundary file or folder at ``src``; see :func:`land_boundary_documents`."""
    return land_boundary_documents(read_documents(spark, src), dst)


def land_boundary_documents(documents: DataFrame, dst: str) -> WriteReport:
    """Write each valid JSON document under its file name, regardless of its structure, and reject the rest."""
    validated_df = documents.withColumn("valid", is_json(col("file_text")))
    validated_df, metrics = checkpoint_with_metrics(
        validated_df, valid=count_if("valid")
    )
    invalid_df = validated_df.filter("NOT valid").select(
        "file_name", lit("invalid_json").alias("problem")
    )
    write_documents(
        validated_df.filter("valid").withColumn(
            "file_text", unescape_json_unicode(col("file_text"))
        ),
        dst,
    )
    rejected_df = write_rejections("boundaries", invalid_df, f"{dst}/{REJECTIONS_DIR}")
    log.info("boundaries: stored %d documents in %s", metrics["valid"], dst)
    return WriteReport(
        "boundaries",
        read_documents(documents.sparkSession, dst),
        metrics["valid"],
        refused=rejected_df,
    )


def describe_landed_boundaries(report: WriteReport) -> DataFrame:
    """Return one row per input file, with a ``landed`` flag and its stored feature and property counts."""
    features = col("features")
    key_counts = transform(
        features,
        lambda feature: array_size(
            array_distinct(map_keys(extract_properties(feature)))
        ),
    )
    landed_stats = report.table.withColumn(
        "features", extract_features(col("file_text"))
    ).select(
        "file_name",
        lit(True).alias("landed"),
        array_size(features).cast("long").alias("n_features"),
        aggregate(
            array_compact(key_counts), lit(0).cast("long"), lambda acc, n: acc + n
        ).alias("n_properties"),
        col("file_text").alias("stored_text"),
    )
    return union_by_name(
        [landed_stats, report.refused.selectExpr("file_name", "false AS landed")]
    )


def land_dataset(
    spark: SparkSession,
    dataset: str,
    source_dir: str,
    raw_dir: str,
    multiline: bool = True,
) -> WriteReport:
    """Land one dataset from its standard path in the source folder to its subfolder of the raw layer."""
    dst = f"{raw_dir}/{dataset}"
    match dataset:
        case "sales":
            return land_sales(
                spark, f"{source_dir}/sales/{EXTRACT_TEMPLATE}", SALES_YEARS, dst
            )
        case "social_housing":
            return land_social_housing(
                spark, f"{source_dir}/social_housing.csv", dst, multiline=multiline
            )
        case "rents":
            return land_rents(
                spark, f"{source_dir}/rents.csv", dst, multiline=multiline
            )
        case "population":
            return land_population(
                spark, f"{source_dir}/population.csv", dst, multiline=multiline
            )
        case "boundaries":
            return land_boundaries(spark, f"{source_dir}/boundaries", dst)
    raise LookupError(f"There is no landing job for {dataset}")


def run_all_landings(
    spark: SparkSession,
    source_dir: str,
    raw_dir: str,
    datasets: Sequence[str] = LANDING_ORDER,
    multiline: bool = True,
) -> DataFrame:
    """Land the datasets in order and return each step's outcome, with the resulting row count or the error.

    A failure neither stops later steps nor rolls back earlier ones.
    """
    results = []
    for step_no, dataset in enumerate(datasets, start=1):
        try:
            landed_df = land_dataset(
                spark, dataset, source_dir, raw_dir, multiline
            ).table
            results.append((step_no, dataset, "ok", landed_df.count(), None))
        except Exception as error:
            log.error("%s: landing failed: %s", dataset, error)
            results.append(
                (step_no, dataset, "failed", None, f"{type(error).__name__}: {error}")
            )
    return spark.createDataFrame(
        results,
        "step_no long, dataset string, outcome string, n_rows long, message string",
    )


def _land_export(
    spark: SparkSession, dataset: str, src: str, dst: str, infer: bool, multiline: bool
) -> WriteReport:
    read_fn = scan_csv_inferred if infer else scan_csv_semicolon
    return write_csv_with_report(dataset, read_fn(spark, src, multiline=multiline), dst)
