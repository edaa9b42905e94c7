"""Publish the five clean tables atomically as numbered releases.

A release is a folder ``release-<number>-<run>`` with one comma-delimited CSV table per dataset, and a ``manifest`` that
is written last. The current release is the highest-numbered one with a complete manifest. Nothing is renamed or
rewritten, so readers see a complete release on any storage system, even if a run fails. Previous releases and folders
left by killed runs are retained until an operator expires them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from mansard.operators.columns import union_by_name
from mansard.plans import cleaning
from mansard.plans.concurrency import run_concurrently
from mansard.plans.reports import WriteReport, log
from mansard.sources import filesystem
from mansard.sources.csv_files import read_csv_typed

RELEASE_DATASETS = ("sales", "social_housing", "population", "income", "rents")

_MANIFEST_SCHEMA = "dataset string, n_rows long, columns string"


class ReleaseError(RuntimeError):
    """Raised when a source cannot be cleaned, in which case nothing is published."""


@dataclass(frozen=True)
class Release:
    """An immutable published release that remains readable after newer ones are published."""

    spark: SparkSession
    number: int
    path: str

    def table(self, dataset: str) -> DataFrame:
        """Read one clean table using the schema recorded in the manifest."""
        return read_csv_typed(
            self.spark, f"{self.path}/{dataset}", self._schemas[dataset]
        )

    def rows_by_year(self) -> DataFrame:
        """Return the row count (``n_rows``) of the stored tables by ``dataset`` and ``annee``."""
        combined_df = union_by_name(
            self.table(name).select(lit(name).alias("dataset"), "annee")
            for name in RELEASE_DATASETS
        )
        return combined_df.groupBy("dataset", "annee").agg(count("*").alias("n_rows"))

    @cached_property
    def _schemas(self) -> dict[str, StructType]:
        manifest = self.spark.read.json(
            f"{self.path}/manifest", schema=_MANIFEST_SCHEMA
        ).collect()
        return {
            entry.dataset: StructType.fromJson(json.loads(entry.columns))
            for entry in manifest
        }


def current_release(spark: SparkSession, releases_dir: str) -> Release | None:
    """Return the latest fully published release, or ``None`` if there is none."""
    for entry in reversed(
        filesystem.list_folder(spark, releases_dir, "release-[0-9]*-*")
    ):
        if filesystem.exists(spark, f"{entry.path}/manifest/_SUCCESS"):
            return Release(spark, int(entry.name.split("-")[1]), entry.path)
    return None


def publish_clean_release(
    spark: SparkSession, source_dir: str, releases_dir: str
) -> Release:
    """Clean the source files into the next release, or raise a :class:`ReleaseError` and publish nothing.

    Extracts in the optional ``sales_reissue`` folder override or add to those in ``sales``. Sales is larger than all
    other tables, so it is written last: a run that fails on another source never writes it.
    """
    current = current_release(spark, releases_dir)
    number = current.number + 1 if current else 1
    with filesystem.provisional_folder(
        spark, f"{releases_dir}/release-{number:08d}"
    ) as folder:
        if not any(
            filesystem.list_folder(spark, f"{source_dir}/{name}")
            for name in ("sales", "sales_reissue")
        ):
            raise ReleaseError(f"{source_dir}/sales holds no yearly extract")
        other_datasets = [dataset for dataset in RELEASE_DATASETS if dataset != "sales"]
        reports = run_concurrently(
            spark,
            lambda dataset: _clean_source(
                spark, dataset, source_dir, f"{folder}/{dataset}"
            ),
            other_datasets,
        )
        reports.insert(0, _clean_source(spark, "sales", source_dir, f"{folder}/sales"))
    manifest_entries = [
        (report.dataset, report.n_rows, report.table.schema.json())
        for report in reports
    ]
    spark.createDataFrame(manifest_entries, _MANIFEST_SCHEMA).coalesce(1).write.json(
        f"{folder}/manifest"
    )
    log.info("Published release %d in %s", number, folder)
    return Release(spark, number, folder)


def _clean_source(
    spark: SparkSession, dataset: str, source_dir: str, dst: str
) -> WriteReport:
    jobs = {
        "sales": partial(
            cleaning.clean_sales_extracts, reissue=f"{source_dir}/sales_reissue"
        ),
        "social_housing": partial(cleaning.clean_social_housing_files, sep=";"),
        "population": partial(cleaning.clean_population_files, sep=";"),
        "income": cleaning.clean_income_files,
        "rents": partial(cleaning.clean_rent_files, sep=";"),
    }
    src = f"{source_dir}/sales" if dataset == "sales" else f"{source_dir}/{dataset}.csv"
    try:
        report = jobs[dataset](spark, src, dst)
    except Exception as error:
        raise ReleaseError(
            f"{src} could not be cleaned: {''.join(str(error).splitlines()[:1])}"
        ) from error
    if dataset == "sales" and not report.extracts:
        raise ReleaseError(f"{src} holds no yearly extract")
    return report
