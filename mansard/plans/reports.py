"""Reporting and logging for the datasets that a job writes."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from mansard.operators.ordering import preview_rows
from mansard.sources import filesystem
from mansard.sources.csv_files import read_csv_typed, write_csv

PREVIEW_ROWS = 5
MAX_LOGGED_REJECTIONS = 20
# Subfolder of a job's output that lists its rejected files. Readers of the output skip it.
REJECTIONS_DIR = "_refused"

log = logging.getLogger("mansard")


class ExtractShape(NamedTuple):
    """The columns of one input file and its row counts before and after filtering."""

    name: str
    columns: tuple[str, ...]
    n_raw_rows: int
    n_kept_rows: int


@dataclass(frozen=True)
class WriteReport:
    """The result of a write: a lazy view of the dataset, its row count, preview rows and rejected files."""

    dataset: str
    table: DataFrame
    n_rows: int
    first_rows: Sequence[Row] = ()
    refused: DataFrame | None = None
    extracts: Sequence[ExtractShape] = ()

    @property
    def n_columns(self) -> int:
        """The number of columns in the written table."""
        return len(self.table.columns)


def write_csv_with_report(
    dataset: str, df: DataFrame, path: str, rejections: DataFrame | None = None
) -> WriteReport:
    """Overwrite ``path`` with ``df`` as CSV, and log its shape and first rows. Rows are counted during the write."""
    observation = Observation()
    write_csv(df.observe(observation, count("*").alias("rows")), path)
    n_rows = observation.get["rows"]
    log.info(
        "%s: stored %d rows of %d columns in %s", dataset, n_rows, len(df.columns), path
    )

    first_rows = list(
        islice(
            _iter_preview_rows(df.sparkSession, path, df.schema),
            min(PREVIEW_ROWS, n_rows),
        )
    )
    for row in first_rows:
        log.info("%s: %.1000s", dataset, row)
    return WriteReport(
        dataset,
        read_csv_typed(df.sparkSession, path, df.schema),
        n_rows,
        first_rows,
        rejections,
    )


def write_rejections(dataset: str, rejections: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with all ``(file, problem)`` rows as CSV, log the first as warnings, and return the table."""
    write_csv(rejections, path)
    written_df = read_csv_typed(
        rejections.sparkSession,
        f"{filesystem.escape_glob(path)}/part-*",
        rejections.schema,
    )
    preview = preview_rows(
        written_df, MAX_LOGGED_REJECTIONS + 1, written_df.columns
    ).collect()
    for file, problem in preview[:MAX_LOGGED_REJECTIONS]:
        log.warning("%s: refused %s (%s)", dataset, file, problem)
    if len(preview) > MAX_LOGGED_REJECTIONS:
        log.warning("%s: further files were refused; %s lists them all", dataset, path)
    return written_df


def _iter_preview_rows(
    spark: SparkSession, path: str, schema: StructType
) -> Iterator[Row]:
    """Yield the first few rows of each part file in order. Scanning the whole folder would not preserve that order."""
    for part_file in filesystem.list_folder(spark, path):
        yield from preview_rows(
            read_csv_typed(spark, part_file.path, schema), PREVIEW_ROWS
        ).collect()
