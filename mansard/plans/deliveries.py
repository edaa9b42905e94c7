"""Jobs that process many small CSV deliveries with differing headers, given as one row per file.

Every rejected file is recorded at ``rejections_path`` with the reason, so that its sender can be notified. A run
with no input files writes nothing, except to clear the rejections of a previous run.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, bool_or, count

from mansard.cleaning.deliveries import (
    validate_sales_extracts,
    validate_social_housing_exports,
)
from mansard.cleaning.sales import SALES_FIELDS, clean_sales, create_empty_sales
from mansard.cleaning.social_housing import PROGRAMME_FIELDS
from mansard.operators.columns import union_by_name
from mansard.plans.reports import WriteReport, write_csv_with_report, write_rejections
from mansard.sources import filesystem
from mansard.sources.csv_text import align_records
from mansard.workspace import checkpoint_with_metrics


class _ValidationResult(NamedTuple):
    """The parsed files, the rejected files, and the fields present in any valid file (``None`` if no file is valid)."""

    files: DataFrame
    refused: DataFrame
    delivered: list[str] | None


def union_sales_files(files: DataFrame, rejections_path: str) -> DataFrame:
    """Union all valid sales extracts by column name, as string columns plus each file's year."""
    validation = _validate_deliveries(
        "sales", validate_sales_extracts(files), rejections_path
    )
    return align_records(validation.files, SALES_FIELDS, carry=["annee"])


def read_semicolon_exports(files: DataFrame, rejections_path: str) -> DataFrame:
    """Union all valid social housing exports as string columns; the ``commentaires`` column is optional."""
    validation = _validate_deliveries(
        "social_housing", validate_social_housing_exports(files), rejections_path
    )
    return align_records(validation.files, [*PROGRAMME_FIELDS, "commentaires"])


def clean_sales_deliveries(
    files: DataFrame, dst: str, rejections_path: str
) -> WriteReport:
    """Clean the valid sales extracts together and overwrite ``dst``, always with the full clean schema.

    The filter on a field is skipped only when no file has that field. Otherwise, records from files that lack it
    are dropped. If no file is valid, ``dst`` is unchanged and the report is empty.
    """
    validation = _validate_deliveries(
        "sales", validate_sales_extracts(files), rejections_path, SALES_FIELDS
    )
    empty_sales = create_empty_sales(files.sparkSession)
    if validation.delivered is None:
        return WriteReport("sales", empty_sales, 0, refused=validation.refused)
    sales = clean_sales(
        align_records(validation.files, validation.delivered, carry=["annee"])
    )
    return write_csv_with_report(
        "sales", union_by_name([empty_sales, sales]), dst, validation.refused
    )


def _validate_deliveries(
    dataset: str,
    validated_df: DataFrame,
    rejections_path: str,
    fields: Sequence[str] = (),
) -> _ValidationResult:
    """Checkpoint the parsed files, since parsing costs far more than reading them back, and write the rejections."""
    field_presence = {
        field: bool_or(array_contains("header", field)) for field in fields
    }
    parsed_df, metrics = checkpoint_with_metrics(
        validated_df, usable=count("header"), **field_presence
    )
    rejected_df = parsed_df.filter("problem IS NOT NULL").select("file_path", "problem")
    if metrics["rows"] or filesystem.exists(parsed_df.sparkSession, rejections_path):
        rejected_df = write_rejections(dataset, rejected_df, rejections_path)
    return _ValidationResult(
        parsed_df,
        rejected_df,
        [field for field in fields if metrics[field]] if metrics["usable"] else None,
    )
