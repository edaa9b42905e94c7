"""Overwrite an output folder without losing the previous output if the run fails or is interrupted.

Spark's overwrite mode empties the folder before the first task has read a record. Instead, the new output is written
to a sibling staging folder and swapped in by renaming once it is complete. The previous output is not deleted: it is
archived in the hidden folder ``.<name>.replaced``, where it can be restored or expired.

Renaming a folder is atomic on HDFS and local disks, but is a copy on most object stores. Readers that need the output
to be available at all times should use versioned releases instead; see :mod:`mansard.plans.release`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from mansard.sources import filesystem


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder that replaces ``path`` if the block succeeds.

    Concurrent writes to the same path are not supported.
    """
    path = filesystem.qualify_path(spark, path)
    _commit_or_rollback(spark, path)
    with filesystem.provisional_folder(
        spark, _hidden_sibling_path(path, "writing")
    ) as staging_path:
        yield staging_path
        try:
            if filesystem.exists(spark, path):
                filesystem.rename(spark, path, _hidden_sibling_path(path, "leaving"))
            filesystem.rename(spark, staging_path, path)
        finally:
            _commit_or_rollback(spark, path)


def list_previous_outputs(spark: SparkSession, path: str) -> list[str]:
    """List the archived output folders for ``path``, oldest first."""
    archive_dir = _hidden_sibling_path(filesystem.qualify_path(spark, path), "replaced")
    return [entry.path for entry in filesystem.list_folder(spark, archive_dir)]


def sink_parquet(
    df: DataFrame, path: str, by: Sequence[str] = (), **options: str
) -> None:
    """Safely overwrite a folder with a Parquet table partitioned by the ``by`` columns."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.partitionBy(*by).options(**options).parquet(
            staging_path, mode="append"
        )


def _commit_or_rollback(spark: SparkSession, path: str) -> None:
    """Finish a pending swap: archive the previous output if the new one is in place, otherwise restore it."""
    backup_path = _hidden_sibling_path(path, "leaving")
    if filesystem.exists(spark, backup_path):
        archive_path = f"{_hidden_sibling_path(path, 'replaced')}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        filesystem.rename(
            spark, backup_path, archive_path if filesystem.exists(spark, path) else path
        )


def _hidden_sibling_path(path: str, suffix: str) -> str:
    parent, _, name = path.rpartition("/")
    return f"{parent}/.{name}.{suffix}"
