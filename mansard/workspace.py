"""Checkpoints and scratch storage for intermediate results that must survive executor loss.

All files are stored under the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from mansard.sources import filesystem


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, setting it if needed. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(
            configured_dir
            or _create_temp_folder(spark, f"file:{tempfile.gettempdir()}", "mansard")
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    return _create_temp_folder(spark, get_checkpoint_folder(spark), label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage and truncate its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and collect aggregate metrics in the same pass. The ``rows`` count is always included."""
    observed_df, observation = _observe_metrics(df, metrics)
    return checkpoint(observed_df), observation.get


class ScratchSpace:
    """A temporary directory for one job's intermediate Parquet tables.

    When used as a context manager, it deletes the directory on exit, so its tables must not be read after the block.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = create_scratch_folder(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        fs, path = filesystem.resolve_path(self._spark, self._folder)
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)

    def new_path(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self._folder}/table-{next(self._numbers)}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`table`, but also collect aggregate metrics in the same pass. The ``rows`` count is always included."""
        observed_df, observation = _observe_metrics(df, metrics)
        return self.table(observed_df), observation.get


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are deleted when the application exits.

    A checkpoint retains the optimizer's size estimate, which iterative self-joins raise to a power on every
    iteration until query planning stalls. Reading from Parquet resets the estimate to the actual size.
    """
    return ScratchSpace(df.sparkSession, label).table(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, expr("count(*) AS rows"), *aggregates), observation


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory and register it for deletion when the application exits."""
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, path = filesystem.resolve_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder
