"""Intermediate tables whose size is independent of the corpus size, such as benchmark phrases.

The session's shuffle partition count is tuned for the corpus. A table of a few thousand rows that inherited it would
launch thousands of nearly empty tasks on every read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mansard.operators.joins import join_lookup, size_in_bytes
from mansard.workspace import checkpoint_with_metrics

_BYTES_PER_TASK = 4 * 2**20


@dataclass(frozen=True)
class SideTable:
    """Reliably checkpointed ``rows`` with their measured ``size`` in bytes, in at most ``n_tasks`` partitions."""

    rows: DataFrame
    size: int
    n_tasks: int

    @classmethod
    def of(cls, df: DataFrame) -> SideTable:
        """Checkpoint and measure ``df`` in one pass. ``n_tasks`` scales with its size and is at least one per core."""
        checkpointed_df, metrics = checkpoint_with_metrics(df, size=size_in_bytes(df))
        n_tasks = max(
            metrics["size"] // _BYTES_PER_TASK,
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(checkpointed_df.coalesce(n_tasks), metrics["size"], n_tasks)

    def distinct(self, column: str) -> DataFrame:
        """Return the distinct values of ``column``."""
        return self.rows.select(column).distinct().coalesce(self.n_tasks)

    def joined_to(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner join ``df``, which may be skewed, to this table, which must have one row per join key."""
        return join_lookup(df, self.rows, on, lookup_size=self.size)
