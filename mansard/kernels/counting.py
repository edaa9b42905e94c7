"""Map-side pre-aggregation of duplicate rows before a shuffle, holding one batch in memory at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct rows of each batch with their ``count`` in that batch."""
    for batch in batches:
        columns = batch.schema.names
        counts = (
            pa.Table.from_batches([batch])
            .group_by(columns, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.select([*columns, "count_all"]).rename_columns(
            [*columns, "count"]
        ).to_batches()
