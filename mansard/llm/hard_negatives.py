"""Exact hard negative mining for contrastive training.

A hard negative has a different label from the anchor and scores nearly as high as one of its positives. Rows that
score even higher are skipped because they are probably mislabelled positives.

Vectors are quantised to integers, so scores are exact and independent of partitioning. Anchors and candidates are
split into blocks of bounded size, and each task multiplies one block of each using Strassen's algorithm. A task emits
only its top-k heaps, which are then merged across blocks. The first pass finds the positives. The second fills a
heap for the score range below each positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from mansard.llm.kernels.score_tiles import (
    NEGATIVES_SCHEMA,
    POSITIVES_SCHEMA,
    VectorBlock,
    best_negatives,
    best_positives,
)
from mansard.workspace import ScratchSpace, materialize_to_parquet

_MAX_SQUARED_NORM = 2.0**62
# Each candidate block emits heaps for every anchor, so anchor blocks are smaller than candidate blocks.
_CANDIDATES_PER_ANCHOR = 8
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining ``n_negatives`` negatives for each of an anchor's ``n_positives`` positives.

    A negative must score between ``lowest_percent`` and ``highest_percent`` of its positive's score, inclusive. Each
    component ``x`` is quantised to ``floor(scale * x)``. ``block_values`` caps the average number of components per
    candidate block and affects only partitioning, not the result.
    """

    n_positives: int = 5
    n_negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    scale: int = 256
    block_values: int = 2**22

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale, self.block_values) < 1:
            raise ValueError(
                "The counts, the scale and the block size must be positive."
            )
        if not 0 <= self.lowest_percent <= self.highest_percent <= 100:
            raise ValueError("The window must lie between 0 and 100 percent.")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets from rows with an integer ``vec_id``, an integer ``label`` and an ``embedding``.

    The result has ``anchor_id``, ``positive_id``, the negative's one-based ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Scores are inner products with the anchor. Rows are ranked by descending score, then by
    ascending id. Positives are the top-ranked other rows with the anchor's label. A positive with no negatives in its
    score range produces no rows.

    Rows with a null id, label or embedding, or with a null or non-finite component, are ignored. Shorter or empty
    vectors are zero-padded. Duplicate ids are resolved by keeping the smallest row by label and vector. Other columns
    are used only by ``is_anchor``. Empty input gives an empty result. Raises ``ValueError`` if scores could overflow
    64 bits.
    """
    with ScratchSpace(vectors.sparkSession, "mining") as scratch:
        grid = _BlockGrid(
            _quantise_vectors(vectors, is_anchor, config.scale),
            config.block_values,
            scratch,
        )
        anchors = grid.rows.filter("is_anchor")
        heaps = grid.against_all(
            anchors, best_positives, config.n_positives, POSITIVES_SCHEMA
        )
        score_ranges = _negative_score_ranges(
            _merge_top_k(heaps, ["anchor_id"], "positive", config.n_positives), config
        )

        heaps = grid.against_all(
            anchors.join(score_ranges, "vec_id"),
            best_negatives,
            config.n_negatives,
            NEGATIVES_SCHEMA,
        )
        triplets = _merge_top_k(
            heaps, ["anchor_id", "positive_id"], "negative", config.n_negatives
        )
        columns = (
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
        return materialize_to_parquet(triplets.select(*columns), "hard-negatives")


class _BlockGrid:
    """Materialised vectors and a grid of anchor and candidate blocks, sized from the measured data."""

    def __init__(self, rows: DataFrame, block_values: int, scratch: ScratchSpace):
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        self.rows, stats = scratch.measured(
            rows,
            anchors=count_if("is_anchor"),
            width=F.max(size("vector")),
            largest=F.max(squared_norm),
        )
        if (stats["largest"] or 0) >= _MAX_SQUARED_NORM:
            raise ValueError(
                "Scores could exceed 64 bits; normalise the vectors or lower the scale."
            )
        self._width = stats["width"] or 1
        rows_per_block = max(block_values // self._width, 1)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._down = max(
            math.ceil(stats["anchors"] * _CANDIDATES_PER_ANCHOR / rows_per_block), 1
        )
        self._across = math.ceil(
            max(stats["rows"] / rows_per_block, n_cores / self._down)
        )

    def against_all(
        self,
        anchors: DataFrame,
        kernel: Callable[[VectorBlock, VectorBlock, int], pa.Table],
        k: int,
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to every pair of anchor and candidate blocks and return the resulting top-``k`` heaps."""
        width = self._width

        def score_blocks(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return kernel(
                VectorBlock(anchor_block, width), VectorBlock(candidate_block, width), k
            )

        left = self._sent(
            anchors, _assign_block(self._down), _explode_all_blocks(self._across)
        )
        right = self._sent(
            self.rows, _explode_all_blocks(self._down), _assign_block(self._across)
        )
        return (
            left.groupBy("cell")
            .cogroup(right.groupBy("cell"))
            .applyInArrow(score_blocks, schema)
        )

    def _sent(
        self, rows: DataFrame, grid_row: Column, grid_column: Column
    ) -> DataFrame:
        data_columns = [
            col(name).alias(name) for name in rows.columns if name != "is_anchor"
        ]
        with_blocks = rows.select(
            *data_columns, grid_row.alias("down"), grid_column.alias("across")
        )
        with_cells = with_blocks.withColumn(
            "cell", col("down").cast("long") * self._across + col("across")
        )
        # Twice as many partitions as cells limits hash collisions, and an explicit count stops Spark from coalescing them.
        return with_cells.drop("down", "across").repartition(
            min(2 * self._down * self._across, _MAX_TASKS), "cell"
        )


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks))


def _explode_all_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Drop invalid rows, quantise each embedding to an integer ``vector`` and deduplicate by id."""
    components = col("embedding").cast("array<double>")
    rows = vectors.filter(forall(components, lambda x: F.abs(x) < math.inf)).select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    deduplicated = (
        rows.dropna()
        .groupBy("vec_id")
        .agg(F.min(struct("label", "vector", "is_anchor")).alias("row"))
    )
    return deduplicated.select("vec_id", "row.*")


def _merge_top_k(heaps: DataFrame, keys: list[str], role: str, k: int) -> DataFrame:
    """Merge per-block heaps into the top ``k`` per key, with a ``rank``. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy(*keys).orderBy(desc(f"{role}_score"), f"{role}_id")
    return heaps.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _negative_score_ranges(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Collect each anchor's positives with the inclusive integer score range allowed for their negatives."""
    one_percent = col("positive_score").cast("decimal(19, 0)") / 100
    score_range = struct(
        "positive_id",
        "positive_score",
        ceil(one_percent * config.lowest_percent).cast("long").alias("lowest"),
        floor(one_percent * config.highest_percent).cast("long").alias("highest"),
    )
    return positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        collect_list(score_range).alias("windows")
    )
