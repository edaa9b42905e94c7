"""Range partitioning with explicit, sampled splitters. Uses only built-in Spark functions.

Spark's range exchange does not expose its partition boundaries. A job that knows them can process every group that
falls within a single partition locally, and only has to merge the few groups that span a boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    floor,
    get,
    lit,
    split,
    substring,
    when,
)

# Upper bound on the total size of the splitters, regardless of the data or the number of ranges requested.
SPLITTER_BYTES = 16 * 2**20

_SAMPLES_PER_RANGE = 64


@dataclass(frozen=True)
class RangeSplitters:
    """Sorted boundary ``keys``, each a prefix of a row's key. Splitter ``i`` is range ``i``'s exclusive upper bound.

    Keys must be ASCII strings without commas.
    """

    keys: tuple[str, ...]

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        key: Column,
        weight: Column,
        max_key_length: int,
        n_ranges: int | None,
    ) -> RangeSplitters:
        """Sample splitters for ranges of roughly equal total ``weight``, by default one per shuffle partition.

        Splitters are truncated to ``max_key_length`` characters. Sampling only affects how balanced the ranges are,
        never the results.
        """
        requested_ranges = n_ranges or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_ranges = min(requested_ranges, SPLITTER_BYTES // max_key_length)
        fraction = min(_SAMPLES_PER_RANGE * n_ranges / max(df.count(), 1), 1.0)
        sample_df = df.sample(fraction, seed=0).select(
            substring(key, 1, max_key_length).alias("key"), weight.alias("weight")
        )

        key_window = Window.orderBy("key")
        preceding_weight = F.sum("weight").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        total_weight = F.sum("weight").over(
            key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        bucketed_df = sample_df.withColumn(
            "range", floor(preceding_weight / total_weight * n_ranges)
        ).filter("range > 0")
        return cls(
            tuple(
                sorted(
                    {
                        min_key
                        for _, min_key in bucketed_df.groupBy("range")
                        .agg(F.min("key"))
                        .collect()
                    }
                )
            )
        )

    def partition(self, df: DataFrame, key: Column) -> DataFrame:
        """Assign each row a ``range`` by binary search over the splitters, and repartition by it."""
        steps = lit(
            [2**power for power in reversed(range(len(self.keys).bit_length()))]
        ).cast("array<int>")
        range_id = aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                self._at(acc + step - 1) <= key, acc + step
            ).otherwise(acc),
        )
        return df.withColumn("range", range_id).repartitionById(
            len(self.keys) + 1, "range"
        )

    def cut_through(self, prefix: Column) -> Column:
        """Return whether keys sharing the current row's ``prefix`` may also fall outside that row's ``range``."""
        boundary_matches = [
            self._at(col("range") + offset).startswith(prefix) for offset in (-1, 0)
        ]
        return (boundary_matches[0] | boundary_matches[1]).eqNullSafe(True)

    def _at(self, index: Column) -> Column:
        # Pass a single string for the optimizer to split, because a list literal costs one JVM call per element.
        return get(array_remove(split(lit(",".join(self.keys)), ","), ""), index)
