"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature for each document using universal hashing. Identical shingle sets map to one node.
2. Split the signatures into LSH bands. Nodes that match on an entire band share a bucket.
3. Partition the buckets into cells of bounded size. Each cell filters pairs by signature, verifies them on the full
   shingle sets, and returns a spanning forest instead of all pairs.
4. Compute connected components from the edges with the large-star/small-star algorithm.
5. If a split bucket still contains multiple components, compare the remaining pairs tile by tile.
   Splitting therefore loses no edges, while the cost of a very large near-duplicate group stays linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    every,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from mansard.llm.documents import (
    DOC_KEY_COLUMNS,
    wrap_and_join_results,
    doc_key_columns,
    apply_text_udf,
    unwrap_rows,
)
from mansard.llm.kernels.shingles import EDGES_SCHEMA, SKETCH_SCHEMA, MinHasher
from mansard.llm.star_components import star_components
from mansard.operators.joins import join_lookup
from mansard.workspace import ScratchSpace, checkpoint, materialize_to_parquet

_SHINGLES_PER_CELL = 1_000_000
_DOCUMENTS_PER_TASK = 20_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match when their word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. The number of bands is derived from
    ``miss_probability``, the false negative rate for a pair at the threshold, which applies separately to banding and
    to the signature check. ``cell_size``, the average number of documents per cell, only affects partitioning.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rows_per_band: int = 5
    miss_probability: float = 1e-7
    cell_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.rows_per_band, self.cell_size) < 1:
            raise ValueError("Shingles, bands and cells cannot be empty.")
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold must be in (0, 1], and the miss probability in (0, 1)."
            )

    def hasher(self) -> MinHasher:
        """Build a MinHasher for these settings. Hoeffding's bound sets the minimum number of matching hashes."""
        band_miss_prob = max(
            1 - self.threshold**self.rows_per_band, self.miss_probability
        )
        n_bands = math.ceil(math.log(self.miss_probability, band_miss_prob))
        n_hashes = n_bands * self.rows_per_band
        min_matches = math.floor(
            n_hashes * self.threshold
            - math.sqrt(-n_hashes * math.log(self.miss_probability) / 2)
        )
        threshold = Fraction(self.threshold).limit_denominator()
        return MinHasher(
            self.shingle_words,
            threshold,
            n_bands,
            self.rows_per_band,
            min_matches,
            self.seed,
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, document key, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and the row with that id is kept. ``group``
    identifies the component even when ids are not unique, and ``group_size`` is its row count.

    A text shorter than the shingle size forms a single shingle. A text that is null or has no words has no shingles
    and matches nothing. Rows that share an id are evaluated independently by their text. A group whose ids are all
    null has a null ``component_id`` and is kept. Long texts are hashed and verified without truncation.
    Other columns are ignored. Empty input produces empty output.
    """
    with ScratchSpace(docs.sparkSession, "minhash") as scratch:
        return materialize_to_parquet(
            _NearDuplicateGrouper(docs, similarity, scratch).report(), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each near-duplicate group, preserving all columns.

    Line deduplication can reduce a near duplicate to a fragment that no longer matches its original. If the original
    texts are passed as ``uncut`` (see :func:`mansard.llm.line_dedup.get_original_texts`), such a row is compared using
    both versions of its text, and is kept only if it ranks first in both groups.
    """
    texts = docs.select("doc_id", "text")
    groups = near_duplicate_groups(
        texts if uncut is None else texts.union(uncut.select(texts.columns)), similarity
    )
    keys = (
        groups.filter("group_size > 1")
        .groupBy(*DOC_KEY_COLUMNS, "group")
        .agg(count("*").alias("n_rows"))
    )
    if uncut is not None:
        keys = keys.join(
            uncut.select(*doc_key_columns(), "cut_digest").distinct().hint("merge"),
            list(DOC_KEY_COLUMNS),
            "left",
        )
        keys = keys.withColumn("doc_digest", coalesce("cut_digest", "doc_digest"))
    keys = checkpoint(keys)
    min_keys = keys.groupBy("group").agg(
        F.min(struct(*DOC_KEY_COLUMNS)).alias("winner")
    )
    agg_exprs = F.max("n_rows").alias("n_rows"), every(
        struct(*DOC_KEY_COLUMNS) == col("winner")
    ).alias("wins")
    wrapped = wrap_and_join_results(
        docs,
        join_lookup(keys, min_keys, ["group"])
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(*agg_exprs),
    )
    deduplicated = wrapped.filter("wins AND n_rows > 1").dropDuplicates(
        list(DOC_KEY_COLUMNS)
    )
    return unwrap_rows(
        wrapped.filter("wins IS NULL OR (wins AND n_rows = 1)").unionByName(
            deduplicated
        )
    )


class _NearDuplicateGrouper:
    """Group the near duplicates in one corpus. The row count from the sketching pass sizes the later key tables."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
    ):
        self._docs, self._scratch = docs, scratch
        self._hasher = similarity.hasher()
        self._cell_size = similarity.cell_size
        sketch = apply_text_udf(self._hasher.sketch, SKETCH_SCHEMA).alias("sketch")
        sketches = docs.select(col("doc_id").cast("long"), *doc_key_columns(), sketch)
        with_row_ids = sketches.select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "sketch.*",
            monotonically_increasing_id().alias("row"),
        )
        self._sketches, metrics = scratch.measured(with_row_ids)
        self._n_tasks = max(
            metrics["rows"] // _DOCUMENTS_PER_TASK,
            docs.sparkSession.sparkContext.defaultParallelism,
        )

    def report(self) -> DataFrame:
        """Build the result of :func:`near_duplicate_groups`."""
        df = self._with_nodes(self._sketches)
        df = _with_component_id(
            df, self._components(df.filter("node = row AND n_shingles > 0"))
        )
        groups = df.groupBy("component").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("group_size")
        )
        component_id = coalesce("first_id", "doc_id")
        return self._look_up(
            df, groups.filter("group_size > 1"), ["component"], "left"
        ).select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "n_shingles",
            component_id.alias("component_id"),
            col("doc_id").eqNullSafe(component_id).alias("kept"),
            col("component").alias("group"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )

    def _with_nodes(self, df: DataFrame) -> DataFrame:
        """Add a ``node`` column with the smallest row id among the rows that have the same shingle set."""
        by_digest = df.filter("n_shingles > 0").groupBy("set_digest")
        duplicate_sets = (
            by_digest.agg(F.min("row").alias("node"), count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        return self._look_up(df, duplicate_sets, ["set_digest"], "left").withColumn(
            "node", coalesce("node", "row")
        )

    def _components(self, nodes: DataFrame) -> DataFrame:
        members = self._scratch.table(self._bucket_members(nodes))
        texts = self._scratch.table(self._texts_of(nodes, members))
        edges, _ = self._link(
            self._cells(members), texts.withColumn("component", col("node"))
        )
        components = star_components(edges, self._scratch)

        split_members = _with_component_id(members.filter("n_cells > 1"), components)
        unresolved, metrics = self._scratch.measured(
            self._in_several_components(split_members, "bucket")
        )
        if not metrics["rows"]:
            return components
        texts = self._look_up(
            texts, unresolved.select("node", "component").distinct(), ["node"]
        )
        candidates = self._look_up(
            unresolved, self._could_link_outside(texts), ["node"]
        )
        edges, n_edges = self._link(self._tiles(candidates), texts)
        return (
            star_components(edges.union(components), self._scratch)
            if n_edges
            else components
        )

    def _bucket_members(self, nodes: DataFrame) -> DataFrame:
        """Return the members of each bucket with multiple nodes, along with the number of cells the bucket needs."""
        members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
        sizes = members.groupBy("bucket").agg(
            count("*").alias("n"), F.sum("n_shingles").alias("load")
        )
        shared_buckets = sizes.filter("n > 1").select(
            "bucket", self._n_cells(col("n"), col("load")).alias("n_cells")
        )
        return self._look_up(members, shared_buckets, ["bucket"])

    def _texts_of(self, nodes: DataFrame, members: DataFrame) -> DataFrame:
        """Return the signature and text of each node that shares a bucket. Later stages need no other texts."""
        signatures = self._look_up(
            nodes, members.select("node").distinct(), ["node"]
        ).select(*DOC_KEY_COLUMNS, "node", "signature")
        texts = self._look_up(
            self._docs.select(*doc_key_columns(), "text"), signatures, DOC_KEY_COLUMNS
        )
        return (
            texts.drop(*DOC_KEY_COLUMNS)
            .dropDuplicates(["node"])
            .coalesce(self._n_tasks)
        )

    def _cells(self, members: DataFrame) -> DataFrame:
        """Return the ``cell`` and ``node`` pairs for the first pass, deduplicating identical cells across bands."""
        nodes = sort_array(collect_list("node")).alias("nodes")
        cells = (
            members.groupBy("bucket", _bucket_cell_id("n_cells"))
            .agg(nodes)
            .filter("size(nodes) > 1")
        )
        distinct_cells = cells.coalesce(self._n_tasks).select("nodes").distinct()
        return distinct_cells.select(
            xxhash64("nodes").alias("cell"), explode("nodes").alias("node")
        )

    def _link(self, cells: DataFrame, texts: DataFrame) -> tuple[DataFrame, int]:
        """Compare the nodes within each cell and return the verified edges and their count."""
        cells_by_node = (
            cells.coalesce(self._n_tasks)
            .groupBy("node")
            .agg(collect_set("cell").alias("cells"))
        )
        cell_texts = (
            self._look_up(texts, cells_by_node, ["node"])
            .withColumn("cell", explode("cells"))
            .drop("cells")
        )
        hasher = self._hasher
        verified_edges = cell_texts.groupBy("cell").applyInArrow(
            lambda table: hasher.link(table), EDGES_SCHEMA
        )
        edges, metrics = self._scratch.measured(verified_edges)
        return edges, metrics["rows"]

    def _could_link_outside(self, texts: DataFrame) -> DataFrame:
        """Return the nodes that share enough shingles with other components to possibly reach the threshold.

        This prunes large buckets whose documents only have boilerplate in common.
        """
        shingle_sets = texts.select(
            "node",
            "component",
            apply_text_udf(self._hasher.shingles, "array<long>").alias("set"),
        )
        shingles = shingle_sets.selectExpr(
            "node",
            "component",
            "bigint(size(set)) AS size",
            "explode_outer(set) AS shingle",
        )
        counts = (
            self._in_several_components(shingles, "shingle")
            .groupBy("node", "size")
            .count()
        )
        threshold = self._hasher.threshold
        return counts.filter(
            col("count") * threshold.denominator >= col("size") * threshold.numerator
        ).select("node")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Build cells that pair each node outside a bucket's largest component with every other node in the bucket."""
        component_sizes = members.groupBy("bucket", "component").agg(
            count("*").alias("n"), F.sum("n_shingles").alias("load")
        )
        largest = F.max(struct("n", "load", "component"))
        by_bucket = component_sizes.coalesce(self._n_tasks).groupBy("bucket")
        grids = by_bucket.agg(
            largest["component"].alias("largest"),
            self._n_cells(
                F.sum("n") - largest["n"], F.sum("load") - largest["load"]
            ).alias("n_rows"),
            self._n_cells(F.sum("n"), F.sum("load")).alias("n_columns"),
        )
        grid_members = self._look_up(members, grids.filter("n_rows > 0"), ["bucket"])

        def explode_range(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col) - 1))

        column_nodes = grid_members.select(
            "bucket",
            "node",
            explode_range("n_rows").alias("row"),
            _bucket_cell_id("n_columns").alias("column"),
        )
        row_nodes = grid_members.filter("component != largest").select(
            "bucket", "node", _bucket_cell_id("n_rows"), explode_range("n_columns")
        )
        return column_nodes.union(row_nodes).select(
            xxhash64("bucket", "row", "column").alias("cell"), "node"
        )

    def _in_several_components(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` occurs in more than one component."""
        shared_keys = (
            df.groupBy(key)
            .agg((F.min("component") != F.max("component")).alias("mixed"))
            .filter("mixed")
        )
        return self._look_up(df, shared_keys.select(key), [key])

    def _n_cells(self, n_nodes: Column, n_shingles: Column) -> Column:
        return greatest(
            ceil(n_nodes / self._cell_size), ceil(n_shingles / _SHINGLES_PER_CELL)
        )

    def _look_up(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: Literal["inner", "left"] = "inner",
    ) -> DataFrame:
        """Join a lookup table, coalescing it to suit the corpus size to avoid one file per shuffle partition."""
        return join_lookup(df, lookup.coalesce(self._n_tasks), on, how)


def _bucket_cell_id(n_cells_col: str) -> Column:
    """Hash a node to a cell, salted by bucket so that the bands together connect a group that each one splits."""
    return pmod(xxhash64("bucket", "node"), col(n_cells_col))


def _with_component_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup(nodes, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
