"""Connected components by randomised contraction.

In each pass every node merges into the neighbour with the smallest hash, which removes a constant fraction of the
nodes regardless of graph diameter (Boegeholz, Brand and Todor, "In-database connected component analysis",
2020). That neighbour may also merge, so one step of pointer jumping is applied to the leaders. Once no edges
remain, the final labels are propagated back through the passes.

The last few edges would otherwise take most of the passes. As the graph shrinks, each pass therefore uses its spare
shuffle budget for graph exponentiation: each shuffle doubles the neighbourhood radius (Andoni and others, "Parallel
graph connectivity in log diameter rounds", 2018).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_union,
    coalesce,
    collect_list,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from mansard.operators.joins import fits_broadcast, join_lookup, row_bytes
from mansard.workspace import ScratchSpace, checkpoint

# Maximum node IDs per shuffle across all expanded neighbourhoods. Also bounds what a high-degree node receives.
WIDENING_BUDGET = 2**22


def label_components(
    nodes: DataFrame, key: str, edges: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Add per-component ``aggregates`` to each node. An isolated node forms its own component."""
    leaders = connected_components(edges).withColumnRenamed("node", key)
    members = join_lookup(nodes, leaders, [key], "left").withColumn(
        "leader", coalesce("leader", key)
    )
    members = checkpoint(members)
    return join_lookup(
        members, members.groupBy("leader").agg(*aggregates), ["leader"]
    ).drop("leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in a two-column edge list to the ``leader`` that identifies its component."""
    scratch = ScratchSpace(edges.sparkSession, "components")
    passes = []
    current_pass = _ContractionPass(edges.toDF("a", "b"), scratch)
    while current_pass.n_edges:
        merges = current_pass.merges(seed=len(passes))
        passes.append((current_pass, merges))
        current_pass = _ContractionPass(
            current_pass.relabelled(current_pass.edges, ["a", "b"], merges), scratch
        )

    leaders = passes.pop()[1] if passes else current_pass.edges.toDF("node", "leader")
    for previous_pass, merges in reversed(passes):
        leaders = previous_pass.relabelled(merges, ["leader"], leaders)
    return leaders


class _ContractionPass:
    """The materialised edges of one pass. Their size bounds every derived node table, so those need no measuring."""

    def __init__(self, edges: DataFrame, scratch: ScratchSpace):
        self._scratch = scratch
        self.edges, metrics = scratch.measured(
            _normalize_edges(edges), widest=F.max(row_bytes(edges))
        )
        self.n_edges = metrics["rows"]
        # Each edge has two nodes, and a (node, leader) row is at most twice the size of the largest edge row.
        self._most_bytes = 4 * self.n_edges * (metrics["widest"] or 0)

    def merges(self, seed: int) -> DataFrame:
        """Map each ``node`` to the ``leader`` it merges into."""
        parents = self._scratch.table(
            _merge_into_neighbours(_neighbourhoods(self.edges, self.n_edges), seed)
        )
        return self.relabelled(parents, ["leader"], parents)

    def relabelled(
        self, rows: DataFrame, columns: Sequence[str], leaders: DataFrame
    ) -> DataFrame:
        """Replace the node IDs in each of ``columns`` with their leaders, leaving unmatched IDs unchanged."""
        for column in columns:
            joined_df = join_lookup(
                rows,
                leaders.toDF(column, "_next"),
                [column],
                "left",
                lookup_size=self._most_bytes,
            )
            select_exprs = (
                f"coalesce(_next, {name}) AS {name}" if name == column else name
                for name in rows.columns
            )
            rows = self._settled(joined_df.selectExpr(*select_exprs))
        return rows

    def _settled(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` for shuffle joins, which rescan their input. Broadcast joins chain within one job."""
        return rows if fits_broadcast(self._most_bytes) else self._scratch.table(rows)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _neighbourhoods(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return ``linked`` arrays of connected nodes: the edges, plus each node's neighbourhood expanded within budget."""
    pairs = expanded = edges.select(array("a", "b").alias("linked"))
    max_neighbours = min(math.isqrt(WIDENING_BUDGET // (2 * n_edges)), 2 * n_edges)
    for _ in range(max_neighbours.bit_length() - 1):
        neighbours = F.slice(
            sort_array(array_distinct(flatten(collect_list("linked")))),
            1,
            max_neighbours,
        )
        by_node = expanded.select(explode("linked").alias("node"), "linked").groupBy(
            "node"
        )
        expanded = by_node.agg(
            array_union(array("node"), neighbours).alias("linked")
        ).select("linked")
    return pairs if expanded is pairs else pairs.union(expanded)


def _merge_into_neighbours(neighbourhoods: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    min_node = array_min(
        transform(
            "linked", lambda node: struct(xxhash64(node, lit(seed)), node.alias("id"))
        )
    )
    candidates = neighbourhoods.withColumn("offer", min_node).select(
        explode("linked").alias("node"), "offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))
