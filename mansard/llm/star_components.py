"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count or collects adjacency lists: each only needs a minimum per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mansard.operators.joins import join_lookup
from mansard.workspace import ScratchSpace

_EDGE_BYTES = 32
_EDGES_PER_TASK = 200_000


def star_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in that component.

    ``input_edges`` must be materialized and have ``left`` and ``right`` columns. The smallest node of each component
    has no output row. Every iteration is materialized in ``scratch``.
    """
    edges = input_edges.filter("left != right").selectExpr(
        "greatest(left, right) AS big", "least(left, right) AS small"
    )
    n_edges = edges.count()
    while n_edges:
        contraction = _StarContraction(n_edges)
        contracted_edges = contraction.small(
            contraction.large(edges.coalesce(contraction.n_tasks))
        )
        deduped_edges = contracted_edges.groupBy("big", "small").agg(
            F.max("moved").alias("moved")
        )
        edges, metrics = scratch.measured(
            deduped_edges.coalesce(contraction.n_tasks), moved=F.max("moved")
        )
        n_edges = metrics["rows"] if metrics["moved"] else 0
    return edges.selectExpr("big AS node", "small AS component")


class _StarContraction:
    """Large-star and small-star steps for a graph with a known edge count. Both flag changed edges as ``moved``."""

    def __init__(self, n_edges: int):
        self.n_tasks = n_edges // _EDGES_PER_TASK + 1
        self._size = n_edges * _EDGE_BYTES

    def large(self, edges: DataFrame) -> DataFrame:
        """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
        joined = self._with_smallest_neighbour(edges, "small")
        return joined.selectExpr(
            "big", "coalesce(smallest, small) AS small", "smallest IS NOT NULL AS moved"
        )

    def small(self, edges: DataFrame) -> DataFrame:
        """Connect each node and its smaller neighbours to the minimum among them."""
        return self._with_smallest_neighbour(edges, "big").selectExpr(
            "if(small = smallest, big, small) AS big",
            "smallest AS small",
            "moved OR small != smallest AS moved",
        )

    def _with_smallest_neighbour(
        self, edges: DataFrame, endpoint_col: str
    ) -> DataFrame:
        min_neighbours = edges.groupBy(col("big").alias(endpoint_col)).agg(
            F.min("small").alias("smallest")
        )
        return join_lookup(
            edges,
            min_neighbours.coalesce(self.n_tasks),
            [endpoint_col],
            "left",
            lookup_size=self._size,
        )
