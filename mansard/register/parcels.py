"""Land assemblies: connected components of parcels that were sold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mansard.operators.columns import null_missing_words
from mansard.operators.components import label_components
from mansard.operators.joins import join_lookup
from mansard.workspace import checkpoint


def parcel_groups(lines: DataFrame) -> DataFrame:
    """Label each parcel with the minimum parcel id and the size of its connected component.

    A transaction links each of its parcels to its minimum parcel id, so n parcels give n - 1 edges, not all pairs.
    """
    pairs = null_missing_words(lines.select("id_mutation", "id_parcelle")).filter(
        "id_parcelle IS NOT NULL"
    )
    pairs = checkpoint(pairs.distinct())
    anchors = (
        pairs.filter("id_mutation IS NOT NULL")
        .groupBy("id_mutation")
        .agg(F.min("id_parcelle").alias("anchor"), count("*").alias("n_parcels"))
        .filter("n_parcels > 1")
    )
    edges = join_lookup(pairs, anchors, ["id_mutation"]).select("anchor", "id_parcelle")
    component_aggs = [
        F.min("id_parcelle").alias("group_id"),
        count("*").alias("group_size"),
    ]
    return label_components(
        pairs.select("id_parcelle").distinct(), "id_parcelle", edges, component_aggs
    )
