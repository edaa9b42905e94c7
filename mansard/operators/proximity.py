"""Exact nearest-neighbour and radius searches on the sphere, at any distance and any density.

Each probe (query point) is routed only to the tiles whose bounding box is within its search radius. To handle skew,
the probes of a hot tile are spread across several tasks, each of which searches only that tile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from mansard.functions.keys import null_safe_key
from mansard.kernels import nearby
from mansard.operators.columns import union_by_name
from mansard.operators.tiling import Tiling, is_within_home_tile
from mansard.workspace import checkpoint, checkpoint_with_metrics

_PROBE_COLUMNS = ("probe", "_group", "longitude", "latitude", "time")
_RESULT_COLUMNS = (*_PROBE_COLUMNS, "nearest", "_visited")
_TILE_GROWTH_FACTOR = 8


def nearest_sites(
    probes: DataFrame,
    sites: DataFrame,
    k: int,
    *,
    keys: Sequence[str] = (),
    whole_metres: bool = False,
) -> DataFrame:
    """Return up to ``k`` nearest sites per ``probe``, with the 1-based rank ``place``, ``distance_m`` and ``site``.

    Both inputs need ``longitude``, ``latitude`` and the ``keys``, which are low-cardinality join keys. Each probe has
    a unique ``probe`` ID and a ``time``, and only matches sites where ``time`` is between ``valid_from`` and
    ``valid_to``. Ties are broken by the ``site`` struct, after rounding distances if ``whole_metres`` is set.

    Each probe searches its home tile first. Every later pass searches the nearest unvisited tiles that could still
    improve its result, eight times as many as the previous pass, until none remain. Resolved probes are excluded
    from subsequent passes.
    """
    tiling = Tiling.of(_with_group_key(sites, keys))
    # Checkpoint after routing because the search reads the probe-tile pairs twice.
    home_tiles = checkpoint(
        tiling.home_visits(_with_group_key(probes, keys).select(*_PROBE_COLUMNS))
    )
    match_type = (
        StructType()
        .add("distance_m", DoubleType())
        .add("site", sites.schema["site"].dataType)
    )
    result_schema = StructType().add("nearest", ArrayType(match_type))
    top_k = F.slice(sort_array(flatten(collect_list("nearest"))), 1, k).alias("nearest")
    radius_m = coalesce(
        get("nearest", k - 1)["distance_m"] + (0.5 if whole_metres else 0.0),
        lit(math.inf),
    )

    def search_tiles(probe_tiles: DataFrame) -> DataFrame:
        tile_results = tiling.search(
            probe_tiles,
            lambda p, s: nearby.find_nearest(p, s, k, whole_metres),
            result_schema,
        )
        return tile_results.withColumn(
            "_visited", expr("array(struct(_stripe, _tile))")
        )

    results = checkpoint(
        search_tiles(home_tiles).select(
            *_RESULT_COLUMNS, is_within_home_tile(radius_m).alias("_settled")
        )
    )
    resolved_dfs = []
    tiles_per_pass = _TILE_GROWTH_FACTOR
    while True:
        resolved_dfs.append(results.filter("_settled"))
        results = results.filter("NOT _settled").select(*_RESULT_COLUMNS)
        probe_tiles = _nearest_unvisited_tiles(
            tiling.visits_within(results, radius_m), tiles_per_pass
        )
        probe_tiles, metrics = checkpoint_with_metrics(
            probe_tiles, most=F.max("_order")
        )
        if metrics["rows"]:
            grouped = results.union(
                search_tiles(probe_tiles.drop("_order")).select(*_RESULT_COLUMNS)
            ).groupBy(*_PROBE_COLUMNS)
            is_resolved = (count("*") - 1 < tiles_per_pass).alias("_settled")
            results = grouped.agg(
                top_k, flatten(collect_list("_visited")).alias("_visited"), is_resolved
            )
        if (metrics["most"] or 0) < tiles_per_pass:
            break
        results = checkpoint(results)
        tiles_per_pass *= _TILE_GROWTH_FACTOR

    matches = union_by_name([*resolved_dfs, results]).select(
        "probe", posexplode("nearest").alias("position", "match")
    )
    return matches.selectExpr("probe", "bigint(position + 1) AS place", "match.*")


def sum_within_radius(
    probes: DataFrame, sites: DataFrame, radius_m: float, weights: Sequence[str]
) -> DataFrame:
    """Sum the ``weights`` of all sites within ``radius_m`` of each unique ``probe``."""
    dummy_time = lit(0)
    band_probes = probes.withColumns(
        {
            "time": dummy_time,
            "beyond_m": lit(-math.inf),
            "within_m": lit(float(radius_m)),
        }
    )
    return sum_in_bands(
        band_probes,
        sites.withColumns({"valid_from": dummy_time, "valid_to": dummy_time}),
        weights,
    )


def sum_in_bands(
    probes: DataFrame,
    sites: DataFrame,
    weights: Sequence[str],
    *,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sum the ``weights`` of the sites farther than ``beyond_m`` but within ``within_m`` of each unique ``probe``.

    Times and ``keys`` are matched as in :func:`nearest_sites`. Bands and times should have low cardinality.
    """
    probe_cols = (*_PROBE_COLUMNS, "beyond_m", "within_m")
    probes = checkpoint(_with_group_key(probes, keys).select(*probe_cols))
    tiling = Tiling.of(_with_group_key(sites, keys))
    probe_tiles = tiling.visits_within(probes, col("within_m")).select(
        *probe_cols, "_stripe", "_tile"
    )
    tile_sums = tiling.search(
        probe_tiles,
        lambda p, s: nearby.sum_in_bands(p, s, weights),
        sites.select(*weights).schema,
    )
    partial_sums = union_by_name(
        [tile_sums.select("probe", *weights), probes.select("probe")]
    )
    return partial_sums.groupBy("probe").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in weights)
    )


def _with_group_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_group", null_safe_key(keys)).drop(*keys)


def _nearest_unvisited_tiles(probe_tiles: DataFrame, limit: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("probe").orderBy("_gap", "_stripe", "_tile")
    )
    unvisited = probe_tiles.filter(
        "NOT array_contains(_visited, struct(_stripe, _tile))"
    )
    return unvisited.select(
        *_PROBE_COLUMNS, "_stripe", "_tile", rank.alias("_order")
    ).filter(col("_order") <= limit)
