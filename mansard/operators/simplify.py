"""Topology-preserving polygon simplification for web maps, with no gaps or overlaps between neighbours.

Rings are split into arcs at junctions, where outlines that share a vertex diverge, so a shared border is a single
arc. The Douglas-Peucker algorithm generates nested candidate shortcuts along each arc. A shortcut is rejected if it
would move the border across another vertex in the layer or collapse a ring. A vertex is removed at the zoom levels
where an accepted shortcut that skips it is within tolerance, and it is removed from every outline that shares it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    sort_array,
    struct,
    transform,
    when,
)

from mansard.functions.geometry import count_positions, shape_to_geojson
from mansard.kernels.douglas_peucker import SHORTCUTS_TYPE, shortcuts_of_paths
from mansard.operators.containment import points_in_shapes
from mansard.operators.joins import join_lookup
from mansard.workspace import checkpoint

DEGREES_PER_PIXEL_AT_ZOOM_0 = 360 / 256

_OUTLINE_KEY = ("layer", "shape_id")
_POLYGON_KEY = (*_OUTLINE_KEY, "polygon_no")
_RING_KEY = (*_POLYGON_KEY, "ring_no")
_POSITION_KEY = ("layer", "position")


def simplify_outlines(
    outlines: DataFrame, zooms: Sequence[int], tolerance_px: float = 1.0
) -> DataFrame:
    """Return one row per outline and zoom level, with a GeoJSON ``geometry`` accurate to ``tolerance_px`` pixels.

    ``outlines`` must have ``layer``, ``shape_id`` and ``shape`` columns. Shared borders are preserved within a layer.
    """
    tolerance = tolerance_px * DEGREES_PER_PIXEL_AT_ZOOM_0
    vertices = checkpoint(_extract_vertices(outlines))
    shortcuts = checkpoint(
        _propose_shortcuts(_extract_arcs(vertices), tolerance / 2 ** min(zooms))
    )
    vertex_errors = (
        shortcuts.join(
            _find_obstructed_shortcuts(shortcuts, vertices), "shortcut_id", "left_anti"
        )
        .selectExpr(
            "layer", "explode(slice(path, 2, size(path) - 2)) AS position", "error"
        )
        .groupBy(*_POSITION_KEY)
        .agg(F.min("error").alias("error"))
    )
    scored_outlines = _reassemble_outlines(
        join_lookup(vertices, vertex_errors, _POSITION_KEY, "left"),
        struct("position", "error"),
    )
    outlines_by_zoom = scored_outlines.withColumn(
        "zoom", explode(lit(list(zooms)).cast("array<long>"))
    )
    unsimplified_shape = _simplified_shape(col("part"), lit(-1.0))
    simplified = outlines_by_zoom.withColumn(
        "shape", _simplified_shape(col("part"), tolerance / F.pow(2.0, "zoom"))
    )
    return simplified.select(
        *_OUTLINE_KEY,
        "zoom",
        count_positions(unsimplified_shape).alias("n_positions_before"),
        count_positions(col("shape")).alias("n_positions"),
        shape_to_geojson(col("shape")).alias("geometry"),
    )


def _extract_vertices(outlines: DataFrame) -> DataFrame:
    """Return one row per ring vertex with its two neighbours in ``beside``, dropping consecutive duplicates."""
    rings = (
        outlines.selectExpr(*_OUTLINE_KEY, "posexplode(shape) AS (polygon_no, rings)")
        .selectExpr(*_POLYGON_KEY, "posexplode(rings) AS (ring_no, closed)")
        .selectExpr(
            *_RING_KEY,
            "filter(closed, (position, i) -> position != get(closed, i + 1)) AS moving",
            "if(size(moving) >= 3, moving, slice(closed, 2, size(closed))) AS ring",
        )
    )
    prev_vertex = "ring[pmod(i - 1, size(ring))]"
    next_vertex = "ring[pmod(i + 1, size(ring))]"
    vertex_expr = f"struct(i AS vertex_no, position AS position, sort_array(array({prev_vertex}, {next_vertex})) AS beside)"
    return rings.selectExpr(
        *_RING_KEY, f"inline(transform(ring, (position, i) -> {vertex_expr}))"
    )


def _extract_arcs(vertices: DataFrame) -> DataFrame:
    """Split rings into distinct arcs. A ring with no junction is one arc that starts and ends at its minimum vertex."""
    junctions = vertices.groupBy(*_POSITION_KEY).agg(
        expr("min(beside) != max(beside) AS is_junction")
    )
    default_cuts = "array(int(array_position(ring, array_min(ring))))"
    rings = (
        join_lookup(vertices, junctions.where("is_junction"), _POSITION_KEY, "left")
        .groupBy(*_RING_KEY)
        .agg(
            _collect_ordered("position", "vertex_no").alias("ring"),
            expr(
                "sort_array(collect_list(if(is_junction, vertex_no + 1, NULL))) AS junctions"
            ),
        )
        .withColumn("cuts", expr(f"if(size(junctions) > 0, junctions, {default_cuts})"))
    )
    arc_end = "coalesce(get(cuts, i + 1), cuts[0] + size(ring))"
    arcs_expr = f"transform(cuts, (first, i) -> transform(sequence(first, {arc_end}), n -> ring[(n - 1) % size(ring)]))"
    directed_arcs = rings.selectExpr("layer", f"explode({arcs_expr}) AS arc")
    return directed_arcs.selectExpr(
        "layer", "least(arc, reverse(arc)) AS arc"
    ).distinct()


def _propose_shortcuts(arcs: DataFrame, max_error: float) -> DataFrame:
    """Return candidate shortcuts that do not collapse a ring, each with the ``path`` it replaces and its ``error``."""
    start = element_at("arc", 1)
    end = element_at("arc", -1)
    has_parallel_arc = count("*").over(Window.partitionBy("layer", start, end)) > 1
    # A loop must keep two extra vertices, and two arcs with the same endpoints must not both become a straight line.
    min_depth = when(start == end, 2).when(has_parallel_arc, 1).otherwise(0)
    return (
        arcs.withColumn("least_depth", min_depth)
        .select("*", inline(pandas_udf(shortcuts_of_paths, SHORTCUTS_TYPE)("arc")))
        .where((col("depth") >= col("least_depth")) & (col("error") <= max_error))
        .selectExpr("layer", "slice(arc, first + 1, last - first + 1) AS path", "error")
        .withColumn("shortcut_id", monotonically_increasing_id())
    )


def _find_obstructed_shortcuts(shortcuts: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the IDs of shortcuts with another vertex of the same layer between the shortcut and its original path."""
    swept_areas = shortcuts.selectExpr(
        "shortcut_id",
        "layer AS swept_layer",
        "array(array(array_append(path, path[0]))) AS shape",
    )
    points = vertices.selectExpr(
        "layer", "position[0] AS longitude", "position[1] AS latitude"
    ).distinct()
    return (
        points_in_shapes(points, swept_areas)
        .where("layer = swept_layer AND NOT is_corner")
        .select("shortcut_id")
    )


def _reassemble_outlines(vertices: DataFrame, value: Column) -> DataFrame:
    """Return one row per outline, with each vertex's ``value`` nested by polygon and ring in ``part``."""
    nested = vertices.withColumn("part", value).repartition(*_OUTLINE_KEY)
    for keys, order_col in (
        (_RING_KEY, "vertex_no"),
        (_POLYGON_KEY, "ring_no"),
        (_OUTLINE_KEY, "polygon_no"),
    ):
        nested = nested.groupBy(*keys).agg(
            _collect_ordered("part", order_col).alias("part")
        )
    return nested


def _simplified_shape(polygons: Column, tolerance: Column) -> Column:
    """Build a shape from the vertices that cannot be removed or whose removal error exceeds ``tolerance``."""

    def simplify_ring(vertices: Column) -> Column:
        positions = F.filter(
            vertices,
            lambda vertex: vertex["error"].isNull() | (vertex["error"] > tolerance),
        )["position"]
        return concat(positions, F.slice(positions, 1, 1))

    return transform(polygons, lambda rings: transform(rings, simplify_ring))


def _collect_ordered(value_col: str, order_col: str) -> Column:
    """Collect an outline's parts in order. The size is bounded because the outline came from a single input value."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]
