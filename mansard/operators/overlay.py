"""Intersection areas of two polygon layers, computed as an equi-join on their edges using only built-in functions.

A shape's area is the signed sum of the trapezoids under its edges: positive for upper edges and negative for lower
edges. The intersection area of two shapes is then the signed sum, over all edge pairs, of the area under the lower
edge of the pair. No polygon clipping is involved, so holes, islands and coincident borders need no special
handling. Edges are only paired within the same vertical strip.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    signum,
    transform,
    when,
)

from mansard.functions.geometry import planar_area, ring_edges, signed_ring_area
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.joins import fits_broadcast, join_salted, size_in_bytes
from mansard.workspace import checkpoint_with_metrics

_MAX_STRIPS = 2**16
_SEGMENT_COLUMNS = (
    "label",
    "area",
    "south",
    "north",
    "sign",
    "left",
    "right",
    "x1",
    "y1",
    "slope",
)

# mean(min(a, b)) = mean((a + b) / 2) - mean(|a - b|) / 2. If the edges cross, the gap between them is two triangles.
_MEAN_LOWER_HEIGHT_SQL = """
    (a_start + a_end + b_start + b_end) / 4
    - if(gap_start * gap_end >= 0,
         abs(gap_start + gap_end),
         (gap_start * gap_start + gap_end * gap_end) / abs(gap_start - gap_end)) / 4
"""


def intersection_areas(shapes: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute planar intersection areas between two DataFrames, each with a unique label column and a ``shape``.

    Returns both labels, ``common_area``, ``shape_area`` and ``zone_area`` for every overlapping pair. Nearby pairs
    that do not overlap may also appear, with a ``common_area`` of 0 up to rounding error. Winding order does not
    matter, but shapes must not self-intersect.
    """
    extent_aggs = {
        "west": F.min("left"),
        "east": F.max("right"),
        "span": avg(col("right") - col("left")),
    }
    zone_edges, metrics = checkpoint_with_metrics(_extract_edges(zones), **extent_aggs)
    west = metrics["west"] or 0.0
    east = metrics["east"] or 0.0
    # A power of two keeps strip boundaries exact. About one zone edge per strip and border limits join fan-out.
    width = 2.0 ** math.ceil(
        math.log2(max(metrics["span"] or 1.0, (east - west) / _MAX_STRIPS))
    )

    shape_segments = _clip_edges_to_strips(
        _extract_edges(shapes), "a", west, east, width
    )
    zone_segments = _clip_edges_to_strips(zone_edges, "b", west, east, width)
    zone_segments, metrics = checkpoint_with_metrics(
        zone_segments, size=size_in_bytes(zone_segments)
    )
    if fits_broadcast(metrics["size"]):
        pairs = shape_segments.join(broadcast(zone_segments), "strip")
    else:
        pairs = join_salted(shape_segments, zone_segments, ["strip"])

    # Measure heights from the shape's southern bound to limit floating-point cancellation error.
    height_exprs = [
        f"{side}_y1 - a_south + {side}_slope * (x_{end} - {side}_x1) AS {side}_{end}"
        for side in "ab"
        for end in ("start", "end")
    ]
    overlapping_pairs = (
        pairs.selectExpr(
            "*",
            "greatest(a_left, b_left) AS x_start",
            "least(a_right, b_right) AS x_end",
        )
        .filter("x_start < x_end AND a_south < b_north AND b_south < a_north")
        .selectExpr(
            "*",
            *height_exprs,
            "a_start - b_start AS gap_start",
            "a_end - b_end AS gap_end",
        )
    )
    common_area = expr(
        f"sum(a_sign * b_sign * (x_end - x_start) * ({_MEAN_LOWER_HEIGHT_SQL}))"
    )
    areas = overlapping_pairs.groupBy("a_label", "b_label").agg(
        common_area, first("a_area"), first("b_area")
    )
    return areas.toDF(
        _label_column_name(shapes),
        _label_column_name(zones),
        "common_area",
        "shape_area",
        "zone_area",
    )


def _label_column_name(shapes: DataFrame) -> str:
    (label,) = set(shapes.columns) - {"shape"}
    return label


def _extract_edges(shapes: DataFrame) -> DataFrame:
    """Return non-vertical edges with their shape's area and bounds. ``sign`` is 1 if the shape is below the edge."""
    latitudes = transform(flatten(flatten("shape")), lambda position: position[1])
    shape_stats = {
        "area": planar_area(col("shape")),
        "south": array_min(latitudes),
        "north": array_max(latitudes),
    }
    polygons = with_columns_evaluated_once(
        shapes, label=col(_label_column_name(shapes)), **shape_stats
    ).select("label", *shape_stats, explode("shape"))
    rings = polygons.select(
        "label", *shape_stats, posexplode("col").alias("ring_no", "ring")
    )
    orientation = signum(signed_ring_area(col("ring"))) * when(
        col("ring_no") == 0, 1
    ).otherwise(-1)
    edges = with_columns_evaluated_once(rings, turn=orientation).select(
        "label", *shape_stats, "turn", inline(ring_edges(col("ring")))
    )
    return edges.filter("x1 != x2").selectExpr(
        "*",
        "turn * signum(x1 - x2) AS sign",
        "least(x1, x2) AS left",
        "greatest(x1, x2) AS right",
        "(y2 - y1) / (x2 - x1) AS slope",
    )


def _clip_edges_to_strips(
    edges: DataFrame, prefix: str, west: float, east: float, width: float
) -> DataFrame:
    """Split edges into one segment per ``strip`` from ``west`` to ``east``, adding ``prefix`` to the other columns."""
    x_min = greatest("left", lit(west))
    x_max = least("right", lit(east))
    strips = explode(sequence(floor(x_min / width), ceil(x_max / width) - 1))
    bounds = {
        "left": greatest("left", col("strip") * width),
        "right": least("right", (col("strip") + 1) * width),
    }
    segments = (
        edges.filter(x_min < x_max).withColumn("strip", strips).withColumns(bounds)
    )
    return segments.select(
        "strip", *(col(name).alias(f"{prefix}_{name}") for name in _SEGMENT_COLUMNS)
    )
