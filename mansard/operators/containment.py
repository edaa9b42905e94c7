"""Point-in-polygon join, implemented as an equi-join on grid cells followed by ray casting.

Each polygon is indexed on a grid whose cell size is a power of two chosen from its extent, so large and small
shapes can be mixed. Each cell stores only the edges that an eastward ray from it can cross.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    transform,
)

from mansard.functions.geometry import ring_edges
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_salted,
    size_in_bytes,
)
from mansard.operators.scoping import located
from mansard.workspace import checkpoint, checkpoint_with_metrics

_COORDINATE_COLUMNS = ("longitude", "latitude")
_CELL_KEY = ["scale", "cell_x", "cell_y"]
_MAX_CELLS_PER_AXIS = 64
_MIN_EXTENT = 1e-7

_RINGS_CROSSED_SQL = """
    filter(edges, e -> if((e.y1 > latitude) = (e.y2 > latitude), false,
                          longitude < e.x1 + (latitude - e.y1) / (e.y2 - e.y1) * (e.x2 - e.x1))).ring
"""
_IN_OUTER_RING_ONLY_SQL = "filter(array_distinct(crossed), r -> size(filter(crossed, c -> c = r)) % 2 = 1) = array(0)"


def points_in_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join distinct ``points`` to each polygon of a ``shape`` that contains them, excluding holes.

    Points on a boundary may or may not match; ``is_corner`` flags a match that is a vertex of the polygon.
    """
    label_cols = [name for name in shapes.columns if name != "shape"]
    grid_index = _build_grid_index(shapes, label_cols)
    grid_index, metrics = checkpoint_with_metrics(
        grid_index, size=size_in_bytes(grid_index), scales=collect_set("scale")
    )
    probes = (
        located(points)
        .withColumn(
            "scale", explode(lit(sorted(metrics["scales"])).cast("array<double>"))
        )
        .selectExpr(
            "*",
            "floor(longitude * scale) AS cell_x",
            "floor(latitude * scale) AS cell_y",
        )
    )
    if fits_broadcast(metrics["size"]):
        candidates = probes.join(broadcast(grid_index), _CELL_KEY)
    else:
        candidates = join_salted(probes, grid_index, _CELL_KEY)
    matches = with_columns_evaluated_once(
        candidates, crossed=expr(_RINGS_CROSSED_SQL)
    ).filter(_IN_OUTER_RING_ONLY_SQL)
    return matches.selectExpr(
        *points.columns,
        *label_cols,
        "exists(edges, e -> e.x1 = longitude AND e.y1 = latitude) AS is_corner",
    )


def with_containing_shape(df: DataFrame, shapes: DataFrame, label: str) -> DataFrame:
    """Add the minimum ``label`` of the shapes that contain each row's coordinates, or null if there are none.

    Coordinates are deduplicated first, so each point is tested only once.
    """
    df = checkpoint(df)
    matches = points_in_shapes(
        df.select(*_COORDINATE_COLUMNS).distinct(), shapes.select(label, "shape")
    )
    return join_lookup(
        df,
        matches.groupBy(*_COORDINATE_COLUMNS).agg(F.min(label).alias(label)),
        _COORDINATE_COLUMNS,
        "left",
    )


def _build_grid_index(shapes: DataFrame, label_cols: list[str]) -> DataFrame:
    """Return one row per polygon and cell, with the ``edges`` in the cell's latitude band that reach or lie east of it."""
    edges = transform(
        "rings",
        lambda ring, i: transform(ring_edges(ring), lambda e: e.withField("ring", i)),
    )
    polygons = shapes.select(*label_cols, explode("shape").alias("rings")).filter(
        "size(rings) > 0"
    )
    bounding_boxes = with_columns_evaluated_once(
        polygons, edges=flatten(edges)
    ).selectExpr(
        *label_cols,
        "edges",
        "greatest(array_min(edges.x1), -180) AS west",
        "least(array_max(edges.x1), 180) AS east",
        "greatest(array_min(edges.y1), -90) AS south",
        "least(array_max(edges.y1), 90) AS north",
        f"greatest(east - west, north - south, {_MIN_EXTENT}) AS extent",
        f"pow(2, floor(log2(least(sqrt(size(edges)), {_MAX_CELLS_PER_AXIS}) / extent))) AS scale",
    )
    in_band_sql = "e -> floor(least(e.y1, e.y2) * scale) <= cell_y AND floor(greatest(e.y1, e.y2) * scale) >= cell_y"
    return (
        bounding_boxes.filter("west <= east AND south <= north")
        .withColumn(
            "cell_y",
            expr("explode(sequence(floor(south * scale), floor(north * scale)))"),
        )
        .withColumn("edges", expr(f"filter(edges, {in_band_sql})"))
        .withColumn(
            "cell_x",
            expr("explode(sequence(floor(west * scale), floor(east * scale)))"),
        )
        .selectExpr(
            *label_cols,
            *_CELL_KEY,
            "filter(edges, e -> floor(greatest(e.x1, e.x2) * scale) >= cell_x) AS edges",
        )
    )
