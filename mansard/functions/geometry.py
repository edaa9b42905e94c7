"""Geometry functions for positions and shapes, in degrees of longitude and latitude.

A shape is an array of polygons. A polygon is an array of closed rings, with the exterior ring first, and a
ring is an array of ``[longitude, latitude]`` positions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    cos,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from mansard.functions.geojson import STRICT_JSON_OPTIONS, geometry_type, is_json

EARTH_RADIUS_M = 6_371_000.0

_POLYGON_TYPE = "array<array<array<double>>>"


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Check whether longitude and latitude are in range. A null coordinate gives null unless the other is invalid."""
    return longitude.between(-180, 180) & latitude.between(-90, 90)


def to_shape(c: Column) -> Column:
    """Parse a GeoJSON geometry string into a shape.

    Return null unless the input is a Polygon or MultiPolygon with at least one ring, and every ring
    is closed and has at least four positions.
    """
    geom_type = geometry_type(c)
    polygon = from_json(c, f"coordinates {_POLYGON_TYPE}", STRICT_JSON_OPTIONS)[
        "coordinates"
    ]
    polygons = from_json(c, f"coordinates array<{_POLYGON_TYPE}>", STRICT_JSON_OPTIONS)[
        "coordinates"
    ]
    parsed = when(geom_type == "Polygon", array(polygon)).when(
        geom_type == "MultiPolygon", polygons
    )
    return get(F.filter(array(when(is_json(c), parsed)), _is_valid_shape), 0)


def _is_valid_shape(polygons: Column) -> Column:
    rings = flatten(polygons)
    return (size(rings) > 0) & forall(rings, _is_valid_ring)


def _is_valid_ring(ring: Column) -> Column:
    is_closed = get(ring, 0) == try_element_at(ring, lit(-1))
    return (size(ring) >= 4) & is_closed & forall(ring, _is_finite_position)


def _is_finite_position(position: Column) -> Column:
    return hypot(get(position, 0), get(position, 1)) < float("inf")


def shape_to_geojson(shape: Column) -> Column:
    """Serialize a shape as a GeoJSON Polygon if it has one polygon, or as a MultiPolygon otherwise."""

    def build_geometry(geom_type: str, coordinates: Column) -> Column:
        return to_json(
            struct(lit(geom_type).alias("type"), coordinates.alias("coordinates"))
        )

    return when(size(shape) == 1, build_geometry("Polygon", shape[0])).otherwise(
        build_geometry("MultiPolygon", shape)
    )


def count_positions(shape: Column) -> Column:
    """Count the positions across all rings of a shape."""
    return size(flatten(flatten(shape))).cast("long")


def ring_edges(ring: Column) -> Column:
    """Return the edges of a closed ring as an array of ``(x1, y1, x2, y2)`` structs."""
    num_edges = size(ring) - 1
    return zip_with(
        F.slice(ring, 1, num_edges),
        F.slice(ring, 2, num_edges),
        lambda a, b: struct(
            a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")
        ),
    )


def shape_area_km2(shape: Column) -> Column:
    """Compute a shape's spherical area: the sum of its polygons minus holes, regardless of winding order."""

    def polygon_area(rings: Column) -> Column:
        return _total(
            transform(
                rings,
                lambda ring, i: when(i == 0, 1).otherwise(-1)
                * _spherical_ring_area(ring),
            )
        )

    return _total(transform(shape, polygon_area)) * (EARTH_RADIUS_M / 1000) ** 2


def _spherical_ring_area(ring: Column) -> Column:
    """Compute a ring's solid angle by integrating sin(latitude) along its edges with Simpson's rule."""
    origin_sin_lat = sin(radians(ring[0][1]))

    def integrate_edge(edge: Column) -> Column:
        start, middle, end = (
            sin(radians(y)) - origin_sin_lat
            for y in (edge.y1, (edge.y1 + edge.y2) / 2, edge.y2)
        )
        return radians(edge.x2 - edge.x1) * (start + end + 4 * middle) / 6

    return F.abs(_total(transform(ring_edges(ring), integrate_edge)))


def planar_area(shape: Column) -> Column:
    """Compute a shape's area in square degrees: the sum of its polygons minus holes, regardless of winding order."""

    def ring_area(ring: Column, i: Column) -> Column:
        return when(i == 0, 1).otherwise(-1) * F.abs(signed_ring_area(ring))

    return _total(flatten(transform(shape, lambda rings: transform(rings, ring_area))))


def signed_ring_area(ring: Column) -> Column:
    """Compute a ring's signed area in square degrees. Clockwise rings have a negative area."""
    y0 = ring[0][1]
    return _total(
        transform(
            ring_edges(ring), lambda e: (e.x1 - e.x2) * ((e.y1 - y0) + (e.y2 - y0)) / 2
        )
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def distance_m(
    longitude: Column, latitude: Column, other_longitude: Column, other_latitude: Column
) -> Column:
    """Compute the great-circle distance between two positions in metres, or null if any coordinate is null."""
    delta_lon = other_longitude - longitude
    delta_lat = other_latitude - latitude
    return when(
        (delta_lon + delta_lat).isNotNull(),
        _great_circle_distance_m(delta_lon, delta_lat, latitude, other_latitude),
    )


def radius_to_degrees(latitude: Column, radius_m: Column) -> tuple[Column, Column]:
    """Convert a radius in metres to ``(longitude, latitude)`` offsets in degrees at the given latitude."""
    delta_lat = F.degrees(radius_m / EARTH_RADIUS_M)
    delta_lon = F.degrees(asin(sin(radius_m / EARTH_RADIUS_M) / cos(radians(latitude))))
    return when(F.abs(latitude) + delta_lat < 90, delta_lon).otherwise(180.0), delta_lat


def longitude_delta_to_bbox(longitude: Column, bbox: Column) -> Column:
    """Return the shortest longitude difference to a ``(west, east, south, north)`` bounding box, with wraparound."""
    direct_delta = greatest(bbox.west - longitude, longitude - bbox.east, lit(0.0))
    return least(direct_delta, 360 - (bbox.east - bbox.west) - direct_delta)


def min_distance_to_bbox_m(longitude: Column, latitude: Column, bbox: Column) -> Column:
    """Return a lower bound on the great-circle distance to a ``(west, east, south, north)`` bounding box."""
    delta_lat = greatest(bbox.south - latitude, latitude - bbox.north, lit(0.0))
    max_abs_lat = greatest(F.abs(bbox.south), F.abs(bbox.north))
    return _great_circle_distance_m(
        longitude_delta_to_bbox(longitude, bbox), delta_lat, latitude, max_abs_lat
    )


def _great_circle_distance_m(
    delta_lon: Column, delta_lat: Column, latitude: Column, other_latitude: Column
) -> Column:
    cos_lat_product = cos(radians(latitude)) * cos(radians(other_latitude))
    hav_central_angle = _haversine(delta_lat) + cos_lat_product * _haversine(delta_lon)
    return asin(sqrt(least(hav_central_angle, lit(1.0)))) * (2 * EARTH_RADIUS_M)


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
