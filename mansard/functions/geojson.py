"""Column functions for parsing and serializing GeoJSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    nullif,
    sha2,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def is_json(c: Column) -> Column:
    """Check whether the string is exactly one valid JSON value encoded as UTF-8.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is parsed
    as an array element, followed by a sentinel (its own hash) that the input cannot contain.
    """
    sentinel = sha2(c, 256)
    wrapped = concat(lit("["), c, lit(',"'), sentinel, lit('"]'))
    return get(
        from_json(try_validate_utf8(wrapped), "array<string>", STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def unescape_json_unicode(c: Column) -> Column:
    """Decode escaped non-ASCII characters in valid JSON. Strings without Unicode escapes are left unchanged."""
    return coalesce(when(c.contains("\\u"), to_json(try_parse_json(c))), c)


def extract_features(c: Column) -> Column:
    """Extract the top-level ``features`` array as JSON strings, or null if there is no such array."""
    return from_json(c, "features array<string>", STRICT_JSON_OPTIONS)["features"]


def extract_geometry(c: Column) -> Column:
    """Extract a feature's geometry as a JSON string, or null if it is missing or JSON null."""
    geometry_json = from_json(c, "geometry string")["geometry"]
    # Parse non-object values as variant, because the string type would strip a JSON string's quotes.
    scalar_json = to_json(from_json(c, "geometry variant")["geometry"])
    return when(geometry_json.startswith("{"), geometry_json).otherwise(
        nullif(scalar_json, lit("null"))
    )


def extract_properties(c: Column) -> Column:
    """Extract a feature's properties as a string map, or null if they are not a JSON object."""
    return from_json(c, "properties map<string, string>")["properties"]


def geometry_type(c: Column) -> Column:
    """Return a geometry's ``type`` field, or null if it is missing."""
    return from_json(c, "type string")["type"]


def property_or_default(c: Column, key: str, default: str | None) -> Column:
    """Look up a property, returning ``default`` if the key or map is missing. Null values stay null."""
    return when(map_contains_key(c, key), c[key]).otherwise(default)


def build_point_geometry(longitude: Column, latitude: Column) -> Column:
    """Serialize coordinates as a GeoJSON Point."""
    return to_json(
        struct(
            lit("Point").alias("type"), array(longitude, latitude).alias("coordinates")
        )
    )


def build_feature(c: Column, property_cols: Sequence[str]) -> Column:
    """Build a Feature string from verbatim geometry JSON and the given property columns, including nulls."""
    return concat(
        lit('{"type":"Feature","geometry":'),
        coalesce(c, lit("null")),
        lit(',"properties":'),
        to_json(struct(*property_cols), _KEEP_NULLS_OPTIONS),
        lit("}"),
    )


def build_feature_collection(c: Column) -> Column:
    """Build a FeatureCollection string from an array of Feature strings, skipping null elements."""
    return concat(
        lit('{"type":"FeatureCollection","features":['), array_join(c, ","), lit("]}")
    )
