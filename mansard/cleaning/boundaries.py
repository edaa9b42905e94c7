"""Clean boundary features by normalising three properties and leaving the geometry unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mansard.functions.geojson import geometry_type, property_or_default
from mansard.functions.numbers import to_number
from mansard.functions.text import trimmed_text
from mansard.operators.filters import filter_has_geometry

BOUNDARY_PROPERTY_KEYS = (
    "code_arrondissement",
    "nom_arrondissement",
    "numero_arrondissement",
)


def clean_boundaries(features: DataFrame) -> DataFrame:
    """Filter to features with a geometry and extract their district code, name and number.

    The code is trimmed but the name is not. Both default to an empty string when the property is absent, and
    stay null when it is explicitly null. Features are neither filtered by city nor deduplicated.
    """
    properties = col("properties")
    return filter_has_geometry(features).select(
        "file_name",
        "feature_no",
        trimmed_text(property_or_default(properties, "c_arinsee", "")).alias(
            "code_arrondissement"
        ),
        property_or_default(properties, "l_ar", "").alias("nom_arrondissement"),
        to_number(property_or_default(properties, "c_ar", None), "long").alias(
            "numero_arrondissement"
        ),
        geometry_type(col("geometry")).alias("geometry_type"),
        "geometry",
    )
