"""Convert between GeoJSON FeatureCollections and DataFrames of features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
)

from mansard.functions.geojson import (
    build_feature_collection,
    build_feature,
    extract_geometry,
    extract_properties,
    extract_features,
    is_json,
)
from mansard.operators.columns import with_columns_evaluated_once, union_by_name
from mansard.operators.running import with_group_row_number
from mansard.sources.documents import read_documents, write_documents

FEATURES_PER_DOCUMENT = 50_000


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into a ``features`` array, reporting errors in ``problem``.

    ``problem`` is 'invalid_json' or 'no_features', or null for a valid document.
    """
    text = col("file_text")
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(documents, _valid=is_json(text)),
        features=when(col("_valid"), extract_features(text)),
    )
    problem = "CASE WHEN NOT _valid THEN 'invalid_json' WHEN features IS NULL THEN 'no_features' END"
    return parsed.withColumn("problem", expr(problem)).drop("_valid")


def explode_features(parsed: DataFrame) -> DataFrame:
    """Return one row per feature: ``file_name``, 1-based ``feature_no``, ``geometry`` JSON and a ``properties`` map."""
    feature = col("_feature")
    features = parsed.select(
        "file_name", posexplode("features").alias("_index", "_feature")
    )
    return with_columns_evaluated_once(
        features, geometry=extract_geometry(feature)
    ).select(
        "file_name",
        expr("bigint(_index + 1) AS feature_no"),
        "geometry",
        extract_properties(feature).alias("properties"),
    )


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read the features of a file or folder, failing on invalid JSON or a document without a ``features`` array."""
    parse_error = raise_error(
        format_string("%s is not a FeatureCollection: %s", "file_name", "problem")
    )
    parsed = parse_documents(read_documents(spark, path))
    return explode_features(
        parsed.withColumn("features", coalesce("features", parse_error))
    )


def collect_features(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each group's ``feature`` JSON strings into one FeatureCollection, stored in ``file_text``.

    Each document is a single column value, so group size must be bounded: by the features' source document,
    by the number of districts, or by the sharding in :func:`write_geojson`.
    """
    features = sort_array(collect_list(struct(*order_by, "feature")))["feature"]
    return df.groupBy(*group_by).agg(
        build_feature_collection(features).alias("file_text")
    )


def write_geojson(
    df: DataFrame,
    path: str,
    shard_by: Sequence[str] | None = None,
    max_features: int = FEATURES_PER_DOCUMENT,
) -> None:
    """Overwrite a folder with FeatureCollections, one per file, partitioned by the ``shard_by`` columns.

    Without ``shard_by``, the only partition is ``layer=all``, and an empty DataFrame produces one empty collection.

    ``geometry`` is a GeoJSON string, and the remaining columns become properties. Each group is written as the fewest
    documents of at most ``max_features`` features, regardless of input partitioning or duplicate rows. The raw
    columns are shuffled once, and the JSON is built afterwards.
    """
    partition_cols = list(shard_by or [])
    property_cols = [
        name for name in df.columns if name not in ("geometry", *partition_cols)
    ]
    sharded = with_group_row_number(df, partition_cols).withColumn(
        "_shard", expr(f"_number DIV {max_features}")
    )
    if not partition_cols:
        placeholder_shard = df.sparkSession.range(1, numPartitions=1).toDF("_shard")
        sharded, partition_cols = union_by_name(
            [sharded, placeholder_shard]
        ).withColumn("layer", lit("all")), ["layer"]
    feature = when(isnotnull("_number"), build_feature(col("geometry"), property_cols))
    features = sharded.repartition(*partition_cols, "_shard").select(
        *partition_cols, "_shard", feature.alias("feature")
    )
    write_documents(
        collect_features(features, [*partition_cols, "_shard"]), path, partition_cols
    )
