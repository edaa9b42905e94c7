"""Read and write whole files, with one row per file."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_url_decode,
    when,
)

from mansard.functions.dates import base_name
from mansard.sources import filesystem
from mansard.sources.replacing import replacing

# Spark's text writer always uses the '.txt' extension. The CSV writer accepts any extension, and with these options it
# writes a single line verbatim. The separator is a control character, which cannot appear in valid JSON.
_GEOJSON_WRITE_OPTIONS = {
    "extension": "geojson",
    "sep": "\x01",
    "quote": "",
    "escape": "",
    "maxRecordsPerFile": 1,
}
_FILE_NAME_PATTERN = r"/file_name=([^/]+)/[^/]+\z"


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded path. Plus signs and invalidly encoded strings are left unchanged."""
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)


def split_path(uri: Column) -> Column:
    """Split a URI into path segments, without scheme or host. The first segment, before the leading slash, is empty."""
    return split(regexp_replace(uri, r"\A[^/]*(//[^/]*)?", ""), "/")


def get_path_segment(uri: Column, depth: int) -> Column:
    """Return the :func:`split_path` segment at ``depth``. Cheap enough to evaluate for every row of a file."""
    prefix_with_host = when(uri.contains("//"), substring_index(uri, "/", depth + 3))
    return substring_index(
        prefix_with_host.otherwise(substring_index(uri, "/", depth + 1)), "/", -1
    )


def read_whole_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read each matching file at or under a path as one row of ``file_path`` and ``file_text``.

    Spark lists files in bulk but schedules no tasks for zero-byte files. These are found by anti-joining the listing
    with a path-only scan, then added back so that they can be reported like any other invalid file.
    """
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    files = spark.read.text(path, wholetext=True, **options)
    non_empty_paths = spark.read.load(path, "binaryFile", **options).select(
        _normalize_file_path("_metadata.file_path")
    )
    listed_paths = spark.createDataFrame(
        pa.table({"address": pa.array(filesystem.list_input_files(files), pa.string())})
    )
    empty_paths = listed_paths.select(_normalize_file_path("address")).join(
        non_empty_paths, "file_path", "left_anti"
    )
    contents = files.select(
        _normalize_file_path("_metadata.file_path"), col("value").alias("file_text")
    )
    return contents.union(empty_paths.withColumn("file_text", lit("")))


def read_documents(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read the matching files at or under a path as ``file_name`` and ``file_text``.

    For files written by :func:`write_documents`, the original name is recovered from the partition folder.
    """
    file_path = col("file_path")
    partition_value = decode_path(
        nullif(regexp_extract(file_path, _FILE_NAME_PATTERN, 1), lit(""))
    )
    file_name = coalesce(partition_value, base_name(file_path))
    return read_whole_files(spark, path, pattern).select(
        file_name.alias("file_name"), "file_text"
    )


def write_documents(
    documents: DataFrame, folder: str, by: Sequence[str] = ("file_name",)
) -> None:
    """Overwrite a folder with one UTF-8 ``.geojson`` file per valid JSON ``file_text``, partitioned on ``by``.

    Each document is collapsed to one line, which only affects whitespace. Spark commits the tasks' files together,
    so a retried task leaves no partial document. Existing files stay in place until the write completes.
    """
    single_line_text = regexp_replace("file_text", r"[\r\n]\s*", "").alias("file_text")
    writer = (
        documents.select(*by, single_line_text)
        .write.partitionBy(*by)
        .options(**_GEOJSON_WRITE_OPTIONS)
    )
    with replacing(documents.sparkSession, folder) as staging_path:
        writer.csv(staging_path, mode="append")


def _normalize_file_path(uri_col: str) -> Column:
    """Normalize a file URI. Spark returns URIs that have no host with either one or three slashes."""
    return decode_path(regexp_replace(uri_col, r"\A([^/]*)///", "$1/")).alias(
        "file_path"
    )
