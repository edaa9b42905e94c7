"""Reports on delivered CSV files. The input has one row per file, with ``file_path``, ``sep`` and ``file_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    posexplode,
    sha2,
    sort_array,
    to_json,
    transform,
    zip_with,
)

from mansard.functions.numbers import is_integer_string, to_number
from mansard.functions.text import nullify_missing_sql
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.joins import join_lookup
from mansard.sources.csv_text import parse_files
from mansard.workspace import checkpoint


def file_shapes(files: DataFrame) -> DataFrame:
    """Count each file's records, columns and records with too few fields, or report its ``problem`` if malformed."""
    return parse_files(files).selectExpr(
        "file_path",
        "problem",
        "bigint(array_size(records)) AS n_records",
        "bigint(array_size(header)) AS n_columns",
        "bigint(array_size(filter(records, fields -> size(fields) < size(header)))) AS n_short",
    )


def list_file_columns(files: DataFrame) -> DataFrame:
    """List each valid file's columns, with the number of valid files with the same separator that lack them."""
    headers = checkpoint(
        parse_files(files)
        .filter("problem IS NULL")
        .select("file_path", "sep", "header")
    )
    # Safe to broadcast: a valid file uses one of two separators, so this has at most two rows.
    files_by_separator = headers.groupBy("sep").agg(count("*").alias("n_files"))
    missing_counts = (
        headers.select("sep", explode(array_distinct("header")).alias("column_name"))
        .groupBy("sep", "column_name")
        .agg(count("*").alias("n_having"))
        .join(broadcast(files_by_separator), "sep")
        .selectExpr("sep", "column_name", "n_files - n_having AS n_files_lacking")
    )
    fields = headers.select(
        "file_path", "sep", posexplode("header").alias("position", "column_name")
    )
    return join_lookup(fields, missing_counts, ["sep", "column_name"]).selectExpr(
        "file_path",
        "bigint(position + 1) AS column_no",
        "column_name",
        "n_files_lacking",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the type that a typed landing would assign to each column of each valid file, using all its values.

    An integer column is 'long' only if it has no missing values. A single one makes it 'double', which is how the
    postal code 75001 turns into 75001.0.
    """
    records = parse_files(files).select(
        "file_path", "header", explode_outer("records").alias("fields")
    )
    cells = records.select(
        "file_path", "fields", posexplode("header").alias("position", "column_name")
    )
    cells = cells.withColumn(
        "value", expr(nullify_missing_sql("get(fields, position)"))
    )
    counts = cells.groupBy("file_path", "position", "column_name").agg(
        count("fields").alias("n_records"),
        count("value").alias("n_values"),
        count_if(is_integer_string(col("value"))).alias("n_longs"),
        count(to_number(col("value"))).alias("n_numbers"),
    )
    return counts.selectExpr(
        "file_path",
        "bigint(position + 1) AS column_no",
        "column_name",
        """CASE WHEN n_records = 0 THEN 'string'
                WHEN n_longs = n_records THEN 'long'
                WHEN n_numbers = n_values THEN 'double'
                ELSE 'string' END AS inferred_type""",
        "n_values",
        "n_records - n_values AS n_missing",
    )


def resent_deliveries(files: DataFrame) -> DataFrame:
    """Find the valid files that duplicate the records of an ``original``, the first such file by path.

    A union of the deliveries double-counts these records. Record order, column order, quoting, line endings
    and a byte-order mark are ignored. Each file is hashed in the task that reads it.
    """

    def canonicalize_record(fields: Column) -> Column:
        name_value_pairs = zip_with(
            "header", fields, lambda name, value: array(name, coalesce(value, lit("")))
        )
        return to_json(sort_array(name_value_pairs))

    content_hash = sha2(
        array_join(sort_array(transform("records", canonicalize_record)), ""), 256
    )
    non_empty_files = with_columns_evaluated_once(
        parse_files(files), n_records=array_size("records").cast("long")
    ).filter("n_records > 0")
    digests = checkpoint(
        non_empty_files.select("file_path", "n_records", content_hash.alias("content"))
    )
    originals = digests.groupBy("content").agg(
        F.min("file_path").alias("original"), count("*").alias("n_copies")
    )
    duplicates = join_lookup(
        digests, originals.filter("n_copies > 1"), ["content"]
    ).filter("file_path != original")
    return duplicates.select("file_path", "original", "n_records", "n_copies")
