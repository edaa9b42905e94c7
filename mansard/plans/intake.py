"""Land many small CSV deliveries from their raw bytes, so that no value is silently altered.

Each file is one row, accepted or rejected as a whole in the task that reads it. A bad file never blocks the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    size,
    when,
)

from mansard.functions.text import nullify_missing_sql
from mansard.operators.columns import union_by_name
from mansard.operators.filters import require_rows
from mansard.plans.reports import log
from mansard.sources import filesystem
from mansard.sources.csv_text import (
    parse_files,
    read_raw_files,
    render_csv,
    valid_utf8_length,
)
from mansard.sources.documents import decode_path, split_path
from mansard.sources.replacing import sink_parquet
from mansard.workspace import checkpoint_with_metrics

_CHARACTER_COUNT_SQL = f"""
    aggregate(flatten(records), 0L, (total, field) -> total + coalesce(length({nullify_missing_sql("field")}), 0))
"""


def read_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Read the sales extracts (``*.csv.gz``) and semicolon exports (``*.csv``) under a folder as decompressed bytes.

    ``file_path`` is relative to the folder, so a redelivered file replaces the previous version.
    """
    files = read_raw_files(spark, inbox, "*.csv.gz", ",").union(
        read_raw_files(spark, inbox, "*.csv", ";")
    )
    segments = split_path(col("file_path"))
    relative_segments = F.slice(
        segments, filesystem.normalize_path(spark, inbox).count("/") + 2, size(segments)
    )
    content = col("file_text").cast("binary")
    return files.select(
        array_join(relative_segments, "/").alias("file_path"),
        "sep",
        content.alias("content"),
    )


def land_deliveries(files: DataFrame, dst: str, quarantine_path: str) -> DataFrame:
    """Land files, given as a unique ``file_path``, a ``sep`` and binary ``content``, and return each file's outcome.

    A well-formed UTF-8 file is written as comma-delimited CSV with its own header, to a ``file_path`` partition of
    ``dst``. Its records may use any mix of LF and CRLF line endings. Only the partitions of accepted files are
    overwritten, so a rejected file keeps its previously landed version. ``quarantine_path`` is overwritten with a
    Parquet table of this run's rejected files, including their ``content`` and ``problem``.

    ``outcome`` is 'not_utf8' (with the first invalid byte's offset in ``bad_byte``), 'broken' or 'landed'. Landed files
    are read back to compute ``n_records`` and ``n_chars``, the total length of their non-missing values.
    """
    text = col("content").cast("string")
    is_rejected = isnotnull("problem")
    validated_df = parse_files(
        files.select("file_path", "sep", "content", text.alias("file_text"))
    ).select(
        "file_path",
        "problem",
        when(col("problem") == "not_utf8", valid_utf8_length(text)).alias("bad_byte"),
        when(is_rejected, col("content")).alias("content"),
        when(~is_rejected, render_csv(col("header"), col("records"))).alias("csv"),
    )
    validated_df, metrics = checkpoint_with_metrics(
        validated_df, refused=count("problem")
    )
    rejected_df = validated_df.filter(is_rejected).drop("csv")
    valid_df = validated_df.filter(~is_rejected)

    sink_parquet(rejected_df, quarantine_path)
    writer = (
        valid_df.select("file_path", "csv")
        .write.partitionBy("file_path")
        .mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "dynamic").text(dst)
    log_fn = log.warning if metrics["refused"] else log.info
    log_fn(
        "Refused %d of %d deliveries; %s holds them",
        metrics["refused"],
        metrics["rows"],
        quarantine_path,
    )

    landed_stats = read_landed(files.sparkSession, dst).selectExpr(
        "file_path",
        "'landed' AS outcome",
        "bigint(size(records)) AS n_records",
        f"{_CHARACTER_COUNT_SQL} AS n_chars",
    )
    rejections = rejected_df.selectExpr(
        "file_path",
        "if(problem = 'not_utf8', problem, 'broken') AS outcome",
        "bad_byte",
    )
    return union_by_name(
        [
            rejections,
            landed_stats.join(valid_df.select("file_path").hint("merge"), "file_path"),
        ]
    )


def read_landed(spark: SparkSession, dst: str) -> DataFrame:
    """Return one row per landed file, with its ``file_path``, ``header`` and ``records``."""
    text_df = spark.read.text(dst, wholetext=True, recursiveFileLookup=True)
    partition_value = regexp_extract(
        decode_path(col("_metadata.file_path")), r"/file_path=([^/]+)/[^/]+\z", 1
    )
    parsed_df = parse_files(
        text_df.select(decode_path(partition_value), lit(","), "value").toDF(
            "file_path", "sep", "file_text"
        )
    )
    return require_rows(
        parsed_df,
        isnull("problem"),
        format_string("%s is broken: %s", "file_path", "problem"),
    )
