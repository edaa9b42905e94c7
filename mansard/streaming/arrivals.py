"""Streaming file ingestion for the sales register.

Parquet files contain the raw table's columns as strings and feed a job directly. Spark's streaming CSV source would map
every file's columns by position, so CSV input uses two queries: one lands it as Parquet, and the job streams that output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mansard.functions.dates import base_name
from mansard.operators.columns import null_missing_words, union_by_name
from mansard.sources import filesystem
from mansard.sources.csv_checks import inspect_datasets
from mansard.sources.csv_files import read_csv_files
from mansard.sources.documents import decode_path
from mansard.sources.replacing import sink_parquet
from mansard.sources.tables import REGISTER_COLUMNS, REGISTER_FIELDS, text_schema

# Each micro-batch's CSV file paths are collected to the driver, so the batch size is always capped.
FILES_PER_BATCH = 10_000

_CSV_FOLDER_PATTERN = r"/([^/]*\.csv(?:\.[^/]*)?)/[^/]+\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_POLL_INTERVAL_SECONDS = 1


def run_inbox_stream(
    spark: SparkSession,
    inbox: str,
    job: Callable[..., StreamingQuery],
    progress: str,
    *,
    file_format: Literal["parquet", "csv"] = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> None:
    """Run ``job(lines, progress=..., interval=...)`` on files arriving in ``inbox`` or its subfolders.

    Returns once all available files are processed. With an ``interval``, runs until either query stops or fails.
    """
    with ExitStack() as stack:
        queries = []
        if file_format == "csv":
            landing_path = f"{progress}/lines"
            landing_query = land_csv_stream(
                spark, inbox, landing_path, progress, files_per_batch, interval
            )
            stack.callback(landing_query.stop)
            if interval is None:
                landing_query.awaitTermination()
            else:
                queries.append(landing_query)
            inbox, progress, files_per_batch = (
                landing_path,
                f"{progress}/job",
                FILES_PER_BATCH,
            )
        queries.append(
            job(
                read_parquet_stream(spark, inbox, files_per_batch),
                progress=progress,
                interval=interval,
            )
        )
        stack.callback(queries[-1].stop)
        while not any(
            query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
        ):
            pass


def read_parquet_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream register lines from Parquet files arriving in ``path`` or its subfolders."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(text_schema(REGISTER_COLUMNS)).parquet(path)


def land_csv_stream(
    spark: SparkSession,
    inbox: str,
    landing_path: str,
    progress: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Write incoming CSV files to ``landing_path`` as Parquet exactly once, even if a micro-batch is replayed.

    A batch becomes visible to readers only after it is fully written.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and not filesystem.exists(
            spark, f"{landing_path}/batch-{batch_id - 1}"
        ):
            raise ValueError(
                f"Batch {batch_id} does not continue {landing_path}; start with new folders."
            )
        if not filesystem.exists(spark, f"{landing_path}/batch-{batch_id}"):
            sink_parquet(
                read_extracts(spark, [row.path for row in batch_df.collect()]),
                f"{landing_path}/batch-{batch_id}",
            )

    filesystem.make_folder(spark, landing_path)
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    files = reader.load(inbox, "binaryFile", _FILE_SCHEMA).select("path")
    return start_query(files.writeStream.foreachBatch(write_batch), progress, interval)


def read_extracts(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read register lines from CSV files as string columns, exactly as a batch job does.

    Each file is either an extract or a part file in a folder named like one; ``source_file`` holds the extract name.
    """
    dfs = [spark.createDataFrame([], text_schema([*REGISTER_FIELDS, "_file"])).limit(0)]
    if files:
        dfs.append(
            null_missing_words(
                read_csv_files(
                    spark, inspect_datasets(spark, files), columns=REGISTER_FIELDS
                )
            )
        )
    path = decode_path(col("_file"))
    source_file = coalesce(
        nullif(regexp_extract(path, _CSV_FOLDER_PATTERN, 1), lit("")), base_name(path)
    )
    return (
        union_by_name(dfs)
        .withColumn("source_file", source_file)
        .select(*REGISTER_COLUMNS)
    )


def start_query(
    writer: DataStreamWriter, progress: str, interval: str | None
) -> StreamingQuery:
    """Start a query checkpointed at ``progress``, triggered every ``interval`` or, if unset, with ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", progress).trigger(**trigger).start()
