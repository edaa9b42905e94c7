"""Structured Streaming jobs that maintain tables from a stream of register lines.

Each job starts a query that checkpoints to ``progress``, a directory on shared storage. Restarting from the
same checkpoint neither loses nor duplicates input. Lines can arrive years late and must all be processed,
so no job sets a watermark. By default a query stops after processing the available data; pass a trigger
``interval`` such as '10 minutes' to keep it running.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mansard.cleaning.sales import clean_sales
from mansard.functions.dates import year_from_filename
from mansard.functions.keys import DIGEST_COLUMNS, row_digest
from mansard.operators.bitmaps import POSITIONS_PER_BYTE, build_bitmap, filter_by_bitmap
from mansard.operators.columns import null_missing_words
from mansard.operators.joins import fits_broadcast
from mansard.operators.quantiles import exact_median
from mansard.operators.scoping import (
    filter_valid_sale_dates,
    filter_postal_districts,
    filter_yearly_files,
)
from mansard.sources import filesystem
from mansard.sources.keyed import KeyedTable
from mansard.sources.partitioned import unsorted_writes
from mansard.sources.replacing import sink_parquet
from mansard.sources.tables import REGISTER_COLUMNS, text_schema
from mansard.streaming.arrivals import start_query
from mansard.workspace import ScratchSpace

MONTH_KEY = ("district", "sale_month")
PARCEL_KEY = ("id_parcelle",)

_DIGEST_ROW_BYTES = 32
# Sentinel row ID for archived lines. It sorts before every row ID in a batch.
_ARCHIVED_MARKER = -1
# This setting fixes a query's number of state partitions when it first starts.
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MONTH_PARTITIONS = 4
_MIN_PARCEL_PARTITIONS = 16
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_clean_sales(
    lines: DataFrame, table: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Append cleaned sales to a Parquet table with exactly-once semantics."""
    sales = clean_sales(filter_yearly_files(lines))
    return start_query(
        sales.writeStream.format("parquet").option("path", table), progress, interval
    )


def stream_monthly_prices(
    lines: DataFrame, table: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert sales aggregates per district and month into a table keyed by ``MONTH_KEY``.

    Map-side aggregation leaves one small row per district and month, so the state needs only a few partitions.
    """
    monthly_stats = (
        filter_valid_sale_dates(
            filter_postal_districts(clean_sales(filter_yearly_files(lines)))
        )
        .groupBy(*MONTH_KEY)
        .agg(
            count("*").alias("n_sales"),
            F.sum("surface_reelle_bati").alias("total_area"),
            avg("prix_m2").alias("mean_prix_m2"),
            F.min("prix_m2").alias("min_prix_m2"),
            F.max("prix_m2").alias("max_prix_m2"),
        )
    )
    with _override_conf(
        lines.sparkSession, {_SHUFFLE_PARTITIONS_CONF: _MONTH_PARTITIONS}
    ):
        return start_query(
            _build_upsert_writer(
                monthly_stats, KeyedTable(lines.sparkSession, table, MONTH_KEY)
            ),
            progress,
            interval,
        )


def stream_parcel_latest(
    lines: DataFrame, table: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each parcel's sale count and latest sale into a table keyed by ``PARCEL_KEY``.

    The latest sale is computed with ``max``, so arrival order does not matter and hot keys are aggregated map-side.
    The state holds one row per parcel. Unless the session overrides these defaults, it is stored in RocksDB
    rather than on the executor heap, with one partition per core available when the query first starts.
    """
    parcel_stats = (
        filter_valid_sale_dates(
            clean_sales(filter_yearly_files(lines), carry=PARCEL_KEY)
        )
        .filter("id_parcelle IS NOT NULL")
        .groupBy(*PARCEL_KEY)
        .agg(
            count("*").alias("n_sales"),
            F.min("sale_date").alias("first_date"),
            expr(
                "max(struct(sale_date AS last_date, id_mutation AS last_id, prix_m2 AS last_prix_m2)) AS latest"
            ),
        )
        .select(*PARCEL_KEY, "n_sales", "first_date", "latest.*")
    )
    spark = lines.sparkSession
    defaults = {
        **_ROCKSDB_STATE_CONF,
        _SHUFFLE_PARTITIONS_CONF: max(
            spark.sparkContext.defaultParallelism, _MIN_PARCEL_PARTITIONS
        ),
    }
    with _override_conf(
        spark,
        {key: spark.conf.get(key, None) or value for key, value in defaults.items()},
    ):
        return start_query(
            _build_upsert_writer(parcel_stats, KeyedTable(spark, table, PARCEL_KEY)),
            progress,
            interval,
        )


def stream_distinct_lines(
    lines: DataFrame, table: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate lines across downloads and append the new ones to the archive ``table``.

    Batches are deduplicated against the archive itself: a state store would grow without bound and shuffle all
    duplicates of a line to one task. Replaying a batch is idempotent, since only missing lines are appended.
    """

    def append_new_lines(batch_df: DataFrame, _batch_id: int) -> None:
        with ScratchSpace(batch_df.sparkSession, "batch") as scratch, unsorted_writes(
            batch_df.sparkSession
        ):
            filter_new_lines(batch_df, table, scratch).write.parquet(
                table, mode="append", partitionBy="annee"
            )

    return start_query(
        lines.writeStream.foreachBatch(append_new_lines), progress, interval
    )


def filter_new_lines(
    batch_df: DataFrame, archive_path: str, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return the batch's distinct lines that are not yet archived, with their digest and ``annee``.

    Archived digests are read only for the batch's years and the null year. If the batch's digests fit in a broadcast,
    they filter the archive during the scan, so the archive is not shuffled. For larger batches, only digests and row
    IDs are shuffled, and a bitmap of first occurrences then filters the lines in their existing partitions.
    """
    spark = batch_df.sparkSession
    year = year_from_filename(col("source_file")).alias("annee")
    scratch = scratch or ScratchSpace(spark, "batch")
    # Materialize the rows so that their generated IDs are stable across passes.
    lines_with_ids = null_missing_words(batch_df).select(
        *REGISTER_COLUMNS, monotonically_increasing_id().alias("_line")
    )
    hashed_lines = scratch.table(lines_with_ids).select(
        "*", *row_digest(REGISTER_COLUMNS), year
    )
    file_counts = hashed_lines.groupBy("source_file").count()
    n_lines, years = file_counts.agg(
        zeroifnull(F.sum("count")), collect_set(year)
    ).first()
    archive_df = (
        _read_archive_files(spark, archive_path)
        if filesystem.exists(spark, archive_path)
        else hashed_lines.limit(0)
    )
    archived_digests = archive_df.filter(
        col("annee").isin(years) | isnull("annee")
    ).select(*DIGEST_COLUMNS)
    if fits_broadcast(n_lines * _DIGEST_ROW_BYTES):
        lines = hashed_lines.drop("_line")
        matched_digests = archived_digests.join(
            broadcast(lines.select(*DIGEST_COLUMNS)), list(DIGEST_COLUMNS), "left_semi"
        )
        return (
            lines.join(broadcast(matched_digests), list(DIGEST_COLUMNS), "left_anti")
            .select(lines.columns)
            .distinct()
        )

    row_id = col("_line")
    all_digests = hashed_lines.select(*DIGEST_COLUMNS, row_id).union(
        archived_digests.withColumn("_line", lit(_ARCHIVED_MARKER))
    )
    first_occurrences = (
        all_digests.groupBy(*DIGEST_COLUMNS)
        .agg(F.min(row_id).alias("_line"))
        .filter(row_id != _ARCHIVED_MARKER)
    )
    join_hint = (
        "broadcast" if fits_broadcast(n_lines // POSITIONS_PER_BYTE) else "shuffle_hash"
    )
    return filter_by_bitmap(
        hashed_lines,
        row_id,
        scratch.table(build_bitmap(first_occurrences, row_id)).hint(join_hint),
    ).drop("_line")


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the deduplicated lines written by :func:`stream_distinct_lines`."""
    return _read_archive_files(spark, archive_path).select(*REGISTER_COLUMNS)


def write_price_baseline(sales: DataFrame, baseline: str) -> None:
    """Write the median price per district and dwelling type, so that alert thresholds are stable across restarts."""
    medians = exact_median(
        filter_postal_districts(sales),
        ["district", "type_local"],
        "prix_m2",
        "baseline_prix_m2",
    )
    sink_parquet(medians, baseline)


def stream_price_alerts(
    lines: DataFrame,
    baseline: str,
    table: str,
    progress: str,
    interval: str | None = None,
    *,
    factor: float = 2.0,
) -> StreamingQuery:
    """Append an alert for each sale that is more than ``factor`` times above or below its stored baseline."""
    alerts = price_alerts(
        clean_sales(filter_yearly_files(lines)),
        lines.sparkSession.read.parquet(baseline),
        factor,
    )
    return start_query(
        alerts.writeStream.format("parquet").option("path", table), progress, interval
    )


def price_alerts(
    sales: DataFrame, baseline: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Return the sales priced more than ``factor`` times above or below the baseline.

    The baseline is broadcast because it has at most 40 rows: one per district and dwelling type.
    """
    ratio = col("price_ratio")
    return (
        filter_postal_districts(sales)
        .join(broadcast(baseline), ["district", "type_local"])
        .select(
            "id_mutation",
            "annee",
            "district",
            "type_local",
            "prix_m2",
            "baseline_prix_m2",
        )
        .withColumn("price_ratio", expr("prix_m2 / baseline_prix_m2"))
        .withColumn(
            "alert", when(ratio < 1 / factor, "low").when(ratio > factor, "high")
        )
        .filter("alert IS NOT NULL")
    )


def _read_archive_files(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived lines with their digest and the nullable partition column ``annee``."""
    schema = text_schema(REGISTER_COLUMNS)
    for name in (*DIGEST_COLUMNS, "annee"):
        schema.add(name, "long")
    return spark.read.schema(schema).parquet(archive_path)


def _build_upsert_writer(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's changed rows, using the batch ID as the table version."""
    return aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override the session config. Queries started in the block keep their own copy of the overrides."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
