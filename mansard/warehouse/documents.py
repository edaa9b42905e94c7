"""Export the register as one nested JSON document per transaction, for import into a document store.

::

    {"id_mutation": ..., "sale_date": ..., "valeur_fonciere": ...,
     "parcels": [{"id_parcelle": ..., "items": [{"lot1_numero": ..., "type_local": ..., ...}]}]}
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from mansard.cleaning.sales import SALES_NUMERIC_COLUMNS
from mansard.functions.dates import to_day
from mansard.functions.keys import DIGEST_COLUMNS, row_digest
from mansard.operators.columns import parse_numbers, union_by_name
from mansard.operators.differences import net_changes
from mansard.operators.joins import join_lookup
from mansard.plans.reissue import file_years
from mansard.register.transactions import filter_lines_with_transaction_id
from mansard.sources.json_lines import read_json_lines, write_nested_json
from mansard.sources.replacing import replacing
from mansard.sources.tables import REGISTER_COLUMNS
from mansard.workspace import ScratchSpace

TRANSACTION_FIELDS = ("id_mutation", "sale_date", "valeur_fonciere")
PARCEL_FIELDS = ("id_parcelle",)
ITEM_FIELDS = (
    "lot1_numero",
    "type_local",
    "surface_reelle_bati",
    "surface_terrain",
    "nombre_pieces_principales",
)

DOCUMENT_SCHEMA = """
    id_mutation string, sale_date date, valeur_fonciere double,
    parcels array<struct<
        id_parcelle: string,
        items: array<struct<
            lot1_numero: string, type_local: string, surface_reelle_bati: double, surface_terrain: double,
            nombre_pieces_principales: long>>>>
"""

_DOCUMENT_KEY = ["id_mutation"]


def export_mutation_documents(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one document per transaction in the yearly files, regardless of transaction type.

    Each document has the transaction's earliest date, its maximum price, and one item per distinct line, nested under
    that line's parcel. Lines are deduplicated before they are shuffled by transaction.
    """
    _write_mutation_documents(_build_items(_parse_lines(lines)), path)


def export_document_changes(
    old_lines: DataFrame, new_lines: DataFrame, path: str
) -> None:
    """Overwrite ``path`` with the upserts and deletes that result from applying ``new_lines`` to ``old_lines``.

    The new download replaces the years it contains. ``upserts`` holds each new or changed document in full, including
    its lines from other years, and ``deletes`` the ``id_mutation`` of each removed document. Changes that do not affect
    a document, such as a corrected street, are not exported. Only transactions with a changed line are rebuilt and compared.
    """
    spark = old_lines.sparkSession
    is_reissued = col("annee").isin(file_years(new_lines))
    with ScratchSpace(spark, "documents") as scratch, replacing(
        spark, path
    ) as staging_path:
        candidate_ids = scratch.table(
            _find_changed_ids(
                _parse_lines(old_lines).filter(is_reissued),
                _parse_lines(new_lines),
                [*_DOCUMENT_KEY, *DIGEST_COLUMNS],
            )
        )
        existing_df, incoming_df = (
            scratch.table(_parse_lines(join_lookup(df, candidate_ids, _DOCUMENT_KEY)))
            for df in (old_lines, new_lines)
        )
        merged_df = existing_df.filter(~is_reissued).unionByName(incoming_df)
        old_items, new_items = (
            scratch.table(_build_items(df)) for df in (existing_df, merged_df)
        )
        changed_ids = scratch.table(
            _find_changed_ids(old_items, new_items, old_items.columns)
        )
        _write_mutation_documents(
            join_lookup(new_items, changed_ids, _DOCUMENT_KEY),
            f"{staging_path}/upserts",
        )
        changed_ids.join(
            new_items.select(_DOCUMENT_KEY).distinct().hint("merge"),
            _DOCUMENT_KEY,
            "left_anti",
        ).write.json(f"{staging_path}/deletes")


def read_document_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported changes with an ``operation`` column: 'upsert' rows hold a document, 'delete' rows only an ID."""
    return union_by_name(
        read_mutation_documents(spark, f"{path}/{operation}s").withColumn(
            "operation", lit(operation)
        )
        for operation in ("upsert", "delete")
    )


def read_mutation_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported documents as one nested row each."""
    return read_json_lines(spark, path, DOCUMENT_SCHEMA)


def explode_document_items(documents: DataFrame) -> DataFrame:
    """Flatten documents to one row per item, with transaction and parcel fields and 1-based parcel and item positions."""
    parcels = documents.select(
        *TRANSACTION_FIELDS, posexplode("parcels").alias("parcel_at", "parcel")
    )
    items = parcels.select(
        *TRANSACTION_FIELDS,
        "parcel_at",
        "parcel.id_parcelle",
        posexplode("parcel.items"),
    )
    position_exprs = (
        "bigint(parcel_at + 1) AS parcel_no",
        "id_parcelle",
        "bigint(pos + 1) AS item_no",
    )
    return items.selectExpr(*TRANSACTION_FIELDS, *position_exprs, "col.*")


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed document fields, its year, and a digest of all its raw columns."""
    parsed_df = parse_numbers(
        filter_lines_with_transaction_id(lines).select(
            "*", *row_digest(REGISTER_COLUMNS)
        ),
        SALES_NUMERIC_COLUMNS,
    )
    dated_df = parsed_df.withColumn("sale_date", to_day(col("date_mutation")))
    return dated_df.select(
        *TRANSACTION_FIELDS, *PARCEL_FIELDS, *ITEM_FIELDS, *DIGEST_COLUMNS, "annee"
    )


def _build_items(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate lines and assign each one its transaction's earliest date and maximum price."""
    transaction_window = Window.partitionBy("id_mutation")
    aggregates = {
        "sale_date": F.min("sale_date").over(transaction_window),
        "valeur_fonciere": F.max("valeur_fonciere").over(transaction_window),
    }
    return (
        parsed_df.drop("annee").distinct().withColumns(aggregates).drop(*DIGEST_COLUMNS)
    )


def _find_changed_ids(
    old_df: DataFrame, new_df: DataFrame, columns: list[str]
) -> DataFrame:
    return (
        net_changes(old_df.select(columns), new_df.select(columns))
        .select(_DOCUMENT_KEY)
        .distinct()
    )


def _write_mutation_documents(items: DataFrame, path: str) -> None:
    write_nested_json(
        items,
        path,
        TRANSACTION_FIELDS,
        {"parcels": PARCEL_FIELDS, "items": ITEM_FIELDS},
    )
