"""Raw datasets stored as Parquet tables of string columns, one ``<name>.parquet`` per dataset in a shared folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from mansard.sources.replacing import sink_parquet

# The fields of a yearly extract of the sales register, in the publisher's order.
REGISTER_FIELDS = (
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_numero",
    "adresse_nom_voie",
    "code_postal",
    "code_commune",
    "nom_commune",
    "id_parcelle",
    "lot1_numero",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
    "longitude",
    "latitude",
)
REGISTER_COLUMNS = (*REGISTER_FIELDS, "source_file")

RECORD_TABLES = (
    "mutation_lines",
    "rent_grid",
    "social_programmes",
    "commune_populations",
    "block_incomes",
)

# These fields have too many distinct values for dictionary encoding, which would be the most expensive part of a write.
_HIGH_CARDINALITY_FIELDS = (
    "id_mutation",
    "valeur_fonciere",
    "id_parcelle",
    "longitude",
    "latitude",
)
PARQUET_OPTIONS = {
    "compression": "zstd",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_FIELDS
    },
}


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table from a single Parquet file or a folder of part files."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a raw table, replacing the existing one only after the write completes."""
    sink_parquet(df, table_path(folder, name), **PARQUET_OPTIONS)
