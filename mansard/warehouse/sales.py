"""Star schema of cleaned sales, for export to a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mansard.cleaning.sales import clean_sales
from mansard.functions.dates import to_day
from mansard.operators.scoping import filter_yearly_files
from mansard.plans.reissue import file_years
from mansard.plans.reports import log
from mansard.warehouse.dimensions import Dimension
from mansard.warehouse.star import StarSchema

DIM_ADDRESS = Dimension(
    "address",
    (
        "code_commune",
        "nom_commune",
        "code_postal",
        "adresse_nom_voie",
        "adresse_numero",
    ),
)
DIM_KIND = Dimension("kind", ("type_local", "nombre_pieces_principales"))
DIM_DAY = Dimension("day", ("sale_date",))
MEASURES = (
    "valeur_fonciere",
    "surface_reelle_bati",
    "surface_terrain",
    "prix_m2",
    "longitude",
    "latitude",
)

# Expected warehouse contents after loading both downloads, excluding surrogate keys; see :mod:`mansard.sql_twins`.
STORED_SALES_SQL = """
    SELECT id_mutation, annee, valeur_fonciere, surface_reelle_bati, surface_terrain, prix_m2, longitude, latitude,
           code_commune, nom_commune, code_postal, adresse_nom_voie, adresse_numero,
           if(to_json([code_commune, nom_commune, code_postal, adresse_nom_voie, adresse_numero]) IN (
                  SELECT to_json([code_commune, nom_commune, code_postal, adresse_nom_voie, adresse_numero])
                  FROM @clean_sales), 1, 2)::BIGINT AS address_load,
           type_local, nombre_pieces_principales, @day(date_mutation) AS sale_date
    FROM @refresh_clean_sales
"""


def sales_warehouse(spark: SparkSession, path: str) -> StarSchema:
    """Return the sales star schema, with address, dwelling type and date dimensions.

    The grain is one fact per cleaned sales line, including duplicates.
    """
    return StarSchema(spark, path, (DIM_ADDRESS, DIM_KIND, DIM_DAY))


def load_download(lines: DataFrame, warehouse: StarSchema) -> list[int]:
    """Clean a register download, load it into the warehouse, and return the years whose facts changed.

    Only years present in the download are replaced. Sales without a valid date map to the null member of ``DIM_DAY``.
    """
    sales = clean_sales(filter_yearly_files(lines)).withColumn(
        "sale_date", to_day(col("date_mutation"))
    )
    facts = sales.select(
        "id_mutation",
        "annee",
        *MEASURES,
        *DIM_ADDRESS.columns,
        *DIM_KIND.columns,
        *DIM_DAY.columns,
    )
    replaced_years = warehouse.load(facts, file_years(lines))
    log.info("sales: replaced the years %s in %s", replaced_years, warehouse.path)
    return replaced_years


def read_sales_facts(warehouse: StarSchema) -> DataFrame:
    """Read all facts with their surrogate keys, dimension attributes and the load that inserted their address."""
    dimension_columns = (
        *DIM_ADDRESS.columns,
        DIM_ADDRESS.load,
        *DIM_KIND.columns,
        *DIM_DAY.columns,
    )
    return warehouse.flattened().select(
        "id_mutation",
        "annee",
        DIM_ADDRESS.key,
        DIM_KIND.key,
        DIM_DAY.key,
        *MEASURES,
        *dimension_columns,
    )


def read_sales_changes(warehouse: StarSchema, since: int) -> DataFrame:
    """Read the facts that changed after load ``since``, with their dimension attributes and ``n_change``."""
    dimension_columns = (*DIM_ADDRESS.columns, *DIM_KIND.columns, *DIM_DAY.columns)
    changed_facts = warehouse.flattened(warehouse.changes(since)["facts"])
    return changed_facts.select(
        "id_mutation", "annee", *MEASURES, *dimension_columns, "n_change"
    )
