"""Checks for inconsistencies that the cleaning rules do not catch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, when

from mansard.cleaning.rents import RENT_GRID_KEY
from mansard.cleaning.social_housing import FUNDING_CLASSES
from mansard.functions.districts import (
    district_of_postal_code,
    district_of_statistical_code,
)
from mansard.operators.columns import union_by_name
from mansard.workspace import checkpoint


def social_housing_total_check(programmes: DataFrame) -> DataFrame:
    """Return the programmes whose total is not positive or differs from the sum of their funding classes."""
    class_columns = [f"nb_logements_{name}" for name in FUNDING_CLASSES]
    with_class_sum = programmes.withColumn(
        "class_sum", expr(" + ".join(f"coalesce({name}, 0)" for name in class_columns))
    )
    checked = with_class_sum.selectExpr(
        "id_programme",
        "annee",
        "code_arrondissement",
        "nb_logements_total",
        "class_sum",
        "nb_logements_total - class_sum AS gap",
        f"""CASE WHEN nb_logements_total <= 0 THEN 'not_positive'
                 WHEN nb_logements_total = class_sum THEN NULL
                 WHEN {" + ".join(class_columns)} IS NULL THEN 'incomplete'
                 ELSE 'mismatch' END AS problem""",
    )
    return checked.filter("problem IS NOT NULL")


def rent_grid_check(rents: DataFrame) -> DataFrame:
    """Count out-of-range rents, conflicting grid cells and missing grid cells per neighbourhood and year.

    Each row also emits a placeholder for its cell in the next year, so a cell with only placeholders is missing.
    """
    with_placeholders = rents.filter("id_quartier IS NOT NULL").selectExpr(
        *RENT_GRID_KEY,
        """stack(2, annee, loyer_reference_m2, loyer_reference_m2 NOT BETWEEN loyer_min_m2 AND loyer_max_m2,
                    annee + 1, NULL, NULL) AS (annee, rent, bad_band)""",
    )
    cell_stats = with_placeholders.groupBy("annee", *RENT_GRID_KEY).agg(
        count("rent").alias("n_rows"),
        count_if("bad_band").alias("n_bad_bands"),
        expr("min(rent) < max(rent) AS conflict"),
    )
    key_not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in RENT_GRID_KEY)
    grid_stats = cell_stats.groupBy("annee", "id_quartier").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bad_bands").alias("n_bad_bands"),
        expr(f"count_if({key_not_null_sql} AND n_rows > 0) AS n_cells"),
        expr(f"count_if({key_not_null_sql} AND conflict) AS n_conflicts"),
        expr(f"count_if({key_not_null_sql} AND n_rows = 0) AS n_lost"),
    )
    return grid_stats.filter("n_rows > 0")


def district_code_crosswalk(
    postal: Mapping[str, DataFrame], statistical: Mapping[str, DataFrame]
) -> DataFrame:
    """Map every ``code_arrondissement`` in the given clean tables to its district, or to null if it has none.

    The column holds a postal code in some tables and a statistical code in others, so using it directly as a
    join key would match almost nothing. ``n_datasets`` counts the tables that cover the district.
    """
    code = col("code_arrondissement")
    codes = union_by_name(
        table.select(lit(name).alias("dataset"), code)
        for name, table in {**postal, **statistical}.items()
    )
    is_postal = col("dataset").isin(list(postal))
    district = when(is_postal, district_of_postal_code(code)).otherwise(
        district_of_statistical_code(code)
    )
    code_counts = codes.groupBy("dataset", code).agg(count("*").alias("n_rows"))
    code_counts = checkpoint(code_counts.withColumn("district", district))
    coverage = code_counts.groupBy("district").agg(
        expr("bigint(size(collect_set(dataset))) AS n_datasets")
    )
    # Safe to broadcast: one row for each of the 20 districts, plus one for null.
    return code_counts.join(broadcast(coverage), "district", "left").select(
        "dataset", code, "district", "n_rows", "n_datasets"
    )
