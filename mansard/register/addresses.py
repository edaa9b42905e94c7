"""Record linkage between the free-form addresses of social housing programmes and sales addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from mansard.functions.text import address_key
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.edit_distance import pairs_within_two_edits
from mansard.operators.scoping import filter_postal_districts
from mansard.workspace import checkpoint

_ADDRESS_KEY = ("district", "address_key")
_METRIC_COLUMNS = ("n_programmes", "n_units", "n_sales", "sum_prix_m2")


def match_programme_addresses(programmes: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each programme address with its dwelling count, sales count and mean price per square metre."""
    return (
        _aggregate_by_address(programmes, sales)
        .filter("n_programmes > 0")
        .selectExpr(
            *_ADDRESS_KEY,
            "n_programmes",
            "n_units",
            "n_sales",
            "try_divide(sum_prix_m2, n_sales) AS mean_prix_m2",
        )
    )


def link_addresses_fuzzy(programmes: DataFrame, sales: DataFrame) -> DataFrame:
    """Match each programme address without sales to the closest sales address within two edits, if any.

    Candidates are blocked on district and first word, which is normally the house number.
    """
    addresses = checkpoint(
        _aggregate_by_address(programmes, sales).selectExpr(
            *_ADDRESS_KEY,
            "substring_index(address_key, ' ', 1) AS first_word",
            "n_sales",
        )
    )
    unmatched = addresses.filter("n_sales = 0")
    sale_addresses = addresses.filter("n_sales > 0")
    best_matches = (
        pairs_within_two_edits(
            unmatched, sale_addresses, ["district", "first_word"], "address_key"
        )
        .groupBy(*_ADDRESS_KEY)
        .agg(
            F.min(struct("edit_distance", "match")).alias("best"),
            count("*").alias("n_candidates"),
        )
    )
    return unmatched.join(best_matches, list(_ADDRESS_KEY), "left").selectExpr(
        *_ADDRESS_KEY,
        "best.match AS matched_key",
        "bigint(best.edit_distance) AS edit_distance",
        "coalesce(n_candidates, 0) AS n_candidates",
    )


def _aggregate_by_address(programmes: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate programmes and sales by district and address key, which matches them without a join.

    Rows are pre-aggregated by raw address, so each spelling is normalized only once.
    """
    programme_metrics = filter_postal_districts(programmes).selectExpr(
        "district", "adresse", "1", "nb_logements_total", "0", "0D"
    )
    sale_metrics = filter_postal_districts(sales).selectExpr(
        "district",
        "concat(adresse_numero, ' ', adresse_nom_voie)",
        "0",
        "0L",
        "1",
        "prix_m2",
    )
    sum_exprs = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    by_raw_address = (
        programme_metrics.union(sale_metrics)
        .toDF("district", "address", *_METRIC_COLUMNS)
        .groupBy("district", "address")
        .agg(*sum_exprs)
    )
    normalized = with_columns_evaluated_once(
        by_raw_address, address_key=address_key(col("address"))
    ).filter("address_key IS NOT NULL")
    return normalized.groupBy(*_ADDRESS_KEY).agg(*sum_exprs)
