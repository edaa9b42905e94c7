"""Proximity analysis for sales: nearby social housing and comparable earlier sales."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    lag,
    least,
    lit,
    ln,
    row_number,
    struct,
    try_divide,
    when,
)

from mansard.operators.joins import join_lookup
from mansard.operators.proximity import nearest_sites, sum_in_bands, sum_within_radius
from mansard.operators.scoping import located
from mansard.workspace import cached, checkpoint, checkpoint_with_metrics

_COORDINATE_COLS = ("longitude", "latitude")
_MAX_LONG = 2**63 - 1
_ZONES = ["near", "ring"]
_PERIODS = ["before", "after"]


def nearest_social_housing(
    dwelling_sales: DataFrame, programmes: DataFrame
) -> DataFrame:
    """Find each geolocated sale's nearest programme funded in or before the sale year, with no distance limit.

    Searches are deduplicated by coordinates and year. Only the earliest programme at each location can be selected,
    so the others are dropped first.
    """
    sites = (
        located(programmes)
        .groupBy(*_COORDINATE_COLS)
        .agg(F.min(struct("annee", "id_programme")).alias("site"))
        .withColumns({"valid_from": col("site.annee"), "valid_to": lit(_MAX_LONG)})
    )
    sales = checkpoint(
        located(dwelling_sales).select(
            "id_mutation", struct(*_COORDINATE_COLS, "annee").alias("probe")
        )
    )
    probes = (
        sales.select("probe")
        .distinct()
        .select("probe", "probe.*")
        .withColumnRenamed("annee", "time")
    )
    matches = nearest_sites(probes, sites, 1).select(
        "probe", "site.id_programme", "distance_m"
    )
    return join_lookup(sales, matches, ["probe"], "left").drop("probe")


def social_units_nearby(
    dwelling_sales: DataFrame, programmes: DataFrame, *, radius_m: float = 100.0
) -> DataFrame:
    """Count the programmes and their housing units within ``radius_m`` of each geolocated sale.

    Both sides are first reduced to one row per location, so a large housing estate is processed as a single point.
    """
    sites = (
        located(programmes)
        .groupBy(*_COORDINATE_COLS)
        .agg(
            count("*").alias("n_programmes"),
            F.sum("nb_logements_total").alias("n_units"),
        )
    )
    sales = checkpoint(
        located(dwelling_sales).select(
            "id_mutation", "prix_m2", struct(*_COORDINATE_COLS).alias("probe")
        )
    )
    probes = sales.select("probe").distinct().select("probe", "probe.*")
    return join_lookup(
        sales,
        sum_within_radius(probes, sites, radius_m, ["n_programmes", "n_units"]),
        ["probe"],
    ).drop("probe")


def estimate_social_housing_price_effect(
    dwelling_sales: DataFrame,
    programmes: DataFrame,
    *,
    near_m: float = 100.0,
    ring_m: float = 200.0,
) -> DataFrame:
    """Estimate the effect of each social housing site on nearby prices using difference-in-differences.

    A site is a distinct location and funding year; it is reported if the register has sales both before and after that
    year. Sales within ``near_m`` form the ``near`` zone, and those from there to ``ring_m`` form the control ``ring``.
    A zone's ratio is its geometric mean price per square metre after the funding year divided by that before it.
    ``effect_ratio`` divides the near ratio by the ring ratio to cancel out the local trend. Sales are pre-aggregated by
    location and year, so a large housing estate contributes one row per year.
    """
    aggs = count("*").alias("n"), F.sum(ln("prix_m2")).alias("log_price")
    sale_totals = (
        located(dwelling_sales)
        .groupBy(*_COORDINATE_COLS, F.year("sale_date").cast("long").alias("sold"))
        .agg(*aggs)
    )
    sale_totals, bounds = checkpoint_with_metrics(
        sale_totals, first=F.min("sold"), last=F.max("sold")
    )
    sale_totals = sale_totals.withColumn("period", explode(lit(_PERIODS))).selectExpr(
        "*",
        f"if(period = 'before', sold + 1, {-_MAX_LONG}) AS valid_from",
        f"if(period = 'before', {_MAX_LONG}, sold - 1) AS valid_to",
    )

    is_near = col("zone") == "near"
    year = col("annee")
    sites = (
        located(programmes)
        .select("annee", *_COORDINATE_COLS)
        .filter((year > bounds["first"]) & (year < bounds["last"]))
    )
    site_zones = sites.distinct().withColumn("zone", explode(lit(_ZONES)))
    probes = site_zones.withColumn("period", explode(lit(_PERIODS))).select(
        struct("*").alias("probe"),
        *_COORDINATE_COLS,
        "period",
        year.alias("time"),
        when(is_near, -math.inf).otherwise(near_m).alias("beyond_m"),
        when(is_near, near_m).otherwise(ring_m).alias("within_m"),
    )
    band_totals = sum_in_bands(
        probes, sale_totals, ["n", "log_price"], keys=["period"]
    ).select("probe.*", "n", "log_price")

    def pivot_value(zone: str, period: str, value: Column) -> Column:
        return F.max(when((col("zone") == zone) & (col("period") == period), value))

    mean_log_price = try_divide("log_price", "n")
    counts = [
        pivot_value(*group, col("n")).alias("n_{}_{}".format(*group))
        for group in product(_ZONES, _PERIODS)
    ]
    changes = {
        zone: pivot_value(zone, "after", mean_log_price)
        - pivot_value(zone, "before", mean_log_price)
        for zone in _ZONES
    }
    ratios = [exp(change).alias(f"{zone}_ratio") for zone, change in changes.items()]
    effect = expr("near_ratio / ring_ratio")
    return (
        band_totals.groupBy("annee", *_COORDINATE_COLS)
        .agg(*counts, *ratios)
        .withColumn("effect_ratio", effect)
    )


def find_comparable_sales(
    dwelling_sales: DataFrame, *, k: int = 5, max_age_days: int = 365
) -> DataFrame:
    """Find each geolocated sale's exact ``k`` nearest neighbours among same-type sales in the preceding ``max_age_days``.

    There is no distance limit. Results are ranked by distance in whole metres, then most recent date, then ID. Only the
    latest ``k`` sales at a location can be selected on a given day, so a candidate expires once ``k`` newer ones
    supersede it. This limits skew: an estate with a third of all sales has the same candidate cap as any other address.
    """
    partition_cols = ["type_local", *_COORDINATE_COLS]
    sales = located(dwelling_sales).selectExpr(
        *partition_cols, "id_mutation", "unix_date(sale_date) AS time", "prix_m2"
    )
    day_window = Window.partitionBy(*partition_cols, "time").orderBy("id_mutation")
    superseded_on = lag("time", k).over(
        Window.partitionBy(*partition_cols).orderBy(desc("time"), "id_mutation")
    )
    with cached(sales):
        eligible = sales.withColumn("of_day", row_number().over(day_window)).filter(
            col("of_day") <= k
        )
        sites = eligible.select(
            *partition_cols,
            expr("time + 1 AS valid_from"),
            least(col("time") + max_age_days, superseded_on).alias("valid_to"),
            expr("struct(-time AS age, id_mutation, prix_m2) AS site"),
        )
        probes = sales.withColumnRenamed("id_mutation", "probe")
        matches = nearest_sites(
            probes, sites, k, keys=["type_local"], whole_metres=True
        )
    return matches.selectExpr(
        "probe AS id_mutation",
        "place AS comparable_no",
        "site.id_mutation AS comparable_id",
        "bigint(distance_m) AS distance_m",
        "site.prix_m2 AS comparable_prix_m2",
    )
