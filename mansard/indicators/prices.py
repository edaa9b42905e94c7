"""Exact price statistics. ``sales`` holds cleaned sale records; ``dwelling_sales`` holds single-dwelling transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, sequence

from mansard.cleaning.sales import HOUSE
from mansard.functions.text import street_name
from mansard.operators.columns import with_columns_evaluated_once
from mansard.operators.joins import join_lookup
from mansard.operators.quantiles import exact_median, exact_quantiles
from mansard.operators.running import running_totals
from mansard.operators.scoping import filter_valid_sale_dates, filter_postal_districts
from mansard.workspace import checkpoint

DISTRICT_YEAR_KEY = ("district", "annee")

_QUARTILES = {"q1_prix_m2": 0.25, "median_prix_m2": 0.5, "q3_prix_m2": 0.75}
_CUBE_DIMENSIONS = ("district", "annee", "type_local")
_ROOM_CLASS_CONDITIONS = {
    "rooms_1": "nombre_pieces_principales = 1",
    "rooms_2": "nombre_pieces_principales = 2",
    "rooms_3": "nombre_pieces_principales = 3",
    "rooms_4": "nombre_pieces_principales = 4",
    "rooms_5_plus": "nombre_pieces_principales >= 5",
    "rooms_unknown": "coalesce(nombre_pieces_principales, 0) < 1",
}


def district_price_by_year(sales: DataFrame) -> DataFrame:
    """Compute the sales count, mean, quartiles, year-over-year median ratio and price rank by district and year."""
    yearly_stats = exact_quantiles(
        filter_postal_districts(sales),
        DISTRICT_YEAR_KEY,
        "prix_m2",
        _QUARTILES,
        count="n_sales",
        sums={"total": "prix_m2"},
    )
    prev_year_window = (
        "PARTITION BY district ORDER BY annee RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return yearly_stats.selectExpr(
        *DISTRICT_YEAR_KEY,
        "n_sales",
        "total / n_sales AS mean_prix_m2",
        *_QUARTILES,
        f"median_prix_m2 / max(median_prix_m2) OVER ({prev_year_window}) AS yearly_ratio",
        "bigint(rank() OVER (PARTITION BY annee ORDER BY median_prix_m2 DESC)) AS price_rank",
    )


def rolling_price_trend(sales: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per district with monthly and trailing 12-month median prices."""

    def explode_windows(df: DataFrame) -> DataFrame:
        """Emit each row once for its own month and once for every 12-month window that contains it."""
        window_offsets = ", ".join(
            ["struct(false, 0)", *(f"struct(true, {offset})" for offset in range(12))]
        )
        exploded_df = df.drop("is_year").selectExpr(
            "*", f"inline(array({window_offsets})) AS (is_year, ahead)"
        )
        return exploded_df.withColumn("month_no", expr("month_no + ahead"))

    monthly_sales = filter_valid_sale_dates(filter_postal_districts(sales)).selectExpr(
        "district",
        "year(sale_date) * 12 + month(sale_date) - 1 AS month_no",
        "false AS is_year",
        "prix_m2",
    )
    medians = exact_median(
        monthly_sales,
        ["district", "month_no", "is_year"],
        "prix_m2",
        "median",
        regroup=explode_windows,
    )
    month_spine = (
        medians.filter("NOT is_year")
        .groupBy("district")
        .agg(sequence(F.min("month_no"), F.max("month_no")).alias("months"))
        .selectExpr("district", "explode(months) AS month_no")
    )
    return (
        month_spine.join(medians, ["district", "month_no"], "left")
        .groupBy(
            "district",
            expr("make_date(int(month_no DIV 12), month_no % 12 + 1, 1) AS sale_month"),
        )
        .agg(
            expr("coalesce(max(n) FILTER (WHERE NOT is_year), 0) AS n_sales"),
            expr("max(median) FILTER (WHERE NOT is_year) AS median_prix_m2"),
            expr("coalesce(max(n) FILTER (WHERE is_year), 0) AS n_sales_12m"),
            expr("max(median) FILTER (WHERE is_year) AS median_12m"),
        )
    )


def sales_cube(dwelling_sales: DataFrame) -> DataFrame:
    """Aggregate volume and prices over a cube of district, year and dwelling type. Null marks a subtotal."""

    def explode_grouping_sets(df: DataFrame) -> DataFrame:
        for dimension in _CUBE_DIMENSIONS:
            df = df.withColumn(dimension, expr(f"explode(array({dimension}, NULL))"))
        return df

    sum_cols = {"total_value": "valeur_fonciere", "total_area": "surface_reelle_bati"}
    cube_df = exact_median(
        dwelling_sales,
        _CUBE_DIMENSIONS,
        "prix_m2",
        "median_prix_m2",
        count="n_sales",
        sums=sum_cols,
        regroup=explode_grouping_sets,
    )
    return cube_df.selectExpr(
        *_CUBE_DIMENSIONS,
        "n_sales",
        *sum_cols,
        "total_value / total_area AS weighted_prix_m2",
        "median_prix_m2",
    )


def dwelling_mix(sales: DataFrame) -> DataFrame:
    """Compute sales counts per room class, the share of houses and the median area by district and year."""
    conditions = {**_ROOM_CLASS_CONDITIONS, "n_houses": f"type_local = '{HOUSE}'"}
    count_exprs = {
        name: f"if({condition}, 1, 0)" for name, condition in conditions.items()
    }
    mix_df = exact_median(
        filter_postal_districts(sales),
        DISTRICT_YEAR_KEY,
        "surface_reelle_bati",
        "median_area",
        count="n_sales",
        sums=count_exprs,
    )
    return mix_df.selectExpr(
        *DISTRICT_YEAR_KEY,
        "n_sales",
        *_ROOM_CLASS_CONDITIONS,
        "n_houses / n_sales AS house_share",
        "median_area",
    )


def top_streets(sales: DataFrame, *, top: int = 5, min_sales: int = 10) -> DataFrame:
    """Return each district's ``top`` streets by median price, among those with at least ``min_sales`` sales."""
    street_sales = with_columns_evaluated_once(
        filter_postal_districts(sales), street=street_name(col("adresse_nom_voie"))
    ).filter("street != ''")
    street_medians = exact_median(
        street_sales,
        ["district", "street"],
        "prix_m2",
        "median_prix_m2",
        count="n_sales",
    )
    street_rank = row_number().over(
        Window.partitionBy("district").orderBy(desc("median_prix_m2"), "street")
    )
    return (
        street_medians.filter(col("n_sales") >= min_sales)
        .withColumn("position", street_rank)
        .filter(col("position") <= top)
        .selectExpr(
            "district",
            "bigint(position) AS street_rank",
            "street",
            "n_sales",
            "median_prix_m2",
        )
    )


def sale_price_percentile(dwelling_sales: DataFrame) -> DataFrame:
    """Compute each sale's exact citywide price rank and percentile, and its percentile within its district and year."""
    join_keys = [*DISTRICT_YEAR_KEY, "prix_m2"]
    sales = checkpoint(dwelling_sales.select("id_mutation", *join_keys))
    district_percentiles = running_totals(
        sales.groupBy(*join_keys).agg(count("*").alias("n")),
        DISTRICT_YEAR_KEY,
        ["prix_m2"],
        ["n"],
    ).selectExpr(*join_keys, "n_through / n_total AS district_percentile")
    city_percentiles = running_totals(
        sales.groupBy("prix_m2").agg(count("*").alias("n")), [], ["prix_m2"], ["n"]
    ).selectExpr(
        "prix_m2",
        "n_total - n_through + 1 AS city_rank",
        "n_through / n_total AS city_percentile",
    )
    return join_lookup(
        sales, district_percentiles.join(city_percentiles, "prix_m2"), join_keys
    ).select(
        "id_mutation", *join_keys, "city_rank", "city_percentile", "district_percentile"
    )
