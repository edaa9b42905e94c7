"""Population, income, housing affordability and social housing indicators by district.

Broadcast tables have one row for each of the 20 districts, and windows run over one row per district and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from mansard.cleaning.social_housing import FUNDING_CLASSES
from mansard.functions.geometry import shape_area_km2
from mansard.indicators.prices import DISTRICT_YEAR_KEY
from mansard.operators.columns import union_by_name
from mansard.operators.filters import filter_positive
from mansard.operators.quantiles import exact_median, quantile_of_ranked
from mansard.operators.running import running_totals
from mansard.operators.scoping import (
    filter_postal_districts,
    filter_statistical_districts,
)


def yearly_population(population: DataFrame) -> DataFrame:
    """Deduplicate population to one row per district and year, keeping the maximum when rows conflict."""
    return (
        filter_statistical_districts(population)
        .groupBy(*DISTRICT_YEAR_KEY)
        .agg(F.max("population").alias("population"))
    )


def with_population_as_of(
    district_years: DataFrame, population: DataFrame
) -> DataFrame:
    """As-of join the latest ``population`` and its ``population_year`` onto a table with one row per district and year."""
    censuses = yearly_population(population).selectExpr(
        *DISTRICT_YEAR_KEY, "struct(annee AS population_year, population) AS _census"
    )
    latest_census = F.max("_census").over(
        Window.partitionBy("district").orderBy("annee")
    )
    combined_df = union_by_name([district_years, censuses]).withColumn(
        "_latest", latest_census
    )
    return combined_df.filter("_census IS NULL").select(
        *district_years.columns, "_latest.*"
    )


def district_income(income: DataFrame) -> DataFrame:
    """Compute ``district_income`` as the unweighted median of each district's census block median incomes."""
    return exact_median(
        filter_statistical_districts(income),
        ["district"],
        "revenu_median",
        "district_income",
    ).drop("n")


def population_density(population: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute each district's yearly population, year-over-year growth and residents per square kilometre."""
    areas = shapes.select("district", shape_area_km2(col("shape")).alias("area_km2"))
    prev_year_window = (
        "PARTITION BY district ORDER BY annee RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        yearly_population(population)
        .join(broadcast(areas), "district", "left")
        .selectExpr(
            *DISTRICT_YEAR_KEY,
            "population",
            f"population - max(population) OVER ({prev_year_window}) AS growth",
            "area_km2",
            "try_divide(population, area_km2) AS density",
        )
    )


def social_housing_stock(programmes: DataFrame, population: DataFrame) -> DataFrame:
    """Count funded units by district and year: per funding class, as a running total and per 1,000 residents."""
    funded_units = (
        filter_postal_districts(programmes)
        .groupBy(*DISTRICT_YEAR_KEY)
        .agg(
            count("*").alias("n_programmes"),
            F.sum("nb_logements_total").alias("n_units"),
            *(
                expr(f"coalesce(sum(nb_logements_{name}), 0) AS n_{name}")
                for name in FUNDING_CLASSES
            ),
        )
    )
    housing_stock = funded_units.selectExpr(
        "*",
        "sum(n_units) OVER (PARTITION BY district ORDER BY annee) AS cumulative_units",
    )
    return with_population_as_of(housing_stock, population).selectExpr(
        "*",
        "if(population > 0, 1000D * cumulative_units / population, NULL) AS units_per_1000",
    )


def housing_affordability(dwelling_sales: DataFrame, income: DataFrame) -> DataFrame:
    """Compute the median price-to-income ratio and the floor area one year of income buys, by district and year."""
    unpivoted_prices = dwelling_sales.selectExpr(
        *DISTRICT_YEAR_KEY,
        "stack(2, false, valeur_fonciere, true, prix_m2) AS (per_m2, amount)",
    )
    medians = exact_median(
        unpivoted_prices,
        [*DISTRICT_YEAR_KEY, "per_m2"],
        "amount",
        "median",
        count="n_sales",
    )
    prices = medians.groupBy(*DISTRICT_YEAR_KEY, "n_sales").agg(
        expr("max(median) FILTER (WHERE NOT per_m2) AS dwelling_price"),
        expr("max(median) FILTER (WHERE per_m2) AS m2_price"),
    )
    incomes = district_income(filter_positive(income, ["revenu_median"]))
    return prices.join(broadcast(incomes), "district", "left").selectExpr(
        *DISTRICT_YEAR_KEY,
        "n_sales",
        "district_income",
        "dwelling_price / district_income AS years_of_income",
        "district_income / m2_price AS m2_per_income",
    )


def income_inequality(income: DataFrame) -> DataFrame:
    """Compute the median, P90/P10 ratio and Gini coefficient of census block incomes by district.

    A null district marks the citywide row. The pairwise Gini sum is derived from ranks: each income is added
    once for every lower income and subtracted once for every higher income.
    """
    income_counts = (
        filter_statistical_districts(filter_positive(income, ["revenu_median"]))
        .withColumn("district", expr("explode(array(district, NULL))"))
        .groupBy("district", col("revenu_median").alias("income"))
        .agg(
            count("*").alias("n"),
            F.sum("taux_pauvrete").alias("rates"),
            count("taux_pauvrete").alias("n_rates"),
        )
    )
    p10, median, p90 = (
        quantile_of_ranked("income", "n_through", "n_total", p) for p in (0.1, 0.5, 0.9)
    )
    return (
        running_totals(income_counts, ["district"], ["income"], ["n"])
        .groupBy("district")
        .agg(
            F.sum("n").alias("n_blocks"),
            median.alias("median_income"),
            (p90 / p10).alias("decile_ratio"),
            expr(
                "sum(income * n * ((n_through - n) - (n_total - n_through))) / sum(income * n) / sum(n) AS gini"
            ),
            expr("try_divide(sum(rates), sum(n_rates)) AS mean_poverty_rate"),
        )
    )
