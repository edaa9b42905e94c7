"""Join all six datasets into a single table keyed by district and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, explode, greatest, lit

from mansard.functions.districts import DISTRICT_CODES
from mansard.indicators.prices import DISTRICT_YEAR_KEY
from mansard.indicators.residents import district_income, with_population_as_of
from mansard.operators.quantiles import exact_median
from mansard.operators.scoping import (
    filter_postal_districts,
    filter_statistical_districts,
)


def district_indicators(
    *,
    sales: DataFrame,
    rents: DataFrame,
    programmes: DataFrame,
    population: DataFrame,
    income: DataFrame,
    shapes: DataFrame,
    first_year: int = 2021,
    last_year: int = 2024,
) -> DataFrame:
    """Return one row of indicators per district and year, including combinations with no data.

    Each dataset is aggregated to at most one row per district and year before joining, which prevents join
    fan-out and keeps every broadcast table as small as the result.
    """
    in_year_range = col("annee").between(first_year, last_year)
    median_prices = exact_median(
        filter_postal_districts(sales.filter(in_year_range)),
        DISTRICT_YEAR_KEY,
        "prix_m2",
        "median_prix_m2",
        count="n_sales",
    )
    mean_rents = (
        filter_statistical_districts(rents.filter(in_year_range), "code_quartier")
        .groupBy(*DISTRICT_YEAR_KEY)
        .agg(avg("loyer_reference_m2").alias("mean_rent"))
    )
    funded_units = (
        filter_postal_districts(programmes.filter(col("annee") <= last_year))
        .groupBy("district", greatest("annee", lit(first_year)).alias("annee"))
        .agg(F.sum("nb_logements_total").alias("new_units"))
    )

    years = sales.sparkSession.range(first_year, last_year + 1, numPartitions=1).toDF(
        "annee"
    )
    indicators = with_population_as_of(
        years.withColumn("district", explode(lit(list(DISTRICT_CODES)))), population
    )
    for yearly_df in (median_prices, mean_rents, funded_units):
        indicators = indicators.join(
            broadcast(yearly_df), list(DISTRICT_YEAR_KEY), "left"
        )
    for dimension_df in (
        shapes.select("district", "district_name"),
        district_income(income),
    ):
        indicators = indicators.join(broadcast(dimension_df), "district", "left")
    return indicators.fillna(0, ["n_sales", "new_units"]).select(
        *DISTRICT_YEAR_KEY,
        "district_name",
        "n_sales",
        "median_prix_m2",
        "mean_rent",
        F.sum("new_units")
        .over(Window.partitionBy("district").orderBy("annee"))
        .alias("social_units"),
        "population",
        "district_income",
    )
