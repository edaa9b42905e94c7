"""Survival analysis of dwelling holding periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, floor, lit, product

from mansard.functions.dates import years_between
from mansard.operators.filters import drop_missing
from mansard.operators.running import with_previous
from mansard.register.transactions import DWELLING_KEY
from mansard.workspace import checkpoint_with_metrics


def resale_survival(dwelling_sales: DataFrame) -> DataFrame:
    """Compute each district's Kaplan-Meier curve: the ``share_still_held`` by the buyer after each whole quarter.

    Averaging over resales alone badly underestimates the holding period, because most purchases have not been resold
    by the last sale date in the data. Those purchases are right-censored at that date. Only quarters with at least one
    resale or censored holding have a row.
    """
    valid_sales = drop_missing(dwelling_sales, DWELLING_KEY).select(
        *DWELLING_KEY, "id_mutation", "district", "sale_date"
    )
    purchases, metrics = checkpoint_with_metrics(
        valid_sales, last_day=F.max("sale_date")
    )
    censor_date = lit(metrics["last_day"]).cast("date")
    purchases_with_age = purchases.withColumn(
        "days_ago", datediff(censor_date, "sale_date")
    )
    holdings = with_previous(
        purchases_with_age,
        DWELLING_KEY,
        ["days_ago", "id_mutation"],
        {"resold_on": "sale_date"},
    )

    quarters_held = floor(
        4 * years_between(col("sale_date"), coalesce("resold_on", censor_date))
    )
    event_counts = holdings.groupBy(
        "district", quarters_held.alias("quarters_held")
    ).agg(count("*").alias("n_ended"), count("resold_on").alias("n_resold"))
    cumulative_window = Window.partitionBy("district").orderBy("quarters_held")
    at_risk_window = cumulative_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return event_counts.withColumn(
        "n_at_risk", F.sum("n_ended").over(at_risk_window)
    ).select(
        "district",
        "quarters_held",
        "n_at_risk",
        "n_resold",
        product(1 - col("n_resold") / col("n_at_risk"))
        .over(cumulative_window)
        .alias("share_still_held"),
    )
