"""Price/mix decomposition of the year-over-year change in each district's mean price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    struct,
    when,
    zeroifnull,
)

from mansard.indicators.prices import DISTRICT_YEAR_KEY
from mansard.indicators.rents import room_class
from mansard.operators.scoping import filter_postal_districts


def price_change_breakdown(sales: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in each district's mean price into ``price_effect`` and ``mix_effect``.

    Sales are segmented by dwelling type and room class. The price effect is the price change within segments, and the
    mix effect comes from changes in each segment's share of sales. Both use two-year average weights, so they sum
    exactly to the total change. A segment with sales in only one of the two years counts towards the mix effect.
    """
    rooms = col("nombre_pieces_principales")
    segment_stats = (
        filter_postal_districts(sales)
        .groupBy(
            *DISTRICT_YEAR_KEY,
            "type_local",
            when(rooms >= 1, room_class(rooms)).alias("rooms"),
        )
        .agg(struct(count("*").alias("n"), avg("prix_m2").alias("price")).alias("sold"))
    )
    year_pairs = (
        segment_stats.selectExpr(
            "*",
            "stack(2, annee, sold, NULL, annee + 1, NULL, sold) AS (later_year, now, before)",
        )
        .groupBy("district", col("later_year").alias("annee"), "type_local", "rooms")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    district_year_window = Window.partitionBy(*DISTRICT_YEAR_KEY)
    segment_shares = year_pairs.select(
        *DISTRICT_YEAR_KEY,
        (zeroifnull("now.n") / F.sum("now.n").over(district_year_window)).alias(
            "share"
        ),
        (zeroifnull("before.n") / F.sum("before.n").over(district_year_window)).alias(
            "old_share"
        ),
        coalesce("now.price", "before.price").alias("price"),
        coalesce("before.price", "now.price").alias("old_price"),
    )
    return (
        segment_shares.filter("share IS NOT NULL AND old_share IS NOT NULL")
        .groupBy(*DISTRICT_YEAR_KEY)
        .agg(
            expr("sum(old_share * old_price) AS previous_prix_m2"),
            expr("sum(share * price) AS mean_prix_m2"),
            expr("sum((share + old_share) / 2 * (price - old_price)) AS price_effect"),
            expr("sum((price + old_price) / 2 * (share - old_share)) AS mix_effect"),
        )
    )
