"""Low-cost approximate aggregates and sampling for dashboards and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from mansard.indicators.prices import DISTRICT_YEAR_KEY
from mansard.operators.columns import null_missing_words
from mansard.operators.sampling import stratified_sample
from mansard.operators.scoping import filter_postal_districts, filter_yearly_files
from mansard.workspace import checkpoint_with_metrics


def approx_price_quantiles(sales: DataFrame, *, rank_error: float = 0.002) -> DataFrame:
    """Estimate the p10, p50 and p90 prices by district and year, including subtotals, in a single pass."""
    quantiles = percentile_approx("prix_m2", [0.1, 0.5, 0.9], round(1 / rank_error))
    cube_df = (
        filter_postal_districts(sales)
        .cube(*DISTRICT_YEAR_KEY)
        .agg(count("*").alias("n_sales"), quantiles.alias("q"))
    )
    return cube_df.selectExpr(
        *DISTRICT_YEAR_KEY, "n_sales", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
    )


def approx_distinct_parcels(
    raw_sales: DataFrame, *, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct transaction and parcel counts by district and year, including subtotals.

    Subtotals merge the per-group HyperLogLog sketches, so the input is scanned only once. The default
    precision has a standard error of about 0.6%.
    """
    sketches = (
        filter_postal_districts(filter_yearly_files(null_missing_words(raw_sales)))
        .groupBy(*DISTRICT_YEAR_KEY)
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("id_mutation", precision_bits).alias("mutations"),
            hll_sketch_agg("id_parcelle", precision_bits).alias("parcels"),
        )
    )
    return sketches.cube(*DISTRICT_YEAR_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("mutations")).alias("approx_mutations"),
        hll_sketch_estimate(hll_union_agg("parcels")).alias("approx_parcels"),
    )


def approx_frequent_streets(
    raw_sales: DataFrame, *, share: float = 0.0045
) -> DataFrame:
    """Return the street names that appear in at least ``share`` of the rows with a non-null street.

    The counts are exact. Map-side aggregation shuffles one row per street and task, which costs no more
    than a heavy-hitter sketch plus its verification pass.
    """
    streets = null_missing_words(
        raw_sales.selectExpr("adresse_nom_voie AS street")
    ).filter("street IS NOT NULL")
    counts = streets.groupBy("street").agg(count("*").alias("approx_lines"))
    counts, metrics = checkpoint_with_metrics(counts, total=F.sum("approx_lines"))
    counts = counts.withColumn("n_total", lit(metrics["total"]).cast("long"))
    return counts.filter(col("approx_lines") >= col("n_total") * share)


def stratified_sales_sample(
    dwelling_sales: DataFrame, *, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample stratified by district and year, with weights that sum to the sales count."""
    sales = dwelling_sales.select(
        "id_mutation", *DISTRICT_YEAR_KEY, "sale_date", "prix_m2"
    )
    return stratified_sample(sales, DISTRICT_YEAR_KEY, "id_mutation", one_in, seed)
