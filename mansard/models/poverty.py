"""Imputation of the poverty rates suppressed by the statistics office."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    ln,
    pmod,
    sqrt,
    xxhash64,
    zeroifnull,
)

from mansard.cleaning.income import clean_income
from mansard.functions.districts import INSEE_CODE_PREFIX
from mansard.functions.numbers import clip_to_bounds, weighted_sum
from mansard.operators.columns import NumberColumns, parse_numbers
from mansard.operators.filters import filter_prefix
from mansard.operators.least_squares import cross_products_by_fold, solve_ridge
from mansard.workspace import checkpoint

# The published first decile, quartiles and ninth decile of income, and the percentage of households taxed.
_QUANTILE_COLUMNS = ("dec_d121", "dec_q121", "dec_q321", "dec_d921")
_TAXED_SHARE_COLUMN = "dec_pimp21"
_PREDICTORS = NumberColumns(
    decimal_comma=True, fractional=(*_QUANTILE_COLUMNS, _TAXED_SHARE_COLUMN)
)

_TYPICAL_INCOME = 25_000
_N_FOLDS = 16
_RIDGE_PENALTY = 0.01


def impute_poverty_rate(blocks: DataFrame) -> DataFrame:
    """Return the published, estimated and filled poverty rate for each census block in the city.

    The square root of the rate is regressed on the level and shape of the income distribution, using the raw
    ``blocks`` of the whole region. Blocks are hashed into folds and predicted out of fold, so a block's own rate
    never leaks into its estimate and the residuals indicate the error to expect for suppressed rates.
    """
    region_df = parse_numbers(
        clean_income(blocks, prefix="", carry=_PREDICTORS.names), _PREDICTORS
    )
    region_df = checkpoint(
        region_df.withColumn("fold", pmod(xxhash64("code_iris"), _N_FOLDS))
    )
    rate = col("taux_pauvrete")
    terms = _regression_terms()
    target = sqrt(clip_to_bounds(rate, 0, 100))
    fold_products = cross_products_by_fold(
        region_df.filter(rate.isNotNull()), [*terms, target], col("fold"), _N_FOLDS
    )

    train_products = fold_products.sum(axis=0) - fold_products
    coefficients = [
        solve_ridge(products, _RIDGE_PENALTY) if products.any() else None
        for products in train_products
    ]
    models_df = blocks.sparkSession.createDataFrame(
        list(enumerate(coefficients)), "fold long, weights array<double>"
    )
    predicted_sqrt_rate = weighted_sum(
        [col("weights")[i] for i in range(len(terms))], terms
    )
    return (
        filter_prefix(region_df, "code_iris", INSEE_CODE_PREFIX)
        .join(broadcast(models_df), "fold")
        .withColumn("root", predicted_sqrt_rate)
        .select(
            "code_iris",
            rate,
            F.round(clip_to_bounds(col("root"), 0, 10) ** 2, 3).alias("estimated_rate"),
        )
        .withColumns(
            {
                "filled_rate": coalesce(rate, "estimated_rate"),
                "is_imputed": rate.isNull(),
            }
        )
    )


def _regression_terms() -> list[Column]:
    """Build the regression terms. Missing predictors are zero-filled and flagged by an indicator term."""
    income_level = zeroifnull(
        clip_to_bounds(ln(col("revenu_median") / _TYPICAL_INCOME), -2, 2)
    )
    log_ratios = [
        clip_to_bounds(ln(name) - ln("revenu_median"), -3, 3)
        for name in _QUANTILE_COLUMNS
    ]
    terms = [lit(1), income_level, income_level**2]
    for predictor in (
        *log_ratios,
        clip_to_bounds(col(_TAXED_SHARE_COLUMN) / 100, 0, 1),
    ):
        zero_filled = zeroifnull(predictor)
        terms += [
            zero_filled,
            zero_filled * income_level,
            predictor.isNull().cast("int"),
        ]
    return terms
