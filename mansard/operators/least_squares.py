"""Deterministic linear least squares from cross products, computed for all folds in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mansard.kernels.products import sum_products


def cross_products(df: DataFrame, terms: Sequence[Column]) -> np.ndarray:
    """Compute the cross-product (Gram) matrix of ``terms``, which must be non-null and roughly unit scale.

    The result does not depend on row order or partitioning.
    """
    return cross_products_by_fold(df, terms, lit(0), 1)[0]


def cross_products_by_fold(
    df: DataFrame, terms: Sequence[Column], fold: Column, n_folds: int
) -> np.ndarray:
    """Compute :func:`cross_products` for each 0-based ``fold``. Only the matrix entries are collected to the driver."""
    term_cols = [term.cast("double").alias(f"term_{i}") for i, term in enumerate(terms)]
    partial_sums = df.select(fold.cast("long").alias("fold"), *term_cols).mapInArrow(
        sum_products, "cell long, total double"
    )
    products = np.zeros((n_folds, len(terms), len(terms)))
    for flat_index, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        products.flat[flat_index] = total
    return products


def solve_ridge(products: np.ndarray, penalty: float) -> list[float]:
    """Return ridge coefficients for the last term regressed on the others. The intercept (first term) is unpenalised."""
    penalty_matrix = np.diag([0.0] + [penalty] * (len(products) - 2))
    return np.linalg.lstsq(
        products[:-1, :-1] + penalty_matrix, products[:-1, -1], rcond=None
    )[0].tolist()
