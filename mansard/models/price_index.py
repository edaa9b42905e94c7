"""Repeat-sales price index, which controls for changes in the mix of dwellings sold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, ln, trunc


def repeat_sales_index(resales: DataFrame) -> DataFrame:
    """Fit a quarterly price index to resale price ratios, with the first quarter as base 100.

    Least squares needs only the resale count and the sum of log price ratios for each pair of quarters.
    Dates span at most 1,200 quarters, which bounds the system solved on the driver regardless of input size.
    The index is null for quarters that are not connected to the first by a chain of resales.
    """
    pair_keys = trunc("previous_date", "quarter").alias("bought"), trunc(
        "sale_date", "quarter"
    ).alias("sold")
    pairs_df = resales.groupBy(*pair_keys).agg(
        count("*").alias("n"), F.sum(ln("price_ratio")).alias("gain")
    )
    bought, sold, n, log_return = (
        column.to_numpy()
        for column in pairs_df.where("bought != sold").toArrow().columns
    )

    quarters = np.union1d(bought, sold)
    pair_indices = np.searchsorted(quarters, bought), np.searchsorted(quarters, sold)
    counts, log_returns = np.zeros((2, len(quarters), len(quarters)))
    counts[pair_indices], log_returns[pair_indices] = n, log_return
    counts += counts.T

    index_columns = {
        "quarter_start": pa.array(quarters, pa.date32()),
        "n_pairs": counts.sum(axis=1).astype(np.int64),
        "price_index": pa.array(
            100 * np.exp(_solve_log_levels(counts, log_returns)), from_pandas=True
        ),
    }
    return resales.sparkSession.createDataFrame(pa.table(index_columns))


def _solve_log_levels(counts: np.ndarray, log_returns: np.ndarray) -> np.ndarray:
    """Solve the normal equations for each quarter's log price level; NaN if it is not connected to the first."""
    connected = np.arange(len(counts)) == 0
    while (reachable := connected | (counts @ connected > 0)).sum() > connected.sum():
        connected = reachable
    free = np.flatnonzero(connected)[1:]
    laplacian = np.diag(counts.sum(axis=1)) - counts
    levels = np.where(connected, 0.0, np.nan)
    levels[free] = np.linalg.solve(
        laplacian[np.ix_(free, free)],
        (log_returns.sum(axis=0) - log_returns.sum(axis=1))[free],
    )
    return levels
