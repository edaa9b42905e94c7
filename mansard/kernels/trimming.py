"""Iterative outlier trimming (sigma clipping) on the histogram of a single group."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

TRIM_RESULT_SCHEMA = """
    n_values long, n_kept long, n_rounds long, lowest double, highest double, mean double,
    undecided array<struct<low: double, high: double>>
"""

_INTERVALS_TYPE = pa.list_(pa.struct([("low", pa.float64()), ("high", pa.float64())]))
# Prevents rounding error from removing a value that lies exactly on a bound.
_ROUNDING_TOLERANCE = 1e-12


def trim_histogram(buckets: pa.Table, keys: Sequence[str], n_sigmas: float) -> pa.Table:
    """Trim outliers in log space and return one row with the group's ``keys`` and the ``TRIM_RESULT_SCHEMA`` fields.

    Each bucket is kept or removed as a whole, based on its mean. The result is exact unless a bound falls between
    a bucket's ``low`` and ``high`` values. Such buckets are listed in ``undecided``.
    """
    buckets = buckets.sort_by("low")
    counts, totals, low, high = (
        buckets[name].to_numpy() for name in ("n", "total", "low", "high")
    )
    log_low, log_high = np.log(low), np.log(high)
    means = buckets["log_mean"].to_numpy().clip(log_low, log_high)
    variances = buckets["log_variance"].to_numpy()

    inliers = np.ones(len(counts), dtype=bool)
    undecided = np.zeros(len(counts), dtype=bool)
    n_rounds = 0
    while True:
        mean = np.average(means[inliers], weights=counts[inliers])
        variance = np.average(
            variances[inliers] + (means[inliers] - mean) ** 2, weights=counts[inliers]
        )
        max_deviation = n_sigmas * np.sqrt(variance) + _ROUNDING_TOLERANCE
        bounds = [mean - max_deviation, mean + max_deviation]
        undecided |= inliers & (
            np.searchsorted(bounds, log_low) != np.searchsorted(bounds, log_high)
        )
        outliers = inliers & (np.searchsorted(bounds, means) != 1)
        if not outliers.any():
            break
        inliers &= ~outliers
        n_rounds += 1

    result = {
        "n_values": [counts.sum()],
        "n_kept": [counts[inliers].sum()],
        "n_rounds": [n_rounds],
        "lowest": [low[inliers].min()],
        "highest": [high[inliers].max()],
        "mean": [totals[inliers].sum() / counts[inliers].sum()],
        "undecided": pa.array(
            [list(zip(low[undecided], high[undecided], strict=True))], _INTERVALS_TYPE
        ),
    }
    return pa.table({**{key: buckets[key][:1] for key in keys}, **result})
