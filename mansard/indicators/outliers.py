"""Price outlier bounds per district and year, as an alternative to the fixed thresholds used in cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mansard.indicators.prices import DISTRICT_YEAR_KEY
from mansard.operators.scoping import filter_postal_districts
from mansard.operators.trimming import trim_log_outliers


def clip_price_outliers(sales: DataFrame, *, deviations: float = 3.0) -> DataFrame:
    """Sigma-clip log prices per district and year until all are within ``deviations`` standard deviations.

    A price can be typical in one district and an outlier in another, which fixed thresholds cannot detect.
    """
    clipped_stats = trim_log_outliers(
        filter_postal_districts(sales), DISTRICT_YEAR_KEY, "prix_m2", deviations
    )
    return clipped_stats.withColumnsRenamed(
        {
            "n_values": "n_sales",
            "lowest": "low_prix_m2",
            "highest": "high_prix_m2",
            "mean": "mean_prix_m2",
        }
    )
