"""Aggregate prices on a regular grid for heat maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from mansard.operators.components import label_components
from mansard.operators.quantiles import exact_median
from mansard.operators.scoping import located

# Cells are about 285 by 220 metres at the city's latitude. Powers of two keep cell boundaries exact in floating point.
CELLS_PER_DEGREE_EAST = 256
CELLS_PER_DEGREE_NORTH = 512

_CELL_KEY = ("cell_x", "cell_y")
_IDS_PER_COLUMN = 360 * CELLS_PER_DEGREE_NORTH


def price_grid(sales: DataFrame) -> DataFrame:
    """Compute the sale count and the mean and exact median price for each non-empty grid cell."""
    cells = exact_median(
        _assign_grid_cells(sales),
        _CELL_KEY,
        "prix_m2",
        "median_prix_m2",
        count="n_sales",
        sums={"total": "prix_m2"},
    )
    return cells.selectExpr(
        *_CELL_KEY, "n_sales", "total / n_sales AS mean_prix_m2", "median_prix_m2"
    )


def find_price_hotspots(sales: DataFrame) -> DataFrame:
    """Find cells whose median price exceeds the overall median, and cluster those that share an edge into zones.

    Each zone is a connected component, identified by its cell with the lowest ID.
    """

    def add_overall_group(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in _CELL_KEY]
        return df.selectExpr(
            "stack(2, cell_x, cell_y, NULL, NULL) AS (cell_x, cell_y)", *value_cols
        )

    medians = exact_median(
        _assign_grid_cells(sales),
        _CELL_KEY,
        "prix_m2",
        "median",
        count="n_sales",
        regroup=add_overall_group,
    )
    overall_median = medians.filter("cell_x IS NULL").select("median").scalar()
    hotspots = medians.filter(col("median") > overall_median).withColumn(
        "cell", expr(f"cell_x * {_IDS_PER_COLUMN} + cell_y")
    )
    edges = hotspots.selectExpr(
        "cell AS origin", f"explode(array(cell + 1, cell + {_IDS_PER_COLUMN})) AS cell"
    )
    zone_aggs = [
        min_by("cell_x", "cell").alias("zone_x"),
        min_by("cell_y", "cell").alias("zone_y"),
        count("*").alias("zone_cells"),
        F.sum("n_sales").alias("zone_sales"),
    ]
    labelled = label_components(
        hotspots, "cell", edges.join(hotspots, "cell", "left_semi"), zone_aggs
    )
    return labelled.select(*_CELL_KEY, "zone_x", "zone_y", "zone_cells", "zone_sales")


def _assign_grid_cells(sales: DataFrame) -> DataFrame:
    return located(sales).selectExpr(
        f"floor(longitude * {CELLS_PER_DEGREE_EAST}) AS cell_x",
        f"floor(latitude * {CELLS_PER_DEGREE_NORTH}) AS cell_y",
        "prix_m2",
    )
