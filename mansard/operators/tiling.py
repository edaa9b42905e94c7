"""Spatial partitioning of sites into balanced tiles, and routing of probes (query points) to candidate tiles.

Sites are range-partitioned into stripes by longitude and then into tiles by latitude, so tiles have equal row counts
regardless of spatial skew. For ``n`` sites, a tile holds about ``4 * sqrt(n)`` rows. The tile count is capped at
``MAX_TILES``, which bounds the size of the broadcast index; a trillion sites yield 500 stripes of 500 tiles.
Both levels are sorted, so a probe finds its candidate stripes, and then their tiles, by binary search.

Sites and probes both have a ``_group`` join key, a ``longitude`` and a ``latitude``. A probe also has a unique
``probe`` ID and a ``time``, and only matches sites where ``time`` is between ``valid_from`` and ``valid_to``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    lead,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from mansard.functions.geometry import (
    longitude_delta_to_bbox,
    min_distance_to_bbox_m,
    radius_to_degrees,
)
from mansard.workspace import checkpoint, checkpoint_with_metrics

MIN_TILE_ROWS = 16_000
TILE_ROWS_PER_ROOT = 4
MAX_TILES = 250_000

_STRIPE_KEY = ["_group", "_stripe"]
_TILE_KEY = [*_STRIPE_KEY, "_tile"]
_ROUNDING_TOLERANCE_M = 1e-3


@dataclass(frozen=True)
class Tiling:
    """Sites with their tile assignments, and the spatial indexes used to route probes to tiles.

    ``stripes`` has one row per group and ``tiles`` has one row per stripe, each with a sorted ``_entries`` array.
    """

    sites: DataFrame
    stripes: DataFrame
    tiles: DataFrame
    tile_rows: int
    n_tiles: int

    @classmethod
    def of(cls, sites: DataFrame) -> Tiling:
        sites, metrics = checkpoint_with_metrics(
            sites.withColumns({"_stripe": lit(0), "_tile": lit(0)})
        )
        n_sites = metrics["rows"]
        tile_rows = max(
            MIN_TILE_ROWS,
            TILE_ROWS_PER_ROOT * math.isqrt(n_sites),
            math.ceil(n_sites / MAX_TILES),
        )
        n_tiles = math.ceil(n_sites / tile_rows)
        if n_tiles > 1:
            sites = checkpoint(
                sites.repartitionByRange(
                    math.isqrt(n_tiles), "_group", "longitude", "latitude"
                )
                .withColumn("_stripe", spark_partition_id())
                .repartitionByRange(
                    n_tiles, "_group", "_stripe", "latitude", "longitude"
                )
                .withColumn("_tile", spark_partition_id())
            )
        tile_index = checkpoint(_build_tile_index(sites))
        stripes = tile_index.filter("_stripes IS NOT NULL").selectExpr(
            "_group", "_stripes AS _entries"
        )
        return cls(
            sites,
            stripes,
            tile_index.selectExpr(*_STRIPE_KEY, "_tiles AS _entries"),
            tile_rows,
            n_tiles,
        )

    def home_visits(self, probes: DataFrame) -> DataFrame:
        """Assign each probe to the tile containing it, adding ``_room``, the margin in degrees to the tile's bounds."""
        lon_margin = (
            "least(longitude - greatest(_from_x, -180), least(_to_x, 180) - longitude)"
        )
        margin = expr(
            f"struct({lon_margin} AS east, least(latitude - _from_y, _to_y - latitude) AS north) AS _room"
        )
        probe_stripes = self._route(
            probes, self.stripes, "_to_x <= longitude", "_from_x <= longitude"
        )
        probe_tiles = self._route(
            probe_stripes, self.tiles, "_to_y <= latitude", "_from_y <= latitude"
        )
        return probe_tiles.select(*probes.columns, "_stripe", "_tile", margin)

    def visits_within(self, probes: DataFrame, radius_m: Column) -> DataFrame:
        """Pair probes with each tile that may hold a valid site within ``radius_m``; ``_gap`` is the tile distance."""
        longitude = col("longitude")
        latitude = col("latitude")
        lon_radius, lat_radius = radius_to_degrees(latitude, col("_reach"))
        buffered_probes = probes.withColumn(
            "_reach", radius_m + _ROUNDING_TOLERANCE_M
        ).withColumns({"_reach_east": lon_radius, "_reach_north": lat_radius})
        # A search circle that crosses the antimeridian may intersect stripes at both ends of the index.
        buffered_probes = buffered_probes.withColumn(
            "_span", expr("if(abs(longitude) + _reach_east < 180, _reach_east, 360)")
        )
        probe_stripes = self._route(
            buffered_probes,
            self.stripes,
            "_stripe_box.east < longitude - _span",
            "_stripe_box.west <= longitude + _span",
        ).filter(
            longitude_delta_to_bbox(longitude, col("_stripe_box")) <= col("_reach_east")
        )
        probe_tiles = self._route(
            probe_stripes,
            self.tiles,
            "_box.north < latitude - _reach_north",
            "_box.south <= latitude + _reach_north",
        ).filter("time BETWEEN valid_from AND valid_to")
        bbox_distance_m = min_distance_to_bbox_m(longitude, latitude, col("_box"))
        return probe_tiles.withColumn("_gap", bbox_distance_m).filter("_gap <= _reach")

    def search(
        self,
        probe_tiles: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        result_schema: StructType,
    ) -> DataFrame:
        """Apply ``search_fn`` to each tile's probes and sites, salting to at most about ``tile_rows`` probes a task."""
        n_salts = ceil(count("*") / self.tile_rows).alias("_shares")
        first_task = F.sum("_shares").over(Window.orderBy(*_TILE_KEY)) - col("_shares")
        tile_tasks = (
            probe_tiles.groupBy(*_TILE_KEY)
            .agg(n_salts)
            .withColumn("_first_task", first_task)
        )
        tile_tasks, metrics = checkpoint_with_metrics(
            tile_tasks, tasks=F.sum("_shares")
        )

        def group_by_task(df: DataFrame, salt: Column) -> GroupedData:
            salted_df = df.join(broadcast(tile_tasks), _TILE_KEY).withColumn(
                "_share", salt
            )
            # Alias the columns so that each side has distinct attributes, as cogroup requires.
            aliased_cols = [col(name).alias(name) for name in df.columns]
            task_df = salted_df.select(
                *aliased_cols, expr("int(_first_task + _share) AS _task")
            )
            return task_df.repartitionById(metrics["tasks"] or 1, "_task").groupBy(
                "_task"
            )

        grouped_probes = group_by_task(probe_tiles, expr("pmod(hash(probe), _shares)"))
        grouped_sites = group_by_task(
            self.sites, expr("explode(sequence(0, _shares - 1))")
        )
        schema = StructType(
            [*probe_tiles.schema, StructField("_task", IntegerType()), *result_schema]
        )
        return grouped_probes.cogroup(grouped_sites).applyInArrow(search_fn, schema)

    def _route(
        self, probes: DataFrame, index_df: DataFrame, skip_while: str, take_while: str
    ) -> DataFrame:
        """Pair each probe with the fields of every index entry that satisfies ``take_while`` but not ``skip_while``.

        Both are SQL predicates that must start with an entry field and hold only for a prefix of the entries. Prefix
        lengths are found by binary search, unrolled into one projection per bit so that it stays in codegen.
        """
        df = probes.join(broadcast(index_df), index_df.columns[:-1])
        predicates = {"_passed": skip_while, "_reached": take_while}
        df = df.withColumns(dict.fromkeys(predicates, lit(0)))
        for bit in reversed(range(self.n_tiles.bit_length())):
            updates = {
                count_col: expr(
                    f"{count_col} + if(get(_entries, {count_col} + {2**bit - 1}).{predicate}, {2**bit}, 0)"
                )
                for count_col, predicate in predicates.items()
            }
            df = df.withColumns(updates)
        return df.selectExpr(
            *probes.columns,
            "inline(slice(_entries, _passed + 1, greatest(_reached - _passed, 0)))",
        )


def is_within_home_tile(radius_m: Column) -> Column:
    """Check whether the search circle of a probe from :meth:`Tiling.home_visits` lies entirely within its tile."""
    lon_radius, lat_radius = radius_to_degrees(
        col("latitude"), radius_m + _ROUNDING_TOLERANCE_M
    )
    return (lon_radius < col("_room.east")) & (lat_radius < col("_room.north"))


def _build_tile_index(sites: DataFrame) -> DataFrame:
    """Return one row per stripe with its ``_tiles``. The first row of each group also lists the group's ``_stripes``.

    Each entry has a bounding box and partition bounds. Partition bounds extend from one box to the next and are
    unbounded at both ends, so together they cover the globe.
    """
    bbox_aggs = {"west": F.min, "east": F.max, "south": F.min, "north": F.max}
    bboxes = sites.groupBy(*_TILE_KEY).agg(
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
    )
    tile_window = Window.partitionBy(*_STRIPE_KEY).orderBy("_tile")
    tiles = bboxes.repartition("_group").withColumns(
        _partition_bounds(col("south"), tile_window, "_from_y", "_to_y")
    )
    tile_entry = struct(
        "_tile",
        struct(*bbox_aggs).alias("_box"),
        "_from_y",
        "_to_y",
        "valid_from",
        "valid_to",
    )
    stripes = tiles.groupBy(*_STRIPE_KEY).agg(
        sort_array(collect_list(tile_entry)).alias("_tiles"),
        struct(*(agg_fn(side).alias(side) for side, agg_fn in bbox_aggs.items())).alias(
            "_stripe_box"
        ),
    )
    stripe_window = Window.partitionBy("_group").orderBy("_stripe")
    stripes = stripes.withColumns(
        _partition_bounds(col("_stripe_box.west"), stripe_window, "_from_x", "_to_x")
    )
    group_window = stripe_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stripe_entries = collect_list(
        struct("_stripe", "_stripe_box", "_from_x", "_to_x")
    ).over(group_window)
    return stripes.select(
        *_STRIPE_KEY,
        "_tiles",
        when(row_number().over(stripe_window) == 1, stripe_entries).alias("_stripes"),
    )


def _partition_bounds(
    lower_bound: Column, order: WindowSpec, start: str, end: str
) -> dict[str, Column]:
    is_first = row_number().over(order) == 1
    return {
        start: when(is_first, -math.inf).otherwise(lower_bound),
        end: lead(lower_bound, 1, math.inf).over(order),
    }
