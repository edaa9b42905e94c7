"""Routing probes to map tiles, against looking at every site. The places are made up for the test."""

import random

import pytest
from pyspark.sql.functions import lit, size

from mansard.operators.tiling import Tiling
from tests.brute_force import distance_metres
from tests.builders import frame

POSITION_SCHEMA = "_group int, longitude double, latitude double"


@pytest.fixture
def places():
    """Sample a coarse global grid, so that many points fall on tile boundaries, the antimeridian and the poles."""
    rng = random.Random(5)
    return [
        (n % 2, rng.randint(-12, 12) * 15.0, rng.randint(-6, 6) * 15.0)
        for n in range(200)
    ]


def test_probe_has_one_home_tile_and_is_routed_to_all_tiles_within_radius(
    spark, as_if_huge, places
):
    sites_df = frame(
        spark,
        [(*point, 0, 0) for point in places[:150]],
        f"{POSITION_SCHEMA}, valid_from int, valid_to int",
    )
    probes_df = frame(
        spark,
        [(*point, n, 0) for n, point in enumerate(places)],
        f"{POSITION_SCHEMA}, probe int, time int",
    )
    tiling, radius_m = Tiling.of(sites_df), 2e6
    stripe_counts = tiling.stripes.select("_group", size("_entries")).collect()
    assert sorted(group for group, _ in stripe_counts) == [0, 1] and all(
        n_stripes > 1 for _, n_stripes in stripe_counts
    )

    home_tiles = tiling.home_visits(probes_df).select("probe", "_room.*").collect()
    assert sorted(row.probe for row in home_tiles) == list(range(len(places)))
    assert all(row.east >= 0 and row.north >= 0 for row in home_tiles)

    tiled_sites = tiling.sites.select(
        "_group", "longitude", "latitude", "_stripe", "_tile"
    ).collect()
    required_pairs = {
        (n, *site[3:])
        for n, point in enumerate(places)
        for site in tiled_sites
        if site[0] == point[0] and distance_metres(point[1:], site[1:3]) <= radius_m
    }
    routed_pairs = (
        tiling.visits_within(probes_df, lit(radius_m))
        .select("probe", "_stripe", "_tile")
        .collect()
    )
    assert required_pairs <= set(routed_pairs) and len(set(routed_pairs)) == len(
        routed_pairs
    ) < 2 * len(required_pairs)
