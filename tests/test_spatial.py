"""Compare spatial joins and grids with brute-force implementations, using synthetic locations."""

import json
import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest

from mansard.cleaning.boundaries import clean_boundaries
from mansard.operators.containment import with_containing_shape
from mansard.operators.simplify import DEGREES_PER_PIXEL_AT_ZOOM_0, simplify_outlines
from mansard.sources.geojson import explode_features, parse_documents
from mansard.spatial import areas, grid, positions, queries, surroundings
from tests import brute_force, builders
from tests.brute_force import distance_metres
from tests.builders import (
    dwelling_sales,
    feature,
    frame,
    line,
    make_polygon,
    make_square,
)
from tests.compare import assert_same_rows

SHAPE_SCHEMA = "shape array<array<array<array<double>>>>"
PROGRAMMES_SCHEMA = "id_programme string, annee long, nb_logements_total long, longitude double, latitude double"
DATE_LINE_POSITIONS = [(179.9999, 0.0), (179.9999, -0.0), (-179.9999, 0.0)]
REMOTE_POSITIONS = [
    *DATE_LINE_POSITIONS,
    (0.0, 90.0),
    (120.0, 89.9999),
    (48.86, 2.38),
    (-177.62, -48.86),
]
INVALID_COORDINATES = [{"longitude": None}, {"latitude": 90.5}]


@pytest.fixture
def dice():
    return random.Random(11)


def random_position(rng):
    """Return a skewed random position: a third share one point, and a few are remote (e.g. pole or date line)."""
    nearby = (2.38 + rng.gauss(0, 0.002), 48.86 + rng.gauss(0, 0.002))
    longitude, latitude = rng.choices(
        [(2.38, 48.86), nearby, rng.choice(REMOTE_POSITIONS)], [3, 5, 1]
    )[0]
    return {"longitude": longitude, "latitude": latitude}


def position(row):
    return row["longitude"], row["latitude"]


def district_shapes(spark, **files):
    features_df = explode_features(parse_documents(builders.documents(spark, files)))
    return areas.district_shapes(clean_boundaries(features_df))


def test_point_in_polygon_assigns_lowest_label_among_containing_shapes(
    spark, any_size, dice
):
    polar_coords = [(math.tau * n / 90, dice.uniform(0.5, 3)) for n in range(90)]
    star = [
        [radius * math.cos(angle), radius * math.sin(angle)]
        for angle, radius in polar_coords
    ]
    shapes = {
        1: [
            [make_square(-1, -1, 2)[::-1], make_square(-0.5, -0.5, 1)],
            [make_square(-0.2, -0.2, 0.4)],
        ],
        2: [[[*star, star[0]]]],
        3: [[make_square(3.5, 3.5, 1e-5)], [make_square(-80, -80, 77)]],
    }
    points = [(dice.gauss(0, 2), dice.gauss(0, 2)) for _ in range(400)] + [
        (3.500005, 3.500005)
    ] * 200
    expected = [
        (
            *point,
            min(
                (
                    label
                    for label, shape in shapes.items()
                    if brute_force.is_inside(point, shape)
                ),
                default=None,
            ),
        )
        for point in points
    ]
    points_df = frame(
        spark, [*points, (None, 0.0), (1e300, 0.0)], "longitude double, latitude double"
    )
    result = with_containing_shape(
        points_df, frame(spark, shapes.items(), f"label long, {SHAPE_SCHEMA}"), "label"
    )
    assert_same_rows(result, [*expected, (None, 0.0, None), (1e300, 0.0, None)])


def test_district_uses_first_feature_with_valid_geometry(spark):
    def make_feature(name, geometry):
        return feature(geometry, c_arinsee=75101, l_ar=name)

    closed = make_polygon(make_square(0, 0, 1))
    first_file = builders.make_feature_collection(
        make_feature("open", make_polygon(make_square(0, 0, 1)[:-1])),
        make_feature("this", closed),
        make_feature("a", closed),
    )
    shapes_df = district_shapes(
        spark,
        b=builders.make_feature_collection(make_feature("later file", closed)),
        a=first_file,
    )
    assert shapes_df.select("district", "district_name").collect() == [
        ("75101", "this")
    ]


def test_neighbours_must_share_an_edge_not_just_a_vertex(spark):
    rings = {
        75101: make_square(0, 0, 1),
        75102: make_square(1, 0, 1)[::-1],
        75103: make_square(2, 1, 1),
    }
    city = builders.make_feature_collection(
        *(feature(make_polygon(ring), c_arinsee=code) for code, ring in rings.items())
    )
    prices = [("75001", 9000.0), ("75001", 11000.0), ("75002", 5000.0)]
    sales_df = frame(spark, prices, "code_postal string, prix_m2 double")
    neighbours_df = areas.find_district_neighbours(
        district_shapes(spark, city=city), sales_df
    )
    assert_same_rows(
        neighbours_df, [("75101", "75102", 1, 2.0), ("75102", "75101", 1, 0.5)]
    )


def test_nearest_and_nearby_social_housing_match_brute_force(spark, any_size, dice):
    sales = [
        random_position(dice) | {"sale_date": date(dice.randrange(2018, 2024), 1, 1)}
        for _ in range(150)
    ]
    programmes = [
        random_position(dice)
        | {
            "id_programme": f"p{n}",
            "annee": dice.randrange(2019, 2025),
            "nb_logements_total": n - 5,
        }
        for n in range(80)
    ]
    sales_df = dwelling_sales(spark, sales + INVALID_COORDINATES)
    programmes_df = frame(spark, programmes + INVALID_COORDINATES, PROGRAMMES_SCHEMA)

    nearest = {
        row.id_mutation: row
        for row in surroundings.nearest_social_housing(
            sales_df, programmes_df
        ).collect()
    }
    assert len(nearest) == len(sales)
    expected_nearby = []
    for i, sale in enumerate(sales):
        distances = {
            site["id_programme"]: distance_metres(position(sale), position(site))
            for site in programmes
        }
        eligible_ids = [
            site["id_programme"]
            for site in programmes
            if site["annee"] <= sale["sale_date"].year
        ]
        actual = nearest[f"s{i}"]
        if eligible_ids:
            min_distance = pytest.approx(
                min(map(distances.get, eligible_ids)), abs=1e-5, rel=1e-7
            )
            assert (
                actual.id_programme in eligible_ids
                and actual.distance_m == min_distance == distances[actual.id_programme]
            )
        else:
            assert actual[1:] == (None, None)
        units = [
            site["nb_logements_total"]
            for site in programmes
            if distances[site["id_programme"]] <= 100
        ]
        expected_nearby.append((f"s{i}", 10_000.0, len(units), sum(units)))
    assert_same_rows(
        surroundings.social_units_nearby(sales_df, programmes_df), expected_nearby
    )


def test_sales_are_retained_when_programmes_are_empty(spark):
    sales_df = dwelling_sales(spark, [{}])
    programmes_df = frame(spark, [], PROGRAMMES_SCHEMA)
    assert surroundings.nearest_social_housing(sales_df, programmes_df).collect() == [
        ("s0", None, None)
    ]
    assert surroundings.social_units_nearby(sales_df, programmes_df).collect() == [
        ("s0", 10_000.0, 0, 0)
    ]


def test_comparable_sales_match_brute_force_with_distance_ties(spark, any_size, dice):
    def random_date():
        return date(2021, 1, 1) + timedelta(
            dice.choice([0, 1, 365, 366, dice.randrange(800)])
        )

    dwelling_types = ["Appartement"] * 5 + ["Maison"]
    overrides = [
        random_position(dice)
        | {"sale_date": random_date(), "type_local": dice.choice(dwelling_types)}
        for _ in range(250)
    ]
    sales_df = dwelling_sales(spark, overrides + INVALID_COORDINATES)
    sales = sales_df.collect()[: len(overrides)]
    expected = []
    for sale in sales:
        candidates = sorted(
            (
                round(distance_metres(position(sale), position(other))),
                sale.sale_date - other.sale_date,
                other.id_mutation,
            )
            for other in sales
            if other.type_local == sale.type_local
            and 1 <= (sale.sale_date - other.sale_date).days <= 365
        )
        expected += [
            (sale.id_mutation, rank, other_id, distance)
            for rank, (distance, _, other_id) in enumerate(candidates[:5], start=1)
        ]
    assert_same_rows(
        surroundings.find_comparable_sales(sales_df).drop("comparable_prix_m2"),
        expected,
    )


def test_hotspots_group_edge_adjacent_high_price_cells(spark, dice):
    sales = [
        (
            dice.uniform(-6, 6) / 256,
            dice.uniform(-6, 6) / 512,
            dice.randrange(5, 12) * 1000.0,
        )
        for _ in range(400)
    ]
    prices_by_cell = defaultdict(list)
    for longitude, latitude, price in sales:
        prices_by_cell[math.floor(longitude * 256), math.floor(latitude * 512)].append(
            price
        )
    overall_median = statistics.median(price for *_, price in sales)
    high_price_cells = {
        cell
        for cell, values in prices_by_cell.items()
        if statistics.median(values) > overall_median
    }
    edges = [
        ((x, y), other)
        for x, y in high_price_cells
        for other in ((x + 1, y), (x, y + 1))
        if other in high_price_cells
    ]
    expected = [
        (
            *cell,
            *min(zone),
            len(zone),
            sum(len(prices_by_cell[member]) for member in zone),
        )
        for cell, zone in brute_force.components(high_price_cells, edges).items()
    ]
    sales_df = frame(
        spark,
        [*sales, (None, 0.0, 50_000.0)],
        "longitude double, latitude double, prix_m2 double",
    )
    assert_same_rows(grid.find_price_hotspots(sales_df), expected)


def test_positions_are_repaired_by_majority_vote_of_transactions(spark):
    swapped_lines = [
        line(id_mutation="many lines", longitude="48.86", latitude="2.38")
    ] * 5
    tied_lines = [
        line(id_parcelle="split", id_mutation=value, longitude=value) for value in "12"
    ]
    lines_df = builders.make_text_df(
        spark,
        [
            line(id_mutation="a"),
            line(id_mutation="b", longitude="2,38"),
            *swapped_lines,
            *tied_lines,
        ],
    )
    sales = [
        {"id_parcelle": "p1", "longitude": 2.3801},
        {"id_parcelle": "p1", "longitude": 48.86, "latitude": 2.38},
        {"id_parcelle": "p1", "latitude": 488.6},
        {"id_parcelle": "split", "longitude": None},
        {"id_parcelle": None},
    ]
    assert_same_rows(
        positions.repair_sale_positions(dwelling_sales(spark, sales), lines_df).drop(
            "id_parcelle"
        ),
        [
            ("s0", 2.3801, 48.86, "kept"),
            ("s1", 2.38, 48.86, "moved"),
            ("s2", 2.38, 48.86, "filled"),
            ("s3", None, None, "unknown"),
            ("s4", 2.38, 48.86, "kept"),
        ],
    )


def test_simplified_outlines_preserve_shared_borders_within_pixel_tolerance(
    spark, dice
):
    border = [[0.1 + dice.gauss(0, 0.001), step / 1000] for step in range(101)]
    border[49:52] = [[0.1, 0.049], [0.104, 0.05], [0.1, 0.051]]
    hole = make_square(0.1015, 0.0499, 0.0002)
    rings = {
        "west": [[[0.0, 0.0], *border, [0.0, 0.1], [0.0, 0.0]], hole],
        "east": [[[0.2, 0.1], *border[::-1], [0.2, 0.0], [0.2, 0.1]]],
        "pond": [hole],
    }
    rows = [("town", name, [shape]) for name, shape in rings.items()]
    outlines_df = frame(spark, rows, f"layer string, shape_id string, {SHAPE_SCHEMA}")
    simplified = {
        (row.shape_id, row.zoom): row
        for row in simplify_outlines(outlines_df, [7, 10, 22]).collect()
    }
    probes = [
        (dice.uniform(0.095, 0.106), dice.uniform(0.01, 0.09)) for _ in range(300)
    ] + [(0.1016, 0.05001)]

    def distance_to_segment(point, start, end):
        direction = complex(*end) - complex(*start)
        offset = complex(*point) - complex(*start)
        return abs(offset - direction * min(max((offset / direction).real, 0), 1))

    for zoom in (7, 10, 22):
        polygons = {
            name: json.loads(simplified[name, zoom].geometry)["coordinates"]
            for name in rings
        }
        assert all(
            len(ring) >= 4 and ring[0] == ring[-1]
            for shape in polygons.values()
            for ring in shape
        )
        assert all(
            sum(brute_force.is_inside(probe, [shape]) for shape in polygons.values())
            == 1
            for probe in probes
        )
        max_deviation = max(
            min(
                distance_to_segment(point, *edge)
                for edge in pairwise(polygons["west"][0])
            )
            for point in border
        )
        assert max_deviation <= DEGREES_PER_PIXEL_AT_ZOOM_0 / 2**zoom
    vertex_counts = [simplified["east", zoom].n_positions for zoom in (7, 10, 22)]
    assert (
        vertex_counts[0]
        < 15
        < vertex_counts[1]
        < vertex_counts[2]
        == simplified["east", 7].n_positions_before
        == 104
    )


def test_sample_map_has_fewer_vertices_at_lower_zoom(spark, odd_tables):
    layers = queries.simplify_map_shapes(spark, odd_tables).toPandas()
    assert layers.groupby(["layer", "shape_id"]).size().eq(4).all()
    assert layers[layers.layer == "district"].shape_id.nunique() == 20
    vertex_counts = layers.groupby("zoom").n_positions.sum()
    assert (
        vertex_counts.is_monotonic_increasing
        and vertex_counts.iloc[0]
        < layers.groupby("zoom").n_positions_before.sum().iloc[0] / 2
    )
