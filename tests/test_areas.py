"""Test polygon overlays against exact triangle clipping, and test area map publishing. All shapes are synthetic."""

import json
import math
import random
from fractions import Fraction
from itertools import pairwise

import pytest

from mansard.cleaning.population import clean_population
from mansard.cleaning.rents import clean_rents
from mansard.operators.overlay import intersection_areas
from mansard.plans import publishing
from mansard.plans.queries import publish_area_maps
from mansard.spatial.areas import apportion_population
from tests.builders import (
    make_feature_collection,
    documents,
    feature,
    frame,
    place,
    make_polygon,
    rent,
    make_square,
    make_text_df,
)
from tests.compare import assert_same_rows

SHAPE_SCHEMA = "shape array<array<array<array<double>>>>"


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def signed_area(vertices):
    return sum(turn(vertices[0], b, c) for b, c in pairwise(vertices)) / 2


def triangulate(shape):
    """Yield (sign, counterclockwise triangle) pairs whose signed sum equals the shape."""
    for rings in shape:
        for ring_index, ring in enumerate(rings):
            ring = [tuple(map(Fraction, position)) for position in ring]
            sign = (1 if signed_area(ring) > 0 else -1) * (-1 if ring_index else 1)
            for b, c in pairwise(ring):
                if orientation := turn(ring[0], b, c):
                    yield (
                        (sign, [ring[0], b, c])
                        if orientation > 0
                        else (-sign, [ring[0], c, b])
                    )


def clip_to_triangle(vertices, triangle):
    for a, b in pairwise([*triangle, triangle[0]]):
        clipped = []
        for p, q in pairwise(vertices + vertices[:1]):
            p_side, q_side = turn(a, b, p), turn(a, b, q)
            clipped += [p] * (p_side >= 0)
            if p_side * q_side < 0:
                clipped.append(
                    tuple(
                        u + (v - u) * p_side / (p_side - q_side)
                        for u, v in zip(p, q, strict=True)
                    )
                )
        vertices = clipped
    return vertices


def common_area(left, right):
    return float(
        sum(
            s * t * signed_area(clip_to_triangle(a, b))
            for s, a in triangulate(left)
            for t, b in triangulate(right)
        )
    )


def star(rng, x, y, min_radius, max_radius):
    angles = [step * math.tau / 6 for step in range(6)]
    ring = [
        [
            x + (r := rng.uniform(min_radius, max_radius)) * math.cos(angle),
            y + r * math.sin(angle),
        ]
        for angle in angles
    ]
    return [*ring, ring[0]][:: rng.choice([1, -1])]


def test_intersection_areas_match_exact_clipping(spark, any_size):
    rng = random.Random(0)

    def make_random_shape():
        x = 2.3 + rng.random() / 30
        y = 48.8 + rng.random() / 30
        polygon_with_hole = [
            star(rng, x, y, 0.005, 0.02),
            star(rng, x, y, 0.001, 0.004),
        ]
        return [polygon_with_hole, [star(rng, x + 0.03, y, 0.001, 0.009)]]

    zones = [make_random_shape() for _ in range(3)] + [
        [[make_square(2.3, 48.8, 0.03125)]]
    ]
    shapes = [make_random_shape() for _ in range(5)] + [
        zones[0],
        [[make_square(2.33125, 48.8, 0.01)]],
        [[make_square(-80, -80, 160)]],
    ]
    layers = frame(spark, enumerate(shapes), f"own int, {SHAPE_SCHEMA}"), frame(
        spark, enumerate(zones), f"zone int, {SHAPE_SCHEMA}"
    )
    intersections = {row[:2]: row for row in intersection_areas(*layers).collect()}
    for i, shape in enumerate(shapes):
        for j, zone in enumerate(zones):
            area = intersections[i, j].common_area if (i, j) in intersections else 0
            assert area == pytest.approx(common_area(shape, zone), rel=1e-9, abs=1e-15)
    assert intersections[5, 0][2:] == pytest.approx(
        [common_area(zones[0], zones[0])] * 3
    )


def make_polygon_json(*rings):
    return json.dumps(make_polygon(*rings))


def test_population_is_apportioned_by_overlap_with_most_frequent_shape(spark):
    straddling = make_square(1, 0, 2)
    sliver = make_square(1.0005, 0, 1)
    degenerate = [[0, 0], [1, 1], [2, 2], [0, 0]]
    outlines = [
        (1, straddling),
        (1, straddling),
        (1, make_square(0, 0, 1)),
        (2, sliver),
        (3, make_square(9, 9, 1)),
        (4, degenerate),
    ]
    rows = [
        rent(id_quartier=str(area_id), geo_shape=make_polygon_json(ring))
        for area_id, ring in outlines
    ]
    rows += [rent(id_quartier="1", geo_shape="{cut off")] * 3 + [
        rent(id_quartier=None, geo_shape=make_polygon_json(straddling))
    ]
    districts = [
        ("75111", [[make_square(0, 0, 2), make_square(1.25, 1.25, 0.5)]]),
        ("75112", [[make_square(2, 0, 4)[::-1]]]),
    ]
    population_rows = [
        place(geo_year="2020", com_arm_pop_mun="999"),
        place(com_arm_pop_mun="30"),
        place(com_arm_pop_mun="75"),
    ]
    result = apportion_population(
        clean_rents(make_text_df(spark, rows), carry=["geo_shape"]),
        frame(spark, districts, f"district string, {SHAPE_SCHEMA}"),
        clean_population(make_text_df(spark, population_rows)),
    )
    expected = [
        (1, "75111", 1.75 / 4, 1.75 / 3.75, 35.0),
        (1, "75112", 0.5, 0.125, None),
    ]
    assert_same_rows(result, [*expected, (2, "75111", 0.9995, 0.9995 / 3.75, 19.99)])


def test_area_maps_are_partitioned_by_layer_and_year_and_overwritten_on_rerun(
    spark, tmp_path
):
    def publish(rows):
        rents = clean_rents(make_text_df(spark, rows), carry=["geo_shape"])
        rejected_df = publishing.publish_area_maps(
            boundaries, rents, f"{tmp_path}/maps", areas_per_file=2
        )
        assert_same_rows(rejected_df, [("b", "invalid_json"), ("c", "no_features")])
        return {
            file: json.loads(file.read_text("utf-8"))
            for file in tmp_path.rglob("*.geojson")
        }

    small = make_square(2, 48, 0.1)
    large = make_square(2, 48, 0.2)
    city = make_feature_collection(
        feature({"type": "Point"}, c_arinsee=75111),
        feature(make_polygon(large, small), c_arinsee=75111),
    )
    boundaries = documents(spark, {"a": city, "b": city[:50], "c": "{}"})
    previous_files = publish(
        [rent(annee="2019", id_quartier=str(area_id)) for area_id in range(3)]
    )
    assert sorted(
        len(collection["features"]) for collection in previous_files.values()
    ) == [1, 1, 2]

    tied_rows = [
        rent(id_quartier="12.0", geo_shape=make_polygon_json(ring))
        for ring in (large, small)
    ]
    null_shape_rows = [
        rent(id_quartier=area_id, geo_shape=None, ref="40") for area_id in ("12", "13")
    ]
    files = publish([*tied_rows, *null_shape_rows, rent(id_quartier=None)])
    assert not files.keys() & previous_files.keys() and {
        collection["type"] for collection in files.values()
    } == {"FeatureCollection"}
    assert {
        file.parent.name: collection["features"] for file, collection in files.items()
    } == {
        "map=districts": [
            feature(
                make_polygon(large, small), area_id="75111", annee=None, mean_rent=None
            )
        ],
        "map=rents_2022": [
            feature(make_polygon(small), area_id="12", annee=2022, mean_rent=30)
        ],
    }
    map_rows = publishing.read_area_maps(spark, f"{tmp_path}/maps").collect()
    assert {row[:5] for row in map_rows} == {
        ("districts", None, "75111", None, 10),
        ("rents", 2022, "12", 30.0, 5),
    }
    assert {tmp_path / "maps" / row.file_name for row in map_rows} == files.keys()
