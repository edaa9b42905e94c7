"""Column expressions. The dirty values are made up for the tests."""

import json
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import sin, struct

from mansard.functions import geojson, geometry
from mansard.functions.dates import to_day, year_from_filename
from mansard.functions.districts import (
    district_of_postal_code,
    district_of_statistical_code,
)
from mansard.functions.keys import row_digest
from mansard.functions.numbers import (
    clip_to_bounds,
    comma_number,
    deterministic_sum,
    to_number,
    unit_price,
)
from mansard.functions.text import address_key, code_prefix, street_name, trimmed_text
from tests import brute_force
from tests.builders import evaluate_column_function, frame, make_polygon, make_square


def assert_column_results(spark, function, expected):
    assert evaluate_column_function(spark, function, expected) == expected


def test_to_number_accepts_decimal_notation_only(spark):
    valid = {
        "12": 12.0,
        " 12.0\t": 12.0,
        "1e3": 1000.0,
        "+5": 5.0,
        ".5": 0.5,
        "5.": 5.0,
        "-0012": -12.0,
    }
    invalid = [
        None,
        "",
        "ns",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1_000",
        "1 234",
        "12,5",
        "١٢",
    ]
    assert_column_results(spark, to_number, valid | dict.fromkeys(invalid))


def test_long_parsing_rejects_fractional_and_out_of_range_values(spark):
    expected = {
        "12.0": 12,
        "1e3": 1000,
        "-7": -7,
        str(2**53): 2**53,
        "12.5": None,
        "1e16": None,
        "1e300": None,
    }
    assert_column_results(spark, lambda c: to_number(c, "long"), expected)


def test_comma_number_does_not_support_thousands_separators(spark):
    assert_column_results(
        spark,
        comma_number,
        {"12,5": 12.5, "1,234": 1.234, "12.5": 12.5, "1.234,5": None, "300 000": None},
    )


@settings(max_examples=6, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_number_parsing_matches_python_reference(spark, rng):
    texts = {
        "".join(rng.choices("0011223399..+-eEdf x\t\n\0", k=rng.randrange(7)))
        for _ in range(1000)
    }
    actual = evaluate_column_function(
        spark, lambda c: struct(to_number(c), to_number(c, "long")), texts
    )
    assert actual == {
        text: (brute_force.number(text), brute_force.parse_whole_number(text))
        for text in texts
    }


def test_long_strings_are_parsed_without_truncation_in_linear_time(spark):
    padding = " " * 200_000
    assert_column_results(
        spark,
        to_number,
        {"0" * 200_000 + "7": 7.0, "1" * 200_000 + "x": None, f"1{padding}x": None},
    )
    assert_column_results(spark, trimmed_text, {f" a{padding}b ": f"a{padding}b"})


def test_arithmetic_handles_zero_divisor_and_propagates_nulls(spark):
    df = frame(
        spark, [(10.0, 0.0), (None, 2.0), (10.0, 4.0)], "price double, area double"
    )
    results = df.select(unit_price(df.price, df.area), clip_to_bounds(df.price, 0, 5))
    assert results.collect() == [(None, 5.0), (None, None), (2.5, 5.0)]


def test_deterministic_sum_does_not_depend_on_partitioning(spark):
    sums = {
        spark.range(0, 5000, 1, n_partitions)
        .agg(deterministic_sum(sin("id")))
        .first()[0]
        for n_partitions in (1, 3, 7)
    }
    assert list(sums) == [pytest.approx(sum(map(math.sin, range(5000))), abs=1e-3)]


def test_row_digest_distinguishes_values_shifted_between_columns(spark):
    df = frame(
        spark,
        [("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("a", "bc")],
        "x string, y string",
    )
    assert len(set(df.select(*row_digest(["x", "y"])).collect())) == 4


def test_to_day_accepts_only_valid_iso_dates_in_range(spark):
    invalid = [
        "2022-02-30",
        "03/05/2022",
        "2022-3-4",
        "2022-03-04 ",
        "2022-03-04\n",
        "1899-12-31",
        "2200-01-01",
        None,
    ]
    assert_column_results(
        spark, to_day, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_year_from_filename_requires_exact_pattern_match(spark):
    invalid = [
        "dvf_paris_old.csv.gz",
        "dvf_paris_2022.csv.gz.tmp",
        "dvf_lyon_2022.csv.gz",
        "dvf_paris_20222.csv.gz",
    ]
    assert_column_results(
        spark,
        year_from_filename,
        {"dvf_paris_2022.csv.gz": 2022} | dict.fromkeys(invalid),
    )


def test_postal_and_statistical_codes_map_to_the_same_districts(spark):
    postal = {
        "75001": "75101",
        "75020 CEDEX": "75120",
        "75116": "75116",
        "75001.0": "75101",
    }
    assert_column_results(
        spark,
        district_of_postal_code,
        postal | dict.fromkeys(["75000", "75021", "75101", " 75001", "75"]),
    )
    statistical = {"75101": "75101", "751209902": "75120"}
    assert_column_results(
        spark,
        district_of_statistical_code,
        statistical | dict.fromkeys(["75056", "75199", "75001", None]),
    )


def test_text_helpers(spark):
    assert_column_results(
        spark,
        trimmed_text,
        {"\t 75102\N{NO-BREAK SPACE}\n": "75102", "a b": "a b", " ": "", None: None},
    )
    assert_column_results(
        spark, code_prefix, {"751019901": "75101", "75": "75", None: None}
    )
    assert_column_results(spark, street_name, {"  rue de\tl'été\n": "RUE DE L'ÉTÉ"})


def test_address_key_normalizes_case_accents_punctuation_and_street_types(spark):
    expected = {
        "12, Allée de l'Étang": "12 ALL DE L ETANG",
        "12 alle\N{COMBINING ACUTE ACCENT}e de l'etang": "12 ALL DE L ETANG",
        "3bis PLACETTE du boulevard": "3BIS PLACETTE DU BD",
        "1 Straße du Cœur": "1 STRA E DU C UR",
        " - ": None,
        None: None,
    }
    assert_column_results(spark, address_key, expected)


def test_is_json_requires_exactly_one_strict_json_value(spark):
    valid = ['{"a": [1, null]}', "[]", "null", '"text"', " 12 \n"]
    invalid = [
        "",
        '{"a": 1',
        "{} {}",
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
        "1, 2",
        "1]",
        '{"a": 01}',
        '{"a": 1,}',
    ]
    assert_column_results(
        spark,
        geojson.is_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_default_applies_to_missing_property_but_not_explicit_null(spark):
    def get_name(c):
        return geojson.property_or_default(geojson.extract_properties(c), "name", "?")

    with_name = {
        '{"properties": {"name": 5}}': "5",
        '{"properties": {"name": null}}': None,
    }
    assert_column_results(
        spark,
        get_name,
        with_name
        | dict.fromkeys(['{"properties": {}}', '{"properties": null}', "{}"], "?"),
    )


def test_to_shape_accepts_only_polygons_with_closed_rings(spark):
    ring = make_square(0, 0, 1)
    shapes = {
        json.dumps(make_polygon(ring)): [[ring]],
        json.dumps({"coordinates": [[ring], [ring, ring]], "type": "MultiPolygon"}): [
            [ring],
            [ring, ring],
        ],
    }
    malformed = [
        make_polygon(),
        make_polygon(ring[:-1]),
        make_polygon([ring[0], ring[1], ring[0]]),
        make_polygon(ring, [[0], [1], [2], [0]]),
    ]
    invalid = [
        *map(json.dumps, malformed),
        '{"type": "Point", "coordinates": [0, 0]}',
        json.dumps(make_polygon(ring))[:-1],
    ]
    assert_column_results(
        spark, geometry.to_shape, shapes | dict.fromkeys([*invalid, "{}", None])
    )


def test_area_subtracts_holes_and_ignores_winding(spark):
    def spherical_area_km2(south, side):
        return (
            6371**2
            * math.radians(side)
            * (math.sin(math.radians(south + side)) - math.sin(math.radians(south)))
        )

    polygons = [
        [make_square(2, 48, 1)[::-1], make_square(2.25, 48.25, 0.5)[::-1]],
        [make_square(-70, -10, 2)],
    ]
    text = json.dumps({"type": "MultiPolygon", "coordinates": polygons})
    area = evaluate_column_function(
        spark, lambda c: geometry.shape_area_km2(geometry.to_shape(c)), [text]
    )[text]
    assert area == pytest.approx(
        spherical_area_km2(48, 1)
        - spherical_area_km2(48.25, 0.5)
        + spherical_area_km2(-10, 2)
    )
