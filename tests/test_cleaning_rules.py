"""Which rows each dataset keeps, and with what values. The dirty rows are made up for the tests."""

import json

import pytest

from mansard.cleaning.boundaries import clean_boundaries
from mansard.cleaning.income import clean_income
from mansard.cleaning.population import clean_population
from mansard.cleaning.rents import clean_rents
from mansard.cleaning.sales import (
    SALES_FIELDS,
    clean_sales,
    create_empty_sales,
    with_cleaning_outcome,
)
from mansard.cleaning.social_housing import clean_social_housing
from mansard.operators.columns import MissingColumnsError
from mansard.operators.scoping import filter_yearly_files
from mansard.sources.geojson import explode_features, parse_documents
from tests import builders
from tests.builders import (
    block,
    column,
    feature,
    line,
    place,
    programme,
    rent,
    make_text_df,
)

SALES_CASES = [
    ("kept", line(valeur_fonciere="450000,50")),
    (
        "kept",
        line(valeur_fonciere="100000", surface_reelle_bati="100", type_local="Maison"),
    ),
    ("kept", line(valeur_fonciere="500000", surface_reelle_bati="10")),
    ("too_low", line(valeur_fonciere="99999", surface_reelle_bati="100")),
    ("too_high", line(valeur_fonciere="500001", surface_reelle_bati="10")),
    ("not_positive", line(valeur_fonciere="-300000", surface_reelle_bati="-30")),
    ("not_positive", line(surface_reelle_bati="0")),
    ("no_price", line(valeur_fonciere="300 000", surface_reelle_bati=None)),
    ("no_price", line(valeur_fonciere="NaN")),
    ("no_area", line(surface_reelle_bati=None)),
    ("not_sale", line(nature_mutation="vente", type_local=None)),
    ("not_sale", line(nature_mutation=None)),
    ("not_dwelling", line(type_local="Dépendance")),
    ("no_year", line(year="old")),
]


def lines_with_years(spark, rows):
    return filter_yearly_files(make_text_df(spark, rows))


def test_sales_bounds_are_inclusive_and_rejections_report_first_failed_rule(spark):
    outcomes, rows = zip(*SALES_CASES, strict=True)
    assert column(clean_sales(lines_with_years(spark, rows)), "prix_m2") == [
        9000.01,
        1000.0,
        50000.0,
    ]
    assert column(with_cleaning_outcome(make_text_df(spark, rows)), "outcome") == list(
        outcomes
    )


def test_sales_keep_duplicates_and_rows_with_invalid_details_and_use_file_year(spark):
    dirty_row = line(
        2021,
        id_mutation="NA",
        code_postal="75013 CEDEX",
        nombre_pieces_principales="2,5",
        latitude="x",
    )
    sales = clean_sales(lines_with_years(spark, [dirty_row, dirty_row]))
    assert sales.columns == [*SALES_FIELDS, "annee", "prix_m2", "code_arrondissement"]
    assert sales.dtypes == create_empty_sales(spark).dtypes
    details = sales.select(
        "id_mutation",
        "annee",
        "code_arrondissement",
        "nombre_pieces_principales",
        "latitude",
    )
    assert details.collect() == [(None, 2021, "75013 CEDEX", None, None)] * 2


def test_sales_filter_is_skipped_when_its_column_is_missing(spark):
    lines = lines_with_years(
        spark, [line(type_local="Dépendance"), line(nature_mutation="Echange")]
    )
    sales = clean_sales(lines.drop("type_local"))
    assert "type_local" not in sales.columns
    assert column(sales, "nature_mutation") == ["Vente"]


def test_sales_rules_are_configurable(spark):
    lines = lines_with_years(
        spark, [line(), line(nature_mutation="Echange", valeur_fonciere="500")]
    )
    assert column(
        clean_sales(lines, nature="Echange", price_bounds=(1, 100)), "prix_m2"
    ) == [10.0]


@pytest.mark.parametrize(
    ("clean", "row", "needed"),
    [
        (clean_sales, line(annee="2022"), "code_postal"),
        (clean_rents, rent(), "geo_point_2d"),
        (clean_social_housing, programme(), "arrdt"),
        (clean_population, place(), "com_arm_name"),
        (clean_income, block(), "dec_tp6021"),
    ],
)
def test_missing_required_column_raises(spark, clean, row, needed):
    with pytest.raises(MissingColumnsError, match=needed):
        clean(make_text_df(spark, [row]).drop(needed))


def test_rent_bounds_are_exclusive_and_apply_only_to_reference_rent(spark):
    valid_rows = [
        rent(ref="25,5", annee="2019.0", piece="4 et plus"),
        rent(
            ville="paris", ref="99.9", max="150", min="-1", geo_point_2d="48,85, 2,35"
        ),
    ]
    invalid_rows = [
        rent(ref="100"),
        rent(ref="0"),
        rent(max=None),
        rent(annee="x"),
        rent(ville="Paris "),
        rent(ville=None),
    ]
    rents = clean_rents(make_text_df(spark, valid_rows + invalid_rows))
    actual_df = rents.select(
        "annee",
        "ville",
        "nombre_pieces",
        "loyer_reference_m2",
        "loyer_min_m2",
        "latitude",
    )
    assert actual_df.collect() == [
        (2019, "PARIS", None, 25.5, 17.0, 48.85),
        (2022, "paris", 2, 99.9, -1.0, None),
    ]


def test_programmes_require_year_and_total_without_decimal_comma(spark):
    valid_rows = [
        programme(code_postal="75013 CEDEX", nb_plai="x"),
        programme(code_postal="75001.0", annee="2019.0", nb_logmt_total="12.0"),
        programme(code_postal="75", nb_logmt_total="0"),
    ]
    invalid_rows = [
        programme(nb_logmt_total="12,0"),
        programme(annee=None),
        programme(code_postal=" 75011"),
    ]
    programmes = clean_social_housing(make_text_df(spark, valid_rows + invalid_rows))
    actual_df = programmes.select(
        "code_postal",
        "code_arrondissement",
        "annee",
        "nb_logements_total",
        "nb_logements_plai",
    )
    assert actual_df.collect() == [
        ("75013 CEDEX", "75013", 2020, 10, None),
        ("75001.0", "75001", 2019, 12, 1),
        ("75", "75", 2020, 0, 1),
    ]


def test_population_keeps_every_code_with_the_city_prefix(spark):
    valid_rows = [
        place(com_arm_pop_mun="15000.0"),
        place(com_arm_code="75199", com_arm_name="NA", com_arm_pop_mun="-1"),
    ]
    invalid_rows = [
        place(com_arm_code="75056"),
        place(com_arm_pop_mun="15000,0"),
        place(geo_year=None),
    ]
    population = clean_population(make_text_df(spark, valid_rows + invalid_rows))
    assert population.collect() == [
        ("75111", "Onzième", 15000, 2021),
        ("75199", None, -1, 2021),
    ]


def test_income_requires_median_but_not_poverty_rate(spark):
    valid_rows = [block(), block(iris="751", dec_med21="28000,5", dec_tp6021="ns")]
    income = clean_income(
        make_text_df(
            spark, [*valid_rows, block(dec_med21="nd"), block(iris="920129904")]
        )
    )
    assert income.collect() == [
        ("751119901", 31000.0, 12.5, "75111", 2021),
        ("751", 28000.5, None, "751", 2021),
    ]


def test_boundaries_normalize_three_properties_and_keep_any_geometry(spark):
    shape = builders.make_polygon(builders.make_square(2.123456789012345, 48.0, 1e-7))
    text = builders.make_feature_collection(
        feature(shape, c_arinsee=75101, l_ar="1er", c_ar=1, extra=0),
        feature(None, c_arinsee=75102),
        feature(shape, c_arinsee=" 75102\t", l_ar=" 2ème ", c_ar="2.0"),
        {"geometry": {}},
        {"properties": {"c_ar": 3}},
        feature(shape, c_arinsee=None, l_ar=None, c_ar=2.5),
        {"geometry": shape, "properties": None},
    )
    rows = clean_boundaries(
        explode_features(parse_documents(builders.documents(spark, {"a": text})))
    ).collect()
    assert [(*row[1:6], json.loads(row.geometry)) for row in rows] == [
        (1, "75101", "1er", 1, "Polygon", shape),
        (3, "75102", " 2ème ", 2, "Polygon", shape),
        (4, "", "", None, None, {}),
        (6, None, None, None, "Polygon", shape),
        (7, "", "", None, "Polygon", shape),
    ]
