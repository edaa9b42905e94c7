"""Check reports and indicators against hand-computed results on synthetic rows, covering ties, nulls and bounds."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mansard.catalog import all_queries
from tests.builders import (
    block,
    make_feature_collection,
    feature,
    line,
    place,
    make_polygon,
    programme,
    rent,
    make_square,
)
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on raw tables given as lists of rows."""

    def run_query(name, **tables):
        for table_name, rows in tables.items():
            schema = pa.schema(dict.fromkeys(rows[0], pa.string()))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table_name}.parquet"
            )
        return all_queries()[name].run(spark, str(tmp_path))

    return run_query


def make_sale_line(price_per_m2, area=50, year=2022, **overrides):
    return line(
        year,
        valeur_fonciere=str(price_per_m2 * area),
        surface_reelle_bati=str(area),
        **overrides,
    )


def with_sequential_ids(*lines):
    """Assign each line its own transaction id, starting from 0."""
    return [row | {"id_mutation": str(index)} for index, row in enumerate(lines)]


def boundaries(*features):
    return [
        {"file_name": "city.geojson", "file_text": make_feature_collection(*features)}
    ]


def make_record_tables(**overrides):
    row_builders = {
        "mutation_lines": line,
        "rent_grid": rent,
        "social_programmes": programme,
        "commune_populations": place,
    }
    return {
        name: [make_row()]
        for name, make_row in (row_builders | {"block_incomes": block}).items()
    } | overrides


def test_column_profiles_count_distinct_raw_strings_and_skip_null_markers(run):
    areas = ["12", "12", "12.0", "-0,5", "inf", "éééééé", "NA", "", None]
    result = run(
        "profile_raw_columns",
        **make_record_tables(
            mutation_lines=[line(surface_reelle_bati=a) for a in areas]
        ),
    )
    profiles = {row[:2]: row[2:] for row in result.collect()}
    assert len(profiles) == 18 + 14 + 16 + 6 + 8
    assert profiles["mutation_lines", "surface_reelle_bati"] == (
        9,
        3,
        5,
        6,
        4,
        -0.5,
        12.0,
    )
    assert profiles["mutation_lines", "surface_terrain"] == (
        9,
        9,
        0,
        None,
        0,
        None,
        None,
    )


def test_unparsed_numbers_use_parsing_rules_of_each_cleaning_job(run):
    tables = make_record_tables(
        mutation_lines=[
            line(valeur_fonciere=v)
            for v in ("300 000", "1 500", "1 500", "12,5", "NA", "ns", "NS")
        ],
        rent_grid=[rent(piece="2,0"), rent(piece="2.5", ville="Lyon")],
        social_programmes=[programme(nb_pls="12,0", nb_plai="12.0", arrdt="x")],
    )
    expected = [
        ("mutation_lines", "valeur_fonciere", "9 9", 3, "1 500"),
        ("mutation_lines", "valeur_fonciere", "ns", 1, "ns"),
        ("mutation_lines", "valeur_fonciere", "NS", 1, "NS"),
        ("rent_grid", "piece", "9.9", 1, "2.5"),
        ("social_programmes", "nb_pls", "9,9", 1, "12,0"),
    ]
    assert_same_rows(run("unparsed_numbers", **tables), expected)


def test_duplicate_lines_are_compared_as_text_within_each_file(run):
    lines = [
        line(),
        line(),
        line(surface_terrain="NA"),
        line(surface_reelle_bati="50,0"),
        line(2023),
    ]
    lines += [line(id_mutation=mutation_id) for mutation_id in (None, "", "m2")] + [
        line(id_mutation="m2", lot1_numero="8")
    ]
    expected = [
        ("dvf_paris_2022.csv.gz", "m1", 4, 2, 3),
        ("dvf_paris_2022.csv.gz", None, 2, 1, 2),
    ]
    assert_same_rows(run("repeated_sale_lines", mutation_lines=lines), expected)


def test_lateness_compares_sale_year_with_file_year(run):
    sale_dates = [
        "2021-12-31",
        "2022-01-01",
        "2022-12-31",
        "2023-01-01",
        "2022-02-30",
        None,
    ]
    lines = [line(date_mutation=sale_date) for sale_date in sale_dates]
    lines += [line(date_mutation="2022-01-31", id_mutation="NA"), line("old")]
    expected = [
        (2022, date(2021, 12, 1), "late", 1, 1),
        (2022, date(2022, 1, 1), "on_time", 2, 1),
        (2022, date(2022, 12, 1), "on_time", 1, 1),
        (2022, date(2023, 1, 1), "early", 1, 1),
        (2022, None, "undated", 2, 1),
    ]
    assert_same_rows(run("late_sales_by_file", mutation_lines=lines), expected)


def test_programme_total_check_reports_first_failing_rule(run):
    valid_rows = [
        programme(),
        programme(nb_logmt_total="6", nb_pls=None, id_livraison=None),
    ]
    invalid_rows = [
        programme(nb_logmt_total="0", nb_pls=None),
        programme(nb_pls="x"),
        *[programme(nb_logmt_total="1")] * 2,
    ]
    result = run(
        "social_housing_total_check", social_programmes=valid_rows + invalid_rows
    )
    expected = [
        (0, 6, -6, "not_positive"),
        (10, 6, 4, "incomplete"),
        *[(1, 10, -9, "mismatch")] * 2,
    ]
    assert_same_rows(result, [("s1", 2020, "75011", *row) for row in expected])


def test_rent_grid_check_counts_conflicts_invalid_bands_and_cells_missing_since_previous_year(
    run,
):
    rents = [rent(annee="2021", piece=rooms) for rooms in "123"] + [
        rent(annee="2024", piece="4")
    ]
    rents += [rent(piece="1"), rent(piece="1"), rent(id_quartier=None)]
    rents += [
        rent(ref="17"),
        rent(ref="30"),
        rent(ref="30,1"),
        rent(ref="16", epoque=None),
    ]
    expected = [
        (2021, 41, 3, 0, 3, 0, 0),
        (2022, 41, 6, 2, 2, 1, 1),
        (2024, 41, 1, 0, 1, 0, 0),
    ]
    assert_same_rows(run("rent_grid_check", rent_grid=rents), expected)


def test_crosswalk_maps_postal_and_insee_codes_to_same_district(run):
    tables = make_record_tables(
        mutation_lines=[
            line(code_postal=code)
            for code in ("75011", "75011", "75011.0", "75116", "75021", None)
        ],
        commune_populations=[
            place(),
            place(com_arm_code="75116"),
            place(com_arm_code="75121"),
        ],
        boundary_files=boundaries(feature({}, c_arinsee=75111), feature({})),
    )
    expected = [
        ("sales", "75011", "75111", 2, 5),
        ("sales", "75011.0", "75111", 1, 5),
        ("sales", "75116", "75116", 1, 2),
        ("sales", "75021", None, 1, None),
        ("sales", None, None, 1, None),
        ("social_housing", "75011", "75111", 1, 5),
        ("population", "75111", "75111", 1, 5),
        ("population", "75116", "75116", 1, 2),
        ("population", "75121", None, 1, None),
        ("income", "75111", "75111", 1, 5),
        ("boundaries", "75111", "75111", 1, 5),
        ("boundaries", "", None, 1, None),
    ]
    assert_same_rows(run("district_code_crosswalk", **tables), expected)


def test_sales_cube_computes_median_per_grouping_set(run):
    lines = with_sequential_ids(
        make_sale_line(2000, 10),
        make_sale_line(4000, 30),
        make_sale_line(9000, 60, 2023, type_local="Maison"),
    )
    flat_stats = (2, 140e3, 40.0, 3500.0, 3000.0)
    house_stats = (1, 540e3, 60.0, 9000.0, 9000.0)
    total_stats = (3, 680e3, 100.0, 6800.0, 4000.0)
    groups = [
        (2022, "Appartement", *flat_stats),
        (2022, None, *flat_stats),
        (None, "Appartement", *flat_stats),
        (None, None, *total_stats),
    ]
    groups += [
        (2023, "Maison", *house_stats),
        (2023, None, *house_stats),
        (None, "Maison", *house_stats),
    ]
    expected = [(district, *group) for district in ("75111", None) for group in groups]
    assert_same_rows(run("sales_cube", mutation_lines=lines + lines[:1]), expected)


def test_room_class_counts_sum_to_total(run):
    room_counts = ["1", "2", "4", "5", "9", "0", None, "2,5"]
    lines = [
        make_sale_line(5000, 10 * (i + 1), nombre_pieces_principales=count)
        for i, count in enumerate(room_counts)
    ]
    lines[0]["type_local"] = lines[1]["type_local"] = "Maison"
    result = run("dwelling_mix", mutation_lines=[*lines, line(code_postal="92100")])
    assert_same_rows(result, [("75111", 2022, 8, 1, 1, 0, 1, 2, 3, 0.25, 45.0)])


def test_top_streets_requires_ten_sales_and_breaks_ties_by_name(run):
    medians = {"É": 7000, "Z": 7000, "B": 7000, "C": 8000, "D": 9000, " ": 20_000}
    lines = [
        make_sale_line(price, adresse_nom_voie=street)
        for street, price in medians.items()
    ] * 10
    lines += [
        make_sale_line(9000, adresse_nom_voie=" rue\t é"),
        make_sale_line(11_000, adresse_nom_voie="RUE É"),
    ] * 5
    lines += [make_sale_line(30_000, adresse_nom_voie="NINE")] * 9 + [
        make_sale_line(30_000, adresse_nom_voie="NINE", code_postal="75001")
    ]
    ranking = [
        ("RUE É", 10_000.0),
        ("D", 9000.0),
        ("C", 8000.0),
        ("B", 7000.0),
        ("Z", 7000.0),
    ]
    expected = [
        ("75111", rank, street, 10, price)
        for rank, (street, price) in enumerate(ranking, start=1)
    ]
    assert_same_rows(run("top_streets", mutation_lines=lines), expected)


def test_equal_prices_get_equal_ranks_and_percentiles(run):
    lines = with_sequential_ids(
        make_sale_line(2000),
        make_sale_line(3000),
        make_sale_line(3000),
        make_sale_line(9000),
        make_sale_line(2500, year=2023),
    )
    result = run("sale_price_percentile", mutation_lines=lines).drop(
        "district", "annee", "prix_m2"
    )
    expected = [
        ("0", 5, 0.2, 0.25),
        ("1", 2, 0.8, 0.75),
        ("2", 2, 0.8, 0.75),
        ("3", 1, 1.0, 1.0),
        ("4", 4, 0.4, 1.0),
    ]
    assert_same_rows(result, expected)


def test_frequent_streets_include_street_at_half_percent_threshold(run):
    counts = {"A": 989, "B": 5, "b": 3, "B ": 3, "NA": 50, None: 50}
    lines = [
        line("old", adresse_nom_voie=street)
        for street, count in counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        run("approx_frequent_streets", mutation_lines=lines),
        [("A", 989, 1000), ("B", 5, 1000)],
    )


def test_furnished_premium_uses_only_exact_label_matches(run):
    rents = [
        rent(ref="20"),
        rent(ref="20", id_quartier="42"),
        rent(ref="30", meuble_txt="meublé", id_quartier=None),
    ]
    rents += [
        rent(ref="50", meuble_txt="Meublé"),
        rent(piece="4 et plus"),
        rent(code_grand_quartier="9201201"),
    ]
    expected = [
        ("75111", 2022, 2, 4, 2, 30.0, 20.0, 50.0, 1.5),
        ("75111", 2022, None, 1, 1, 25.0, 25.0, 25.0, None),
    ]
    assert_same_rows(run("rent_by_district", rent_grid=rents), expected)


def test_rental_yield_joins_flats_to_unfurnished_rents_by_room_class(run):
    lines = [
        make_sale_line(price, nombre_pieces_principales=rooms)
        for price, rooms in ((4000, "4"), (8000, "7"), (9000, "3"))
    ]
    lines += [make_sale_line(9000, nombre_pieces_principales="4", type_local="Maison")]
    lines += [line(nombre_pieces_principales=rooms) for rooms in ("0", None)]
    rents = [
        rent(piece="4", ref="20"),
        rent(piece="4", ref="30"),
        rent(piece="4", ref="90", meuble_txt="meublé"),
    ]
    rents += [rent(piece="0"), rent(piece=None), rent(piece="3", annee="2021")]
    result = run("rental_yield", mutation_lines=lines, rent_grid=rents)
    assert_same_rows(result, [("75111", 2022, 4, 2, 2, 6000.0, 25.0, 0.05)])


def test_affordability_uses_positive_incomes_and_keeps_districts_without_income_data(
    run,
):
    lines = with_sequential_ids(
        make_sale_line(4000, 25),
        make_sale_line(8000, 25),
        make_sale_line(5000, code_postal="75001"),
    )
    blocks = [block(dec_med21=income) for income in ("20000", "40000", "0", "-1", "ns")]
    result = run("housing_affordability", mutation_lines=lines, block_incomes=blocks)
    assert_same_rows(
        result,
        [("75111", 2022, 2, 30_000.0, 5.0, 5.0), ("75101", 2022, 1, None, None, None)],
    )


def test_housing_stock_joins_latest_population_as_of_each_year(run):
    programmes = [programme(annee=year) for year in ("2016", "2018", "2018", "2020")]
    programmes += [programme(annee="2023", nb_logmt_total="-5", nb_pls=None)]
    populations = [("2018", "1000"), ("2018", "2000"), ("2021", "0")]
    population_rows = [
        place(geo_year=year, com_arm_pop_mun=residents)
        for year, residents in populations
    ]
    expected = [
        ("75111", 2016, 1, 10, 1, 2, 3, 4, 10, None, None, None),
        ("75111", 2018, 2, 20, 2, 4, 6, 8, 30, 2018, 2000, 15.0),
        ("75111", 2020, 1, 10, 1, 2, 3, 4, 40, 2018, 2000, 20.0),
        ("75111", 2023, 1, -5, 1, 2, 3, 0, 35, 2021, 0, None),
    ]
    assert_same_rows(
        run(
            "social_housing_stock",
            social_programmes=programmes,
            commune_populations=population_rows,
        ),
        expected,
    )


def test_normalized_addresses_match_only_within_same_district(run):
    addresses = ["3, allée de l'Été", "3 ALL DE L ETE", "3 placette", " - ", None]
    sale_address = {"adresse_numero": "3", "adresse_nom_voie": "Allee de l’été"}
    lines = [
        make_sale_line(4000, **sale_address),
        make_sale_line(6000, **sale_address),
        make_sale_line(9000, **sale_address, code_postal="75001"),
    ]
    lines += [make_sale_line(9000, adresse_numero=None, adresse_nom_voie="3 PLACETTE")]
    programmes = [programme(adresse_programme=address) for address in addresses]
    result = run(
        "match_programme_addresses", social_programmes=programmes, mutation_lines=lines
    )
    assert_same_rows(
        result,
        [
            ("75111", "3 ALL DE L ETE", 2, 20, 2, 5000.0),
            ("75111", "3 PLACETTE", 1, 10, 0, None),
        ],
    )


def test_polygon_holes_are_outside_and_overlaps_resolve_to_lowest_district_code(run):
    declared_district = feature(
        make_polygon(make_square(0, 0, 10), make_square(1, 1, 2)), c_arinsee=75111
    )
    boundary_rows = boundaries(
        declared_district,
        declared_district,
        feature(make_polygon(make_square(8, 8, 4)[::-1]), c_arinsee=75102),
    )
    positions = [
        ("5", "5"),
        ("2", "2"),
        ("9", "9"),
        ("180", "90"),
        ("5", "90,1"),
        (None, "5"),
    ]
    lines = with_sequential_ids(*(line(longitude=x, latitude=y) for x, y in positions))
    expected = [
        ("75111", "match"),
        (None, "outside"),
        ("75102", "mismatch"),
        (None, "outside"),
    ]
    expected += [(None, "unlocated")] * 2
    result = run(
        "locate_sales_in_districts", mutation_lines=lines, boundary_files=boundary_rows
    )
    assert_same_rows(
        result, [(str(index), "75111", *row) for index, row in enumerate(expected)]
    )


def test_reference_rent_uses_unfurnished_rents_of_lowest_matching_neighbourhood_id(run):
    rents = [
        rent(piece="4", ref="20"),
        rent(piece="4", ref="30", epoque="Apres 1990", geo_shape="{cut off"),
    ]
    rents += [
        rent(piece="4", ref="90", meuble_txt="meublé"),
        rent(piece="4", ref="90", annee="2021"),
    ]
    rents += [
        rent(
            piece="4",
            ref="10",
            id_quartier="100",
            geo_shape=json.dumps(make_polygon(make_square(2, 48, 1))),
        )
    ]
    lines = [
        make_sale_line(6000, nombre_pieces_principales="6", longitude=x)
        for x in ("2.38", "2.9", "5")
    ]
    lines += [line(nombre_pieces_principales=None)]
    expected = [("0", 41, 25.0, 1250.0, 0.05), ("1", 100, 10.0, 500.0, 0.02)]
    expected += [("2", None, None, None, None), ("3", 41, None, None, None)]
    assert_same_rows(
        run(
            "sale_reference_rent",
            mutation_lines=with_sequential_ids(*lines),
            rent_grid=rents,
        ),
        expected,
    )


def test_price_grid_assigns_boundary_points_to_northeast_cell(run):
    lines = [
        make_sale_line(price, longitude="2", latitude="48", code_postal=None)
        for price in (2000, 3000, 10_000)
    ]
    lines += [
        make_sale_line(4000, longitude="1.9999", latitude="47.9999"),
        make_sale_line(5000, longitude="-0.001", latitude="-0.001"),
    ]
    expected = [
        (512, 24_576, 3, 5000.0, 3000.0),
        (511, 24_575, 1, 4000.0, 4000.0),
        (-1, -1, 1, 5000.0, 5000.0),
    ]
    assert_same_rows(
        run("price_grid", mutation_lines=[*lines, line(latitude="91")]), expected
    )
