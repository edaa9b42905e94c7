"""Tests for the error bounds of approximate indicators and the edge cases of exact ones."""

import math
from datetime import date
from itertools import product

import pytest

from mansard.indicators import change, prices, queries, rents, residents
from mansard.quality.sales import price_distribution_drift
from tests.builders import frame, make_square
from tests.compare import DuckDBClient, assert_same_rows


@pytest.fixture(scope="module")
def duck(medium_tables):
    return DuckDBClient(medium_tables)


def test_approx_quantile_rank_error_is_within_half_a_percent(
    spark, medium_tables, duck
):
    groups = duck.rows(
        "SELECT district, annee, list(prix_m2 ORDER BY prix_m2) FROM @district_sales GROUP BY CUBE (district, annee)"
    )
    estimates = {
        row[:2]: row
        for row in queries.approx_price_quantiles(spark, medium_tables).collect()
    }
    assert len(estimates) == len(groups)
    for district, year, values in groups:
        row, n = estimates[district, year], len(values)
        assert row.n_sales == n
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            low = max(math.floor((quantile - 0.005) * n), 1)
            high = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert values[low - 1] <= estimate <= values[high - 1]


def test_approx_distinct_counts_are_within_five_percent(spark, medium_tables, duck):
    groups = duck.rows("""
        SELECT district, annee, count(*), count(DISTINCT id_mutation), count(DISTINCT id_parcelle)
        FROM @typed_lines(mutation_lines)
        WHERE district IS NOT NULL AND annee IS NOT NULL
        GROUP BY CUBE (district, annee)
    """)
    estimates = {
        row[:2]: row
        for row in queries.approx_distinct_parcels(spark, medium_tables).collect()
    }
    assert len(estimates) == len(groups)
    for district, year, n_lines, *distinct_counts in groups:
        assert estimates[district, year].n_lines == n_lines
        assert list(estimates[district, year][3:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_stratified_sample_preserves_price_and_date_distributions(
    spark, medium_tables, duck
):
    sales = duck.frame("FROM @single_dwelling_sales")
    sample = queries.stratified_sales_sample(spark, medium_tables).toPandas()
    sampled = sales.merge(
        sample[["id_mutation", "weight"]], on="id_mutation", validate="one_to_one"
    )
    strata = ["district", "annee"]
    assert (
        sampled.groupby(strata).size().to_dict()
        == (sales.groupby(strata).size() / 20).map(math.ceil).to_dict()
    )
    for column in ("prix_m2", "sale_date"):
        for threshold in sampled[column]:
            sample_cdf = sampled.weight[sampled[column] <= threshold].sum() / len(sales)
            assert sample_cdf == pytest.approx(
                (sales[column] <= threshold).mean(), abs=3 / math.sqrt(len(sampled))
            )


def test_rolling_price_trend_fills_missing_months_and_uses_twelve_month_window(spark):
    rows = [
        ("2021-01-31", 1000.0),
        ("2021-01-01", 2000.0),
        ("2021-01-15", 9000.0),
        ("2022-02-01", 4000.0),
        ("x", 1.0),
    ]
    sales = frame(
        spark,
        [("75001", *row) for row in rows],
        "code_postal string, date_mutation string, prix_m2 double",
    )
    series = {
        row.sale_month: row[2:] for row in prices.rolling_price_trend(sales).collect()
    }
    assert len(series) == 14
    assert series[date(2021, 12, 1)] == (0, None, 3, 2000.0)
    assert series[date(2022, 1, 1)] == (0, None, 0, None)
    assert series[date(2022, 2, 1)] == (1, 4000.0, 1, 4000.0)


def test_year_over_year_comparisons_require_consecutive_years(spark):
    rows = [
        ("75001", 2020, 1000.0),
        ("75001", 2020, 3000.0),
        ("75001", 2021, 3000.0),
        ("75001", 2023, 3000.0),
    ]
    sales = frame(
        spark,
        [*rows, ("75002", 2023, 3000.0)],
        "code_postal string, annee long, prix_m2 double",
    )
    assert_same_rows(
        prices.district_price_by_year(sales).select(
            "district", "annee", "yearly_ratio", "price_rank"
        ),
        [
            ("75101", 2020, None, 1),
            ("75101", 2021, 1.5, 1),
            ("75101", 2023, None, 1),
            ("75102", 2023, None, 1),
        ],
    )
    assert price_distribution_drift(sales).collect() == [("75101", 2021, 1, 2, 0.5)]


def test_mix_shift_at_constant_prices_is_attributed_to_mix_effect(spark):
    by_year = {
        2021: [(1, 1000.0), (5, 4000.0)],
        2022: [(1, 1000.0), (4, 4000.0), (7, 4000.0)],
        2023: [(4, 4600.0)],
    }
    rows = [
        ("75001", "Maison", year, *sale)
        for year, sales in by_year.items()
        for sale in sales
    ]
    schema = "code_postal string, type_local string, annee long, nombre_pieces_principales long, prix_m2 double"
    assert_same_rows(
        change.price_change_breakdown(frame(spark, rows, schema)),
        [
            ("75101", 2022, 2500.0, 3000.0, 0.0, 500.0),
            ("75101", 2023, 3000.0, 4600.0, 500.0, 1100.0),
        ],
    )


def test_rent_history_closes_version_on_value_change_or_year_gap(spark):
    yearly_rents = [
        (2019, 20.0),
        (2020, 20.0),
        (2020, 19.0),
        (2022, 20.0),
        (2023, 21.0),
    ]
    rows = [(1, 2, "old", "meublé", *rent) for rent in yearly_rents] + [
        (1, None, "old", "meublé", 2030, 5.0)
    ]
    key_schema = (
        "id_quartier long, nombre_pieces long, epoque string, type_location string"
    )
    history = rents.rent_history(
        frame(spark, rows, f"{key_schema}, annee long, loyer_reference_m2 double")
    )
    expected = [
        (1, 2019, 2020, 20.0, False),
        (2, 2022, 2022, 20.0, False),
        (3, 2023, 2023, 21.0, True),
    ]
    assert sorted(row[4:] for row in history.collect()) == expected


def test_gini_matches_pairwise_definition(spark):
    incomes = [10.0, 10.0, 10.0, 25.0, 70.0]
    rows = [("75101", income, None) for income in (*incomes, 0.0)] + [
        ("75199", 5.0, 1.0)
    ]
    blocks = frame(
        spark,
        rows,
        "code_arrondissement string, revenu_median double, taux_pauvrete double",
    )
    gini = sum(abs(a - b) for a, b in product(incomes, repeat=2)) / (
        2 * len(incomes) * sum(incomes)
    )
    expected = [(district, 5, 10.0, 5.2, gini, None) for district in ("75101", None)]
    assert_same_rows(residents.income_inequality(blocks), expected)


def test_density_uses_max_population_and_is_null_without_area(spark):
    rows = [
        ("75101", 2020, 90),
        ("75101", 2020, 100),
        ("75101", 2021, 130),
        ("75102", 2021, 5),
        ("75103", 2021, 5),
    ]
    population = frame(
        spark,
        [*rows, ("75199", 2021, 1)],
        "code_arrondissement string, annee long, population long",
    )
    boundaries = [
        ("75101", [[make_square(0, 0, 0.001)]]),
        ("75102", [[make_square(1, 1, 0)]]),
    ]
    shapes = frame(
        spark, boundaries, "district string, shape array<array<array<array<double>>>>"
    )
    area = (6371 * math.radians(0.001)) ** 2
    assert_same_rows(
        residents.population_density(population, shapes),
        [
            ("75101", 2020, 100, None, area, 100 / area),
            ("75101", 2021, 130, 30, area, 130 / area),
            ("75102", 2021, 5, None, 0.0, None),
            ("75103", 2021, 5, None, None, None),
        ],
    )
