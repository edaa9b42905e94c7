"""Models against direct fits, held-out accuracy and planted cases. The built rows are made up for the tests."""

import math
import random
from datetime import date, timedelta
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from mansard.datasets import Datasets
from mansard.models import queries
from mansard.models.anomalies import score_unusual_sales
from mansard.models.forecast import forecast_district_prices
from mansard.models.hedonic import hedonic_price_model
from mansard.models.holding import resale_survival
from mansard.models.poverty import impute_poverty_rate
from mansard.models.price_index import repeat_sales_index
from mansard.models.segments import segment_neighbourhoods
from mansard.models.valuation import value_dwellings
from mansard.operators.clustering import nearest_cluster
from mansard.workspace import checkpoint
from tests.builders import block, dwelling_sales, frame, make_text_df
from tests.compare import DuckDBClient, assert_same_rows

RESALES_SCHEMA = "previous_date date, sale_date date, price_ratio double"
RENTS_SCHEMA = "id_quartier long, nombre_pieces long, type_location string, loyer_reference_m2 double"
SALES_SCHEMA = "code_postal string, date_mutation string, prix_m2 double"


@pytest.fixture
def dice():
    return random.Random(13)


@pytest.fixture(scope="module")
def duck(medium_tables):
    return DuckDBClient(medium_tables)


def test_repeat_sales_index_matches_least_squares_fit(spark, dice):
    quarters = [date(2021 + n // 4, n % 4 * 3 + 1, 1) for n in range(8)]
    holding_periods = [sorted(dice.sample(range(6), 2)) for _ in range(60)]
    log_returns = [
        0.02 * (sold - bought) + dice.gauss(0, 0.1) for bought, sold in holding_periods
    ]
    design = np.array(
        [np.eye(6)[sold] - np.eye(6)[bought] for bought, sold in holding_periods]
    )
    log_levels = [0, *np.linalg.lstsq(design[:, 1:], log_returns)[0]]
    expected = [
        (quarters[n], int(abs(design[:, n]).sum()), 100 * math.exp(log_levels[n]))
        for n in range(6)
    ]

    rows = [
        (quarters[bought] + timedelta(45), quarters[sold], math.exp(log_return))
        for (bought, sold), log_return in zip(holding_periods, log_returns, strict=True)
    ]
    rows += [
        (quarters[6], quarters[7], 2.0),
        (date(2019, 1, 1), date(2019, 3, 31), 3.0),
    ]
    disconnected = [(quarters[6], 1, None), (quarters[7], 1, None)]
    assert_same_rows(
        repeat_sales_index(frame(spark, rows, RESALES_SCHEMA)), expected + disconnected
    )
    assert repeat_sales_index(frame(spark, [], RESALES_SCHEMA)).isEmpty()


def test_hedonic_model_recovers_coefficients_and_returns_null_for_degenerate_fits(
    spark, dice
):
    def make_sale(district, area, days):
        price = 400_000 * (area / 50) ** 0.9 * 1.05 ** (days / 365.25)
        sale_date = date(2021, 1, 1) + timedelta(days)
        return {
            "district": district,
            "surface_reelle_bati": area,
            "sale_date": sale_date,
            "prix_m2": price / area,
        }

    sales = [
        make_sale("exact", dice.uniform(10, 200), dice.randrange(1000))
        for _ in range(10)
    ]
    sales += [
        make_sale("few", dice.uniform(10, 200), dice.randrange(1000)) for _ in range(9)
    ]
    sales += [make_sale("same area", 33.3, days) for days in range(20)]
    sales += [make_sale("collinear", 10 * 1.1**days, days) for days in range(20)]
    unfitted = [
        (name, n, None, None, None, None)
        for name, n in (("few", 9), ("same area", 20), ("collinear", 20))
    ]
    fitted = ("exact", 10, 400_000.0, 0.9, 1.05, 1.0)
    assert_same_rows(
        hedonic_price_model(dwelling_sales(spark, sales)), [fitted, *unfitted]
    )


def test_resale_survival_right_censors_purchases_without_resale(spark):
    sale_days_by_lot = {"a": [0, 100], "b": [0], "c": [250], "d": [400]}
    sales = [
        {
            "id_parcelle": "p",
            "lot1_numero": lot,
            "sale_date": date(2021, 1, 1) + timedelta(day),
        }
        for lot, days in sale_days_by_lot.items()
        for day in days
    ]
    curve = resale_survival(dwelling_sales(spark, [*sales, {}])).drop("district")
    assert_same_rows(
        curve, [(0, 5, 0, 1.0), (1, 4, 1, 0.75), (3, 2, 0, 0.75), (4, 1, 0, 0.75)]
    )


def test_valuation_beats_district_median_baseline_without_target_leakage(
    spark, medium_tables
):
    sales = checkpoint(Datasets(spark, medium_tables).dwelling_sales())
    pdf = sales.toPandas()
    is_holdout = pdf.annee == pdf.annee.max()
    estimates = dict(
        value_dwellings(sales).select("id_mutation", "estimated_value").collect()
    )
    holdout = pdf[is_holdout]
    assert set(estimates) == set(holdout.id_mutation)

    baseline = (
        holdout.district.map(pdf[~is_holdout].groupby("district").prix_m2.median())
        * holdout.surface_reelle_bati
    )
    error, baseline_error = (
        (pred / holdout.valeur_fonciere - 1).abs().median()
        for pred in (holdout.id_mutation.map(estimates), baseline)
    )
    assert error <= 0.95 * baseline_error

    masked_cols = {
        name: expr(f"if(annee = {pdf.annee.max()}, 1, {name})")
        for name in ("prix_m2", "valeur_fonciere")
    }
    masked_estimates = value_dwellings(sales.withColumns(masked_cols).repartition(3))
    assert (
        dict(masked_estimates.select("id_mutation", "estimated_value").collect())
        == estimates
    )


def test_valuation_tolerates_missing_features_and_is_null_without_history(spark):
    incomplete_sale = {
        "district": "75101",
        "nombre_pieces_principales": None,
        "longitude": None,
        "latitude": 1e300,
    }
    sales = dwelling_sales(spark, [{"sale_date": date(2021, 5, 5)}, incomplete_sale])
    assert value_dwellings(sales).first().estimated_value == pytest.approx(
        500_000, rel=0.01
    )
    assert value_dwellings(sales.where("annee = 2022")).collect() == [
        ("s1", "75101", 500_000.0, None)
    ]


def test_forecast_beats_historical_median_baseline(spark, medium_tables, duck):
    forecasts = queries.forecast_district_prices(spark, medium_tables).toPandas()
    actuals = duck.rows("""
        SELECT district, date_trunc('month', sale_date)::DATE, count(*), median(prix_m2)
        FROM @kept_lines(mutation_reissue)
        WHERE district IS NOT NULL AND sale_date BETWEEN '2025-01-01' AND '2025-06-30'
        GROUP BY ALL
    """)
    observed = forecasts[forecasts.n_actual > 0].drop(columns="forecast_prix_m2")
    assert_same_rows(observed.itertuples(index=False), actuals)

    medians = dict(
        duck.rows(
            "SELECT district, median(prix_m2) FROM @district_sales WHERE year(sale_date) < 2025 GROUP BY ALL"
        )
    )
    eval_set = forecasts[forecasts.n_actual >= 10]
    error, baseline_error = (
        (pred / eval_set.actual_prix_m2 - 1).abs().mean()
        for pred in (eval_set.forecast_prix_m2, eval_set.district.map(medians))
    )
    assert len(eval_set) >= 20 and error <= baseline_error


def test_forecast_follows_damped_trend_and_ignores_future_data(spark):
    uptrend_rows = [
        ("75001", f"2024-{month:02d}-10", 8000 * 1.01**month) for month in range(1, 13)
    ] * 100
    other_rows = [
        ("75002", "1900-01-01", 3000.0),
        ("75001", "2025-01-01", 50_000.0),
        ("75003", "2025-01-01", 1000.0),
    ]
    sales = frame(spark, uptrend_rows + other_rows, SALES_SCHEMA)
    first, second = (
        sorted(
            row[:3]
            for row in forecast_district_prices(
                sales, frame(spark, actuals, SALES_SCHEMA)
            ).collect()
        )
        for actuals in (
            [],
            [("75001", "2025-02-02", 1000.0), ("75001", "2024-12-12", 1000.0)] * 500,
        )
    )
    assert first == second and len(first) == 12
    damped_trend = [
        8000 * 1.01 ** (12 + months)
        for months in accumulate(0.95**n for n in range(1, 7))
    ]
    assert [price for *_, price in first[:6]] == pytest.approx(damped_trend, rel=0.02)
    assert all(1000 <= price <= 50_000 for *_, price in first[6:])


def test_segmentation_cost_is_close_to_brute_force_optimum(spark, dice):
    keys = list(product(range(8), (1, 4), ("meublé", "non meublé")))
    rents = frame(
        spark,
        [(*key, dice.uniform(15, 40)) for key in keys] + [(8, 1, "meublé", 20.0)],
        RENTS_SCHEMA,
    )
    rows = sorted(segment_neighbourhoods(rents).collect())
    assert [row.id_quartier for row in rows] == list(range(8))
    features = np.array([row[1:4] for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def inertia(assignments):
        one_hot = np.eye(4)[np.array(assignments)]
        sums = np.einsum("apc,pf->acf", one_hot, points)
        return (points**2).sum() - (
            (sums**2).sum(axis=2) / np.maximum(one_hot.sum(axis=1), 1)
        ).sum(axis=1)

    assert (
        inertia([[row.segment - 1 for row in rows]])[0]
        <= 1.25 * inertia(list(product(range(4), repeat=8))).min()
    )
    repartitioned_rows = sorted(segment_neighbourhoods(rents.repartition(5)).collect())
    assert [row.segment for row in repartitioned_rows] == [row.segment for row in rows]


def test_clustering_recovers_imbalanced_clusters_and_warns_if_not_converged(
    spark, caplog
):
    centres = np.array([[0, 0, 0], [4, 0, 0], [0, 4, 1], [60, 60, 60]])
    y_true = np.repeat(np.arange(4), [3000, 1500, 490, 10])
    points = centres[y_true] + np.random.default_rng(0).normal(size=(len(y_true), 3))
    df = frame(spark, points.tolist(), "x double, y double, z double")
    y_pred = np.array(df.select(nearest_cluster(df, df.columns, 4)).collect())[:, 0] - 1

    def sq_distances(labels):
        return (
            (
                points[:, None]
                - [points[labels == cluster].mean(axis=0) for cluster in range(4)]
            )
            ** 2
        ).sum(axis=2)

    assert (
        sq_distances(y_pred)[np.arange(len(y_pred)), y_pred].sum()
        <= 1.02 * sq_distances(y_true).min(axis=1).sum()
    )
    assert (sq_distances(y_pred).argmin(axis=1) == y_pred).mean() >= 0.95
    assert "not settled" not in caplog.text
    nearest_cluster(df, df.columns, 4, restarts=1, max_passes=1)
    assert "not settled" in caplog.text


def test_identical_neighbourhoods_form_one_segment(spark):
    rents = frame(
        spark,
        [
            (*key, 20.1)
            for key in product((1, 2, None), (1, 4), ("meublé", "non meublé"))
        ],
        RENTS_SCHEMA,
    )
    assert_same_rows(
        segment_neighbourhoods(rents), [(1, 20.1, 1.0, 1.0, 1), (2, 20.1, 1.0, 1.0, 1)]
    )


def test_imputation_halves_median_baseline_error_without_target_leakage(
    spark, medium_tables
):
    blocks = Datasets(spark, medium_tables).raw("block_incomes")
    result = impute_poverty_rate(blocks).toPandas().set_index("code_iris")
    observed = result[~result.is_imputed]
    assert result.estimated_rate.between(0, 100).all()
    assert result.filled_rate.equals(result.taux_pauvrete.fillna(result.estimated_rate))
    error = (observed.estimated_rate - observed.taux_pauvrete).abs().mean()
    assert (
        error
        <= 0.5 * (observed.taux_pauvrete.median() - observed.taux_pauvrete).abs().mean()
    )

    code = observed.index[0]
    perturbed = blocks.withColumn(
        "dec_tp6021", when(col("iris") == code, "99").otherwise(col("dec_tp6021"))
    )
    perturbed_result = impute_poverty_rate(perturbed.repartition(3)).where(
        col("code_iris") == code
    )
    assert perturbed_result.first().estimated_rate == observed.estimated_rate[code]


def test_imputation_tolerates_invalid_predictors_and_is_null_without_observed_rates(
    spark,
):
    invalid = block(
        dec_med21="-5", dec_tp6021="ns", dec_q121="0", dec_d921="1e300", dec_pimp21=None
    )
    valid = [block(iris=f"92012{i:04d}") for i in range(12)]
    assert impute_poverty_rate(
        make_text_df(spark, [invalid, *valid])
    ).first().filled_rate == pytest.approx(12.5, abs=0.1)
    assert impute_poverty_rate(make_text_df(spark, [invalid])).collect() == [
        ("751119901", None, None, None, True)
    ]


def test_injected_anomalies_score_above_all_normal_sales(spark, dice):
    def make_normal_sale(i):
        rooms = dice.randrange(1, 7)
        return {
            "id_parcelle": "p",
            "lot1_numero": str(i % 600),
            "sale_date": date(2021, 1, 1)
            + timedelta(i // 600 * 700 + dice.randrange(400)),
            "nombre_pieces_principales": rooms,
            "surface_reelle_bati": rooms * dice.lognormvariate(3.1, 0.1),
            "prix_m2": dice.lognormvariate(9.2, 0.1),
            "longitude": dice.choice([None, dice.gauss(2.38, 0.005)]),
        }

    flipped = {"id_parcelle": "q", "lot1_numero": "1"}
    anomalies = {
        "price": {"prix_m2": 30_000.0},
        "latitude": {"latitude": 2.38},
        "rooms": {"nombre_pieces_principales": 1, "surface_reelle_bati": 130.0},
        "resale_speed": flipped | {"sale_date": date(2022, 3, 6)},
    }
    sales = [
        *map(make_normal_sale, range(900)),
        flipped,
        *(sale | {"id_mutation": name} for name, sale in anomalies.items()),
    ]
    scored = sorted(
        score_unusual_sales(dwelling_sales(spark, sales)).collect(),
        key=lambda row: -row.score,
    )
    assert len(scored) == len(sales)
    assert {(row.id_mutation, row.main_reason) for row in scored[:4]} == {
        (name, name) for name in anomalies
    }
    assert [row.needs_review for row in scored] == [True] * 4 + [False] * (
        len(scored) - 4
    )
