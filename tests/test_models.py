"""Model tests for holdout accuracy, scored independently in plain Python, and for target leakage."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from celeiro.analytics.harvests import crop_year_panel
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StoredStar
from celeiro.models import yields
from celeiro.models.prices import backtest_prices, price_forecast
from celeiro.models.scoreboard import model_scores
from celeiro.models.zones import climate_zones, cluster_profiles
from celeiro.operators.frames import materialise
from tests.support import query_duckdb, collect_sorted_rows

HOLDOUT_YEAR = 2024
KEYS = ["cultura", "codigo_ibge"]


@pytest.fixture(scope="module")
def panel(spark, large_landing):
    return materialise(crop_year_panel(spark, large_landing), "panel")


@pytest.fixture(scope="module")
def expected(panel):
    return yields.predict_yields(panel, HOLDOUT_YEAR)


def with_outcomes(predictions_df, panel):
    """Return the training rows and the planted holdout rows joined to their predictions, excluding null yields."""
    panel_pdf = panel.toArrow().to_pandas()
    planted_pdf = panel_pdf[
        (panel_pdf.ano == HOLDOUT_YEAR) & (panel_pdf.area_plantada_ha > 0)
    ]
    predictions_pdf = predictions_df.toArrow().to_pandas()
    assert len(predictions_pdf) == len(planted_pdf)
    assert predictions_pdf.notna().all(axis=None)
    holdout_pdf = planted_pdf.merge(predictions_pdf, on=KEYS, validate="one_to_one")
    return panel_pdf[panel_pdf.ano < HOLDOUT_YEAR].dropna(
        subset="yield_t_ha"
    ), holdout_pdf.dropna(subset="yield_t_ha")


def test_yield_model_beats_municipal_mean_baseline(panel, expected):
    backtest = yields.backtest_yields(expected, HOLDOUT_YEAR)
    train_pdf, holdout_pdf = with_outcomes(backtest.reported_as("predicted"), panel)
    crop_mean = holdout_pdf.cultura.map(train_pdf.groupby("cultura").yield_t_ha.mean())
    naive = holdout_pdf.join(
        train_pdf.groupby(KEYS).yield_t_ha.mean().rename("naive"), on=KEYS
    ).naive.fillna(crop_mean)
    score, baseline = (
        ((prediction - holdout_pdf.yield_t_ha).abs() / crop_mean).mean()
        for prediction in (holdout_pdf.predicted, naive)
    )
    assert holdout_pdf.predicted.min() >= 0
    assert score < 0.7 * baseline
    assert backtest.scores().first()[1:] == pytest.approx(
        (len(holdout_pdf), score, baseline)
    )


def test_failure_model_beats_crop_failure_rate_baseline(panel, expected):
    backtest = yields.backtest_failures(expected, HOLDOUT_YEAR)
    train_pdf, holdout_pdf = with_outcomes(backtest.reported_as("predicted"), panel)
    naive = holdout_pdf.cultura.map(
        (train_pdf.yield_t_ha < 1).groupby(train_pdf.cultura).mean()
    )
    score, baseline = (
        ((prediction - (holdout_pdf.yield_t_ha < 1)) ** 2).mean()
        for prediction in (holdout_pdf.predicted, naive)
    )
    assert holdout_pdf.predicted.between(0, 1).all()
    assert score < 0.9 * baseline
    assert backtest.scores().first()[1:] == pytest.approx(
        (len(holdout_pdf), score, baseline)
    )


def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    panel, expected
):
    masked_df = panel.withColumn(
        "yield_t_ha",
        F.when(F.col("ano") < HOLDOUT_YEAR, F.col("yield_t_ha")).otherwise(0.5),
    )
    rerun_df = yields.predict_yields(masked_df.repartition(5), HOLDOUT_YEAR)
    for backtest in (yields.backtest_yields, yields.backtest_failures):
        original_rows, rerun_rows = (
            collect_sorted_rows(backtest(df, HOLDOUT_YEAR).rows, *KEYS, "prediction")
            for df in (expected, rerun_df)
        )
        assert original_rows == rerun_rows


def test_models_fit_single_training_row_and_skip_crops_without_training_data(
    panel, frame
):
    rows = [
        ("soja", "1", 2023, 2.0),
        ("soja", "2", HOLDOUT_YEAR, None),
        ("trigo", "1", HOLDOUT_YEAR, 1.0),
    ]
    sparse_df = frame(
        rows, "cultura string, codigo_ibge string, ano int, yield_t_ha double"
    )
    sparse_df = panel.limit(0).unionByName(
        sparse_df.withColumn("area_plantada_ha", F.lit(1.0)), allowMissingColumns=True
    )
    predictions_df = yields.predict_yields(sparse_df, HOLDOUT_YEAR)
    assert collect_sorted_rows(
        yields.backtest_yields(predictions_df, HOLDOUT_YEAR).reported_as("x")
    ) == [("soja", "2", 2.0)]
    assert collect_sorted_rows(
        yields.backtest_failures(predictions_df, HOLDOUT_YEAR).reported_as("x")
    ) == [("soja", "2", 0.0)]


def test_models_handle_infinite_weather_values(panel, frame):
    infinite_rain_df = panel.withColumn(
        "rain_mm", F.when(F.col("uf") == "MT", math.inf).otherwise(F.col("rain_mm"))
    )
    assert all(
        math.isfinite(value)
        for (value,) in collect_sorted_rows(
            yields.predict_yields(infinite_rain_df, HOLDOUT_YEAR), "expected"
        )
    )
    profiles_df = frame(
        [("a", [math.inf] + [1] * 23), ("b", [0] * 24)],
        "codigo_ibge string, profile array<double>",
    )
    assert collect_sorted_rows(cluster_profiles(profiles_df), "zone", "distance") == [
        (1, 0.0),
        (2, 0.0),
    ]


def test_price_forecast_beats_twelve_month_mean_baseline(spark, sql, sample_landing):
    medians_query = f"""
        SELECT cultura, upper(uf), ano * 12 + mes, median(valor_kg) FROM ({sql["etl_prices_monthly"]})
        WHERE feed = 'precos_mun_mensal' AND valor_kg > 0 AND uf IS NOT NULL AND mes BETWEEN 1 AND 12
            AND upper(nivel_comercializacao) = 'PRODUTOR'
        GROUP BY ALL"""
    series = defaultdict(dict)
    for crop, state, month, price in collect_sorted_rows(
        query_duckdb(medians_query, sample_landing)
    ):
        series[crop, state][month - HOLDOUT_YEAR * 12] = price
    eligible_keys = [
        key
        for key, prices in series.items()
        if sum(month < 1 for month in prices) >= 24
    ]
    forecasts = collect_sorted_rows(price_forecast(spark, sample_landing))
    assert [row[:3] for row in forecasts] == [
        (*key, month) for key in eligible_keys for month in range(1, 13)
    ]

    errors = []
    for crop, state, month, forecast in forecasts:
        if actual := series[crop, state].get(month):
            naive = statistics.mean(
                [
                    price
                    for price_month, price in series[crop, state].items()
                    if price_month < month
                ][-12:]
            )
            errors.append(
                [abs(prediction - actual) / actual for prediction in (forecast, naive)]
            )
    score, baseline = np.mean(errors, axis=0)
    assert len(errors) >= 150
    assert score < 0.7 * baseline


def test_price_forecast_uses_only_prior_months(sample_lake):
    prices_df = StoredStar(sample_lake).fact(tables.MONTHLY_PRICES)
    through_june_df = prices_df.where(
        F.col("ano") * 12 + F.col("mes") <= HOLDOUT_YEAR * 12 + 6
    )
    full_result, truncated_result = (
        collect_sorted_rows(backtest_prices(df).reported_as("x").where("mes <= 7"))
        for df in (prices_df, through_june_df)
    )
    assert full_result == truncated_result


def test_climate_zone_clusters_are_compact_and_deterministic(
    spark, sql, sample_landing, sample_lake
):
    monthly_query = f"""
        SELECT codigo_ibge, month(data) AS month, avg(precipitacao_total_mm) AS rain, avg(temp_media_c) AS warmth
        FROM ({sql["etl_weather"]}) GROUP BY ALL"""
    profiles_pdf = (
        query_duckdb(monthly_query, sample_landing)
        .to_pandas()
        .pivot(index="codigo_ibge", columns="month")
        .dropna()
    )
    points = (
        (profiles_pdf - profiles_pdf.mean()) / profiles_pdf.std(ddof=0)
    ).to_numpy()
    codes, zones, distances = map(
        np.array, zip(*collect_sorted_rows(climate_zones(spark, sample_landing)))
    )
    assert list(codes) == list(profiles_pdf.index)
    assert set(zones) == set(range(1, 7))

    centroids = np.array([points[zones == zone].mean(axis=0) for zone in range(1, 7)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), zones - 1]
    )
    assert (centroid_distances.argmin(axis=1) == zones - 1).mean() >= 0.95
    assert (distances**2).sum() <= (points**2).sum() / 2
    assert collect_sorted_rows(
        climate_zones(spark, str(sample_lake.root)), "codigo_ibge", "zone"
    ) == list(zip(codes, zones))


def test_clustering_handles_fewer_profiles_than_zones(frame):
    profiles_df = frame(
        [("a", [0.1] * 24), ("b", [0.1] * 24)],
        "codigo_ibge string, profile array<double>",
    )
    assert collect_sorted_rows(cluster_profiles(profiles_df)) == [
        ("a", 1, 0.0),
        ("b", 1, 0.0),
    ]
    assert cluster_profiles(profiles_df.limit(0)).isEmpty()


def test_model_scores_returns_one_row_per_model(spark, sample_lake):
    scores_df = model_scores(spark, str(sample_lake.root), year=2023)
    assert collect_sorted_rows(scores_df, "model", "beats_baseline") == [
        (model, True)
        for model in ("crop_failure_model", "price_forecast", "yield_model")
    ]
