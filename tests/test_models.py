"""Test that models beat their baselines on held-out data, avoid data leakage and handle small datasets."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.definitions import get_sql_definition
from skyledger.models import feels_like, forecasts
from skyledger.models.climate import climate_groups, climate_groups_query
from skyledger.models.linear import LinearModel
from skyledger.models.normals import compute_clipped_city_normals
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import read_published
from tests.support import (
    NOON,
    assert_same_rows,
    make_facts_df,
    run_in_duckdb,
    tuples,
    values,
)


@pytest.fixture
def facts(spark, sample_dir):
    return read_table(spark, sample_dir, "weather_fact")


def read_error_metrics(spark, output_dir) -> tuple:
    return tuples(
        read_published(spark, f"{output_dir}/errors").select(
            "model_error", "baseline_error"
        )
    )[0]


def test_feels_like_model_beats_temperature_baseline(spark, tmp_path, facts):
    scored_df = (
        feels_like.fill_feels_like(facts, str(tmp_path))
        .filter("role = 'test'")
        .select("id", "predicted")
    )
    reloaded_col = feels_like.predict_feels_like(
        LinearModel.load(spark, f"{tmp_path}/model")
    )
    comparison_df = scored_df.join(facts, "id").select(
        "feels_like_celsius", "predicted", "temp_celsius", reloaded_col
    )
    actual, predicted, baseline, reloaded = np.array(tuples(comparison_df)).T
    errors = [
        math.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, baseline)
    ]
    assert errors[0] <= 0.2 * errors[1]
    assert read_error_metrics(spark, tmp_path) == pytest.approx(errors)
    assert reloaded == pytest.approx(predicted)


def test_temperature_forecast_beats_persistence_baseline(spark, tmp_path, facts):
    forecast_df = forecasts.temperature_forecast(facts, str(tmp_path))
    current_temp, actual, predicted = np.array(
        tuples(forecast_df.drop("city_id", "dt_datetime"))
    ).T
    errors = [
        np.abs(estimate - actual).mean() for estimate in (predicted, current_temp)
    ]
    assert errors[0] <= 0.4 * errors[1]
    assert read_error_metrics(spark, tmp_path) == pytest.approx(errors)


def test_rain_forecast_beats_base_rate(spark, tmp_path, facts):
    forecast_df = forecasts.rain_forecast(facts, str(tmp_path))
    rained, probability = np.array(tuples(forecast_df.drop("city_id", "dt_datetime"))).T
    model_error, baseline_error = read_error_metrics(spark, tmp_path)
    assert model_error == pytest.approx(np.mean((probability - rained) ** 2))
    assert model_error <= 0.8 * baseline_error


@pytest.mark.parametrize(
    "train, cut_off",
    [
        (feels_like.fill_feels_like, feels_like.TRAIN_CUTOFF),
        (forecasts.temperature_forecast, forecasts.CUT_OFF),
        (forecasts.rain_forecast, forecasts.CUT_OFF),
    ],
)
def test_no_data_leakage_from_test_period(spark, tmp_path, facts, train, cut_off):
    train(facts, f"{tmp_path}/all")
    train(facts.filter(F.col("dt_datetime") < cut_off.isoformat()), f"{tmp_path}/past")
    full_model, pre_cutoff_model = (
        LinearModel.load(spark, f"{tmp_path}/{name}/model") for name in ("all", "past")
    )
    assert full_model.weights == pytest.approx(pre_cutoff_model.weights, rel=1e-5)


def test_feels_like_model_scores_every_valid_reading(spark, data_dir):
    scored_df = feels_like.feels_like_model_query(spark, data_dir)
    assert_same_rows(
        scored_df.drop("predicted"),
        run_in_duckdb(get_sql_definition("feels_like_roles"), data_dir),
    )
    assert all(map(math.isfinite, values(scored_df, "predicted")))


def test_temperature_forecast_covers_every_test_example(spark, data_dir):
    forecast_df = forecasts.temperature_forecast_query(spark, data_dir)
    examples = run_in_duckdb(get_sql_definition("forecast_examples"), data_dir)
    assert_same_rows(
        forecast_df.drop("predicted_temp"), examples.drop_columns("rained").drop_null()
    )
    assert all(map(math.isfinite, values(forecast_df, "predicted_temp")))


def test_rain_forecast_covers_every_test_example(spark, data_dir):
    forecast_df = forecasts.rain_forecast_query(spark, data_dir)
    examples = run_in_duckdb(get_sql_definition("forecast_examples"), data_dir)
    assert_same_rows(
        forecast_df.drop("rain_probability"),
        examples.select(["city_id", "dt_datetime", "rained"]),
    )
    assert all(
        0 <= probability <= 1 for probability in values(forecast_df, "rain_probability")
    )


@pytest.mark.parametrize(
    "first",
    [datetime(2024, 3, 9), datetime(2024, 2, 29, 12)],
    ids=["no history", "dull history"],
)
def test_models_fall_back_to_current_conditions(spark, tmp_path, first):
    constant_weather = {
        "temp_celsius": 11.0,
        "feels_like_celsius": 11.0,
        "humidity_percent": 50.0,
        "wind_speed_mps": 2.0,
    }
    facts_df = make_facts_df(
        spark,
        [
            {"dt_datetime": first + timedelta(hours=3 * n), **constant_weather}
            for n in range(80)
        ],
    )
    assert set(
        values(feels_like.fill_feels_like(facts_df, f"{tmp_path}/a"), "predicted")
    ) == {11.0}
    assert set(
        values(
            forecasts.temperature_forecast(facts_df, f"{tmp_path}/b"), "predicted_temp"
        )
    ) == {11.0}
    assert set(
        values(forecasts.rain_forecast(facts_df, f"{tmp_path}/c"), "rain_probability")
    ) == {0.0}


def test_climate_clusters_are_compact_and_converged(spark, tmp_path, facts):
    result = np.array(tuples(climate_groups(facts, str(tmp_path))))
    features = result[:, 1:4]
    labels = result[:, 4].astype(int)
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(6)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.45 * (scaled_features**2).sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95

    saved_model = {
        row[0]: row[1:] for row in tuples(read_published(spark, f"{tmp_path}/model"))
    }
    mean, std, saved_centroids = saved_model["avg_temp"]
    assert (mean, std) == pytest.approx((features[:, 0].mean(), features[:, 0].std()))
    assert saved_centroids == pytest.approx(centroids[:, 0], abs=0.05)


def test_every_city_with_climate_features_is_assigned_a_cluster(spark, data_dir):
    clustered_df = climate_groups_query(spark, data_dir)
    assert_same_rows(
        clustered_df.drop("climate_group"),
        run_in_duckdb(get_sql_definition("city_climates"), data_dir),
    )
    assert set(values(clustered_df, "climate_group")) <= set(range(6))


def test_single_city_yields_single_cluster(spark, tmp_path):
    facts_df = make_facts_df(
        spark, [{"temp_celsius": 1.0, "humidity_percent": 2.0, "wind_speed_mps": 3.0}]
    )
    assert tuples(climate_groups(facts_df, str(tmp_path))) == [(1, 1.0, 2.0, 3.0, 0)]


@pytest.mark.parametrize("array_limit", [1, 50, 10_000])
def test_outlier_clipping_is_independent_of_array_limit(spark, array_limit):
    temps_by_city = {
        1: [0.0, 1.0] * 50 + [10.0**power for power in range(1, 7)],
        2: [5.0],
        3: [0.1] * 30 + [9.0],
    }
    rows = [
        {
            "city_id": city_id,
            "dt_datetime": NOON + timedelta(hours=hour),
            "temp_celsius": temp,
        }
        for city_id, temps in temps_by_city.items()
        for hour, temp in enumerate(temps)
    ]
    # Each pass detects only the first city's largest remaining outlier, which masks the smaller ones.
    retained = np.array(temps_by_city[1][:-4])
    expected = [
        (1, 102, 4, 4, retained.mean(), retained.std(ddof=1)),
        (2, 1, 0, 0, 5.0, None),
        (3, 30, 1, 1, 0.1, 0.0),
    ]
    assert_same_rows(
        compute_clipped_city_normals(
            make_facts_df(spark, rows), max_passes=4, array_limit=array_limit
        ),
        expected,
    )
