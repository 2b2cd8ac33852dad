"""Imputation of missing feels-like temperatures from temperature, humidity and wind speed.

Wind matters most in cold weather and humidity in hot weather, so each is interacted with a linear
spline of temperature.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import nan_as_null
from skyledger.functions.times import timestamp_literal
from skyledger.models.linear import (
    LinearModel,
    clamp_and_impute,
    fit_least_squares,
    write_error_metrics,
)
from skyledger.sources.scratch import scratch_path
from skyledger.sources.tables import read_table

TRAIN_CUTOFF = datetime(2024, 3, 1)

_INPUT_COLUMNS = ["temp_celsius", "humidity_percent", "wind_speed_mps"]
_TEMP = clamp_and_impute("temp_celsius", -90, 70, 15)
_INTERACTION_FACTORS = {
    "humidity": clamp_and_impute("humidity_percent", 0, 100, 60),
    "wind": clamp_and_impute("wind_speed_mps", 0, 60, 4),
}
_TEMP_SPLINE_TERMS = {
    "temp": _TEMP,
    **{
        f"temp_over_{knot}": f"greatest({_TEMP} - {knot}, 0)"
        for knot in (0, 10, 20, 27, 35)
    },
}
TERMS = {
    **_TEMP_SPLINE_TERMS,
    **_INTERACTION_FACTORS,
    **{
        f"{a}_by_{b}": f"{spline} * {factor}"
        for a, spline in _TEMP_SPLINE_TERMS.items()
        for b, factor in _INTERACTION_FACTORS.items()
    },
}


def predict_feels_like(model: LinearModel) -> Column:
    """Return the feels-like temperature as the measured temperature plus the model's predicted offset."""
    return F.col("temp_celsius") + model.score(TERMS)


def fill_feels_like(
    facts: DataFrame,
    model_dir: str,
    train_before: datetime = TRAIN_CUTOFF,
    max_difference: float = 40,
) -> DataFrame:
    """Train on readings before ``train_before`` and predict for every reading that has all three inputs.

    ``role`` marks each row as 'train', 'test' or 'fill' (to be imputed). Publishes the ``model`` and its
    test ``errors``, with the measured temperature as the baseline. The training target is clamped to
    +/- ``max_difference`` degrees so that sensor errors don't dominate the fit.
    """
    actual = F.col("feels_like_celsius")
    is_before_cutoff = F.col("dt_datetime") < timestamp_literal(train_before)
    role = (
        F.when(actual.isNull(), "fill")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    readings = nan_as_null(facts).dropna(subset=_INPUT_COLUMNS).withColumn("role", role)

    difference = F.expr(
        clamp_and_impute(
            "feels_like_celsius - temp_celsius", -max_difference, max_difference, 0
        )
    )
    model = fit_least_squares(readings.filter("role = 'train'"), TERMS, difference)
    model.save(facts.sparkSession, f"{model_dir}/model")

    def rmse(name: str) -> Column:
        return F.sqrt(F.avg((F.col(name) - actual) ** 2))

    scored_df = readings.withColumn("predicted", predict_feels_like(model))
    write_error_metrics(
        scored_df.filter("role = 'test'"),
        f"{model_dir}/errors",
        "rmse",
        rmse("predicted"),
        rmse("temp_celsius"),
    )
    return scored_df.select("id", "role", actual, "predicted")


def feels_like_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the feels-like model and score the readings in the fact table."""
    return fill_feels_like(
        read_table(spark, data_dir, "weather_fact"), scratch_path(spark, "feels_like")
    )
