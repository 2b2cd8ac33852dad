"""Three-hour-ahead temperature and rain forecasts from a city's current observation.

The target for each observation is the city's first observation three to four hours later. Models are
trained on examples whose *target* precedes the cut-off and tested on those observed at or after it,
so nothing from the test period leaks into training.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, timestamp_literal
from skyledger.functions.weather import is_raining
from skyledger.models.linear import (
    clamp_and_impute,
    fit_least_squares,
    fit_logistic,
    write_error_metrics,
)
from skyledger.operators.timeline import observations, with_later_observation
from skyledger.sources.scratch import materialize, scratch_path
from skyledger.sources.tables import read_table

CUT_OFF = datetime(2024, 3, 9)

_HUMIDITY = clamp_and_impute("humidity_percent", 0, 100, 60)
_CLOUD = clamp_and_impute("cloudiness_percent", 0, 100, 50)

# Encode local solar time as an angle. Derive it from longitude, falling back to the UTC offset.
_SOLAR_OFFSET = clamp_and_impute(
    "coalesce(longitude * 240, timezone_offset_sec)", -50_400, 50_400, 0
)
_SOLAR_ANGLE = f"2 * pi() * (micros / 1e6 + {_SOLAR_OFFSET}) / 86400"
# Features that affect the amplitude of the diurnal temperature cycle.
_AMPLITUDE_FACTORS = {
    "humidity": _HUMIDITY,
    "cloud": _CLOUD,
    "latitude": clamp_and_impute("abs(latitude)", 0, 90, 30),
}
_FOURIER_FUNCTIONS = ("sin", "cos")
TEMPERATURE_TERMS = {
    **{
        f"{func}_{harmonic}": f"{func}({harmonic} * {_SOLAR_ANGLE})"
        for func in _FOURIER_FUNCTIONS
        for harmonic in (1, 2)
    },
    **{
        f"{func}_by_{name}": f"{func}({_SOLAR_ANGLE}) * {term}"
        for func in _FOURIER_FUNCTIONS
        for name, term in _AMPLITUDE_FACTORS.items()
    },
}

_RAIN_PREDICTORS = {
    "humidity": _HUMIDITY,
    "cloud": _CLOUD,
    "overcast": f"greatest({_CLOUD} - 75, 0)",
    "pressure": f"({clamp_and_impute('pressure_hpa', 870, 1090, 1013)} - 1013)",
    "wind": clamp_and_impute("wind_speed_mps", 0, 60, 4),
    # Below freezing, precipitation falls as snow rather than rain.
    "thaw": clamp_and_impute("temp_celsius", -3, 5, 5),
}
RAIN_TERMS = {
    "raining": "int(rainy)",
    "rainfall": f"log1p({clamp_and_impute('rain_1h_mm', 0, 300, 0)})",
    **_RAIN_PREDICTORS,
}


def _build_examples(
    facts: DataFrame, target_col: str, *input_cols: Column | str
) -> DataFrame:
    """Pair observations with their ``later`` target. Materialized because training and testing both read it."""
    return materialize(
        with_later_observation(
            observations(facts, *input_cols), 3 * HOUR, 4 * HOUR, target_col
        )
    )


def _train_test_split(
    examples: DataFrame, cut_off: datetime
) -> tuple[DataFrame, DataFrame]:
    cut_off_ts = timestamp_literal(cut_off)
    return examples.filter(F.col("later.dt_datetime") < cut_off_ts), examples.filter(
        F.col("dt_datetime") >= cut_off_ts
    )


def temperature_forecast(
    facts: DataFrame,
    model_dir: str,
    cut_off: datetime = CUT_OFF,
    max_change: float = 15,
) -> DataFrame:
    """Fit a model of temperature change by time of day and forecast the test period.

    Publishes the ``model`` and its ``errors``, with a persistence (no change) forecast as the baseline.
    The training target is clamped to +/- ``max_change`` degrees.
    """
    input_cols = (
        "temp_celsius",
        "humidity_percent",
        "cloudiness_percent",
        "latitude",
        "longitude",
        "timezone_offset_sec",
    )
    examples = _build_examples(facts, "temp_celsius", *input_cols).withColumn(
        "actual_temp", F.col("later.temp_celsius")
    )
    train_df, test_df = _train_test_split(
        examples.dropna(subset=["temp_celsius", "actual_temp"]), cut_off
    )

    # Larger changes are sensor spikes, which must not dominate a least-squares fit.
    temp_change = F.expr(
        clamp_and_impute("actual_temp - temp_celsius", -max_change, max_change, 0)
    )
    model = fit_least_squares(train_df, TEMPERATURE_TERMS, temp_change)
    model.save(facts.sparkSession, f"{model_dir}/model")

    def mae(name: str) -> Column:
        return F.avg(F.abs(F.col(name) - F.col("actual_temp")))

    forecast_df = test_df.withColumn(
        "predicted_temp", F.col("temp_celsius") + model.score(TEMPERATURE_TERMS)
    )
    write_error_metrics(
        forecast_df,
        f"{model_dir}/errors",
        "mae",
        mae("predicted_temp"),
        mae("temp_celsius"),
    )
    return forecast_df.select(
        "city_id", "dt_datetime", "temp_celsius", "actual_temp", "predicted_temp"
    )


def rain_forecast(
    facts: DataFrame, model_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Fit a logistic model of rain probability and forecast the test period.

    Publishes the ``model`` and its ``errors``, with the training set's base rate of rain as the baseline.
    """
    input_cols = (
        "temp_celsius",
        "humidity_percent",
        "cloudiness_percent",
        "pressure_hpa",
        "wind_speed_mps",
        "rain_1h_mm",
    )
    examples = _build_examples(facts, "rainy", is_raining().alias("rainy"), *input_cols)
    train_df, test_df = _train_test_split(
        examples.withColumn("rained", F.col("later.rainy")), cut_off
    )

    model = fit_logistic(train_df, RAIN_TERMS, F.col("rained"))
    model.save(facts.sparkSession, f"{model_dir}/model")

    label = F.col("rained").cast("double")

    def brier_score(name: str) -> Column:
        return F.avg((F.col(name) - label) ** 2)

    base_rate = train_df.agg(F.avg(label)).scalar()
    forecast_df = test_df.withColumns(
        {"rain_probability": model.probability(RAIN_TERMS), "usual": base_rate}
    )
    write_error_metrics(
        forecast_df,
        f"{model_dir}/errors",
        "brier",
        brier_score("rain_probability"),
        brier_score("usual"),
    )
    return forecast_df.select("city_id", "dt_datetime", "rained", "rain_probability")


def temperature_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's temperature three hours ahead over the test period."""
    facts = read_table(spark, data_dir, "weather_fact")
    return temperature_forecast(facts, scratch_path(spark, "temperature_forecast"))


def rain_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's probability of rain three hours ahead over the test period."""
    return rain_forecast(
        read_table(spark, data_dir, "weather_fact"),
        scratch_path(spark, "rain_forecast"),
    )
