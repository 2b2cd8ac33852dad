"""Derived columns for a weather reading: categories, flags, severity and calendar attributes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.numbers import is_above, measure, round_scaled
from skyledger.functions.times import seconds_between


class CategoryScale(NamedTuple):
    """Labelled buckets for a measure. Each step is the inclusive lower bound of the next bucket."""

    measure: str
    steps: tuple[float, ...]
    labels: tuple[str, ...]


# Category thresholds are in degrees Celsius, percent and m/s, respectively.
TEMPERATURE_SCALE = CategoryScale(
    "temp_celsius", (10, 20, 30), ("Cold", "Cool", "Warm", "Hot")
)
HUMIDITY_SCALE = CategoryScale(
    "humidity_percent", (30, 60), ("Dry", "Comfortable", "Humid")
)
WIND_SCALE = CategoryScale("wind_speed_mps", (5, 10), ("Calm", "Moderate", "Strong"))

_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
_MONTHS = "January February March April May June July August September October November December"


def categorize(scale: CategoryScale) -> Column:
    """Return the reading's bucket label on ``scale``, or 'Unknown' if the measure is missing."""
    col_name = scale.measure
    when_clauses = " ".join(
        f"WHEN {col_name} < {threshold} THEN '{label}'"
        for threshold, label in zip(scale.steps, scale.labels)
    )
    return F.expr(
        f"CASE WHEN {col_name} IS NULL OR isnan({col_name}) THEN 'Unknown' {when_clauses} ELSE '{scale.labels[-1]}' END"
    )


def _has_precipitation(precip_type: str) -> Column:
    return F.coalesce(
        is_above(f"{precip_type}_1h_mm", 0) | is_above(f"{precip_type}_3h_mm", 0),
        F.lit(False),
    )


def is_raining() -> Column:
    """Return whether any rain was measured, ignoring the condition text. Never null."""
    return _has_precipitation("rain")


def is_snowing() -> Column:
    """Return whether any snow was measured. Never null."""
    return _has_precipitation("snow")


def daylight_hours() -> Column:
    """Return the hours from sunrise to sunset. Negative if the API reports sunset before sunrise."""
    return seconds_between(F.col("sunrise_datetime"), F.col("sunset_datetime")) / 3600


def heat_index_diff() -> Column:
    """Return the feels-like temperature minus the actual temperature."""
    return measure("feels_like_celsius") - measure("temp_celsius")


def weather_severity() -> Column:
    """Return a severity score rounded to two decimal places.

    The score increases with deviation from 25 degrees Celsius, wind speed, dryness and cloud cover.
    """
    temp_score = F.abs(measure("temp_celsius") - 25) / 10
    wind_score = measure("wind_speed_mps") / 5
    dryness_score = (100 - measure("humidity_percent")) / 50
    cloud_score = measure("cloudiness_percent") / 100
    return round_scaled(temp_score + wind_score + dryness_score + cloud_score, 2)


def observation_date() -> Column:
    """Return the UTC date of the observation."""
    return F.col("dt_datetime").cast("date")


def weekday_name(date: Column) -> Column:
    """Return the full English weekday name for a date."""
    return F.split_part(F.lit(_WEEKDAYS), F.lit(" "), F.weekday(date) + 1)


def month_name(date: Column) -> Column:
    """Return the full English month name for a date."""
    return F.split_part(F.lit(_MONTHS), F.lit(" "), F.month(date))


def latest_first_order() -> list[Column]:
    """Return the tie-breaking sort order for facts: timestamp descending with nulls first, then id ascending."""
    return [F.desc_nulls_first("dt_datetime"), F.asc("id")]


def top_reading(score: Column) -> Column:
    """Aggregate to a struct with the ``score`` and ``city_name`` of the highest-scoring fact.

    Ties are broken as in ``latest_first_order``. Results from multiple groups can be merged with ``max``.
    """
    ranking_struct = F.struct(
        score.alias("score"),
        F.isnull("dt_datetime").alias("undated"),
        "dt_datetime",
        F.bitwise_not("id").alias("seniority"),
        "city_name",
    )
    return F.max(F.when(score.isNotNull(), ranking_struct))
