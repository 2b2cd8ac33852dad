"""Derive the twelve analytical columns of a weather reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.schemas import DERIVED_FIELDS
from skyledger.sources.tables import read_table


def enrich_readings(readings_df: DataFrame) -> DataFrame:
    """Add categories, daylight, rain and snow flags, severity and UTC calendar fields.

    This is a plain projection, so it also works on streaming DataFrames and unused columns are pruned.
    """
    date = weather.observation_date()
    return readings_df.withColumns(
        {
            "temp_category": weather.categorize(weather.TEMPERATURE_SCALE),
            "humidity_category": weather.categorize(weather.HUMIDITY_SCALE),
            "wind_strength": weather.categorize(weather.WIND_SCALE),
            "daylight_hours": weather.daylight_hours(),
            "heat_index_diff": weather.heat_index_diff(),
            "is_raining": weather.is_raining(),
            "is_snowing": weather.is_snowing(),
            "weather_severity": weather.weather_severity(),
            "date": date,
            "hour": F.hour("dt_datetime"),
            "day_of_week": weather.weekday_name(date),
            "month": weather.month_name(date),
        }
    )


def enrich_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and derived columns of every row in the fact table."""
    return enrich_readings(read_table(spark, data_dir, "weather_fact")).select(
        "id", *DERIVED_FIELDS.names
    )
