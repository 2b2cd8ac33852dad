"""Rankings of readings by temperature, rainfall or severity.

Readings are ranked, not cities, so a city can appear several times; ties are broken by the latest
reading. Analyst reports sort nulls first, like a descending sort in PostgreSQL, so that missing
values stay visible. Chart data sorts nulls last or filters them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import is_above, nan_as_null, round_scaled
from skyledger.functions.weather import (
    latest_first_order,
    top_reading,
    weather_severity,
)
from skyledger.operators.ordering import top_n_per_key, with_rank, with_row_number
from skyledger.sources.tables import read_table


def _select_ranking_columns(facts: DataFrame, *columns: str) -> DataFrame:
    return nan_as_null(facts.select("id", "city_name", *columns, "dt_datetime"))


def _top_n_by_score(df: DataFrame, score_column: str, limit: int) -> DataFrame:
    sort_order = [F.desc_nulls_first(score_column), *latest_first_order()]
    return with_rank(df.orderBy(*sort_order).limit(limit), sort_order).drop(
        "dt_datetime"
    )


def hottest_readings(facts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the hottest readings with their weather conditions."""
    columns = (
        "country_code",
        "temp_celsius",
        "feels_like_celsius",
        "humidity_percent",
        "weather_main",
    )
    return _top_n_by_score(
        _select_ranking_columns(facts, *columns), "temp_celsius", limit
    )


def hottest_chart(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest non-null temperatures and their cities."""
    return _top_n_by_score(
        _select_ranking_columns(facts, "temp_celsius").filter(
            F.isnotnull("temp_celsius")
        ),
        "temp_celsius",
        limit,
    )


def hottest_of(comparison: DataFrame, limit: int = 10) -> DataFrame:
    """Derive ``hottest_chart`` from the top rows of an already ranked ``temp_comparison`` result."""
    top_df = comparison.filter((F.col("place") <= limit) & F.isnotnull("temp_celsius"))
    return (
        top_df.select(F.col("place").cast("int"), "id", "city_name", "temp_celsius")
        .orderBy("place")
        .limit(limit)
    )


def severe_warm_readings(
    facts: DataFrame, temp_threshold: float = 25, limit: int = 10
) -> DataFrame:
    """Return the most severe readings with a temperature above ``temp_threshold``."""
    warm_df = facts.filter(is_above("temp_celsius", temp_threshold)).withColumn(
        "weather_severity", weather_severity()
    )
    columns = (
        "country_code",
        "temp_celsius",
        "humidity_percent",
        "wind_speed_mps",
        "weather_main",
        "weather_severity",
    )
    return _top_n_by_score(
        _select_ranking_columns(warm_df, *columns), "weather_severity", limit
    )


def rainy_readings(facts: DataFrame) -> DataFrame:
    """Return all readings with measured rain, ranked by one-hour rainfall in descending order."""
    rainy_df = facts.filter(is_above("rain_1h_mm", 0) | is_above("rain_3h_mm", 0))
    selected_df = _select_ranking_columns(
        rainy_df, "country_code", "rain_1h_mm", "rain_3h_mm", "weather_description"
    )
    return with_row_number(
        selected_df, [F.desc_nulls_first("rain_1h_mm"), *latest_first_order()], "place"
    ).drop("dt_datetime")


def temp_comparison(facts: DataFrame) -> DataFrame:
    """Return each reading's actual and feels-like temperature with rounded labels, ranked hottest first."""
    selected_df = _select_ranking_columns(facts, "temp_celsius", "feels_like_celsius")
    ranked_df = with_row_number(
        selected_df, [F.desc_nulls_last("temp_celsius"), *latest_first_order()], "place"
    )
    return ranked_df.drop("dt_datetime").withColumns(
        {
            "temp_label": round_scaled(F.col("temp_celsius"), 1),
            "feels_like_label": round_scaled(F.col("feels_like_celsius"), 1),
        }
    )


def severest_cities_by_country(facts: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top cities per country by peak severity, using the city name from the peak reading."""
    scored_df = facts.withColumn("severity", weather_severity()).dropna(
        subset=["severity", "country_code"]
    )
    peak_reading = top_reading(F.col("severity"))
    city_peaks_df = scored_df.groupBy("country_code", "city_id").agg(
        peak_reading["city_name"].alias("city_name"),
        peak_reading["score"].alias("peak_severity"),
        F.count("*").alias("readings"),
    )
    ranked_df = top_n_per_key(
        city_peaks_df, ["country_code"], [F.desc("peak_severity"), "city_id"], limit
    )
    return ranked_df.select(
        "country_code", "place", "city_id", "city_name", "peak_severity", "readings"
    )


def hottest_five_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest stored readings with their weather conditions."""
    return hottest_readings(read_table(spark, data_dir, "weather_fact"))


def hottest_ten_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest stored temperatures and their cities."""
    return hottest_chart(read_table(spark, data_dir, "weather_fact"))


def severe_warm_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most severe readings above 25 degrees Celsius."""
    return severe_warm_readings(read_table(spark, data_dir, "weather_fact"))


def rainy_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with rain, ranked heaviest first."""
    return rainy_readings(read_table(spark, data_dir, "weather_fact"))


def temp_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and feels-like temperature for all readings, ranked hottest first."""
    return temp_comparison(read_table(spark, data_dir, "weather_fact"))


def severest_cities_by_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cities with the most severe weather in each country."""
    return severest_cities_by_country(read_table(spark, data_dir, "weather_fact"))
