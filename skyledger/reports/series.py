"""Weather time series reports: latest readings, daily and hourly aggregates and a rolling 24-hour window."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import percent
from skyledger.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    floor_to_multiple,
    from_epoch_micros,
    seconds_between,
)
from skyledger.functions.weather import is_raining
from skyledger.operators.timeline import observations
from skyledger.sources.tables import read_table

CONDITIONS = (
    "dt_datetime",
    "temp_celsius",
    "humidity_percent",
    "wind_speed_mps",
    "weather_main",
)


def latest_readings(facts: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each city's latest observation, plus its count of timestamped ``readings``."""
    latest_df = (
        facts.filter(F.isnotnull("dt_datetime"))
        .groupBy("city_id")
        .agg(
            F.max_by(F.struct(*columns), F.struct("dt_datetime", "id")).alias("latest"),
            F.count("*").alias("readings"),
        )
    )
    return latest_df.select("city_id", "latest.*", "readings")


def current_conditions(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the latest reading for each city in the dimension, and its lag in hours behind the latest overall."""
    max_timestamp = facts.agg(F.max("dt_datetime")).scalar()
    age_hours = seconds_between(F.col("dt_datetime"), max_timestamp) / 3600
    return cities.join(latest_readings(facts, *CONDITIONS), "city_id", "left").select(
        "city_id",
        "city_name",
        "country_code",
        *CONDITIONS,
        age_hours.alias("age_hours"),
    )


def _local_observations(facts: DataFrame) -> DataFrame:
    measures = (
        "temp_celsius",
        "humidity_percent",
        "wind_speed_mps",
        is_raining().alias("rainy"),
    )
    observations_df = observations(
        facts, "country_code", "timezone_offset_sec", *measures
    )
    return observations_df.withColumn(
        "local_time",
        add_seconds(F.col("dt_datetime"), F.zeroifnull("timezone_offset_sec")),
    )


def daily_city_summary(facts: DataFrame) -> DataFrame:
    """Aggregate observations by city and local date. A null timezone offset is treated as UTC."""
    return (
        _local_observations(facts)
        .groupBy("city_id", F.col("local_time").cast("date").alias("local_date"))
        .agg(
            F.count("*").alias("observations"),
            F.min("temp_celsius").alias("min_temp"),
            F.max("temp_celsius").alias("max_temp"),
            F.avg("temp_celsius").alias("avg_temp"),
            F.avg("humidity_percent").alias("avg_humidity"),
            F.max("wind_speed_mps").alias("max_wind"),
            F.count_if("rainy").alias("rainy_observations"),
        )
    )


def local_hour_profile(facts: DataFrame) -> DataFrame:
    """Aggregate observations by country and local hour, excluding those without a timezone offset."""
    return (
        _local_observations(facts)
        .filter(F.isnotnull("timezone_offset_sec"))
        .groupBy("country_code", F.hour("local_time").alias("local_hour"))
        .agg(
            F.count("*").alias("observations"),
            F.avg("temp_celsius").alias("avg_temp"),
            F.avg("humidity_percent").alias("avg_humidity"),
            percent(F.count_if("rainy"), F.count("*")).alias("rain_percent"),
        )
    )


def rolling_day_weather(facts: DataFrame) -> DataFrame:
    """Compute per-city temperature statistics over the 24 hours ending at each observation.

    A sliding window frame would re-aggregate the whole range for every row. Instead, the range is
    split into two running aggregates: the current day up to this time of day, and the previous day
    after it. Each observation is therefore exploded into its own day's partition and the next day's.
    """
    micros, day_offset = F.col("micros"), F.col("age")
    exploded_df = (
        observations(facts, "temp_celsius")
        .withColumn("age", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "day": floor_to_multiple(micros, DAY) + day_offset * DAY,
                "clock": F.pmod(micros, F.lit(DAY)),
            }
        )
    )
    day_window = Window.partitionBy("city_id", "day")
    current_day_window = day_window.orderBy("clock").rangeBetween(
        Window.unboundedPreceding, 0
    )
    previous_day_window = day_window.orderBy(F.desc("clock")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def partial_aggregates(agg_func: Callable, column: str) -> tuple[Column, Column]:
        current_day = F.when(day_offset == 0, F.col(column))
        previous_day = F.when(day_offset == 1, F.col(column))
        return agg_func(current_day).over(current_day_window), agg_func(
            previous_day
        ).over(previous_day_window)

    def sum_partials(agg_func: Callable, column: str) -> Column:
        current_day, previous_day = partial_aggregates(agg_func, column)
        return F.zeroifnull(current_day) + F.zeroifnull(previous_day)

    rolling_df = exploded_df.select(
        "city_id",
        "dt_datetime",
        sum_partials(F.count, "clock").alias("observations_24h"),
        F.try_divide(
            sum_partials(F.sum, "temp_celsius"), sum_partials(F.count, "temp_celsius")
        ).alias("avg_temp_24h"),
        F.least(*partial_aggregates(F.min, "temp_celsius")).alias("min_temp_24h"),
        F.greatest(*partial_aggregates(F.max, "temp_celsius")).alias("max_temp_24h"),
        "age",
    )
    return rolling_df.filter("age = 0").drop("age")


def hourly_series(facts: DataFrame, max_fill_hours: int = 3) -> DataFrame:
    """Resample temperatures to whole UTC hours, forward-filling for less than ``max_fill_hours``.

    Each observation is exploded to the hours it can fill and the latest observation per hour is
    kept, so long gaps generate no extra rows.
    """
    temperatures_df = observations(facts, "temp_celsius").filter(
        F.isnotnull("temp_celsius")
    )
    next_hour = -floor_to_multiple(-F.col("micros"), HOUR)
    candidates_df = temperatures_df.withColumn(
        "hour",
        F.explode(
            F.array(*(next_hour + offset * HOUR for offset in range(max_fill_hours)))
        ),
    )
    hourly_df = candidates_df.groupBy("city_id", "hour").agg(
        F.max("dt_datetime").alias("observed_at"),
        F.max_by("temp_celsius", "dt_datetime").alias("temp_celsius"),
    )
    return hourly_df.select(
        "city_id",
        from_epoch_micros(F.col("hour")).alias("hour_start"),
        "observed_at",
        "temp_celsius",
    )


def current_conditions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest reading and how stale it is."""
    facts = read_table(spark, data_dir, "weather_fact")
    return current_conditions(facts, read_table(spark, data_dir, "city_dimension"))


def daily_city_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's weather per local calendar day."""
    return daily_city_summary(read_table(spark, data_dir, "weather_fact"))


def local_hour_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature, humidity and rain by country and local hour."""
    return local_hour_profile(read_table(spark, data_dir, "weather_fact"))


def rolling_day_weather_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 24-hour minimum, maximum and mean temperature at each observation."""
    return rolling_day_weather(read_table(spark, data_dir, "weather_fact"))


def hourly_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to an hourly series."""
    return hourly_series(read_table(spark, data_dir, "weather_fact"))
