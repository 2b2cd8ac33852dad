"""Event detection on per-city time series: outages, rain spells, heat waves and sensor spikes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import measure
from skyledger.functions.times import HOUR, SECOND, from_epoch_micros
from skyledger.functions.weather import TEMPERATURE_SCALE, is_raining, observation_date
from skyledger.operators.timeline import (
    city_day_window,
    assign_days_with_overlap,
    observations,
)
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table


def _observation_intervals(facts: DataFrame) -> DataFrame:
    """Return ``city_id``, ``start`` and ``end`` for each pair of consecutive observation times."""
    times = assign_days_with_overlap(observations(facts)).select(
        "city_id", "day", "micros"
    )
    intraday = times.select(
        "city_id",
        F.lag("micros").over(city_day_window()).alias("start"),
        F.col("micros").alias("end"),
    )
    day_bounds = times.groupBy("city_id", "day").agg(
        F.min("micros").alias("first"), F.max("micros").alias("last")
    )
    cross_day = day_bounds.select(
        "city_id",
        F.lag("last").over(Window.partitionBy("city_id").orderBy("day")),
        "first",
    )
    return intraday.union(cross_day).filter(F.isnotnull("start"))


def reading_gaps(
    facts: DataFrame, min_seconds: float = 3600, factor: float = 3
) -> DataFrame:
    """Find gaps longer than both ``min_seconds`` and ``factor`` times the city's median interval."""
    intervals = _observation_intervals(facts).withColumn(
        "gap_seconds", (F.col("end") - F.col("start")) / SECOND
    )
    is_long = F.col("gap_seconds") > min_seconds
    # Only long intervals are needed individually; aggregate the rest to a count per duration.
    bounds = [F.when(is_long, F.col(name)).alias(name) for name in ("start", "end")]
    gap_counts = materialize(
        intervals.groupBy("city_id", "gap_seconds", *bounds).count()
    )
    # The exact median buffers one count per distinct duration. A city's intervals sum to its time
    # span, so even a century of whole-second intervals has fewer than 80,000 distinct durations.
    medians = gap_counts.groupBy("city_id").agg(
        F.percentile("gap_seconds", 0.5, F.col("count")).alias("usual_seconds")
    )
    return (
        gap_counts.filter(is_long)
        .join(medians, "city_id")
        .filter(F.col("gap_seconds") > factor * F.col("usual_seconds"))
        .select(
            "city_id",
            from_epoch_micros(F.col("start")).alias("gap_start"),
            from_epoch_micros(F.col("end")).alias("gap_end"),
            "gap_seconds",
            "usual_seconds",
        )
    )


def rain_spells(facts: DataFrame, max_gap_hours: int = 4) -> DataFrame:
    """Sessionize rainy observations into spells, ending each at a dry observation or a gap over ``max_gap_hours``.

    Spells are first detected per city and day. Only the segments that cross midnight, at most two
    per day, are then merged per city.
    """
    max_gap = max_gap_hours * HOUR
    day_window = city_day_window()

    def has_rainy_neighbour(offset_fn: Callable) -> Column:
        is_within_gap = (
            F.abs(offset_fn("micros").over(day_window) - F.col("micros")) <= max_gap
        )
        return F.coalesce(
            offset_fn("rainy").over(day_window) & is_within_gap, F.lit(False)
        )

    observed = assign_days_with_overlap(
        observations(facts, "rain_1h_mm", is_raining().alias("rainy")), margin=max_gap
    )
    flagged = observed.withColumns(
        {"opens": ~has_rainy_neighbour(F.lag), "closes": ~has_rainy_neighbour(F.lead)}
    )
    segments = (
        flagged.filter("rainy AND NOT borrowed")
        .withColumn("piece", F.count_if("opens").over(day_window))
        .groupBy("city_id", "day", "piece")
        .agg(
            F.min("dt_datetime").alias("spell_start"),
            F.max("dt_datetime").alias("spell_end"),
            F.count("*").alias("observations"),
            F.max("rain_1h_mm").alias("peak_rain_1h_mm"),
            F.bool_or("opens").alias("opens"),
            F.when(F.bool_or("opens") & F.bool_or("closes"), F.col("day")).alias(
                "complete_on"
            ),
        )
    )
    spell_id = F.count_if("opens").over(
        Window.partitionBy("city_id", "complete_on").orderBy("spell_start")
    )
    return (
        segments.withColumn("spell", spell_id)
        .groupBy("city_id", "complete_on", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("observations").alias("observations"),
            F.max("peak_rain_1h_mm").alias("peak_rain_1h_mm"),
        )
        .drop("complete_on", "spell")
    )


def hot_day_streaks(
    facts: DataFrame, min_days: int = 3, threshold: float = TEMPERATURE_SCALE.steps[-1]
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive UTC dates on which a city reached ``threshold`` degrees."""
    hot_readings = facts.filter(
        (F.col("temp_celsius") >= threshold) & measure("temp_celsius").isNotNull()
    )
    hot_days = (
        hot_readings.filter(F.isnotnull("dt_datetime"))
        .groupBy("city_id", observation_date().alias("date"))
        .agg(F.max("temp_celsius").alias("peak_temp"))
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("city_id").orderBy("date")
    )
    return (
        hot_days.withColumn("streak", streak_id)
        .groupBy("city_id", "streak")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.max("peak_temp").alias("peak_temp"),
        )
        .filter(F.col("days") >= min_days)
        .drop("streak")
    )


def temperature_spikes(
    facts: DataFrame, threshold: float = 8, max_gap_hours: int = 4
) -> DataFrame:
    """Find observations more than ``threshold`` degrees above, or below, both the previous and the next one."""
    max_gap = max_gap_hours * HOUR
    window = city_day_window()
    temp = F.col("temp_celsius")

    def adjacent_temp(offset_fn: Callable) -> Column:
        return F.when(
            F.abs(offset_fn("micros").over(window) - F.col("micros")) <= max_gap,
            offset_fn(temp).over(window),
        )

    observed = assign_days_with_overlap(
        observations(facts, "temp_celsius").filter(temp.isNotNull()), margin=max_gap
    )
    prev_diff = temp - F.col("previous_temp")
    next_diff = temp - F.col("next_temp")
    is_spike = ((prev_diff > threshold) & (next_diff > threshold)) | (
        (prev_diff < -threshold) & (next_diff < -threshold)
    )
    return (
        observed.withColumns(
            {"previous_temp": adjacent_temp(F.lag), "next_temp": adjacent_temp(F.lead)}
        )
        .filter(is_spike & ~F.col("borrowed"))
        .select(
            "id", "city_id", "dt_datetime", "temp_celsius", "previous_temp", "next_temp"
        )
    )


def reading_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: unusually long gaps between a city's observations."""
    return reading_gaps(read_table(spark, data_dir, "weather_fact"))


def rain_spells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rain spells with their length and peak rainfall."""
    return rain_spells(read_table(spark, data_dir, "weather_fact"))


def hot_day_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves: three or more consecutive hot days."""
    return hot_day_streaks(read_table(spark, data_dir, "weather_fact"))


def temperature_spikes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely sensor errors that pass range validation."""
    return temperature_spikes(read_table(spark, data_dir, "weather_fact"))
