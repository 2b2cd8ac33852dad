"""Averages and percentage shares per country and per weather condition.

All aggregates are over readings, not distinct cities: a city that was fetched twice counts twice,
including in the ``city_count`` and ``cities`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import (
    finite_or_null,
    measure,
    percent,
    rounded_mean,
    round_two_decimals,
)
from skyledger.functions.weather import TEMPERATURE_SCALE, categorize
from skyledger.operators.clean import clean_readings_query
from skyledger.operators.ordering import with_rank
from skyledger.sources.tables import read_table

# The x and y columns of each scatter plot.
SCATTER_PAIRS = {
    "temp_humidity": ("temp_celsius", "humidity_percent"),
    "humidity_wind": ("humidity_percent", "wind_speed_mps"),
}
_MEAN_COLUMNS = {
    "avg_temp": "temp_celsius",
    "avg_humidity": "humidity_percent",
    "avg_wind": "wind_speed_mps",
}


def country_means(readings: DataFrame) -> DataFrame:
    """Compute mean temperature and humidity per country; null country codes form their own group."""
    return readings.groupBy("country_code").agg(
        F.count("*").alias("city_count"),
        rounded_mean("temp_celsius").alias("avg_temp"),
        rounded_mean("humidity_percent").alias("avg_humidity"),
    )


def country_averages(facts: DataFrame) -> DataFrame:
    """Return ``country_means`` ranked warmest first."""
    return with_rank(
        country_means(facts),
        [F.desc_nulls_first("avg_temp"), F.asc_nulls_last("country_code")],
    )


def condition_summary(facts: DataFrame) -> DataFrame:
    """Compute the reading count and mean temperature per condition, ranked most frequent first."""
    conditions_df = facts.groupBy("weather_main").agg(
        F.count("*").alias("count"), rounded_mean("temp_celsius").alias("avg_temp")
    )
    return with_rank(conditions_df, [F.desc("count"), F.asc_nulls_last("weather_main")])


def _total_aggregates() -> list[Column]:
    sums = [
        F.sum(measure(name)).alias(f"sum_{name}") for name in _MEAN_COLUMNS.values()
    ]
    counts = [
        F.count(measure(name)).alias(f"count_{name}") for name in _MEAN_COLUMNS.values()
    ]
    return [F.count("*").alias("readings"), *sums, *counts]


def reading_totals(facts: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute counts and sums per group. ``group_columns`` accepts fact columns and the temperature ``label``."""
    return (
        facts.withColumn("label", categorize(TEMPERATURE_SCALE))
        .groupBy(*group_columns)
        .agg(*_total_aggregates())
    )


def dashboard_totals(facts: DataFrame) -> DataFrame:
    """Compute ``reading_totals`` in one scan for two grouping sets: (country, condition, label) and city name.

    Each row also has its ``lowest`` and ``highest`` finite temperature. Rows grouped by city name have a
    null country and condition, so the country and condition reports filter them out.
    """
    group_columns = ["country_code", "weather_main", "label"]
    finite_temp = finite_or_null("temp_celsius")
    grouped = facts.withColumn("label", categorize(TEMPERATURE_SCALE)).groupingSets(
        [group_columns, ["city_name"]], *group_columns, "city_name"
    )
    return grouped.agg(
        *_total_aggregates(),
        F.min(finite_temp).alias("lowest"),
        F.max(finite_temp).alias("highest"),
    )


def country_statistics_of(totals: DataFrame) -> DataFrame:
    """Derive ``country_statistics`` from pre-aggregated ``reading_totals``."""
    means = [
        round_two_decimals(
            F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")), half_even=True
        ).alias(output_name)
        for output_name, name in _MEAN_COLUMNS.items()
    ]
    country_totals_df = totals.filter(F.isnotnull("country_code"))
    countries_df = country_totals_df.groupBy("country_code").agg(
        *means, F.sum("readings").alias("cities")
    )
    return with_rank(countries_df, [F.desc_nulls_last("avg_temp"), "country_code"])


def condition_share_of(totals: DataFrame) -> DataFrame:
    """Derive ``condition_share`` from pre-aggregated ``reading_totals``."""
    counts_df = (
        totals.filter(F.isnotnull("weather_main"))
        .groupBy("weather_main")
        .agg(F.sum("readings").alias("readings"))
    )
    return counts_df.withColumn(
        "share_percent",
        percent(F.col("readings"), counts_df.agg(F.sum("readings")).scalar()),
    )


def temp_category_share_of(totals: DataFrame) -> DataFrame:
    """Derive ``temp_category_share`` from pre-aggregated ``reading_totals``."""

    def category_percent(label: str) -> Column:
        category_count = F.sum(
            F.when(F.col("label") == label, F.col("readings")).otherwise(0)
        )
        return percent(category_count, F.sum("readings")).alias(
            f"{label.lower()}_percent"
        )

    country_totals_df = totals.filter(F.isnotnull("country_code"))
    return country_totals_df.groupBy("country_code").agg(
        F.sum("readings").alias("readings"),
        *map(category_percent, TEMPERATURE_SCALE.labels),
    )


def country_statistics(facts: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity and wind speed per non-null country, ranked warmest first."""
    return country_statistics_of(reading_totals(facts, ["country_code"]))


def condition_share(facts: DataFrame) -> DataFrame:
    """Compute each condition's percentage of the readings with a non-null condition."""
    return condition_share_of(reading_totals(facts, ["weather_main"]))


def temp_category_share(facts: DataFrame) -> DataFrame:
    """Compute the percentage of cold, cool, warm and hot readings per non-null country."""
    return temp_category_share_of(reading_totals(facts, ["country_code", "label"]))


def measure_correlations(facts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares line of each scatter plot, per non-null country.

    The correlation, slope and intercept are null unless both measures have non-zero variance.
    """

    def build_point(pair_name: str) -> Column:
        x, y = map(measure, SCATTER_PAIRS[pair_name])
        both_not_null = x.isNotNull() & y.isNotNull()
        return F.struct(
            F.lit(pair_name).alias("pair"),
            F.when(both_not_null, x).alias("x"),
            F.when(both_not_null, y).alias("y"),
        )

    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    covariance = F.when(has_variance, F.covar_pop("x", "y"))
    slope = F.try_divide(covariance, F.var_pop("x"))
    return (
        facts.filter(F.isnotnull("country_code"))
        .select("country_code", F.inline(F.array(*map(build_point, SCATTER_PAIRS))))
        .groupBy("country_code", "pair")
        .agg(
            F.count("x").alias("n"),
            F.try_divide(covariance, F.sqrt(F.var_pop("x") * F.var_pop("y"))).alias(
                "correlation"
            ),
            slope.alias("slope"),
            (F.avg("y") - slope * F.avg("x")).alias("intercept"),
        )
    )


def raw_to_country_averages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and humidity per country directly from the raw JSON readings."""
    return country_means(clean_readings_query(spark, data_dir))


def country_averages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature and humidity per country, ranked warmest first."""
    return country_averages(read_table(spark, data_dir, "weather_fact"))


def condition_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and mean temperature of each weather condition."""
    return condition_summary(read_table(spark, data_dir, "weather_fact"))


def country_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature, humidity and wind speed per non-null country."""
    return country_statistics(read_table(spark, data_dir, "weather_fact"))


def condition_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather condition's share of the stored readings."""
    return condition_share(read_table(spark, data_dir, "weather_fact"))


def temp_category_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each temperature category in each country."""
    return temp_category_share(read_table(spark, data_dir, "weather_fact"))


def measure_correlations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation and regression line per country for both scatter plots."""
    return measure_correlations(read_table(spark, data_dir, "weather_fact"))
