"""Sketch-based approximate quartiles and distinct counts for very long histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import measure
from skyledger.functions.weather import observation_date
from skyledger.sources.scratch import scratch_path
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import publish

MAIN_MEASURES = (
    "temp_celsius",
    "feels_like_celsius",
    "humidity_percent",
    "pressure_hpa",
    "wind_speed_mps",
)
# 2**14 registers use 16 kB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_column_quartiles(facts: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate quartiles of the main measures per country, with a relative rank error of at most ``rank_error``."""

    def summarize_measure(name: str) -> Column:
        quartiles = F.percentile_approx(
            measure(name), [0.25, 0.5, 0.75], round(1 / rank_error)
        )
        return F.struct(F.count(measure(name)).alias("n"), quartiles.alias("q")).alias(
            name
        )

    country_stats = facts.groupBy("country_code").agg(
        *map(summarize_measure, MAIN_MEASURES)
    )
    measures = country_stats.unpivot("country_code", None, "measure", "of").filter(
        "of.n > 0"
    )
    return measures.selectExpr(
        "country_code",
        "measure",
        "of.n",
        "of.q[0] AS q25",
        "of.q[1] AS q50",
        "of.q[2] AS q75",
    )


def daily_sketches(facts: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of cities and observations for each UTC date."""
    return (
        facts.filter(F.isnotnull("dt_datetime"))
        .groupBy(observation_date().alias("date"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("city_id", _HLL_LG_CONFIG_K).alias("cities"),
            F.hll_sketch_agg(
                F.xxhash64("city_id", "dt_datetime"), _HLL_LG_CONFIG_K
            ).alias("observations"),
        )
    )


def _estimate_distinct_count(name: str) -> Column:
    merged = F.hll_union_agg(name)
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    # itself makes the estimate depend only on the set of values.
    return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(name)


def _sketch_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("readings")).alias("readings"),
        _estimate_distinct_count("cities"),
        _estimate_distinct_count("observations"),
    ]


def estimate_range(sketches: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the reading count and approximate distinct cities and observations for an inclusive date range."""
    return sketches.filter(F.col("date").between(start_date, end_date)).agg(
        *_sketch_aggregates()
    )


def estimate_periods(sketches: DataFrame) -> DataFrame:
    """Roll up reading counts and approximate distinct counts by day, by month and overall."""
    level = (
        F.when(F.isnotnull("date"), "day")
        .when(F.isnotnull("month"), "month")
        .otherwise("all")
    )
    periods = (
        sketches.withColumn("month", F.trunc("date", "month"))
        .rollup("month", "date")
        .agg(*_sketch_aggregates())
    )
    return periods.filter("readings > 0").select(
        level.alias("level"),
        F.coalesce("date", "month").alias("period_start"),
        "readings",
        "cities",
        "observations",
    )


def approx_column_quartiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the main measures per country."""
    return approx_column_quartiles(read_table(spark, data_dir, "weather_fact"))


def approx_distinct_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist daily sketches, then estimate distinct cities and observations using only the sketches."""
    sketches = daily_sketches(read_table(spark, data_dir, "weather_fact"))
    return estimate_periods(publish(sketches, scratch_path(spark, "daily_sketches")))
