"""KPIs over all readings.

KPIs are computed in two stages, partial aggregation and a final merge, so that the batch report
and the streaming job share one definition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import measure
from skyledger.functions.weather import is_raining, observation_date, top_reading
from skyledger.operators.ordering import with_running_aggregates
from skyledger.sources.tables import read_table

_MEASURES = ("temp_celsius", "humidity_percent", "wind_speed_mps")
# Partial aggregates that are merged by summing.
SUM_COLUMNS = (
    "readings",
    "rainy",
    *(f"{agg}_{name}" for agg in ("sum", "count") for name in _MEASURES),
)
_EXTREME_COLUMNS = ("hottest", "coldest", "most_humid", "windiest")


def partial_kpis(facts: DataFrame, *by: str) -> DataFrame:
    """Compute counts, sums and extreme readings per group, or over all facts if ``by`` is empty."""
    temp, humidity, wind = map(measure, _MEASURES)
    return facts.groupBy(*by).agg(
        F.count("*").alias("readings"),
        F.count_if(is_raining()).alias("rainy"),
        *(F.sum(measure(name)).alias(f"sum_{name}") for name in _MEASURES),
        *(F.count(measure(name)).alias(f"count_{name}") for name in _MEASURES),
        top_reading(temp).alias("hottest"),
        top_reading(-temp).alias("coldest"),
        top_reading(humidity).alias("most_humid"),
        top_reading(wind).alias("windiest"),
    )


def _kpi_columns(
    sum_fn: Callable[[str], Column],
    max_fn: Callable[[str], Column],
    name_counts: Column,
) -> list[Column]:
    """Build the KPI columns from functions that merge sums and extremes, and the distinct city and country counts."""
    temp, humidity, wind = (
        F.try_divide(sum_fn(f"sum_{name}"), sum_fn(f"count_{name}"))
        for name in _MEASURES
    )
    return [
        F.zeroifnull(sum_fn("readings")).alias("records_analyzed"),
        name_counts[0].alias("total_cities"),
        name_counts[1].alias("total_countries"),
        temp.alias("avg_temperature"),
        max_fn("hottest")["score"].alias("max_temperature"),
        (-max_fn("coldest")["score"]).alias("min_temperature"),
        humidity.alias("avg_humidity"),
        wind.alias("avg_wind_speed"),
        F.zeroifnull(sum_fn("rainy")).alias("cities_with_rain"),
        *(
            max_fn(extreme)["city_name"].alias(f"{extreme}_city")
            for extreme in _EXTREME_COLUMNS
        ),
    ]


def _distinct_name_counts() -> Column:
    return F.array(F.count_distinct("city_name"), F.count_distinct("country_code"))


def combine_kpis(partials: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Merge partial aggregates into a single row of KPIs.

    Unless ``partials`` is grouped by city name and country, ``places`` must contain every value of both columns.
    """
    name_counts = (
        _distinct_name_counts()
        if places is None
        else places.agg(_distinct_name_counts()).scalar()
    )
    return partials.agg(*_kpi_columns(F.sum, F.max, name_counts))


def kpis_after_each_run(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute cumulative KPIs as of each run, matching facts to runs on ``source_file`` = ``run_id``.

    Unmatched facts are treated as preceding all runs. Each city name and country is counted in the
    run in which it first appears.
    """
    runs = runs.select("run_id")

    def join_runs(batches: DataFrame) -> DataFrame:
        return batches.join(runs, F.col("source_file") == F.col("run_id"), "left")

    names = facts.select(
        "source_file",
        F.posexplode(F.array("city_name", "country_code")).alias("kind", "name"),
    )
    names = join_runs(names.filter(F.isnotnull("name")).distinct())
    first_seen = names.groupBy("kind", "name").agg(
        F.min(F.struct("run_id"))["run_id"].alias("run_id")
    )
    partials = join_runs(partial_kpis(facts, "source_file")).unionByName(
        first_seen, allowMissingColumns=True
    )
    per_run = (
        partials.unionByName(runs, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
            *(F.max(name).alias(name) for name in _EXTREME_COLUMNS),
            F.count_if(F.col("kind") == 0).alias("cities"),
            F.count_if(F.col("kind") == 1).alias("countries"),
        )
    )
    aggregates = dict.fromkeys(
        (*SUM_COLUMNS, "cities", "countries"), F.sum
    ) | dict.fromkeys(_EXTREME_COLUMNS, F.max)
    cumulative = with_running_aggregates(per_run, ["run_id"], **aggregates)
    return cumulative.select(
        "run_id", *_kpi_columns(F.col, F.col, F.array("cities", "countries"))
    )


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Compute the twelve KPIs and the row count. ``cities_with_rain`` counts rainy readings, not cities.

    Distinct names are counted separately from the other aggregates to avoid sorting the facts by name.
    """
    return combine_kpis(
        partial_kpis(facts), facts.select("city_name", "country_code").distinct()
    )


def kpi_table(kpis: DataFrame) -> DataFrame:
    """Unpivot the KPI row into the ten labelled rows of the summary report."""

    def format_with_unit(name: str, unit: str) -> str:
        return f"if({name} IS NULL, NULL, format_string('%.1f', {name}) || '{unit}')"

    metrics = {
        "Total Cities": "string(total_cities)",
        "Total Countries": "string(total_countries)",
        "Avg Temperature": format_with_unit("avg_temperature", "°C"),
        "Max Temperature": format_with_unit("max_temperature", "°C")
        + " || ' (' || hottest_city || ')'",
        "Min Temperature": format_with_unit("min_temperature", "°C")
        + " || ' (' || coldest_city || ')'",
        "Avg Humidity": format_with_unit("avg_humidity", "%"),
        "Avg Wind Speed": format_with_unit("avg_wind_speed", " m/s"),
        "Cities with Rain": "string(cities_with_rain)",
        "Most Humid City": "most_humid_city",
        "Windiest City": "windiest_city",
    }
    stack_args = ", ".join(
        f"{i}, '{metric}', {value}"
        for i, (metric, value) in enumerate(metrics.items(), start=1)
    )
    return kpis.selectExpr(
        f"stack({len(metrics)}, {stack_args}) AS (place, metric, value)"
    )


def country_month_kpis(facts: DataFrame) -> DataFrame:
    """Roll up KPIs by country and UTC month, by country, and overall.

    Facts are pre-aggregated to one row per city and month, so the rollup expands only those rows.
    """
    temp = measure("temp_celsius")
    city_months = (
        facts.filter(F.isnotnull("dt_datetime"))
        .groupBy(
            "country_code",
            F.trunc(observation_date(), "month").alias("month_start"),
            "city_name",
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum(temp).alias("sum_temp"),
            F.count(temp).alias("count_temp"),
            F.min(temp).alias("min_temp"),
            F.max(temp).alias("max_temp"),
            F.count_if(is_raining()).alias("rainy"),
        )
    )
    level = F.when(F.grouping("country_code") == 1, "all").when(
        F.grouping("month_start") == 1, "country"
    )
    totals = city_months.rollup("country_code", "month_start").agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("city_name").alias("total_cities"),
        F.try_divide(F.sum("sum_temp"), F.sum("count_temp")).alias("avg_temperature"),
        F.min("min_temp").alias("min_temperature"),
        F.max("max_temp").alias("max_temperature"),
        F.sum("rainy").alias("rainy_readings"),
        level.otherwise("country_month").alias("level"),
    )
    return totals.filter("readings > 0").select("level", *totals.columns[:-1])


def kpi_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs over the full history as ten labelled rows."""
    return kpi_table(kpi_summary(read_table(spark, data_dir, "weather_fact")))


def country_month_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs by country and month, with country subtotals and a grand total."""
    return country_month_kpis(read_table(spark, data_dir, "weather_fact"))
