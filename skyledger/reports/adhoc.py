"""Entry points for ad hoc analysis: SQL over the warehouse and a single DataFrame of readings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.numbers import nan_as_null
from skyledger.functions.weather import latest_first_order
from skyledger.operators.enrich import enrich_readings
from skyledger.sources.tables import read_table
from skyledger.sources.warehouse import FACTS, WAREHOUSE_TABLES

# Fact columns exposed to charts and notebooks.
ANALYSIS_COLUMNS = (
    "city_name",
    "country_code",
    "temp_celsius",
    "feels_like_celsius",
    "temp_category",
    "humidity_percent",
    "humidity_category",
    "pressure_hpa",
    "wind_speed_mps",
    "wind_strength",
    "cloudiness_percent",
    "visibility_meters",
    "weather_main",
    "weather_description",
    "is_raining",
    "is_snowing",
    "weather_severity",
    "daylight_hours",
    "heat_index_diff",
    "dt_datetime",
    "extracted_at_datetime",
    "date",
    "hour",
    "day_of_week",
    "month",
    "longitude",
    "latitude",
)

STRONG_WIND_CITIES_SQL = """
    SELECT city_id, city_name, country_code, strong_readings, max_wind, last_strong_at
    FROM city_dimension
    JOIN (
        SELECT city_id,
               count(*) AS strong_readings,
               max(wind_speed_mps) AS max_wind,
               max(dt_datetime) AS last_strong_at
        FROM stored_weather_fact
        WHERE wind_speed_mps BETWEEN 10 AND double('inf')
        GROUP BY city_id
    ) USING (city_id)
"""


def analysis_readings(facts: DataFrame) -> DataFrame:
    """Select the stored and derived analysis columns, ordered by latest reading first."""
    return (
        enrich_readings(nan_as_null(facts))
        .select("id", *ANALYSIS_COLUMNS)
        .orderBy(*latest_first_order())
    )


def run_sql(tables: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register each table as a temporary view under its name and run a Spark SQL statement.

    The fact view includes derived columns, and all views convert NaN to null. The conversion prevents
    predicate pushdown on measures, so each table is also registered unchanged as ``stored_<name>``.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(f"stored_{name}")
        df = nan_as_null(df)
        (enrich_readings(df) if name == FACTS else df).createOrReplaceTempView(name)
    return tables[FACTS].sparkSession.sql(statement)


def adhoc_sql_query(
    spark: SparkSession, data_dir: str, statement: str = STRONG_WIND_CITIES_SQL
) -> DataFrame:
    """Run SQL over the three warehouse tables. The default query lists cities with strong wind."""
    return run_sql(
        {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES},
        statement,
    )


def analysis_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis columns for all stored readings, latest first."""
    return analysis_readings(read_table(spark, data_dir, "weather_fact"))
