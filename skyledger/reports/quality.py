"""Data quality profiling for typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from skyledger import schemas
from skyledger.functions.numbers import measure, nan_as_null
from skyledger.functions.times import SECOND, to_epoch_micros
from skyledger.operators.enrich import enrich_readings
from skyledger.operators.quantiles import describe_columns
from skyledger.sources.tables import read_table

_FIVE_NUMBER_QUANTILES = {
    "min_value": 0.0,
    "q25": 0.25,
    "q50": 0.5,
    "q75": 0.75,
    "max_value": 1.0,
}


def quality_summary(readings: DataFrame) -> DataFrame:
    """Return one row with record, column, duplicate city and distinct city and country counts, and the time range."""
    city_stats = readings.groupBy("city_name", "country_code").agg(
        F.count("*").alias("records"),
        F.min("dt_datetime").alias("earliest"),
        F.max("dt_datetime").alias("latest"),
    )
    record_count = F.zeroifnull(F.sum("records"))
    city_count = F.count_distinct("city_name")
    has_null_city = (F.count_if(F.isnull("city_name")) > 0).cast("bigint")
    return city_stats.agg(
        record_count.alias("total_records"),
        F.lit(len(readings.columns)).alias("total_columns"),
        (record_count - city_count - has_null_city).alias("duplicate_cities"),
        city_count.alias("unique_cities"),
        F.count_distinct("country_code").alias("unique_countries"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )


def null_counts(rows: DataFrame) -> DataFrame:
    """Count the null or NaN values in every column in a single scan."""
    non_null = nan_as_null(rows).selectExpr(
        "count(*) AS total_rows", *(f"count(`{c}`) AS `{c}`" for c in rows.columns)
    )
    return non_null.unpivot("total_rows", None, "column_name", "filled").select(
        "column_name",
        (F.col("total_rows") - F.col("filled")).alias("missing"),
        "total_rows",
    )


def _as_number(field: StructField) -> Column | None:
    if field.dataType == schemas.DOUBLE:
        return measure(field.name)
    if field.dataType == schemas.TIMESTAMP:
        return to_epoch_micros(field.name) / SECOND
    return (
        F.col(field.name).cast("double")
        if isinstance(field.dataType, NumericType)
        else None
    )


def column_statistics(rows: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric or timestamp column.

    Timestamps are converted to epoch seconds.
    """
    numeric_cols = {
        field.name: expr
        for field in rows.schema
        if (expr := _as_number(field)) is not None
    }
    stats = describe_columns(rows, list(numeric_cols.values()), _FIVE_NUMBER_QUANTILES)
    column_names = rows.sparkSession.tvf.posexplode(F.lit(list(numeric_cols))).toDF(
        "position", "column_name"
    )
    return column_names.join(stats, "position", "left").drop("position").fillna(0, "n")


QUALITY_REPORTS = {
    "summary": quality_summary,
    "null_counts": null_counts,
    "column_statistics": column_statistics,
}


def quality_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, cardinality and time range of the staged readings."""
    staged = read_table(spark, data_dir, "staged_readings")
    return quality_summary(enrich_readings(staged).drop(*schemas.SOURCE_METADATA.names))


def null_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the fact table."""
    return null_counts(read_table(spark, data_dir, "weather_fact"))


def column_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every numeric and timestamp column of the fact table."""
    return column_statistics(
        read_table(spark, data_dir, "weather_fact", heavy_work=True)
    )
