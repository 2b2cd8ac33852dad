"""Deduplication and validation of readings.

Readings are duplicates if they share a city and a *fetch* time, so refetching an unchanged
observation produces a new reading. Deduplication runs before validation: if the first occurrence
is invalid, the reading is dropped even when a later duplicate is valid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.parsing import as_iso_timestamp
from skyledger.functions.times import from_epoch_seconds
from skyledger.operators.flatten import flatten_and_validate_records, read_records
from skyledger.operators.ordering import first_per_key
from skyledger.sources.tables import read_table

FETCH_KEY = ("city_id", "extracted_at")


@dataclass(frozen=True)
class ValidRanges:
    """Inclusive bounds for valid sensor values."""

    temp_celsius: tuple[float, float] = (-50, 60)
    humidity_percent: tuple[float, float] = (0, 100)


def _validation_status(ranges: ValidRanges) -> Column:
    """Return the first validation rule that a flattened record fails, or 'rows_out' if it passes them all."""

    def is_null_or_out_of_range(name: str, bounds: tuple[float, float]) -> Column:
        return F.isnull(name) | ~F.col(name).between(*bounds)

    return (
        F.when(~F.col("located"), "missing_field")
        .when(
            is_null_or_out_of_range("temp_celsius", ranges.temp_celsius),
            "bad_temperature",
        )
        .when(
            is_null_or_out_of_range("humidity_percent", ranges.humidity_percent),
            "bad_humidity",
        )
        .otherwise("rows_out")
    )


def with_timestamps(df: DataFrame) -> DataFrame:
    """Add UTC observation, sunrise and sunset timestamps, and the fetch timestamp in the collector's local time."""
    timestamp_cols = {
        f"{name}_datetime": from_epoch_seconds(F.col(f"{name}_unix"))
        for name in ("dt", "sunrise", "sunset")
    }
    return df.withColumns(
        {
            **timestamp_cols,
            "extracted_at_datetime": F.expr(as_iso_timestamp("extracted_at")),
        }
    )


def clean_readings(
    flattened_df: DataFrame, ranges: ValidRanges = ValidRanges()
) -> DataFrame:
    """Deduplicate well-formed records within each batch, drop invalid ones and add timestamps."""
    well_formed_df = flattened_df.filter(F.isnull("defect")).drop("payload", "defect")
    deduped_df = first_per_key(
        well_formed_df, ["source_file", *FETCH_KEY], ["source_pos"]
    )
    return with_timestamps(
        deduped_df.filter(_validation_status(ranges) == "rows_out").drop("located")
    )


def cleaning_funnel(
    flattened_df: DataFrame, ranges: ValidRanges = ValidRanges()
) -> DataFrame:
    """Count the records removed by each rule, per batch. Every record is counted exactly once."""
    is_well_formed = F.isnull("defect")
    fetches = flattened_df.groupBy("source_file", *FETCH_KEY).agg(
        F.count("*").alias("records"),
        F.count_if(is_well_formed).alias("copies"),
        F.min_by(
            _validation_status(ranges), F.when(is_well_formed, F.col("source_pos"))
        ).alias("verdict"),
    )
    statuses = ("missing_field", "bad_temperature", "bad_humidity", "rows_out")
    return fetches.groupBy("source_file").agg(
        F.sum("records").alias("rows_in"),
        (F.sum("records") - F.sum("copies")).alias("malformed"),
        (F.sum("copies") - F.count("verdict")).alias("duplicate"),
        *(F.count_if(F.col("verdict") == status).alias(status) for status in statuses),
    )


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Keep the first reading per fetch key across all batches, with the key's row count in ``copies``."""
    fetches = readings.groupBy(*FETCH_KEY).agg(
        F.min_by(
            F.struct(*readings.columns), F.struct("source_file", "source_pos")
        ).alias("first"),
        F.count("*").alias("copies"),
    )
    return fetches.select("first.*", "copies")


def clean_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings after flattening, per-batch deduplication and validation."""
    return clean_readings(flatten_and_validate_records(read_records(spark, data_dir)))


def cleaning_funnel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch counts of raw readings by cleaning outcome."""
    return cleaning_funnel(flatten_and_validate_records(read_records(spark, data_dir)))


def dedup_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged readings, deduplicated by fetch key."""
    staged_df = read_table(spark, data_dir, "staged_readings")
    output_cols = (
        "source_file",
        "source_pos",
        *FETCH_KEY,
        "city_name",
        "dt_datetime",
        "temp_celsius",
    )
    return dedup_readings(staged_df.select(*output_cols))
