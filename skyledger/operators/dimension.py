"""SCD Type 1 upsert for the city dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.operators.constraints import has_city
from skyledger.operators.ordering import first_per_key
from skyledger.sources.tables import read_table

CITY_ATTRIBUTES = (
    "city_name",
    "country_code",
    "longitude",
    "latitude",
    "timezone_offset_sec",
)


def batch_cities(readings: DataFrame) -> DataFrame:
    """Return each city's attributes from its first reading in the latest batch that contains it.

    This matches the result of loading the batches sequentially, regardless of observation times.
    """
    valid_df = readings.filter(has_city())
    deduped_df = first_per_key(
        valid_df, ["city_id"], [F.desc("source_file"), "source_pos"]
    )
    return deduped_df.select("city_id", *CITY_ATTRIBUTES)


def upsert_cities(
    cities: DataFrame, readings: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Upsert the cities in ``readings`` into the dimension, recording the ``action`` taken for each city.

    Incoming attributes overwrite existing values, even when null. ``first_seen`` is set only on insert.
    """
    incoming_df = batch_cities(readings).select(
        "city_id", F.struct(*CITY_ATTRIBUTES).alias("incoming")
    )
    merged_df = cities.withColumn("known", F.lit(True)).join(
        incoming_df, "city_id", "full"
    )
    is_new = F.isnull("known")
    is_incoming = F.isnotnull("incoming")
    load_ts = timestamp_literal(loaded_at)
    return merged_df.select(
        "city_id",
        *(
            F.when(is_incoming, F.col(f"incoming.{name}"))
            .otherwise(F.col(name))
            .alias(name)
            for name in CITY_ATTRIBUTES
        ),
        F.when(is_new, load_ts).otherwise(F.col("first_seen")).alias("first_seen"),
        F.when(is_incoming, load_ts)
        .otherwise(F.col("last_updated"))
        .alias("last_updated"),
        F.when(is_new, "inserted")
        .when(is_incoming, "updated")
        .otherwise("kept")
        .alias("action"),
    )


def batch_cities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city rows that loading the staged batches would write to the dimension."""
    return batch_cities(read_table(spark, data_dir, "staged_readings"))
