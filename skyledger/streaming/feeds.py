"""Append-only feeds derived from the fact stream: new observations and severe-weather alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.weather import observation_date, weather_severity
from skyledger.operators.joins import date_partition_filter
from skyledger.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, columns, combine
from skyledger.sources.scratch import scratch_path
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.runner import replay, start

_OBSERVATION_SCHEMA = columns(
    city_id=BIGINT,
    dt_datetime=TIMESTAMP,
    id=BIGINT,
    temp_celsius=DOUBLE,
    humidity_percent=DOUBLE,
)

# The fact columns that each job reads.
OBSERVATION_COLUMNS = tuple(_OBSERVATION_SCHEMA.names)
ALERT_COLUMNS = (
    *OBSERVATION_COLUMNS,
    "city_name",
    "country_code",
    "wind_speed_mps",
    "cloudiness_percent",
)


def _observation_feed_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{folder}/table",
        combine(_OBSERVATION_SCHEMA, columns(date=DATE)),
        partition_by="date",
    )


def stream_new_observations(
    facts: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append observations deduplicated by city and timestamp, however late they or their duplicates arrive.

    Without a watermark, a state store would have to hold every key ever seen. The feed already
    contains those keys, so each micro-batch is anti-joined against the feed's matching date partitions.
    """
    key_cols = _OBSERVATION_SCHEMA.names[:2]
    value_cols = _OBSERVATION_SCHEMA.names[2:]

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        feed_table = _observation_feed_table(batch_df.sparkSession, folder)
        existing_df = feed_table.read().filter(
            date_partition_filter(batch_df.withColumn("date", observation_date()))
        )
        deduplicated_df = batch_df.groupBy(key_cols).agg(
            *(F.min_by(name, "id").alias(name) for name in value_cols)
        )
        new_df = deduplicated_df.join(existing_df, key_cols, "left_anti").withColumn(
            "date", observation_date()
        )
        feed_table.write(new_df.hint("rebalance", "date"))

    observations_df = facts.filter(F.isnotnull("dt_datetime")).select(
        *OBSERVATION_COLUMNS
    )
    return start(
        observations_df.writeStream.foreachBatch(append_batch), folder, interval
    )


def read_new_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read all observations written by ``stream_new_observations``."""
    return _observation_feed_table(spark, folder).read().select(*OBSERVATION_COLUMNS)


def stream_severe_alerts(
    facts: DataFrame,
    cities: DataFrame,
    folder: str,
    interval: str | None = None,
    threshold: float = 6,
) -> StreamingQuery:
    """Append an alert to the Parquet table ``<folder>/table`` for each fact with severity at or above the threshold.

    The city name and country code come from the dimension, falling back to the fact for unmatched cities.
    """
    city_cols = ("city_name", "country_code")
    severe_df = facts.withColumn("weather_severity", weather_severity()).filter(
        F.col("weather_severity") >= threshold
    )
    resolved_city = F.coalesce("listed", F.struct(*city_cols))
    alerts_df = severe_df.join(
        cities.select("city_id", F.struct(*city_cols).alias("listed")),
        "city_id",
        "left",
    ).select(
        "id",
        "city_id",
        F.isnotnull("listed").alias("known_city"),
        *(resolved_city[name].alias(name) for name in city_cols),
        "dt_datetime",
        "weather_severity",
    )
    return start(
        alerts_df.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
        interval,
    )


def stream_new_observations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the facts as a stream and return the deduplicated observations."""
    folder = scratch_path(spark, "new_observations")
    facts = read_table(spark, data_dir, "weather_fact").select(*OBSERVATION_COLUMNS)
    stream_new_observations(replay(facts), folder).awaitTermination()
    return read_new_observations(spark, folder)


def stream_severe_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the facts as a stream and return the resulting alerts."""
    folder = scratch_path(spark, "severe_alerts")
    facts = read_table(spark, data_dir, "weather_fact").select(*ALERT_COLUMNS)
    stream_severe_alerts(
        replay(facts), read_table(spark, data_dir, "city_dimension"), folder
    ).awaitTermination()
    return spark.read.parquet(f"{folder}/table")
