"""Tables maintained by stateful streaming aggregations. Each job publishes to ``<folder>/table``.

Rows are pre-aggregated before the shuffle, so a hot city key does not cause skew. State size
grows with the number of cities, countries and hours, not with the number of readings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.numbers import measure
from skyledger.functions.times import (
    HOUR,
    to_epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
)
from skyledger.functions.weather import is_raining
from skyledger.plans.load import TRIAL_LOAD_TIME, append_facts
from skyledger.reports.kpis import combine_kpis, partial_kpis
from skyledger.reports.runs import run_aggregates
from skyledger.reports.series import CONDITIONS, latest_readings
from skyledger.session import SHUFFLE_PARTITIONS_SETTING, setting, shuffle_partitions
from skyledger.sources.run_logs import parse_logs
from skyledger.sources.scratch import scratch_path
from skyledger.sources.tables import read_table, create_trial_warehouse
from skyledger.sources.versioned import VersionedTable, read_published
from skyledger.streaming.fact_stream import stream_facts
from skyledger.streaming.runner import replay, start, make_upsert_sink

StreamingJob = Callable[[DataFrame, str], StreamingQuery]

# The fact columns that each job reads.
HOURLY_COLUMNS = (
    "dt_datetime",
    "country_code",
    "temp_celsius",
    "wind_speed_mps",
    "rain_1h_mm",
    "rain_3h_mm",
)
KPI_COLUMNS = ("id", "city_name", "humidity_percent", *HOURLY_COLUMNS)
CURRENT_CONDITION_COLUMNS = ("city_id", "id", "city_name", *CONDITIONS)

_CITY_BUCKETS = 32


def _week_number(timestamp_col: str) -> Column:
    return F.floor(F.unix_date(F.col(timestamp_col).cast("date")) / 7)


def _start_upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    sink = make_upsert_sink(f"{folder}/table", keys, partition_expr)
    return start(
        aggregated_df.writeStream.outputMode("update").foreachBatch(sink),
        folder,
        interval,
    )


def stream_kpis(
    facts: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Publish all-time KPIs after each micro-batch.

    The state holds one row per city name and country, which keeps both distinct counts exact.
    """

    def publish_kpis(partials_df: DataFrame, _batch_id: int) -> None:
        VersionedTable(partials_df.sparkSession, f"{folder}/table").write(
            combine_kpis(partials_df)
        )

    partials_df = partial_kpis(facts, "city_name", "country_code")
    return start(
        partials_df.writeStream.outputMode("complete").foreachBatch(publish_kpis),
        folder,
        interval,
    )


def stream_current_conditions(
    facts: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest reading per city. An older, late-arriving reading is counted but never replaces it."""
    bucket = F.pmod(F.xxhash64("city_id"), _CITY_BUCKETS)
    return _start_upsert_stream(
        latest_readings(facts, "id", "city_name", *CONDITIONS),
        ["city_id"],
        bucket,
        folder,
        interval,
    )


def stream_hourly_country_weather(
    facts: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain metrics per country and UTC observation hour, updating past hours when late readings arrive."""
    hour_start = from_epoch_micros(
        floor_to_multiple(to_epoch_micros("dt_datetime"), HOUR)
    )
    hourly_df = (
        facts.filter(F.isnotnull("dt_datetime"))
        .groupBy(hour_start.alias("hour_start"), "country_code")
        .agg(
            F.count("*").alias("readings"),
            F.avg(measure("temp_celsius")).alias("avg_temp"),
            F.max(measure("wind_speed_mps")).alias("max_wind"),
            F.count_if(is_raining()).alias("rainy_readings"),
        )
    )
    return _start_upsert_stream(
        hourly_df,
        ["hour_start", "country_code"],
        _week_number("hour_start"),
        folder,
        interval,
    )


def stream_run_health(
    log_files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of corrupt logs, successful runs and failed runs, plus the average duration."""
    metrics = run_aggregates()
    agg_exprs = [
        metrics[name]
        for name in ("corrupt_files", "successful_runs", "failed_runs", "avg_duration")
    ]
    daily_df = (
        parse_logs(log_files)
        .groupBy(F.col("modified_at").cast("date").alias("date"))
        .agg(*agg_exprs)
    )
    return _start_upsert_stream(daily_df, ["date"], F.year("date"), folder, interval)


def _run_until_drained(
    job: StreamingJob, stream_df: DataFrame, folder: str
) -> DataFrame:
    """Run a job until all available input is processed and return its output table."""
    spark = stream_df.sparkSession
    # Cap shuffle partitions: each has a state store to commit in every micro-batch, and Spark never coalesces them.
    with setting(
        spark,
        SHUFFLE_PARTITIONS_SETTING,
        min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    ):
        query = job(stream_df, folder)
    query.awaitTermination()
    return read_published(spark, f"{folder}/table")


def _run_on_replay(job: StreamingJob, df: DataFrame) -> DataFrame:
    folder = scratch_path(df.sparkSession, job.__name__)
    return _run_until_drained(job, replay(df), folder)


def stream_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the facts as a stream and return the final KPIs."""
    facts = read_table(spark, data_dir, "weather_fact")
    return _run_on_replay(stream_kpis, facts.select(*KPI_COLUMNS))


def stream_warehouse_kpis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI stream on a warehouse, append the staged readings, then resume it and return the final KPIs."""
    warehouse = create_trial_warehouse(spark, data_dir, "weather_fact")
    folder = scratch_path(spark, "stream_kpis")
    _run_until_drained(stream_kpis, stream_facts(warehouse, KPI_COLUMNS), folder)
    append_facts(
        warehouse, read_table(spark, data_dir, "staged_readings"), TRIAL_LOAD_TIME
    )
    return _run_until_drained(stream_kpis, stream_facts(warehouse, KPI_COLUMNS), folder)


def stream_current_conditions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the facts as a stream and return the latest weather for each city."""
    facts = read_table(spark, data_dir, "weather_fact")
    return _run_on_replay(
        stream_current_conditions, facts.select(*CURRENT_CONDITION_COLUMNS)
    )


def stream_hourly_country_weather_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay the facts as a stream and return the hourly metrics per country."""
    facts = read_table(spark, data_dir, "weather_fact")
    return _run_on_replay(stream_hourly_country_weather, facts.select(*HOURLY_COLUMNS))


def stream_run_health_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the run logs as a stream and return the daily counts."""
    return _run_on_replay(stream_run_health, read_table(spark, data_dir, "run_logs"))
