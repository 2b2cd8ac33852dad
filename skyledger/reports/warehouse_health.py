"""Reconciliation reports that check the warehouse tables for completeness and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import json
from skyledger.functions.text import base_name
from skyledger.functions.times import seconds_between
from skyledger.operators.joins import join_aggregate
from skyledger.sources.run_logs import with_parsed_document
from skyledger.sources.tables import read_table
from skyledger.sources.warehouse import WAREHOUSE_TABLES

LATE_AFTER_SECONDS = 3600


def warehouse_statistics(
    facts: DataFrame, cities: DataFrame, loads: DataFrame
) -> DataFrame:
    """Return the row counts of the three tables, the latest load and the time range of the readings."""
    latest_load = F.max(F.struct("load_timestamp", "id", "records_loaded", "status"))
    audit_summary = loads.agg(
        F.struct(F.count("*").alias("loads"), latest_load.alias("latest"))
    ).scalar()
    fact_stats_df = facts.agg(
        F.count("*").alias("total_weather_records"),
        F.min("dt_datetime").alias("earliest_reading"),
        F.max("dt_datetime").alias("latest_reading"),
    )
    return fact_stats_df.withColumn("audit", audit_summary).select(
        "total_weather_records",
        cities.agg(F.count("*")).scalar().alias("total_cities"),
        F.col("audit.loads").alias("total_loads"),
        F.col("audit.latest.load_timestamp").alias("latest_load_time"),
        F.col("audit.latest.records_loaded").alias("latest_load_records"),
        F.col("audit.latest.status").alias("latest_load_status"),
        "earliest_reading",
        "latest_reading",
    )


def dimension_drift(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Find cities missing from either table, or whose latest loaded attributes differ from the dimension row."""
    attributes = F.struct("city_name", "country_code", "timezone_offset_sec")
    # A load takes a city's attributes from its first row, which has the lowest id.
    latest_load_key = F.struct("loaded_at", F.bitwise_not("id"))
    fact_cities_df = facts.groupBy("city_id").agg(
        F.max_by(attributes, latest_load_key).alias("loaded"),
        F.count("*").alias("facts"),
    )
    issue = (
        F.when(F.isnull("stored"), "not_in_dimension")
        .when(F.isnull("loaded"), "no_facts")
        .when(F.col("stored") != F.col("loaded"), "differs")
    )
    joined_df = fact_cities_df.join(
        cities.select("city_id", attributes.alias("stored")), "city_id", "full"
    )
    return joined_df.filter(issue.isNotNull()).select(
        "city_id",
        issue.alias("issue"),
        F.col("stored.city_name").alias("dimension_name"),
        F.col("loaded.city_name").alias("fact_name"),
        F.zeroifnull("facts").alias("facts"),
    )


def daily_load_health(facts: DataFrame, loads: DataFrame) -> DataFrame:
    """Compare audited and stored record counts per load date, and report failures and load latency."""
    status = F.col("status")
    daily_audit_df = loads.groupBy(
        F.col("load_timestamp").cast("date").alias("date")
    ).agg(
        F.count("*").alias("loads"),
        F.count_if(status == "failed").alias("failed_loads"),
        F.count_if((status == "success") & (F.col("records_loaded") == 0)).alias(
            "empty_successes"
        ),
        F.sum("records_loaded").alias("audited_records"),
    )
    delay_seconds = seconds_between(F.col("extracted_at_datetime"), F.col("loaded_at"))
    daily_facts_df = facts.groupBy(F.col("loaded_at").cast("date").alias("date")).agg(
        F.count("*").alias("stored_records"),
        F.count_if(delay_seconds > LATE_AFTER_SECONDS).alias("late_records"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
    count_columns = [
        "loads",
        "failed_loads",
        "empty_successes",
        "audited_records",
        "stored_records",
        "late_records",
    ]
    return daily_audit_df.join(daily_facts_df, "date", "full").fillna(0, count_columns)


def reconcile_loads(log_files: DataFrame, loads: DataFrame) -> DataFrame:
    """Check that each successful load in the run logs has exactly one audit row with a matching record count."""
    document = F.col("document")
    logged_loads_df = (
        with_parsed_document(log_files)
        .filter(json.get_string(document, "$.stages.loading.status") == "success")
        .select(
            "file_name",
            base_name(
                json.get_string(document, "$.stages.transformation.filepath")
            ).alias("csv_file"),
            json.get_integer(document, "$.stages.transformation.records_output").alias(
                "expected_records"
            ),
        )
    )
    audited_loads_df = (
        loads.filter("status = 'success'")
        .groupBy(base_name(F.col("source_file")).alias("csv_file"))
        .agg(
            F.count("*").alias("audit_rows"),
            F.sum("records_loaded").alias("audited_records"),
        )
    )
    reconciliation_status = (
        F.when(F.col("audit_rows") == 0, "unaudited")
        .when(F.col("audit_rows") > 1, "repeated")
        .when(F.col("audited_records") == F.col("expected_records"), "ok")
        .otherwise("mismatch")
    )
    joined_df = join_aggregate(
        logged_loads_df, audited_loads_df, "csv_file", "left"
    ).fillna(0, ["audit_rows", "audited_records"])
    return joined_df.select(
        *logged_loads_df.columns,
        "audit_rows",
        "audited_records",
        reconciliation_status.alias("verdict"),
    )


def warehouse_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's row counts, latest load and time range."""
    return warehouse_statistics(
        *(read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES)
    )


def dimension_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that are inconsistent between the fact and dimension tables."""
    return dimension_drift(
        read_table(spark, data_dir, "weather_fact"),
        read_table(spark, data_dir, "city_dimension"),
    )


def daily_load_health_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of loads, failures and stored records, along with load latency."""
    return daily_load_health(
        read_table(spark, data_dir, "weather_fact"),
        read_table(spark, data_dir, "load_history"),
    )


def reconcile_loads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loads reported in the run logs against the audit table."""
    return reconcile_loads(
        read_table(spark, data_dir, "run_logs"),
        read_table(spark, data_dir, "load_history"),
    )
