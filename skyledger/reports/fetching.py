"""Reports on logged weather API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import percent
from skyledger.functions.text import city_key
from skyledger.sources.service import parse_response_reading
from skyledger.sources.tables import read_table


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests by day and outcome to identify rate limiting, outages and unknown cities."""
    status = F.col("status_code")
    outcome = (
        F.when(status.isNull(), "no_reply")
        .when(parse_response_reading().isNotNull(), "ok")
        .when(status == 200, "bad_body")
        .when(status == 404, "not_found")
        .when(status == 429, "rate_limited")
        .otherwise("http_error")
    )
    counts = responses.groupBy(
        F.col("fetched_at").cast("date").alias("date"), outcome.alias("outcome")
    ).agg(F.count("*").alias("requests"), F.count_distinct("run_id").alias("runs"))
    daily_total = F.sum("requests").over(Window.partitionBy("date"))
    return counts.withColumn("share_percent", percent(F.col("requests"), daily_total))


def fetch_coverage(city_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Count requests and successful responses for each listed city, to help find misspelt entries."""
    join_key = city_key(F.col("city_query")).alias("city_key")
    listed_cities = city_list.groupBy(join_key).agg(
        F.count_distinct("collector").alias("collectors")
    )
    success_time = F.when(parse_response_reading().isNotNull(), F.col("fetched_at"))
    request_stats = (
        responses.select(join_key, success_time.alias("answered_at"))
        .groupBy("city_key")
        .agg(
            F.count("*").alias("requests"),
            F.count("answered_at").alias("successes"),
            F.max("answered_at").alias("last_success_at"),
        )
    )
    return listed_cities.join(request_stats, "city_key", "left").fillna(
        0, ["requests", "successes"]
    )


def fetch_outcomes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API requests by day and outcome."""
    return fetch_outcomes(read_table(spark, data_dir, "api_responses"))


def fetch_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and success counts for each listed city."""
    return fetch_coverage(
        read_table(spark, data_dir, "city_list"),
        read_table(spark, data_dir, "api_responses"),
    )
