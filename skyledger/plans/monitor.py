"""Monitoring: build the dashboard from the latest run logs and quarantine corrupt logs."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import json
from skyledger.reports import runs
from skyledger.session import run_concurrently
from skyledger.sources.folders import restore_files, restore_archive, with_raw_bytes
from skyledger.sources.run_logs import get_latest_logs, parse_logs
from skyledger.sources.scratch import materialize, scratch_path
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import publish


def _skipped_files(files: DataFrame) -> DataFrame:
    return (
        parse_logs(get_latest_logs(files, runs.STATUS_WINDOW))
        .filter("NOT is_run")
        .select("file_name", "modified_at")
    )


DASHBOARD_REPORTS = {
    "status": runs.run_status,
    "latest_run_stages": runs.latest_run_stages,
    "recent_runs": runs.recent_runs,
    "failed_runs": runs.failed_runs,
    "corrupt_files": _skipped_files,
}


class LogValidationResult(NamedTuple):
    """The validation result per log file, the quarantined files, and the valid and corrupt file counts."""

    verdicts: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def run_monitor(files: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Publish the dashboard tables and return them keyed by name.

    The latest logs are selected by file name first, so older files are never opened.
    """
    min_file_name = (
        get_latest_logs(files.select("file_name"), runs.FAILURE_WINDOW)
        .agg(F.min("file_name"))
        .first()[0]
    )
    latest_logs = materialize(
        get_latest_logs(
            files.filter(F.col("file_name") >= min_file_name), runs.FAILURE_WINDOW
        )
    )

    def publish_report(name: str) -> DataFrame:
        return publish(DASHBOARD_REPORTS[name](latest_logs), f"{output_dir}/{name}")

    return dict(
        zip(
            DASHBOARD_REPORTS,
            run_concurrently(
                files.sparkSession,
                *(partial(publish_report, name) for name in DASHBOARD_REPORTS),
            ),
        )
    )


def quarantine_logs(files: DataFrame, output_dir: str) -> LogValidationResult:
    """Copy the logs that are not valid JSON into a quarantine table, leaving the source files in place."""
    content = F.col("content")
    validated_logs = (
        with_raw_bytes(files)
        .withColumn("is_valid", json.parse_value("content").isNotNull())
        .select(
            "file_name",
            "is_valid",
            F.zeroifnull(F.length(content)).cast("bigint").alias("n_chars"),
            "modified_at",
            F.when(~F.col("is_valid"), content).alias("content"),
            "raw_bytes",
        )
    )
    validated_logs = materialize(validated_logs)
    corrupt_logs = validated_logs.filter("NOT is_valid").drop("is_valid", "n_chars")
    counts = validated_logs.selectExpr(
        "count_if(is_valid) AS valid_files", "count_if(NOT is_valid) AS corrupt_files"
    )
    corrupt_logs, counts = run_concurrently(
        files.sparkSession,
        partial(publish, corrupt_logs, f"{output_dir}/quarantine"),
        partial(publish, counts, f"{output_dir}/counts"),
    )
    return LogValidationResult(
        validated_logs.drop("modified_at", "content", "raw_bytes"), corrupt_logs, counts
    )


def monitor_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the latest archived logs, build the dashboard and return its status row."""
    latest_logs = get_latest_logs(
        read_table(spark, data_dir, "run_logs", heavy_work=False), runs.FAILURE_WINDOW
    )
    return run_monitor(restore_files(latest_logs), scratch_path(spark, "monitor"))[
        "status"
    ]


def quarantine_run_logs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived logs, quarantine the corrupt ones and return each file's validation result."""
    return quarantine_logs(
        restore_archive(spark, data_dir, "run_logs"), scratch_path(spark, "log_check")
    ).verdicts
