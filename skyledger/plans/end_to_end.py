"""End-to-end pipeline: run all four stages for any number of runs and write a log for each run.

All runs are processed together at each stage. A failed run is excluded from later stages while
the others continue. The result is equivalent to processing the runs sequentially in run ID order.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import json
from skyledger.functions.times import timestamp_literal, utc_now
from skyledger.operators.flatten import flatten_and_validate_records
from skyledger.operators.ordering import first_per_key
from skyledger.plans.analytics import run_analytics
from skyledger.plans.extract import run_extraction
from skyledger.plans.load import (
    TRIAL_LOAD_TIME,
    get_batches,
    load_batches,
    exclude_loaded_or_rejected_batches,
)
from skyledger.plans.transform import run_transformation
from skyledger.reports.kpis import kpis_after_each_run
from skyledger.session import run_concurrently
from skyledger.sources.run_logs import parse_runs, with_parsed_document
from skyledger.sources.scratch import scratch_path, scratch_scope
from skyledger.sources.service import LiveFetch, fetch_responses
from skyledger.sources.tables import read_table, create_trial_warehouse
from skyledger.sources.versioned import VersionedTable
from skyledger.sources.warehouse import WAREHOUSE_TABLES, Warehouse

STAGES = ("extraction", "transformation", "loading", "analytics")


class _RunLogCollector:
    """Collects the per-run results of each stage and builds run logs from them."""

    def __init__(self, runs: DataFrame):
        self._runs = self._run_ids = runs
        self._started = utc_now()
        self._seconds: dict[str, float] = {}

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a stage. If it raises, mark it as failed for every run that reached it."""
        start_time = time.monotonic()
        try:
            yield
        except Exception as exc:
            self._runs = self._runs.withColumn(
                name, F.struct(F.lit(str(exc)).alias("error"))
            )
            raise
        finally:
            self._seconds[name] = time.monotonic() - start_time

    def note(
        self, stage: str, stage_results: DataFrame, error: Column, **metrics: Column
    ) -> None:
        """Record a stage's result for each ``run_id``: its error on failure, or its metrics on success."""
        metric_cols = [
            F.when(error.isNull(), value).alias(name) for name, value in metrics.items()
        ]
        entries = stage_results.select(
            "run_id", F.struct(error.alias("error"), *metric_cols).alias(stage)
        )
        if stage == STAGES[0]:
            # The first stage persists a row for every run, so using it avoids rescanning the responses.
            self._runs = self._run_ids = entries
        else:
            self._runs = self._runs.join(entries, "run_id", "left")

    def logs(self) -> DataFrame:
        """Build one log file per run. Durations cover the whole pass, shared by ``runs_in_pass`` runs."""
        end_time = utc_now()
        error, stage_cols = F.lit(None).cast("string"), []
        for name, seconds in self._seconds.items():
            entry = F.col(name).withField(
                "status", _status_from_error(F.col(name)["error"])
            )
            stage_cols.append(
                F.when(
                    error.isNull(), entry.withField("duration_seconds", F.lit(seconds))
                ).alias(name)
            )
            error = F.coalesce(error, F.col(name)["error"])
        log = F.struct(
            "run_id",
            F.lit(self._started.isoformat()).alias("start_time"),
            F.lit(end_time.isoformat()).alias("end_time"),
            F.lit((end_time - self._started).total_seconds()).alias("duration_seconds"),
            _status_from_error(error).alias("status"),
            error.alias("error"),
            self._run_ids.agg(F.count("*")).scalar().alias("runs_in_pass"),
            F.struct(*stage_cols).alias("stages"),
        )
        return self._runs.select(
            F.concat("run_id", F.lit(".json")).alias("file_name"),
            timestamp_literal(end_time).alias("modified_at"),
            F.to_json(log, {"ignoreNullFields": "true"}).alias("content"),
        )


def _status_from_error(error: Column) -> Column:
    return F.when(error.isNull(), "success").otherwise("failed")


def _run_stages(
    source: DataFrame | LiveFetch,
    warehouse: Warehouse,
    work_dir: str,
    loaded_at: datetime,
    collector: _RunLogCollector,
) -> None:
    landing_dir, processed_dir, reports_dir = (
        f"{work_dir}/{name}" for name in ("landing", "processed", "reports")
    )
    with collector.stage("extraction"):
        extracted = run_extraction(
            fetch_responses(*source) if isinstance(source, LiveFetch) else source,
            landing_dir,
        )
        error = F.when(F.col("successful") == 0, "No data extracted")
        collector.note(
            "extraction",
            extracted.counts,
            error,
            records=F.col("successful"),
            filepath=F.lit(landing_dir),
        )

    with collector.stage("transformation"):
        processed = run_transformation(
            flatten_and_validate_records(extracted.records()),
            processed_dir,
            quality_report=False,
        )
        collector.note(
            "transformation",
            processed.counts.withColumn("run_id", F.col("source_file")),
            F.when(F.col("records_input") == 0, "no reading is well-formed"),
            # The audit table identifies batches by source_file, which reconciliation uses as its join key.
            filepath=F.col("source_file"),
            output_path=F.lit(processed_dir),
            **{
                name: F.col(name)
                for name in ("records_input", "records_output", "columns")
            },
        )

    with collector.stage("loading"):
        batches = exclude_loaded_or_rejected_batches(
            get_batches(processed.counts.filter("records_input > 0")), warehouse
        )
        load_batches(warehouse, processed.readings, batches, loaded_at)
        load_attempts = warehouse.own_loads().withColumnRenamed("source_file", "run_id")
        latest_attempts = first_per_key(load_attempts, ["run_id"], [F.desc("id")])
        metrics = {
            "records_loaded": F.col("records_loaded"),
            "warehouse_path": F.lit(warehouse.root),
        }
        collector.note("loading", latest_attempts, F.col("error_message"), **metrics)

    with collector.stage("analytics"):
        facts = warehouse.facts()
        kpi_history, _ = run_concurrently(
            warehouse.spark,
            lambda: kpis_after_each_run(facts, extracted.counts),
            lambda: run_analytics(facts, reports_dir),
        )
        collector.note(
            "analytics",
            kpi_history,
            F.lit(None).cast("string"),
            records_analyzed=F.col("records_analyzed"),
            dashboard_path=F.lit(reports_dir),
            kpis=F.struct(*kpi_history.drop("run_id", "records_analyzed").columns),
        )


def _log_table(spark: SparkSession, work_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{work_dir}/run_logs", schemas.FILE)


def read_run_logs(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read the latest log of each run in ``work_dir``, in the format the monitor expects."""
    return _log_table(spark, work_dir).latest_per("file_name")


def run_end_to_end(
    source: DataFrame | LiveFetch,
    warehouse: Warehouse,
    work_dir: str,
    loaded_at: datetime,
) -> DataFrame:
    """Extract, transform, load and analyse a live fetch, or every recorded run that has not succeeded yet.

    Returns all run logs. Logs are written even if the fetch or a stage raises. After a restart, runs
    that the warehouse has already loaded or rejected are not loaded again.
    """
    spark = warehouse.spark
    if isinstance(source, LiveFetch):
        collector = _RunLogCollector(
            spark.range(1).select(F.lit(source.run_id).alias("run_id"))
        )
    else:
        successful_runs = (
            parse_runs(read_run_logs(spark, work_dir))
            .filter("status = 'success'")
            .select("run_id")
        )
        source = source.join(successful_runs, "run_id", "left_anti")
        collector = _RunLogCollector(source.select("run_id").distinct())
    with scratch_scope(spark):
        try:
            _run_stages(source, warehouse, work_dir, loaded_at, collector)
        finally:
            _log_table(spark, work_dir).write(collector.logs())
    return read_run_logs(spark, work_dir)


def run_outcomes(logs: DataFrame) -> DataFrame:
    """Return one row per run log with its status and the record counts of each stage."""
    log = F.col("document")
    failed_stages = [
        F.when(json.get_string(log, f"$.stages.{name}.status") == "failed", name)
        for name in STAGES
    ]
    return with_parsed_document(logs).select(
        json.get_string(log, "$.run_id").alias("run_id"),
        json.get_string(log, "$.status").alias("status"),
        F.coalesce(*failed_stages).alias("failed_stage"),
        json.get_integer(log, "$.stages.extraction.records").alias("records_extracted"),
        json.get_integer(log, "$.stages.transformation.records_input").alias(
            "records_input"
        ),
        json.get_integer(log, "$.stages.transformation.records_output").alias(
            "records_output"
        ),
        json.get_integer(log, "$.stages.loading.records_loaded").alias(
            "records_loaded"
        ),
        json.get_integer(log, "$.stages.analytics.records_analyzed").alias(
            "records_analyzed"
        ),
        json.get_number(log, "$.stages.analytics.kpis.avg_temperature").alias(
            "avg_temperature"
        ),
    )


def summarize_run_logs(logs: DataFrame) -> DataFrame:
    """Return one row per run log with its status, the twelve KPIs as of that run, and its output paths."""
    log = F.col("document")

    def get_kpi_columns(data_type: str, *names: str) -> list[Column]:
        return [
            F.try_variant_get(log, f"$.stages.analytics.kpis.{name}", data_type).alias(
                name
            )
            for name in names
        ]

    return with_parsed_document(logs).select(
        json.get_string(log, "$.run_id").alias("run_id"),
        json.get_string(log, "$.status").alias("status"),
        F.size(json.get_object_map(log, "$.stages")).alias("stages_logged"),
        json.get_string(log, "$.error").alias("error"),
        *get_kpi_columns("bigint", "total_cities", "total_countries"),
        *get_kpi_columns(
            "double",
            "avg_temperature",
            "max_temperature",
            "min_temperature",
            "avg_humidity",
            "avg_wind_speed",
        ),
        *get_kpi_columns("bigint", "cities_with_rain"),
        *get_kpi_columns(
            "string", "hottest_city", "coldest_city", "most_humid_city", "windiest_city"
        ),
        json.get_string(log, "$.stages.extraction.filepath").alias("raw_path"),
        json.get_string(log, "$.stages.transformation.output_path").alias(
            "processed_path"
        ),
        json.get_string(log, "$.stages.analytics.dashboard_path").alias("report_path"),
    )


def _run_trial_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = create_trial_warehouse(spark, data_dir, *WAREHOUSE_TABLES)
    responses = read_table(spark, data_dir, "api_responses")
    return run_end_to_end(
        responses, warehouse, scratch_path(spark, "runs"), TRIAL_LOAD_TIME
    )


def end_to_end_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for every recorded run on top of the existing tables and return the outcomes."""
    return run_outcomes(_run_trial_pipeline(spark, data_dir))


def complete_run_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for every recorded run and return each run's KPIs and output paths."""
    return summarize_run_logs(_run_trial_pipeline(spark, data_dir))
