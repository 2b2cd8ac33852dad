"""Pipeline run reports. Each takes the run log files as ``(file_name, modified_at, content)`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import percent
from skyledger.functions.parsing import as_iso_timestamp
from skyledger.functions.text import capitalise
from skyledger.functions.times import seconds_between
from skyledger.operators.ordering import with_rank
from skyledger.operators.quantiles import describe_groups
from skyledger.sources.run_logs import get_latest_logs, parse_logs, parse_runs
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table

# Number of most recent log files included in each report.
STATUS_WINDOW = 20
FAILURE_WINDOW = 50
SUMMARY_WINDOW = 100


def _coalesce_default(name: str, default: str | float) -> Column:
    return F.coalesce(name, F.lit(default)).alias(name)


def _is_success() -> Column:
    return F.col("status").eqNullSafe("success")


def run_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for parsed logs. Any run that did not succeed counts as failed."""
    run_count = F.count_if("is_run")
    success_count = F.count_if(_is_success())
    # A duration of zero means that the run was never timed.
    duration = F.nullifzero("duration_seconds")
    metrics = {
        "corrupt_files": F.count("*") - run_count,
        "total_runs": run_count,
        "successful_runs": success_count,
        "failed_runs": run_count - success_count,
        "success_percent": percent(success_count, run_count),
        "failed_percent": percent(run_count - success_count, run_count),
        "avg_duration": F.avg(duration),
        "min_duration": F.min(duration),
        "max_duration": F.max(duration),
    }
    return {name: metric.alias(name) for name, metric in metrics.items()}


def run_history(files: DataFrame) -> DataFrame:
    """Return one row per run and stage; a run without stages still produces one row."""
    start = F.expr(as_iso_timestamp("start_time"))
    end = F.expr(as_iso_timestamp("end_time"))
    runs_df = parse_runs(files).withColumns(
        {"start_time": start, "elapsed_seconds": seconds_between(start, end)}
    )
    return runs_df.select(
        "file_name",
        "run_id",
        "status",
        "error",
        "start_time",
        "elapsed_seconds",
        F.inline_outer("stages"),
    ).drop("stage_error")


def run_success_rate(files: DataFrame, window: int = SUMMARY_WINDOW) -> DataFrame:
    """Summarize run outcomes and durations for all logs and for the latest ``window`` logs."""

    def summarize(scope: str, logs_df: DataFrame) -> DataFrame:
        return parse_logs(logs_df).agg(
            F.lit(scope).alias("scope"), *run_aggregates().values()
        )

    return summarize("all", files).union(
        summarize(f"newest_{window}", get_latest_logs(files, window))
    )


def run_status(files: DataFrame, window: int = STATUS_WINDOW) -> DataFrame:
    """Return the monitoring dashboard header: recent run metrics and the latest run's ID and status."""
    run_info = F.struct(
        "file_name",
        _coalesce_default("run_id", "N/A"),
        _coalesce_default("status", "unknown"),
    )
    latest_run = F.max(F.when(F.col("is_run"), run_info))
    status_df = parse_logs(get_latest_logs(files, window)).agg(
        *run_aggregates().values(),
        latest_run["run_id"].alias("latest_run_id"),
        latest_run["status"].alias("latest_status"),
    )
    return status_df.drop("failed_percent").withColumnRenamed(
        "success_percent", "success_rate"
    )


def recent_runs(
    files: DataFrame, limit: int = 10, window: int = STATUS_WINDOW
) -> DataFrame:
    """Return the latest runs, each with its ratio of successful to total stages."""
    successful_stages = F.filter(
        "stages", lambda stage: stage["stage_status"] == "success"
    )
    stage_ratio = F.concat_ws(
        "/",
        F.zeroifnull(F.array_size(successful_stages)),
        F.zeroifnull(F.array_size("stages")),
    )
    status_prefix = F.when(_is_success(), "[OK]").otherwise("[FAIL]")
    runs_df = with_rank(
        parse_runs(get_latest_logs(files, window)), [F.desc("file_name")]
    )
    return runs_df.filter(F.col("place") <= limit).select(
        "place",
        "file_name",
        _coalesce_default("run_id", "N/A"),
        F.concat_ws(" ", status_prefix, _coalesce_default("status", "unknown")).alias(
            "status_label"
        ),
        F.substring(
            _coalesce_default("start_time", "N/A"), 1, len("yyyy-MM-ddTHH:mm:ss")
        ).alias("started"),
        _coalesce_default("duration_seconds", 0.0),
        stage_ratio.alias("stage_ratio"),
    )


def latest_run_stages(files: DataFrame, window: int = STATUS_WINDOW) -> DataFrame:
    """Return the outcome of the latest run, with one row per stage."""
    latest_run_df = get_latest_logs(parse_runs(get_latest_logs(files, window)), 1)
    stages_df = latest_run_df.select(
        "run_id", "status", "error", F.inline_outer("stages")
    )
    defaults = {"stage_status": "unknown", "stage_seconds": 0.0, "stage_records": "N/A"}
    return stages_df.withColumn(
        "stage_records", F.col("stage_records").cast("string")
    ).select(
        _coalesce_default("run_id", "N/A"),
        F.when(_is_success(), "[OK] SUCCESS")
        .otherwise("[ERROR] FAILED")
        .alias("status_label"),
        F.when(~_is_success(), _coalesce_default("error", "Unknown error")).alias(
            "error"
        ),
        "stage",
        capitalise(F.col("stage")).alias("stage_label"),
        *(
            F.when(F.isnotnull("stage"), _coalesce_default(name, default)).alias(name)
            for name, default in defaults.items()
        ),
    )


def failed_runs(
    files: DataFrame, limit: int = 10, window: int = FAILURE_WINDOW
) -> DataFrame:
    """Return the latest runs with status 'failed', with one row per failed stage."""
    failed_df = parse_runs(get_latest_logs(files, window)).filter("status = 'failed'")
    total_failed = F.count("*").over(Window.partitionBy())
    failed_df = with_rank(failed_df, [F.desc("file_name")]).withColumn(
        "total_failed", total_failed
    )
    failed_stages = F.filter("stages", lambda stage: stage["stage_status"] == "failed")
    return (
        failed_df.filter(F.col("place") <= limit)
        .select("*", F.inline_outer(failed_stages))
        .select(
            "place",
            "file_name",
            _coalesce_default("run_id", "N/A"),
            _coalesce_default("start_time", "N/A"),
            _coalesce_default("error", "Unknown error"),
            F.col("stage").alias("failed_stage"),
            F.when(
                F.isnotnull("stage"), _coalesce_default("stage_error", "Unknown")
            ).alias("stage_error"),
            "total_failed",
        )
    )


def stage_performance(files: DataFrame) -> DataFrame:
    """Summarize each stage over all runs: attempts, failures, exact duration percentiles and most frequent error."""
    is_failed = F.col("stage_status") == "failed"
    error_first_line = F.when(is_failed, F.substring_index("stage_error", "\n", 1))
    stages_df = parse_runs(files).select(F.inline_outer("stages"))
    stages_df = materialize(
        stages_df.select(
            "stage",
            "stage_seconds",
            is_failed.alias("failed"),
            error_first_line.alias("error"),
        )
    )
    stages_df = stages_df.filter(F.isnotnull("stage"))

    counts_df = stages_df.groupBy("stage", "error").agg(
        F.count("*").alias("attempts"), F.count_if("failed").alias("failures")
    )
    outcomes_df = counts_df.groupBy("stage").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.min_by(
            "error", F.struct(F.isnull("error"), -F.col("failures"), "error")
        ).alias("top_error"),
    )
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1.0}
    durations_df = describe_groups(
        stages_df, "stage", "stage_seconds", quantiles, largest_group=stages_df.count()
    )
    return outcomes_df.join(durations_df, "stage", "left").select(
        "stage",
        "attempts",
        "failures",
        F.col("mean").alias("avg_seconds"),
        *quantiles,
        "top_error",
    )


def scan_run_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all run logs into a table of runs and their stages."""
    return run_history(read_table(spark, data_dir, "run_logs"))


def run_success_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes and durations for the latest 100 logs and for the full history."""
    return run_success_rate(read_table(spark, data_dir, "run_logs"))


def recent_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent runs."""
    return recent_runs(read_table(spark, data_dir, "run_logs", heavy_work=False))


def latest_run_stages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-stage results of the latest run."""
    return latest_run_stages(read_table(spark, data_dir, "run_logs", heavy_work=False))


def failed_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest failed runs with their errors."""
    return failed_runs(read_table(spark, data_dir, "run_logs", heavy_work=False))


def stage_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration and failure statistics per stage over the full run history."""
    return stage_performance(read_table(spark, data_dir, "run_logs"))
