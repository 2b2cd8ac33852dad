"""Parse run logs: one JSON object per pipeline run, with metrics for each of the four stages.

The process writing a log may crash partway through, so logs are parsed defensively. A file that
is not a single valid JSON object is corrupt, and a field of the wrong type is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json

# Keys under which stages report their output record count, in order of precedence.
_RECORD_COUNT_KEYS = ("records", "records_loaded", "records_output")


def with_parsed_document(files: DataFrame) -> DataFrame:
    """Add each log's parsed ``document``, which is null for a corrupt file."""
    return files.withColumn(
        "document", json.with_pushdown_barrier(json.parse_object("content"))
    )


def get_latest_logs(files: DataFrame, limit: int) -> DataFrame:
    """Return the latest logs by their timestamp-prefixed file name. Corrupt files count toward the limit."""
    return files.orderBy(F.desc("file_name")).limit(limit)


def _parse_stage(entry: Column) -> Column:
    metrics = entry["value"]
    return F.struct(
        entry["key"].alias("stage"),
        json.get_string(metrics, "$.status").alias("stage_status"),
        json.get_number(metrics, "$.duration_seconds").alias("stage_seconds"),
        F.coalesce(
            *(json.get_integer(metrics, f"$.{name}") for name in _RECORD_COUNT_KEYS)
        ).alias("stage_records"),
        json.get_string(metrics, "$.error").alias("stage_error"),
    )


def parse_logs(files: DataFrame) -> DataFrame:
    """Parse each log into a typed row with a ``stages`` array. ``is_run`` is false for corrupt files."""
    document = F.col("document")
    string_fields = ("run_id", "status", "error", "start_time", "end_time")
    return with_parsed_document(files).select(
        "file_name",
        "modified_at",
        document.isNotNull().alias("is_run"),
        *(json.get_string(document, f"$.{name}").alias(name) for name in string_fields),
        json.get_number(document, "$.duration_seconds").alias("duration_seconds"),
        F.transform(
            F.map_entries(json.get_object_map(document, "$.stages")), _parse_stage
        ).alias("stages"),
    )


def parse_runs(files: DataFrame) -> DataFrame:
    """Parse logs with ``parse_logs`` and filter out corrupt files."""
    return parse_logs(files).filter("is_run")
