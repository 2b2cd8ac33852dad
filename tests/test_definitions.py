"""Tests that every deterministic query matches its reference SQL."""

from __future__ import annotations

import pyarrow as pa
import pytest

from skyledger.catalog import discover_queries
from skyledger.definitions import get_sql_definition
from skyledger.operators import quantiles
from skyledger.sources import folders
from tests.support import assert_same_rows, run_in_duckdb

QUERIES = discover_queries()

# Approximations, samples, models and partly unspecified results; each is covered by its own module's tests.
QUERIES_WITHOUT_REFERENCE_SQL = {
    "approx_column_quartiles",
    "approx_distinct_counts",
    "climate_groups",
    "complete_run_records",
    "extract_job",
    "feels_like_model",
    "rain_forecast",
    "recover_cut_files",
    "sample_chart_points",
    "scan_raw_files",
    "stream_new_observations",
    "temperature_forecast",
}
# Reference SQL is named after its result, which can differ from the query name.
REFERENCE_SQL_BY_QUERY = {
    "adhoc_sql": "strong_wind_cities",
    "analytics_job": "kpi_summary",
    "append_facts": "appended_facts",
    "database_roundtrip": "database_readings",
    "end_to_end_run": "run_outcomes",
    "export_processed_files": "exported_readings",
    "load_job": "cities_after_load",
    "merge_observations": "merged_observations",
    "monitor_job": "run_status",
    "quarantine_run_logs": "log_verdicts",
    "refresh_daily_summary": "daily_summary",
    "reject_malformed_readings": "malformed_readings",
    "resume_loads": "resumed_load_outcomes",
    "scan_processed_csv": "csv_readings",
    "scan_run_history": "run_history",
    "stream_current_conditions": "latest_city_readings",
    "stream_hourly_country_weather": "hourly_country_weather",
    "stream_kpis": "kpi_summary",
    "stream_run_health": "daily_run_health",
    "stream_severe_alerts": "severe_alerts",
    "stream_warehouse_kpis": "kpis_after_append",
    "transform_job": "transformed_readings",
    "transform_latest_file": "latest_file_preview",
    "transform_then_load": "loaded_transformations",
    "upsert_city_dimension": "upserted_cities",
}

parametrize_reference_queries = pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_REFERENCE_SQL]
)


def assert_matches_reference(actual: pa.Table, query_name: str, data_dir: str) -> None:
    expected = run_in_duckdb(
        get_sql_definition(REFERENCE_SQL_BY_QUERY.get(query_name, query_name)), data_dir
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def run_and_check_query(spark, query_name: str, data_dir: str) -> None:
    assert_matches_reference(
        QUERIES[query_name](spark, data_dir).toArrow(), query_name, data_dir
    )


@pytest.mark.parametrize("name", ["column_statistics", "stage_performance"])
@pytest.mark.parametrize("folder, limit", [("sample_dir", 1400), ("awkward_dir", 50)])
def test_matches_reference_when_groups_exceed_in_memory_limit(
    spark, like_a_cluster, monkeypatch, request, name, folder, limit
):
    monkeypatch.setattr(quantiles, "IN_MEMORY_VALUES", limit)
    run_and_check_query(spark, name, request.getfixturevalue(folder))


@pytest.mark.parametrize(
    "name", ["transform_job", "transform_latest_file", "scan_processed_csv"]
)
def test_matches_reference_when_files_are_too_large_for_one_task(
    spark, monkeypatch, awkward_dir, name
):
    monkeypatch.setattr(folders, "LARGE_FILE_BYTES", 1800)
    run_and_check_query(spark, name, awkward_dir)
