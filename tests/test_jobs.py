"""Tests for the outputs of the transformation, analytics, monitoring and incremental jobs."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.plans.analytics import run_analytics
from skyledger.plans.incremental import DailySummary, ObservationTable
from skyledger.plans.monitor import quarantine_logs, run_monitor
from skyledger.plans.transform import run_transformation
from skyledger.reports import charts, summaries
from skyledger.reports.kpis import kpi_summary
from skyledger.reports.rankings import hottest_chart, temp_comparison
from skyledger.sources.folders import read_folder, write_folder
from skyledger.sources.processed import read_export
from skyledger.sources.raw_batches import inspect_batches
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import read_published
from tests import support
from tests.support import (
    NOON,
    Crash,
    assert_same_rows,
    make_facts_df,
    make_files_df,
    reading,
    make_staged_df,
    tuples,
    values,
)


def test_transformation_outputs_reconcile_with_input(spark, tmp_path):
    # Synthetic bad data: a duplicate, a non-object record, a malformed field and a truncated file.
    batch = [reading(), reading(), 7, reading(id=2, name="Birch"), {"wind": 3}]
    files_df = make_files_df(spark, {"a": json.dumps(batch), "b": "[{}, {", "c": "[]"})
    result = run_transformation(inspect_batches(files_df), str(tmp_path))

    assert tuples(result.readings.select("source_pos", "city_name")) == [
        (0, "Alder"),
        (3, "Birch"),
    ]
    assert tuples(result.counts) == [
        ("a", 5, 3, 2, 48),
        ("b", 0, 0, 0, 48),
        ("c", 0, 0, 0, 48),
    ]
    assert_same_rows(read_export(spark, str(tmp_path), "csv"), result.readings)
    assert tuples(read_published(spark, f"{tmp_path}/rejected")) == [
        ("a", 2, "not_object", "7"),
        ("a", 4, "wind", '{"wind":3}'),
        ("b", None, "corrupt", "[{}, {"),
    ]
    assert tuples(read_published(spark, f"{tmp_path}/quality/summary"))[0][:5] == (
        2,
        48,
        0,
        2,
        1,
    )
    assert ("wind_gust_mps", 2, 2) in tuples(
        read_published(spark, f"{tmp_path}/quality/null_counts")
    )
    assert ("hour", 2, 22, 0, *[22] * 5) in tuples(
        read_published(spark, f"{tmp_path}/quality/column_statistics")
    )


def test_analytics_rerun_overwrites_all_reports(spark, tmp_path, awkward_dir):
    run_analytics(
        make_facts_df(spark, [{"temp_celsius": 1.0, "country_code": "gone"}]),
        str(tmp_path),
    )
    facts_df = read_table(spark, awkward_dir, "weather_fact")
    run_analytics(facts_df, str(tmp_path))
    grouped_reports = (
        summaries.country_statistics,
        summaries.condition_share,
        summaries.temp_category_share,
    )
    for report in (*grouped_reports, charts.temp_histogram, temp_comparison):
        assert_same_rows(
            read_published(spark, f"{tmp_path}/{report.__name__}"), report(facts_df)
        )
    for chart in charts.CHART_COLUMNS:
        assert_same_rows(
            read_published(spark, f"{tmp_path}/{chart}_points"),
            charts.points_of(facts_df, chart),
        )
    assert_same_rows(read_published(spark, f"{tmp_path}/kpis"), kpi_summary(facts_df))
    assert_same_rows(
        read_published(spark, f"{tmp_path}/hottest_readings"), hottest_chart(facts_df)
    )
    assert values(read_published(spark, f"{tmp_path}/kpis"), "records_analyzed") == [
        facts_df.count()
    ]
    assert read_published(spark, f"{tmp_path}/kpi_table").count() == 10


def test_corrupt_logs_are_reported_and_quarantined_without_modifying_source(
    spark, tmp_path
):
    # Synthetic logs: one valid, one truncated, one empty, and one that is valid JSON but not a run record.
    failed_run = {
        "run_id": "r1",
        "status": "failed",
        "stages": {"loading": {"status": "failed", "error": "refused"}},
    }
    files_df = make_files_df(
        spark,
        {
            "1.json": json.dumps(failed_run),
            "2.json": '{"run',
            "3.json": "",
            "4.json": "null",
        },
    )
    write_folder(files_df, f"{tmp_path}/logs")
    logs_df = read_folder(spark, f"{tmp_path}/logs")

    dashboard = run_monitor(logs_df, f"{tmp_path}/monitor")
    assert sorted(values(dashboard["corrupt_files"], "file_name")) == [
        "2.json",
        "3.json",
        "4.json",
    ]
    assert tuples(dashboard["failed_runs"].select("failed_stage", "stage_error")) == [
        ("loading", "refused")
    ]
    assert values(dashboard["recent_runs"], "stage_ratio") == ["0/1"]
    assert values(dashboard["latest_run_stages"], "stage_label") == ["Loading"]

    result = quarantine_logs(logs_df, f"{tmp_path}/check")
    assert tuples(result.quarantine.drop("modified_at")) == [
        ("2.json", '{"run', None),
        ("3.json", "", None),
    ]
    assert tuples(result.counts) == [(2, 2)]
    assert_same_rows(
        read_folder(spark, f"{tmp_path}/logs").drop("size", "path", "raw_bytes"),
        files_df,
    )


@pytest.mark.parametrize("kind", [ObservationTable, DailySummary])
def test_incremental_updates_are_idempotent_and_resumable(
    spark, tmp_path, awkward_dir, kind
):
    facts_df = read_table(spark, awkward_dir, "weather_fact")
    staged_df = read_table(spark, awkward_dir, "staged_readings")
    bulk_table = kind(spark, f"{tmp_path}/at_once")
    incremental_table = kind(spark, f"{tmp_path}/piecemeal")
    bulk_table.build(facts_df)
    bulk_table.update(staged_df)

    incremental_table.build(facts_df)
    incremental_table.update(staged_df.filter(F.col("source_file") == "b"))
    with support.failing_writes("batches", Crash()), pytest.raises(Crash):
        incremental_table.update(staged_df)
    for _ in range(2):
        incremental_table.build(facts_df)
        incremental_table.update(staged_df)
    assert_same_rows(incremental_table.read(), bulk_table.read())


@pytest.mark.parametrize("kind", [ObservationTable, DailySummary])
def test_update_rewrites_only_affected_dates(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    table.build(
        make_facts_df(
            spark, [{"dt_datetime": NOON + timedelta(days=days)} for days in range(3)]
        )
    )
    table.update(
        make_staged_df(
            spark, late=[{"dt_datetime": NOON}, {"dt_datetime": datetime.min}]
        )
    )
    assert sorted(values(table.rows.latest(), "date")) == [date.min, NOON.date()]
    assert table.read().count() == 4
