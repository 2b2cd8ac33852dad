"""Check physical plans for the properties that keep queries fast on large tables."""

from __future__ import annotations

import re

import pytest

from skyledger.catalog import discover_queries

QUERIES = discover_queries()

# Unpartitioned windows are safe here: these queries rank only a top-N result or one row per country or condition.
TOP_N_QUERIES = {
    "analytics_job",
    "end_to_end_run",
    "monitor_job",
    "country_averages",
    "country_statistics",
    "condition_summary",
    "hottest_five_readings",
    "hottest_ten_readings",
    "severe_warm_readings",
    "recent_runs",
    "failed_runs",
    "complete_run_records",
}
PYTHON_UDF_QUERIES = {"raw_structure_profile", "city_clusters", "recover_cut_files"}


@pytest.mark.parametrize("name", QUERIES)
def test_plan_avoids_cross_joins_and_unexpected_udfs_or_global_windows(
    awkward_run, name
):
    plan = awkward_run(name).plans
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert bool(re.search("InArrow|InPandas", plan)) == (name in PYTHON_UDF_QUERIES)
    if name not in TOP_N_QUERIES:
        assert not re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
        )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("country_averages", {"country_code", "temp_celsius", "humidity_percent"}),
        ("hottest_ten_readings", {"id", "city_name", "temp_celsius", "dt_datetime"}),
        ("reading_gaps", {"city_id", "dt_datetime"}),
        ("quality_summary", {"city_name", "country_code", "dt_datetime"}),
    ],
)
def test_scan_prunes_unused_columns(awkward_run, name, columns):
    read_schemas = re.findall(
        r"\w+\.parquet\], .*ReadSchema: struct<(.*?)>", awkward_run(name).plans
    )
    assert {
        column for schema in read_schemas for column in re.findall(r"(\w+):", schema)
    } == columns


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("severe_warm_readings", "GreaterThan(temp_celsius,25.0)"),
        ("rainy_readings", "GreaterThan(rain_3h_mm,0.0)"),
        ("hot_day_streaks", "GreaterThanOrEqual(temp_celsius,30.0)"),
        ("adhoc_sql", "GreaterThanOrEqual(wind_speed_mps,10.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(awkward_run, name, pushed):
    assert pushed in awkward_run(name).plans


@pytest.mark.parametrize(
    "name",
    [
        "raw_to_country_averages",
        "cleaning_funnel",
        "scan_run_history",
        "fetch_outcomes",
    ],
)
def test_json_is_parsed_once(awkward_run, name):
    assert awkward_run(name).plans.count("parseJson(") == 1


@pytest.mark.parametrize(
    "name", ["clean_readings", "batch_cities", "sample_chart_points"]
)
def test_window_group_limit_is_applied_before_shuffle(awkward_run, name):
    assert re.search(r"WindowGroupLimit .*, Partial", awkward_run(name).plans)


@pytest.mark.parametrize(
    "name", ["hottest_five_readings", "hottest_ten_readings", "severe_warm_readings"]
)
def test_top_n_avoids_global_sort_and_shuffle(awkward_run, name):
    plan = awkward_run(name).plans
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
