"""Test reports against hand-written cases with expected results derived independently of SQL."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from skyledger.reports import episodes, rankings, runs, series, summaries
from skyledger.reports.adhoc import analysis_readings
from skyledger.reports.charts import temp_histogram
from skyledger.reports.city_history import city_attribute_history
from skyledger.reports.kpis import kpi_summary, kpi_table
from skyledger.reports.structure import structure_profile
from skyledger.schemas import RAW_READING
from tests.support import (
    NOON,
    assert_same_rows,
    make_facts_df,
    make_files_df,
    make_df,
    tuples,
    values,
)


def at(hours: float, **columns) -> dict:
    return {"dt_datetime": NOON + timedelta(hours=hours), **columns}


@pytest.mark.parametrize(
    "temps", [np.arange(-30, 31) / 10, np.linspace(16, 29.98, 21), np.full(3, 21.5)]
)
def test_histogram_matches_numpy(spark, temps):
    facts_df = make_facts_df(
        spark,
        [
            {"temp_celsius": temp}
            for temp in [*temps.tolist(), math.nan, math.inf, None]
        ],
    )
    counts, edges = np.histogram(temps, bins=20)
    expected = zip(range(20), edges.tolist(), edges[1:].tolist(), counts.tolist())
    assert tuples(temp_histogram(facts_df).drop("mean_temp")) == tuples(expected)


def test_kpi_temperature_ties_resolve_to_latest_reading(spark):
    facts_df = make_facts_df(
        spark,
        [
            at(n, city_name=name, temp_celsius=38.0)
            for n, name in [(0, "A"), (1, "B"), (1, "C")]
        ],
    )
    kpis = dict(tuples(kpi_table(kpi_summary(facts_df)).drop("place")))
    assert kpis["Max Temperature"] == kpis["Min Temperature"] == "38.0°C (B)"
    assert kpis["Avg Humidity"] is None and kpis["Cities with Rain"] == "0"


def test_reports_have_expected_sort_order(spark):
    temps = {"XA": 26.0, None: 30.0, "XB": None}
    facts_df = make_facts_df(
        spark,
        [
            at(n, country_code=code, temp_celsius=temps[code])
            for n, code in enumerate(temps)
        ],
    )
    assert values(summaries.country_averages(facts_df), "country_code") == [
        "XB",
        None,
        "XA",
    ]
    assert values(summaries.country_statistics(facts_df), "country_code") == [
        "XA",
        "XB",
    ]
    assert values(rankings.hottest_readings(facts_df), "id") == [3, 2, 1]
    assert values(rankings.hottest_chart(facts_df), "id") == [2, 1]
    assert values(analysis_readings(facts_df), "id") == [3, 2, 1]


def test_rolling_window_excludes_readings_exactly_24_hours_old(spark):
    facts_df = make_facts_df(
        spark,
        [
            at(0, temp_celsius=1.0),
            at(0.001, temp_celsius=2.0),
            at(24, temp_celsius=6.0),
        ],
    )
    assert tuples(series.rolling_day_weather(facts_df))[-1][2:] == (2, 4.0, 2.0, 6.0)


def test_hourly_series_forward_fills_for_less_than_three_hours(spark):
    facts_df = make_facts_df(
        spark,
        [
            at(0, temp_celsius=1.0),
            at(5.5, temp_celsius=2.0),
            at(6.5, temp_celsius=None),
        ],
    )
    hourly_temps = [
        (hour.hour, temp) for _, hour, _, temp in tuples(series.hourly_series(facts_df))
    ]
    assert hourly_temps == [
        (12, 1.0),
        (13, 1.0),
        (14, 1.0),
        (18, 2.0),
        (19, 2.0),
        (20, 2.0),
    ]


def test_rain_spell_spans_multiple_days(spark):
    rainy_readings = [
        at(hours, rain_1h_mm=hours / 100 + 1) for hours in range(0, 101, 4)
    ]
    revised_to_dry = [at(102, rain_1h_mm=9.0), at(102, rain_1h_mm=0.0)]
    facts_df = make_facts_df(
        spark,
        [
            *rainy_readings,
            *revised_to_dry,
            at(103, rain_3h_mm=1.0),
            at(107.1, rain_1h_mm=3.0),
        ],
    )
    spells_df = episodes.rain_spells(facts_df).select("observations", "peak_rain_1h_mm")
    assert_same_rows(spells_df, [(26, 2.0), (1, None), (1, 3.0)])


def test_multi_week_outage_is_reported_as_single_gap(spark):
    facts_df = make_facts_df(spark, [at(hours) for hours in (0, 1, 1, 2, 3, 6, 506)])
    assert tuples(
        episodes.reading_gaps(facts_df).select("gap_seconds", "usual_seconds")
    ) == [(500 * 3600, 3600)]


def test_day_without_readings_ends_hot_day_streak(spark):
    facts_df = make_facts_df(
        spark, [at(24 * day, temp_celsius=30.0 + day) for day in (0, 1, 3, 4, 5)]
    )
    assert tuples(episodes.hot_day_streaks(facts_df)) == [
        (1, date(2024, 3, 8), date(2024, 3, 10), 3, 35.0)
    ]


def test_spike_detection_compares_readings_across_day_boundary(spark):
    facts_df = make_facts_df(
        spark,
        [
            at(8, temp_celsius=10.0),
            at(12, temp_celsius=19.0),
            at(16, temp_celsius=10.5),
        ],
    )
    assert tuples(episodes.temperature_spikes(facts_df)) == [
        (2, 1, datetime(2024, 3, 6), 19.0, 10.0, 10.5)
    ]


def test_city_history_merges_versions_across_partitions(spark, like_a_cluster):
    names = ["Old"] * 150 + ["New"] + ["Old"] * 49
    rows = [
        {"city_name": name, "loaded_at": NOON + timedelta(days=n)}
        for n, name in enumerate(names)
    ]
    renamed_at = rows[150]["loaded_at"]
    restored_at = rows[151]["loaded_at"]
    history_df = city_attribute_history(make_facts_df(spark, rows)).select(
        "version", "valid_from", "valid_to", "readings"
    )
    assert tuples(history_df) == [
        (1, NOON, renamed_at, 150),
        (2, renamed_at, restored_at, 1),
        (3, restored_at, None, 49),
    ]


def test_corrupt_logs_count_toward_window_and_running_counts_as_failed(spark):
    # Synthetic logs; the two most recent are corrupt.
    logs = [
        {"status": "failed"},
        {"status": "success", "duration_seconds": 4},
        {"status": "running"},
    ]
    files_df = make_files_df(
        spark, dict(zip("abcde", [*map(json.dumps, logs), '{"cut', ""]))
    )
    assert tuples(runs.run_status(files_df, window=4)) == [
        (2, 2, 1, 1, 50.0, 4.0, 4.0, 4.0, "N/A", "running")
    ]
    assert runs.failed_runs(files_df, window=4).isEmpty()


def test_structure_profile_handles_deeply_nested_json(spark):
    nested_json = '{"a": ' * 200 + '[1, 2.5e3, "x"]' + "}" * 200
    profile_df = structure_profile(
        make_df(
            spark,
            RAW_READING,
            [{"payload": text} for text in (nested_json, "{}", "[]")],
        )
    )
    assert tuples(profile_df.filter("kind = 'number'")) == [
        (".".join("a" * 200) + "[]", "number", 2, 1, 50.0)
    ]
