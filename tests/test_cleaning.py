"""Tests for flattening, cleaning and enrichment on hand-written readings, covering every threshold."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from skyledger.operators.clean import ValidRanges, clean_readings
from skyledger.operators.enrich import enrich_readings
from skyledger.operators.flatten import (
    flatten_and_validate_records,
    malformed_readings,
    parse_records,
)
from skyledger.schemas import RAW_READING
from tests.support import make_df, reading, tuples

DROPPED = "dropped"


def make_records_df(spark, payloads):
    rows = [
        {"source_file": "a", "source_pos": n, "payload": json.dumps(payload)}
        for n, payload in enumerate(payloads)
    ]
    return parse_records(make_df(spark, RAW_READING, rows))


def transformed(spark, payloads, *columns, ranges=ValidRanges()) -> list:
    """Transform the payloads and return the selected columns for each, or ``DROPPED`` if it was filtered out."""
    enriched_df = enrich_readings(
        clean_readings(
            flatten_and_validate_records(make_records_df(spark, payloads)), ranges
        )
    )
    values_by_position = {
        row[0]: row[1:] if len(columns) > 1 else row[1]
        for row in tuples(enriched_df.select("source_pos", *columns))
    }
    return [
        values_by_position.get(position, DROPPED) for position in range(len(payloads))
    ]


def make_reading_variants(field: str, key: str, field_values) -> list[dict]:
    return [
        reading(id=n, **{field: {**reading()[field], key: value}})
        for n, value in enumerate(field_values)
    ]


@pytest.mark.parametrize(
    "member, key, column, cases",
    [
        (
            "main",
            "temp",
            "temp_celsius",
            {-50.01: DROPPED, -50: -50, 60: 60, 60.01: DROPPED, None: DROPPED},
        ),
        (
            "main",
            "temp",
            "temp_celsius",
            {"27.5": 27.5, "abc": DROPPED, "NaN": DROPPED},
        ),
        (
            "main",
            "humidity",
            "humidity_percent",
            {-1: DROPPED, 0: 0, 100: 100, 101: DROPPED, None: DROPPED},
        ),
        (
            "main",
            "temp",
            "temp_category",
            {9.99: "Cold", 10: "Cool", 20: "Warm", 30: "Hot"},
        ),
        (
            "main",
            "humidity",
            "humidity_category",
            {29: "Dry", 30: "Comfortable", 60: "Humid"},
        ),
        (
            "wind",
            "speed",
            "wind_strength",
            {4.99: "Calm", 5: "Moderate", 10: "Strong", None: "Unknown"},
        ),
        ("coord", "lat", "latitude", {None: DROPPED, "abc": None, "1.5": 1.5}),
    ],
)
def test_thresholds(spark, member, key, column, cases):
    assert transformed(
        spark, make_reading_variants(member, key, cases), column
    ) == list(cases.values())


def test_valid_ranges_are_configurable(spark):
    polar_ranges = ValidRanges(temp_celsius=(-90, 20))
    assert transformed(
        spark,
        make_reading_variants("main", "temp", [-80, 30]),
        "temp_celsius",
        ranges=polar_ranges,
    ) == [-80, DROPPED]


def test_uses_only_first_weather_condition(spark):
    without_weather = {
        key: value for key, value in reading(id=0).items() if key != "weather"
    }
    payloads = [
        without_weather,
        reading(id=1, weather=[]),
        reading(id=2, weather=[{"main": "Rain"}, "anything"]),
    ]
    assert transformed(spark, payloads, "weather_main") == [None, DROPPED, "Rain"]


def test_missing_rain_defaults_to_zero_but_explicit_null_does_not(spark):
    payloads = [
        reading(id=9),
        *(
            reading(id=n, rain=rain)
            for n, rain in enumerate([None, {"1h": None}, {"3h": 1}])
        ),
    ]
    expected = [(0, 0, False), DROPPED, (None, 0, False), (0, 1, True)]
    assert (
        transformed(spark, payloads, "rain_1h_mm", "rain_3h_mm", "is_raining")
        == expected
    )


def test_deduplicates_before_range_validation(spark):
    assert (
        transformed(
            spark, [reading(main={"temp": 99, "humidity": 50}), reading()], "city_id"
        )
        == [DROPPED] * 2
    )


def test_drops_malformed_records_before_deduplication(spark):
    assert transformed(spark, [reading(wind=None), reading()], "city_id") == [
        DROPPED,
        1,
    ]


def test_refetched_observation_is_not_a_duplicate(spark):
    assert transformed(
        spark, [reading(), reading(extracted_at="2023-11-15T05:43:21")], "city_id"
    ) == [1, 1]


def test_severity_rounds_half_to_even(spark):
    payloads = [
        reading(
            id=1,
            main={"temp": 35, "humidity": 50},
            wind={"speed": 10},
            clouds={"all": 100},
        ),
        reading(
            id=2,
            main={"temp": 27.61, "humidity": 74},
            wind={"speed": 7.72},
            clouds={"all": 40},
        ),
        reading(id=3, wind={}),
    ]
    assert transformed(spark, payloads, "weather_severity") == [5.0, 2.72, None]


def test_calendar_fields_are_in_utc(spark):
    columns = ("dt_datetime", "date", "hour", "day_of_week", "month", "daylight_hours")
    expected = (
        datetime(2023, 11, 14, 22, 13, 20),
        date(2023, 11, 14),
        22,
        "Tuesday",
        "November",
        12.5,
    )
    assert transformed(spark, [reading()], *columns) == [expected]


def test_rejection_reason_is_first_malformed_field(spark):
    payloads = [
        reading(snow=[], coord=3),
        reading(main=None, sys="XA"),
        [reading()],
        reading(),
    ]
    reasons = malformed_readings(make_records_df(spark, payloads)).select(
        "source_pos", "reason"
    )
    assert tuples(reasons) == [(0, "coord"), (1, "sys"), (2, "not_object")]
