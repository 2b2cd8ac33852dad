"""Generate a small test dataset with many edge cases.

All data is synthetic, including the malformed JSON and CSV. Values are drawn from short lists, so
ties, boundary values and duplicates are common. Timestamps span a daylight saving time transition.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from skyledger import schemas

START = datetime(2024, 3, 7)
MISSING = object()

NAMES = [
    "Alder",
    "alder ",
    "Bre\u0301a",
    "Br\u00e9a",
    'Cape "Q", E',
    "東村",
    "\U0001f327 Point",
    "\uff5e",
    "",
    "d\\e",
]
COUNTRIES = ["XA", "XA", "XA", "xa", "XB", "XB ", "", None]
CONDITIONS = ["Rain", "rain", "Clear", "Clouds", "", None]
DESCRIPTIONS = [
    "light rain",
    "two\nlines",
    "dos\r\nlines",
    "bare\rreturn",
    ' padded, "quoted" ',
    "#1",
    "back\\",
    None,
]
TEMPS = [
    -50.0,
    -0.04,
    0.0,
    9.99,
    10.0,
    20.0,
    20.25,
    25.0,
    27.61,
    30.0,
    30.0,
    33.0,
    35.5,
    60.0,
    math.nan,
    None,
]
HUMIDITY_VALUES = [0.0, 29.0, 30.0, 60.0, 74.0, 100.0, math.nan, None]
WIND_SPEEDS = [0.0, 4.99, 5.0, 7.72, 10.0, 21.5, math.nan, None]
PRECIPITATION_AMOUNTS = [0.0, 0.0, 0.0, 0.25, 0.25, 3.0, -1.0, math.nan, None]
UTC_OFFSETS = [0, 20_700, -43_200, 50_400, None]
COORDINATES = [
    (179.95, -17.0),
    (-179.95, -17.0),
    (-179.8, -17.05),
    (180.0, -17.3),
    (10.0, 89.95),
    (-170.0, 89.95),
    (0.0, 90.0),
    (-0.5, -0.5),
    (-0.5, -0.5),
    (-0.4, -0.5),
    (181.0, 0.0),
    (5.0, math.nan),
    (None, 3.0),
]
INVALID_JSON_PAYLOADS = [
    None,
    "",
    " \n",
    '{"id": 1',
    "{} x",
    "[1],[2]",
    "{}]",
    "<html>busy</html>",
    "{'id': 1}",
]
NON_OBJECT_PAYLOADS = ["null", "7", "true", '"text"', '"{}"', "[]", "[{}]"]


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(
        minutes=30 * rng.randrange(240),
        microseconds=rng.choice([0, 0, 0, 0, 1, 250_000]),
    )


def _random_typed_reading(rng: random.Random) -> dict:
    city_id = rng.choice([1, 1, 1, 1, 2, 2, *range(3, 16)])
    longitude, latitude = COORDINATES[city_id % len(COORDINATES)]
    extracted_at = rng.choice(
        [START, START + timedelta(microseconds=120), datetime(2024, 3, 10, 2, 30), None]
    )
    observed_at = rng.choice(
        [
            *[_random_timestamp(rng)] * 12,
            START,
            datetime(1969, 12, 31, 23, 30),
            datetime(2024, 2, 29),
            None,
        ]
    )
    return {
        "city_id": city_id,
        "city_name": NAMES[(city_id + (rng.random() < 0.1)) % len(NAMES)],
        "country_code": COUNTRIES[(city_id + (rng.random() < 0.1)) % len(COUNTRIES)],
        "timezone_offset_sec": UTC_OFFSETS[
            (city_id + (rng.random() < 0.05)) % len(UTC_OFFSETS)
        ],
        "longitude": longitude,
        "latitude": latitude,
        "weather_id": rng.choice([500, 800, None]),
        "weather_main": rng.choice(CONDITIONS),
        "weather_description": rng.choice(DESCRIPTIONS),
        "temp_celsius": 21.7 if city_id == 5 else rng.choice(TEMPS),
        "feels_like_celsius": rng.choice(TEMPS),
        "pressure_hpa": rng.choice([0.1 + 0.2, 1013.0, 1e-7, 1.5e10]),
        "sea_level_hpa": 1013.3,
        "humidity_percent": rng.choice(HUMIDITY_VALUES),
        "wind_speed_mps": rng.choice(WIND_SPEEDS),
        "cloudiness_percent": rng.choice([0.0, 40.0, 100.0, 100.0, None]),
        **{
            f"{kind}_{period}_mm": rng.choice(PRECIPITATION_AMOUNTS)
            for kind in ("rain", "snow")
            for period in ("1h", "3h")
        },
        "dt_unix": rng.choice([1_700_000_000, 2**53 + 1, None]),
        "extracted_at": extracted_at and extracted_at.isoformat(),
        "extraction_source": "weather_api",
        "dt_datetime": observed_at,
        "sunrise_datetime": rng.choice(
            [_random_timestamp(rng), datetime(1970, 1, 1), None]
        ),
        "sunset_datetime": _random_timestamp(rng),
        "extracted_at_datetime": extracted_at,
    }


def _random_pending_reading(rng: random.Random) -> dict:
    edge_case_overrides = [
        {"city_id": None},
        {"city_name": None},
        {"city_name": "\U0001f327" * 100},
        {"country_code": "X" + " " * 10},
        {"weather_description": "x" * 201},
        {"city_id": 2**40},
        {"city_id": 99},
    ]
    return _random_typed_reading(rng) | (
        rng.choice(edge_case_overrides) if rng.random() < 0.12 else {}
    )


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not MISSING}


def _random_json_reading(rng: random.Random) -> dict:
    def fuzz(value: object, *alternatives: object) -> object:
        return value if rng.random() < 0.85 else rng.choice(alternatives)

    def fuzz_number(*values: float) -> object:
        return fuzz(
            rng.choice(values),
            "27.5",
            "-1e1",
            "NaN",
            "inf",
            "72F",
            "",
            [1],
            {},
            None,
            MISSING,
        )

    def fuzz_nested(value: object) -> object:
        return (
            value
            if rng.random() < 0.96
            else rng.choice([None, 3, "x", [], [None], {}, MISSING, MISSING])
        )

    condition = _drop_absent_fields(
        {
            "id": fuzz(500, "501", 2**31, MISSING),
            "main": rng.choice(CONDITIONS),
            "icon": "r1",
        }
    )
    main = {
        "temp": fuzz_number(-50.01, -50, 0.1, 27.61, 27.61, 60, 60.01),
        "humidity": fuzz_number(-1, 0, 74, 74, 100, 101),
    }
    sun_times = {
        "sunrise": fuzz(1_710_000_000, 0, -(10**12), 10**17),
        "sunset": 1_710_037_800,
    }
    return _drop_absent_fields(
        {
            "id": fuzz(rng.randrange(1, 9), "4", 2**63, None, 5.0, 6, 7, 8, 9),
            "name": fuzz(rng.choice(NAMES), None, MISSING),
            "Name": "keys are case-sensitive",
            "coord": fuzz_nested(
                _drop_absent_fields(
                    {"lon": fuzz_number(106.8451), "lat": fuzz_number(-6.2146)}
                )
            ),
            "weather": fuzz_nested(
                [
                    condition | {"description": rng.choice(DESCRIPTIONS)},
                    fuzz({"id": 2}, "x"),
                ]
            ),
            "main": fuzz_nested(
                _drop_absent_fields(
                    main | {"feels_like": fuzz_number(0.30000000000000004, 1e-7)}
                )
            ),
            "wind": fuzz_nested(
                _drop_absent_fields({"speed": fuzz_number(4.99, 5, 10), "deg": 360})
            ),
            "clouds": fuzz_nested(_drop_absent_fields({"all": fuzz_number(0, 40)})),
            "rain": fuzz(
                MISSING, {"1h": 0.25}, {"1h": None}, {"3h": 1}, {"1h": "x"}, {}, None
            ),
            "snow": fuzz(MISSING, {"1h": "0.5"}, {"3h": None}),
            "dt": fuzz(
                1_710_037_800, 253_402_300_799, 253_402_300_800, -1, "soon", MISSING
            ),
            "sys": fuzz_nested(sun_times | {"country": rng.choice(COUNTRIES)}),
            "timezone": fuzz(25_200, 25_200.0, 10**10, None),
            "extracted_at": fuzz(
                "2024-03-10T02:30:00.5",
                "2024-02-30T00:00:00",
                "2024-03-10",
                "now",
                None,
                MISSING,
            ),
            "notes": fuzz(
                MISSING,
                [[1, [2.5e30, None]], {'a "b": 1': {"c": [True, "3\\"]}}],
                {"": {"": -1}},
            ),
        }
    )


def _random_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice([*INVALID_JSON_PAYLOADS, *NON_OBJECT_PAYLOADS, " {} "])
    return json.dumps(_random_json_reading(rng), ensure_ascii=rng.random() < 0.5)


def _random_raw_file(rng: random.Random) -> str:
    elements = [
        (
            _random_json_reading(rng)
            if rng.random() < 0.9
            else json.loads(rng.choice(NON_OBJECT_PAYLOADS))
        )
        for _ in range(14)
    ]
    return json.dumps(elements, indent=2, ensure_ascii=False).replace(
        "\n", rng.choice(["\n", "\r\n"])
    )


def to_csv_text(
    rows: list[dict],
    line_ending: str = "\n",
    column_names: list[str] = schemas.READING.names,
) -> str:
    """Serialise readings as CSV text with a header row."""
    lines = []
    for values in [
        column_names,
        *([row.get(name) for name in column_names] for row in rows),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return line_ending.join(lines) + line_ending


def _random_csv_file(rng: random.Random) -> str:
    type_mismatches = {
        "weather_id": 1.5,
        "temp_celsius": "72F",
        "dt_datetime": "2024-03-10",
    }
    overrides = [{}, {}, {"timezone_offset_sec": 7200.0}, type_mismatches]
    line_ending = rng.choice(["\n", "\r\n"])
    text = to_csv_text(
        [_random_pending_reading(rng) | rng.choice(overrides) for _ in range(6)],
        line_ending,
    )
    return text + rng.choice(
        ["", f"{line_ending}3,Short{line_ending} \t{line_ending}", f"4,Long{',' * 40}x"]
    )


def _random_run_log(rng: random.Random, index: int) -> str:
    def random_stage() -> object:
        entry = {
            "status": rng.choice(
                ["success", "success", "success", "failed", "FAILED", 1, None, MISSING]
            ),
            "duration_seconds": rng.choice(
                [0, 0.5, 2, rng.random(), "3", True, None, MISSING]
            ),
            "error": rng.choice(
                [
                    "timeout\nat line 1",
                    "timeout\nat line 2",
                    "refused",
                    "",
                    ["x"],
                    MISSING,
                ]
            ),
            "records": rng.choice([15, "15", None, MISSING, MISSING]),
            "records_loaded": rng.choice([0, MISSING]),
            "records_output": rng.choice([6, 6, 0, None, MISSING]),
            "filepath": rng.choice(
                [
                    f"data\\clean_{index % 12}.csv",
                    f"a/clean_{index % 12}.csv",
                    None,
                    MISSING,
                ]
            ),
        }
        return rng.choice([*[_drop_absent_fields(entry)] * 9, None, "done"])

    stages = {
        name: random_stage()
        for name in ["extraction", "transformation", "loading", "clean UP"][
            : rng.randrange(7)
        ]
    }
    log = {
        "run_id": rng.choice(
            [f"run_{index // 2}", f"run_{index // 2}", 7, None, MISSING]
        ),
        "status": rng.choice(
            [
                "success",
                "success",
                "failed",
                "failed",
                "SUCCESS",
                "running",
                ["success"],
                MISSING,
            ]
        ),
        "start_time": rng.choice(
            ["2024-03-10T01:59:59.000001", "2024-03-10T02:30:00", "soon", 5, MISSING]
        ),
        "end_time": rng.choice(
            ["2024-03-10T03:00:01.5", "2024-13-01T00:00:00", MISSING]
        ),
        "duration_seconds": rng.choice(
            [0, 0.0, 12, 20.5, -1, "9", True, None, MISSING]
        ),
        "error": rng.choice(["disk full", {"code": 1}, None, MISSING]),
        "stages": rng.choice([*[stages] * 6, [stages], None, MISSING]),
    }
    return json.dumps(_drop_absent_fields(log), indent=2)


def _make_file_rows(
    rng: random.Random, name_template: str, contents: list[str | None]
) -> list[dict]:
    return [
        {
            "file_name": name_template.format(index),
            "modified_at": START + timedelta(hours=index // 2),
            "content": content,
        }
        for index, content in rng.sample(list(enumerate(contents)), len(contents))
    ]


def _random_response(rng: random.Random, index: int) -> dict:
    return {
        "run_id": f"run_{rng.choice([0, 0, *range(45)]):02}",
        "request_pos": index * 5000,
        "city_query": rng.choice([*NAMES, " ALDER", "Alder\t", "never listed"]),
        "fetched_at": rng.choice(
            [_random_timestamp(rng), datetime(2024, 3, 10, 2, 30)]
        ),
        "status_code": rng.choice([*[200] * 9, 404, 429, 500, None]),
        "body": _random_payload(rng),
    }


def _city(rng: random.Random, city_id: int) -> dict:
    longitude, latitude = COORDINATES[city_id % len(COORDINATES)]
    return {
        "city_id": city_id,
        "city_name": NAMES[city_id] if city_id < len(NAMES) else f"City {city_id}",
        "country_code": COUNTRIES[city_id % len(COUNTRIES)],
        "longitude": longitude,
        "latitude": latitude,
        "timezone_offset_sec": UTC_OFFSETS[city_id % len(UTC_OFFSETS)],
        "first_seen": rng.choice([START, None]),
        "last_updated": START,
    }


def _random_load_record(rng: random.Random, load_id: int) -> dict:
    file_name = f"clean_{load_id % 12}.csv"
    return {
        "id": load_id,
        "load_timestamp": START + timedelta(days=rng.randrange(-1, 3)),
        "records_loaded": rng.choice([6, 6, 0, None]),
        "source_file": rng.choice([f"C:\\in/data\\{file_name}", file_name, None]),
        "status": rng.choice(["success", "success", "Success", "failed", None]),
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    malformed_contents = [
        *INVALID_JSON_PAYLOADS,
        *NON_OBJECT_PAYLOADS,
        "{}",
        '[{"id": 1}, {',
    ]
    header = to_csv_text([]).strip()
    empty_or_invalid_csvs = [
        None,
        "",
        header[:40],
        f"\n{header}\n",
        f"{header},extra\n1,Alder\n",
        header,
    ]
    raw_readings = [
        {
            "source_file": f"raw_{n % 9}",
            "source_pos": n * 1000,
            "payload": _random_payload(rng),
        }
        for n in range(300)
    ]
    logs = [
        (
            _random_run_log(rng, n)
            if rng.random() < 0.8
            else rng.choice(malformed_contents)
        )
        for n in range(130)
    ]
    source_files = ["b", "B", "a", "\uff5e", "\U0001f327"]
    load_times = [START + timedelta(hours=hours) for hours in (0, 1, 2, 30, 74.5)]
    return {
        "city_list": [
            {
                "city_query": rng.choice([*NAMES, "never asked"]),
                "collector": rng.choice("abc"),
            }
            for _ in range(30)
        ],
        "api_responses": [_random_response(rng, n) for n in range(170)],
        "raw_files": _make_file_rows(
            rng,
            "raw {:02}+%.json",
            [*malformed_contents, *(_random_raw_file(rng) for _ in range(14))],
        ),
        "raw_readings": raw_readings + rng.sample(raw_readings, 40),
        "processed_files": _make_file_rows(
            rng,
            "clean_{}.csv",
            [*(_random_csv_file(rng) for _ in range(16)), *empty_or_invalid_csvs],
        ),
        "staged_readings": [
            {
                "source_file": rng.choice(source_files),
                "source_pos": n * 9000,
                **_random_pending_reading(rng),
            }
            for n in range(160)
        ],
        "weather_fact": [
            {
                "id": fact_id,
                "loaded_at": rng.choice(load_times),
                **_random_typed_reading(rng),
            }
            for fact_id in rng.sample(range(-20, 3000), 900)
        ],
        "city_dimension": [_city(rng, city_id) for city_id in [*range(14), 20, 21]],
        "load_history": [
            _random_load_record(rng, load_id) for load_id in rng.sample(range(100), 40)
        ],
        "run_logs": _make_file_rows(rng, "run_{:03}.json", logs),
    }
