"""Tests for API extraction and the landing zone. The API key and responses are fake; no test opens a connection."""

from __future__ import annotations

import io
import json
from collections import Counter
from urllib.error import HTTPError

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.plans.extract import extract_job_query, read_landing, run_extraction
from skyledger.schemas import CITY_LIST
from skyledger.sources import service
from skyledger.sources.service import (
    WeatherService,
    fetch_responses,
    seconds_until_next_slot,
)
from tests.support import (
    Crash,
    failing_writes,
    make_df,
    reading,
    make_responses_df,
    parse_strict_json,
    tuples,
    values,
)

URL = "https://weather.invalid/now"
KEY = "made up/key"


def test_landed_readings_are_response_bodies_with_extraction_metadata(spark, data_dir):
    expected, landed_counts = {}, Counter()
    for response in (
        pq.read_table(f"{data_dir}/api_responses.parquet")
        .sort_by("request_pos")
        .to_pylist()
    ):
        body = parse_strict_json(response["body"])
        run_id = response["run_id"]
        if response["status_code"] == 200 and isinstance(body, dict):
            metadata = {
                "extracted_at": response["fetched_at"].isoformat(),
                "extraction_source": "weather_api",
            }
            request_fields = (response["request_pos"], response["city_query"])
            expected[run_id, landed_counts[run_id]] = (
                *request_fields,
                *metadata.values(),
                body | metadata,
            )
            landed_counts[run_id] += 1
    rows = tuples(extract_job_query(spark, data_dir))
    assert {row[:2]: (*row[2:6], json.loads(row[6])) for row in rows} == expected
    assert len(rows) == len(expected)


def test_rerun_overwrites_only_matching_run_ids(spark, tmp_path):
    landing_dir = str(tmp_path)
    run_extraction(
        make_responses_df(
            spark, a=[reading(), 404, reading()], b=[reading()], c=[reading()]
        ),
        landing_dir,
    )
    run_extraction(make_responses_df(spark, a=[429, reading()], b=[500]), landing_dir)
    with failing_writes("counts", Crash()), pytest.raises(Crash):
        run_extraction(make_responses_df(spark, c=[reading(), reading()]), landing_dir)

    landing = read_landing(spark, landing_dir)
    assert tuples(landing.counts) == [("a", 2, 1), ("b", 1, 0), ("c", 1, 1)]
    assert tuples(landing.readings.select("run_id", "source_pos", "request_pos")) == [
        ("a", 0, 1),
        ("c", 0, 0),
    ]


def test_landed_files_are_plain_utf8_json(spark, tmp_path):
    run_extraction(
        make_responses_df(spark, a=[{"name": "東村", "rain": None}]), str(tmp_path)
    )
    (line,) = [
        line
        for path in tmp_path.glob("readings/*/*.json")
        for line in path.read_text("utf-8").splitlines()
    ]
    metadata = {
        "extracted_at": "2024-03-05T12:00:00",
        "extraction_source": "weather_api",
    }
    assert json.loads(json.loads(line)["payload"]) == {
        "name": "東村",
        "rain": None,
        **metadata,
    }


def test_requests_each_city_once_and_continues_after_failures(spark):
    call_count = spark.sparkContext.accumulator(0)

    def fake_transport(url: str, timeout: float) -> tuple[int, str]:
        call_count.add(1)
        if "q=Slow" in url:
            raise TimeoutError(f"{url} took over {timeout} s")
        return (200, "{}") if "q=Alder+Bay" in url else (404, f"no such city: {url}")

    cities = make_df(
        spark,
        CITY_LIST,
        [{"city_query": name} for name in ["Slow", "Alder Bay", " alder bay", "Typo"]],
    )
    responses = fetch_responses(
        cities,
        WeatherService(URL, KEY, calls_per_second=500, transport=fake_transport),
        "run",
    )
    assert tuples(responses.drop("run_id", "fetched_at")) == [
        (0, "Alder Bay", 200, None, "{}"),
        (
            1,
            "Slow",
            None,
            f"TimeoutError: {URL}?q=Slow&appid=***&units=metric took over 10 s",
            None,
        ),
        (2, "Typo", 404, None, f"no such city: {URL}?q=Typo&appid=***&units=metric"),
    ]
    assert responses.count() == call_count.value == 3


def test_rate_limit_applies_across_all_workers(spark):
    cities = make_df(spark, CITY_LIST, [{"city_query": f"City {n}"} for n in range(16)])
    rate_limited_service = WeatherService(
        URL, KEY, calls_per_second=10, transport=lambda url, timeout: (200, "{}")
    )
    fetch_times = values(
        fetch_responses(cities, rate_limited_service, "run"), "fetched_at"
    )
    assert (max(fetch_times) - min(fetch_times)).total_seconds() > 1.4


def test_workers_get_distinct_time_slots():
    for worker_index, now in enumerate(np.random.default_rng(0).uniform(0, 100, 4)):
        wait_seconds = seconds_until_next_slot(
            now, worker_index, lanes=4, calls_per_second=1
        )
        assert 0 < wait_seconds <= 4
        assert (
            now + wait_seconds == pytest.approx(round(now + wait_seconds))
            and round(now + wait_seconds) % 4 == worker_index
        )


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down"))

    monkeypatch.setattr(service, "urlopen", raise_rate_limit_error)
    assert WeatherService(URL, KEY).ask("Alder") == {
        "status_code": 429,
        "body": "slow down",
    }


def test_api_key_is_required_and_hidden_from_repr():
    assert KEY not in repr(WeatherService(URL, KEY))
    with pytest.raises(ValueError, match="API key"):
        WeatherService(URL, "")
