"""Weather API client that sends one HTTP request per city and records each request with its response."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.functions import json
from skyledger.functions.text import city_key
from skyledger.functions.times import utc_now
from skyledger.operators.ordering import with_row_number
from skyledger.schemas import API_RESPONSE
from skyledger.sources.scratch import scratch_path

# Takes a URL and a timeout in seconds; returns the status code and body, or raises.
Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP error responses are returned rather than raised."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class WeatherService:
    """Weather API client with connection settings and a rate limit shared by all executors."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 10
    calls_per_second: float = 1
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if not self.api_key:
            raise ValueError("The weather service needs an API key.")

    def ask(self, city: str) -> dict:
        """Request a city's reading in metric units, without retries. The API key is redacted from errors."""
        query = urlencode({"q": city, "appid": self.api_key, "units": "metric"})
        try:
            status, body = self.transport(f"{self.url}?{query}", self.timeout_seconds)
        except Exception as exc:
            return {"error_text": self._without_key(f"{type(exc).__name__}: {exc}")}
        return {
            "status_code": status,
            "body": body if status == 200 else self._without_key(body),
        }

    def _without_key(self, text: str) -> str:
        return text.replace(quote_plus(self.api_key), "***").replace(
            self.api_key, "***"
        )


class LiveFetch(NamedTuple):
    """Parameters for a run whose responses have yet to be fetched from the API."""

    city_list: DataFrame
    service: WeatherService
    run_id: str


def seconds_until_next_slot(
    now: float, partition_id: int, lanes: int, calls_per_second: float
) -> float:
    """Return how many seconds a partition must wait before its next API call.

    Time is divided into one slot per call, and slots are assigned round-robin to ``lanes`` partitions.
    This enforces the global rate limit without coordination, even if a task starts late or is retried.
    """
    cycle_seconds = lanes / calls_per_second
    return cycle_seconds - (now - partition_id / calls_per_second) % cycle_seconds


def fetch_responses(
    city_list: DataFrame,
    service: WeatherService,
    run_id: str,
    lanes: int = 4,
    calls_per_task: int = 25,
) -> DataFrame:
    """Call the API once per distinct ``city_query``. A failed request does not affect the others.

    Responses are persisted in chunks, so rereading them makes no API calls and a retried task repeats
    at most ``calls_per_task`` calls. ``lanes`` is the number of parallel partitions; more of them
    sustain the request rate while some requests hang.
    """
    canonical_query = F.min(F.trim("city_query")).alias("city_query")
    cities = city_list.groupBy(city_key(F.col("city_query")).alias("key")).agg(
        canonical_query
    )
    requests = with_row_number(cities, ["key"], "number").select(
        F.lit(run_id).alias("run_id"),
        (F.col("number") - 1).cast("int").alias("request_pos"),
        "city_query",
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            responses = []
            for request in batch.to_pylist():
                time.sleep(
                    seconds_until_next_slot(
                        time.time(), partition_id, lanes, service.calls_per_second
                    )
                )
                responses.append(
                    {
                        **request,
                        **service.ask(request["city_query"]),
                        "fetched_at": utc_now(),
                    }
                )
            yield pa.RecordBatch.from_pylist(responses, to_arrow_schema(API_RESPONSE))

    spark = city_list.sparkSession
    chunk_size = lanes * calls_per_task
    folder = scratch_path(spark, "replies")
    for offset in range(0, max(requests.count(), 1), chunk_size):
        chunk = requests.where(
            F.col("request_pos").between(offset, offset + chunk_size - 1)
        ).coalesce(1)
        chunk.repartition(lanes).mapInArrow(fetch_partition, API_RESPONSE).write.mode(
            "append"
        ).parquet(folder)
    return spark.read.schema(API_RESPONSE).parquet(folder)


def parse_response_reading() -> Column:
    """Parse the reading from a recorded response; null unless the status is 200 and the body is a single JSON object."""
    return F.when(F.col("status_code") == 200, json.parse_object("body"))
