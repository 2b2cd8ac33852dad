"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.versioned import VersionedTable

NOON = datetime(2024, 3, 5, 12)


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_facts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build fact rows with sequential ids from 1 and defaults for the non-null columns."""
    defaults = {"city_id": 1, "city_name": "Alder", "loaded_at": NOON}
    return make_df(
        spark,
        schemas.WEATHER_FACT,
        ({"id": n, **defaults, **row} for n, row in enumerate(rows, start=1)),
    )


def make_staged_df(spark: SparkSession, **batches: Sequence[dict]) -> DataFrame:
    """Build staged readings from rows keyed by batch name."""
    rows = [
        {
            "source_file": name,
            "source_pos": position,
            "city_id": 1,
            "city_name": "Alder",
            "dt_datetime": NOON,
            **row,
        }
        for name, batch in batches.items()
        for position, row in enumerate(batch)
    ]
    return make_df(spark, schemas.STAGED_READING, rows)


def make_files_df(spark: SparkSession, contents: dict[str, str | None]) -> DataFrame:
    """Build one row per file, with modification times increasing by one minute."""
    rows = [
        {
            "file_name": name,
            "modified_at": NOON + timedelta(minutes=n),
            "content": content,
        }
        for n, (name, content) in enumerate(contents.items())
    ]
    return make_df(spark, schemas.FILE, rows)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write each table's rows to a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_in_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            # Materialise the table, because Parquet statistics ignore NaN and would mislead the optimiser.
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.execute(sql).to_arrow_table()


def tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order that is largely insensitive to floating-point error."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal ignoring order, comparing doubles with a tolerance of 1e-9."""
    actual = tuples(actual)
    expected = tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        differences = [
            (n, a, b)
            for n, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _is_close(a, b)
        ]
        if differences:
            pytest.fail(
                f"(column, actual, expected) {differences[:3]} in the row that starts {actual_row[:3]}"
            )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def reading(**overrides: object) -> dict:
    """Build a valid weather API payload, with optional overrides for top-level fields."""
    return {
        "id": 1,
        "name": "Alder",
        "coord": {"lon": 10.5, "lat": -6.25},
        "weather": [
            {"id": 800, "main": "Clear", "description": "clear sky", "icon": "c1"}
        ],
        "main": {"temp": 20, "feels_like": 21, "humidity": 50},
        "wind": {"speed": 3},
        "clouds": {"all": 0},
        "sys": {"country": "XA", "sunrise": 1_699_990_000, "sunset": 1_700_035_000},
        "dt": 1_700_000_000,
        "extracted_at": "2023-11-15T05:13:21.5",
        **overrides,
    }


def make_responses_df(spark: SparkSession, **runs: Sequence[dict | int]) -> DataFrame:
    """Build API responses keyed by run id: a dict is the body of a 200 response, an int is an error status code."""
    rows = [
        {
            "run_id": run_id,
            "request_pos": position,
            "city_query": "Alder",
            "fetched_at": NOON,
        }
        | (
            {"status_code": 200, "body": json.dumps(response)}
            if isinstance(response, dict)
            else {"status_code": response}
        )
        for run_id, responses in runs.items()
        for position, response in enumerate(responses)
    ]
    return make_df(spark, schemas.API_RESPONSE, rows)


def parse_strict_json(text: str | None) -> object:
    """Parse ``text``, returning ``Ellipsis`` if it is not exactly one valid JSON value."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return ...


def values(rows: DataFrame, column: str) -> list:
    """Collect one column as a list."""
    return rows.select(column).toArrow()[0].to_pylist()


class Crash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


@contextmanager
def failing_writes(table_name: str, failure: BaseException) -> Iterator[None]:
    """Raise ``failure`` on every write to a table whose directory is named ``table_name``."""
    original_write = VersionedTable.write

    def write_or_fail(table: VersionedTable, *args) -> int:
        if table.path.endswith(f"/{table_name}"):
            raise failure
        return original_write(table, *args)

    with mock.patch.object(VersionedTable, "write", write_or_fail):
        yield
