"""Test that loads are atomic, ordered and idempotent."""

from __future__ import annotations

from datetime import timedelta

import pytest

from skyledger.operators.dimension import upsert_cities
from skyledger.plans.load import (
    append_facts,
    get_batches,
    load_batches,
    load_csv_files,
    read_rejected_readings,
    resume_loads,
)
from skyledger.sources.database import append_readings, embedded_database, read_readings
from skyledger.sources.tables import read_table
from skyledger.sources.warehouse import Warehouse
from tests.awkward import to_csv_text
from tests.support import (
    NOON,
    Crash,
    assert_same_rows,
    failing_writes,
    make_files_df,
    make_staged_df,
    tuples,
    values,
)

ONE_HOUR_LATER = NOON + timedelta(hours=1)
ALDER = {"city_id": 1, "city_name": "Alder"}
BIRCH = {"city_id": 2, "city_name": "Birch"}


def load(warehouse: Warehouse, loaded_at=NOON, **batches):
    readings_df = make_staged_df(warehouse.spark, **batches)
    return load_batches(warehouse, readings_df, get_batches(readings_df), loaded_at)


def get_audit_rows(warehouse: Warehouse) -> list[tuple]:
    return tuples(
        warehouse.loads().select(
            "id", "source_file", "status", "records_loaded", "error_message"
        )
    )


def test_later_load_overwrites_city_attributes_even_with_nulls(warehouse):
    load(
        warehouse, a=[{"country_code": "XA"}, {"city_name": "Not the first row"}, BIRCH]
    )
    load(warehouse, ONE_HOUR_LATER, b=[{"city_name": "New Alder"}])
    cities_df = warehouse.cities().select(
        "city_id", "city_name", "country_code", "first_seen", "last_updated"
    )
    assert tuples(cities_df) == [
        (1, "New Alder", None, NOON, ONE_HOUR_LATER),
        (2, "Birch", None, NOON, NOON),
    ]


def test_bulk_load_matches_sequential_loads(spark, tmp_path, like_a_cluster):
    batches = {
        "a": [ALDER, BIRCH],
        "b": [{"city_name": "Refused"}, {"city_id": None}],
        "c": [{"city_id": 2}, ALDER],
    }
    bulk = Warehouse.create(spark, f"{tmp_path}/together")
    sequential = Warehouse.create(spark, f"{tmp_path}/apart")
    load(bulk, **batches)
    for name, rows in batches.items():
        load(sequential, **{name: rows})

    assert (
        get_audit_rows(bulk)
        == get_audit_rows(sequential)
        == [
            (1, "a", "success", 2, None),
            (2, "b", "failed", 0, "record 1: city_id is missing"),
            (3, "c", "success", 2, None),
        ]
    )
    assert_same_rows(bulk.facts(), sequential.facts())
    assert_same_rows(bulk.cities(), sequential.cities())


def test_load_report_lists_failures_and_duplicate_city_names(spark, warehouse):
    duplicate_names_csv = to_csv_text([ALDER, {"city_id": 2, "city_name": "Alder"}])
    report = load_csv_files(
        warehouse,
        make_files_df(spark, {"a": duplicate_names_csv, "b": "", "c": to_csv_text([])}),
        NOON,
    )
    assert tuples(report.audit.select("source_file", "status")) == [
        ("a", "success"),
        ("b", "failed"),
        ("c", "success"),
    ]
    assert min(values(report.audit, "duration_seconds")) > 0
    assert tuples(report.shared_names) == [("Alder", 2)]
    assert tuples(
        report.statistics.select("total_weather_records", "total_cities", "total_loads")
    ) == [(2, 2, 3)]


@pytest.mark.parametrize(
    "stopped_before", ["weather_fact", "city_dimension", "load_history"]
)
def test_interrupted_load_commits_nothing_and_resumes_cleanly(
    spark, warehouse, stopped_before
):
    files_df = make_files_df(
        spark, {"a": to_csv_text([ALDER, ALDER]), "b": to_csv_text([BIRCH]), "c": None}
    )
    with failing_writes(stopped_before, Crash()), pytest.raises(Crash):
        resume_loads(warehouse, files_df, NOON)
    assert (
        warehouse.facts().count()
        == warehouse.cities().count()
        == warehouse.loads().count()
        == 0
    )

    for _ in range(2):
        outcomes_df = resume_loads(Warehouse(spark, warehouse.root), files_df, NOON)
        assert tuples(outcomes_df) == [
            ("a", "success", 2),
            ("b", "success", 1),
            ("c", "failed", 0),
        ]
        assert sorted(values(warehouse.facts(), "id")) == [1, 2, 3]


def test_write_failure_is_audited_and_reraised(warehouse):
    with failing_writes("city_dimension", OSError("disk full")), pytest.raises(OSError):
        load(warehouse, a=[ALDER])
    assert warehouse.facts().count() == 0
    load(warehouse, a=[ALDER])
    assert get_audit_rows(warehouse) == [
        (1, "a", "failed", 0, "disk full"),
        (2, "a", "success", 1, None),
    ]


def test_append_facts_skips_already_loaded_batches(spark, warehouse):
    initial_batches = {"a": [ALDER, {"city_name": None}, {"city_name": "x" * 500}]}
    assert append_facts(warehouse, make_staged_df(spark, **initial_batches), NOON) == 2
    assert append_facts(warehouse, make_staged_df(spark, **initial_batches), NOON) == 0
    assert (
        append_facts(
            warehouse, make_staged_df(spark, b=[{"city_id": None}, BIRCH]), NOON
        )
        == 1
    )
    facts_df = warehouse.facts().select("id", "source_file", "source_pos")
    assert tuples(facts_df) == [(1, "a", 0), (2, "a", 2), (3, "b", 1)]
    assert tuples(
        read_rejected_readings(warehouse).select("source_file", "source_pos")
    ) == [("a", 1), ("b", 0)]


def test_seeded_warehouse_continues_id_sequence_and_is_readable_as_data_dir(
    spark, tmp_path, awkward_dir
):
    history_df = read_table(spark, awkward_dir, "weather_fact")
    Warehouse.create(
        spark, str(tmp_path), {"weather_fact": f"{awkward_dir}/weather_fact.parquet"}
    )
    load(Warehouse.create(spark, str(tmp_path)), a=[ALDER])
    existing_ids = sorted(values(history_df, "id"))
    assert sorted(values(read_table(spark, str(tmp_path), "weather_fact"), "id")) == [
        *existing_ids,
        existing_ids[-1] + 1,
    ]


def test_upsert_cities_is_idempotent(spark, awkward_dir):
    staged_df = read_table(spark, awkward_dir, "staged_readings")
    upserted_df = upsert_cities(
        read_table(spark, awkward_dir, "city_dimension"), staged_df, NOON
    ).drop("action")
    assert_same_rows(
        upsert_cities(upserted_df, staged_df, NOON).drop("action"), upserted_df
    )


def test_duplicate_database_appends_are_deduplicated_on_read(spark):
    readings_df = make_staged_df(
        spark, a=[ALDER, ALDER, {"weather_description": "long " * 20_000}]
    )
    with embedded_database(spark) as database:
        append_readings(readings_df, database, "readings")
        append_readings(readings_df, database, "readings")
        assert_same_rows(read_readings(spark, database, "readings"), readings_df)
