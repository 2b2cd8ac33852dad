"""Test compaction, recovery, and idempotent restarts. Corrupt files are synthetic."""

from __future__ import annotations

import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from skyledger.plans.end_to_end import read_run_logs, run_end_to_end, summarize_run_logs
from skyledger.plans.incremental import DailySummary
from skyledger.plans.load import (
    get_batches,
    load_batches,
    load_folder,
    exclude_loaded_or_rejected_batches,
)
from skyledger.plans.recover import recover_cut_files_query, repair_files, scan_array
from skyledger.plans.transform import run_transformation
from skyledger.reports.kpis import kpi_summary
from skyledger.reports.neighbours import neighbour_temperature_check
from skyledger.schemas import CITY_DIMENSION
from skyledger.session import setting
from skyledger.sources.folders import read_folder
from skyledger.sources.raw_batches import inspect_batches, split_records
from skyledger.sources.service import LiveFetch, WeatherService
from skyledger.sources.versioned import read_published
from skyledger.sources.warehouse import WAREHOUSE_TABLES, Warehouse
from skyledger.streaming.aggregates import stream_kpis
from skyledger.streaming.fact_stream import stream_facts
from skyledger.streaming.runner import start
from tests import support
from tests.support import (
    NOON,
    failing_writes,
    make_files_df,
    reading,
    make_responses_df,
    make_staged_df,
    tuples,
    values,
)


def load(warehouse: Warehouse, **batches) -> None:
    staged_df = make_staged_df(warehouse.spark, **batches)
    load_batches(
        warehouse,
        staged_df,
        exclude_loaded_or_rejected_batches(get_batches(staged_df), warehouse),
        NOON,
    )


def snapshot_tables(warehouse: Warehouse) -> list:
    return [tuples(warehouse.table(name)) for name in WAREHOUSE_TABLES]


def read_streamed_record_counts(warehouse: Warehouse, job_dir: str) -> list[int]:
    stream_kpis(stream_facts(warehouse, job_folder=job_dir), job_dir).awaitTermination()
    return values(
        read_published(warehouse.spark, f"{job_dir}/table"), "records_analyzed"
    )


def test_load_is_idempotent_after_crash_between_commit_and_publish(
    warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "publish_facts", lambda: None)
        load(warehouse, a=[{}])
    assert warehouse.facts().count() == 1
    load(warehouse, a=[{}])
    assert warehouse.facts().count() == 1 and read_streamed_record_counts(
        warehouse, f"{tmp_path}/kpis"
    ) == [1]


def test_facts_without_audit_record_are_not_streamed(warehouse, tmp_path):
    load(warehouse, a=[{}])
    warehouse.fact_table.write(warehouse.loaded_facts())
    assert read_streamed_record_counts(warehouse, f"{tmp_path}/kpis") == [1]


def test_large_history_file_is_streamed_in_multiple_partitions(spark, tmp_path):
    pq.write_table(
        support.make_facts_df(spark, [{}] * 4000).toArrow(),
        tmp_path / "facts.parquet",
        row_group_size=500,
    )
    warehouse = Warehouse.create(
        spark, f"{tmp_path}/warehouse", {"weather_fact": f"{tmp_path}/facts.parquet"}
    )
    partition_ids_df = stream_facts(warehouse, ["id"]).selectExpr(
        "spark_partition_id() AS task"
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 16_000):
        start(
            partition_ids_df.writeStream.option("path", f"{tmp_path}/tasks"),
            f"{tmp_path}/job",
        ).awaitTermination()
    partition_ids = values(spark.read.parquet(f"{tmp_path}/tasks"), "task")
    assert len(partition_ids) == 4000 and len(set(partition_ids)) > 1


def test_load_folder_loads_latest_version_of_each_batch_once(
    spark, warehouse, tmp_path
):
    initial_batches = {
        "a": [7, reading()],
        "emptied": [reading()],
        "nameless": [reading(name="")],
    }
    for batches in (initial_batches, {"emptied": [reading(main={"temp": 300})]}):
        files_df = make_files_df(
            spark, {name: json.dumps(batch) for name, batch in batches.items()}
        )
        run_transformation(
            inspect_batches(files_df), f"{tmp_path}/processed", quality_report=False
        )
    for _ in range(2):
        load_folder(warehouse, f"{tmp_path}/processed", NOON)
    assert tuples(warehouse.facts().select("source_file", "source_pos")) == [("a", 1)]
    audit_df = warehouse.own_loads().select("source_file", "status", "loads_in_pass")
    assert tuples(audit_df) == [("a", "success", 2), ("nameless", "failed", 2)]


def test_each_run_logs_cumulative_kpis(spark, like_a_cluster, warehouse, tmp_path):
    load(
        warehouse,
        z_earlier=[{"city_name": "Old", "temp_celsius": 25.0, "country_code": "XB"}],
    )
    warm_reading = reading(
        id=2, name="Birch", main={"temp": 30, "humidity": 50}, rain={"1h": 1}
    )
    runs = {
        "a": [reading()],
        "b": [429],
        "c": [reading(id=None)],
        "d": [warm_reading],
        "e": [reading(main={"temp": 300})],
    }
    summary_df = summarize_run_logs(
        run_end_to_end(
            make_responses_df(spark, **runs), warehouse, f"{tmp_path}/work", NOON
        )
    )
    assert tuples(summary_df.select("run_id", "stages_logged")) == list(
        zip("abcde", [4, 1, 3, 4, 4])
    )
    for record in summary_df.collect():
        paths = [path for path in record[-3:] if path]
        assert len(paths) == record.stages_logged - 1 and all(map(os.path.isdir, paths))
        cumulative_df = warehouse.facts().filter(
            f"source_file <= '{record.run_id}' OR source_file = 'z_earlier'"
        )
        assert record[4:16] == (
            kpi_summary(cumulative_df).first()[1:]
            if record.error is None
            else (None,) * 12
        )


def test_fetch_exception_is_logged(spark, warehouse, tmp_path):
    cities_df = spark.range(1).selectExpr(
        "string(raise_error('no list')) AS city_query"
    )
    fetch = LiveFetch(
        cities_df, WeatherService("https://weather.invalid", "made-up key"), "live"
    )
    with pytest.raises(Exception, match="no list"):
        run_end_to_end(fetch, warehouse, str(tmp_path), NOON)
    (record,) = summarize_run_logs(read_run_logs(spark, str(tmp_path))).collect()
    assert record[:3] == ("live", "failed", 1) and "no list" in record.error


def test_scan_array_detects_truncation_and_returns_complete_objects():
    elements = [
        '{"a": "}],\\"\\u00e9", "a": [{}]}',
        "-1.5e+3",
        "[{}]",
        "true",
        "{ }",
        "null",
        '"x"',
        "false",
    ]
    text = f"\r\n[ {' , '.join(elements)} ]"
    for length in range(3, len(text) + 1):
        is_truncated, objects = scan_array(text[:length])
        expected = [
            (n, element)
            for n, element in enumerate(elements)
            if n in (0, 4) and element in text[:length]
        ]
        assert (
            is_truncated == (length < len(text))
            and [(n, text[start:end]) for n, start, end in objects] == expected
        )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " ",
        "{",
        "[] [",
        "[{} {",
        "[1,]",
        "[01",
        "[1.e",
        '["\n',
        '["\\x',
        "[{1",
        "[tx",
        "[}",
    ],
)
def test_scan_array_does_not_report_other_corruption_as_truncation(text):
    assert not scan_array(text).is_cut


def test_repaired_files_can_be_transformed(spark, tmp_path):
    files = {
        "cut": '[1, {"a": 1}, {"b',
        "bare": "[",
        "damaged": "[{} {",
        "whole": "[{}]",
        "lost": None,
    }
    recovery = repair_files(make_files_df(spark, files), str(tmp_path))
    expected = [
        ("bare", "repaired", 0),
        ("cut", "repaired", 1),
        ("damaged", "corrupt", 0),
        ("lost", "unreadable", 0),
    ]
    assert tuples(recovery.report) == expected
    records_df = split_records(read_folder(spark, recovery.folder)).drop("record")
    assert tuples(records_df) == [("cut", 0, "1"), ("cut", 1, '{"a":1}')]


def test_truncated_archive_files_are_recovered(spark, data_dir):
    expected = [
        (file["file_name"], position, file["content"][start:end])
        for file in pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist()
        if (scan := scan_array(file["content"] or "")).is_cut
        for position, start, end in scan.objects
    ]
    assert tuples(recover_cut_files_query(spark, data_dir)) == tuples(expected)
    assert all(isinstance(json.loads(payload), dict) for *_, payload in expected)


def test_incremental_update_requires_initial_build(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Build the table"):
        DailySummary(spark, str(tmp_path)).update(make_staged_df(spark, a=[{}]))


def test_large_fill_value_does_not_cause_precision_loss_in_neighbour_average(spark):
    temps = {1: 9.97e36, 2: 10.0, 3: 12.0}
    facts_df = support.make_facts_df(
        spark,
        [
            {"city_id": n, "temp_celsius": t, "dt_datetime": NOON}
            for n, t in temps.items()
        ],
    )
    cities_df = support.make_df(
        spark,
        CITY_DIMENSION,
        [{"city_id": n, "latitude": 0.0, "longitude": n / 99} for n in temps],
    )
    assert values(
        neighbour_temperature_check(facts_df, cities_df).filter("city_id = 1"),
        "neighbour_temp",
    ) == [11.0]
