"""Tests for folder I/O, raw batches, CSV, versioned tables and scratch storage. Malformed files are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger import schemas
from skyledger.operators.enrich import enrich_readings
from skyledger.plans.monitor import quarantine_logs
from skyledger.sources import filesystem
from skyledger.sources.folders import select_file, read_folder, write_folder
from skyledger.sources.processed import (
    check_csv_files,
    export_readings,
    parse_csv_files,
    read_export,
    stage_csv_files,
)
from skyledger.sources.raw_batches import (
    audit_batches,
    scan_raw_files_query,
    unusable_batches,
)
from skyledger.sources.scratch import materialize, scratch_path, get_scratch_root
from skyledger.sources.versioned import VersionedTable
from tests.awkward import to_csv_text
from tests.support import (
    assert_same_rows,
    make_files_df,
    make_df,
    make_staged_df,
    parse_strict_json,
    tuples,
    values,
)

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)
special_char_texts = st.lists(
    st.text(" \",\\\r\n\t#a'é東\u2028", min_size=1, max_size=6),
    min_size=60,
    unique=True,
)


def test_folder_write_read_round_trip(spark, tmp_path):
    names = [
        "plain.json",
        "_hidden",
        ".dot",
        "../escape",
        "a b+c%20:d",
        "東.json",
        "~~%41",
        "x._COPYING_",
        "[1]*",
    ]
    files_df = make_files_df(
        spark,
        {
            "empty": "",
            "_empty": "",
            "unreadable": None,
            **dict.fromkeys(names, "é\r\n"),
        },
    )
    assert write_folder(files_df, f"{tmp_path}/in") == 12
    assert tuples(
        read_folder(spark, f"{tmp_path}/in").drop("size", "path", "raw_bytes")
    ) == tuples(files_df)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_read_folder_skips_non_matching_files_and_subfolders(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name, content in {
        "a +%41.json": "1",
        "b.json": "",
        "c.txt": "1",
        "d.txt": "",
        "old/e.json": "1",
    }.items():
        (tmp_path / name).write_text(content)
    assert sorted(values(read_folder(spark, str(tmp_path), "*.json"), "file_name")) == [
        "a +%41.json",
        "b.json",
    ]


def test_hadoop_listing_matches_local_listing(spark, tmp_path, monkeypatch):
    write_folder(make_files_df(spark, {"a": "[]", "b": ""}), str(tmp_path))
    (tmp_path / "subfolder").mkdir()
    local_listing = sorted(filesystem.list_files(spark, str(tmp_path)))
    monkeypatch.setattr(filesystem, "_MOUNTED", "none:")
    assert sorted(filesystem.list_files(spark, str(tmp_path))) == local_listing
    assert [(file.name, file.size) for file in local_listing] == [("a", 2), ("b", 0)]


def test_select_file_reads_only_the_requested_file(spark, tmp_path):
    write_folder(make_files_df(spark, {"wanted": "[]", "other": "[]"}), str(tmp_path))
    files_df = read_folder(spark, str(tmp_path))
    (tmp_path / "other").unlink()
    assert values(select_file(files_df, "wanted"), "content") == ["[]"]


def test_select_file_defaults_to_latest_even_if_empty(spark, tmp_path):
    write_folder(make_files_df(spark, {"z": "[]", "m": "[]", "a": ""}), str(tmp_path))
    files_df = read_folder(spark, str(tmp_path))
    assert values(select_file(files_df), "file_name") == ["a"]
    assert values(select_file(files_df, "m"), "file_name") == ["m"]
    with pytest.raises(FileNotFoundError):
        select_file(files_df, "missing")


def test_scan_raw_files_returns_one_row_per_array_element(spark, data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    expected = {}
    for file in pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist():
        elements = parse_strict_json(file["content"])
        for position, element in enumerate(
            elements if isinstance(elements, list) else []
        ):
            name = element.get("name") if isinstance(element, dict) else None
            expected[file["file_name"], position] = (
                json_types.get(type(element), "number"),
                name,
                element,
            )
    rows = tuples(scan_raw_files_query(spark, data_dir))
    assert {row[:2]: (*row[2:4], json.loads(row[4])) for row in rows} == expected
    assert len(rows) == len(expected)


def test_unusable_batches_preserve_raw_content(spark):
    files_df = make_files_df(
        spark, {"a": None, "b": "[{} ", "c": " {}", "d": "[]", "e": "[1]"}
    )
    expected = [
        ("a", "unreadable", None),
        ("b", "corrupt", "[{} "),
        ("c", "not_array", " {}"),
    ]
    assert tuples(unusable_batches(audit_batches(files_df))) == expected


@few_examples
@given(texts=special_char_texts, line_end=st.sampled_from(["\n", "\r\n"]))
def test_csv_written_by_python_is_read_unchanged(spark, texts, line_end):
    files_df = make_files_df(
        spark, {"a.csv": to_csv_text([{"city_name": text} for text in texts], line_end)}
    )
    assert dict(
        tuples(parse_csv_files(files_df).select("source_pos", "city_name"))
    ) == dict(enumerate(texts))


@few_examples
@given(texts=special_char_texts)
def test_export_round_trip_is_lossless(spark, texts):
    doubles = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -math.inf, None]
    rows = [
        {"city_name": text, "pressure_hpa": doubles[n % 5]}
        for n, text in enumerate(texts)
    ]
    readings_df = enrich_readings(
        make_staged_df(spark, **{texts[0]: rows, "#not a comment": rows[:1]})
    )
    export_dir = scratch_path(spark, "export")
    for file_format in ("csv", "parquet"):
        export_readings(readings_df, export_dir, file_format)
        assert tuples(read_export(spark, export_dir, file_format)) == tuples(
            readings_df
        )


def test_export_overwrites_only_matching_batches(spark, tmp_path):
    export_readings(
        enrich_readings(make_staged_df(spark, a=[{}], b=[{}, {}])),
        str(tmp_path),
        "parquet",
    )
    export_readings(
        enrich_readings(make_staged_df(spark, b=[{}])), str(tmp_path), "parquet"
    )
    assert sorted(values(read_export(spark, str(tmp_path)), "source_file")) == [
        "a",
        "b",
    ]


def test_export_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        export_readings(make_staged_df(spark), str(tmp_path), "xlsx")


def test_reads_mixed_36_and_48_column_csv_schemas(spark):
    narrow_csv = to_csv_text([{"city_id": 1, "city_name": 'Cape "Q",\nEast '}])
    wide_csv = f"{','.join(schemas.ENRICHED_READING.names)}\n2,Birch{',' * 35}Warm{',' * 11}March\n"
    files_df = make_files_df(
        spark,
        {
            "narrow": narrow_csv,
            "wide": wide_csv,
            "other": wide_csv.replace(",month", ""),
        },
    )
    parsed_df = parse_csv_files(files_df).select(
        "source_file", "source_pos", "city_id", "city_name"
    )
    assert_same_rows(
        parsed_df, [("narrow", 0, 1, 'Cape "Q",\nEast '), ("wide", 0, 2, "Birch")]
    )
    assert tuples(check_csv_files(files_df).dropna()) == [
        ("other", "the header is not as expected")
    ]
    readings_df, batches_df = stage_csv_files(files_df)
    assert_same_rows(readings_df, parse_csv_files(files_df))
    assert_same_rows(batches_df, check_csv_files(files_df))


def test_long_file_names_round_trip(spark, tmp_path):
    files_df = make_files_df(
        spark, {f"weather_raw_{'東' * 26}.json": "[]", "x" * 400: "", "short": "1"}
    )
    write_folder(files_df, str(tmp_path))
    assert tuples(read_folder(spark, str(tmp_path)).select(files_df.columns)) == tuples(
        files_df
    )


def test_unreadable_files_are_quarantined_without_blocking_others(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skyledger.sources.folders.MAX_FILE_BYTES", 20)
    (tmp_path / "logs").mkdir()
    logs = {
        "good": b"{}",
        "_hidden": b"{",
        "huge": b"1" * 21,
        "latin": b'"\xe9"',
        "_SUCCESS": b"",
    }
    for name, content in logs.items():
        (tmp_path / "logs" / name).write_bytes(content)
    result = quarantine_logs(read_folder(spark, f"{tmp_path}/logs"), f"{tmp_path}/out")
    assert dict(tuples(result.quarantine.select("file_name", "raw_bytes"))) == {
        "_hidden": None,
        "huge": None,
        "latin": b'"\xe9"',
    }


@pytest.mark.parametrize("partition_by", [None, "date"])
def test_uncommitted_version_is_never_read_or_reused(spark, tmp_path, partition_by):
    schema = schemas.columns(date=schemas.DATE, value=schemas.STRING)
    table = VersionedTable(spark, str(tmp_path), schema, partition_by)
    assert table.latest().count() == 0
    for value, days in {"old": [1, 2], "new": [2, 3], "unfinished": [1]}.items():
        table.write(
            make_df(
                spark,
                schema,
                [{"date": date(2024, 1, day), "value": value} for day in days],
            )
        )
    (tmp_path / "version=3" / "_SUCCESS").unlink()

    assert set(values(table.latest(), "value")) == {"new"}
    assert [value for _, value in tuples(table.latest_per("date"))] == [
        "old",
        "new",
        "new",
    ]
    assert (table.versions(), table.next_version()) == ([1, 2], 4)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
