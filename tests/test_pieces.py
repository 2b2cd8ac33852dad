"""Test that chunked reads match whole-file reads. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import json
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.sources import folders
from skyledger.sources.folders import read_folder
from skyledger.sources.pieces import find_chunk_ranges
from skyledger.sources.processed import CSV_RECORD_FORMAT, stage_csv_files
from skyledger.sources.raw_batches import (
    JSON_ARRAY_FORMAT,
    inspect_batches,
    split_records,
)
from tests.awkward import to_csv_text
from tests.support import reading, tuples, values

many_examples = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
special_char_text = st.text('[]{},"\\\r\n é', max_size=6)
json_values = st.recursive(
    st.none() | st.integers() | special_char_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(special_char_text, children, max_size=3),
    max_leaves=5,
)


def split_into_chunks(
    text: str, record_format, chunk_bytes: int
) -> list[tuple[int, str]]:
    content = text.encode()
    ranges = find_chunk_ranges(
        pa.BufferReader(content), record_format.last_cut, chunk_bytes
    )
    return [
        (
            chunk.first_pos,
            (chunk.opener + content[chunk.start : chunk.end] + chunk.closer).decode(),
        )
        for chunk in ranges
    ]


def lower_size_limits(monkeypatch) -> None:
    monkeypatch.setattr(folders, "LARGE_FILE_BYTES", 300)
    monkeypatch.setattr(folders, "HUGE_FILE_BYTES", 900)


def write_text_files(folder, contents: dict[str, str]) -> str:
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode(errors="surrogateescape"))
    return str(folder)


@pytest.fixture
def batch() -> str:
    return json.dumps(
        [reading(id=n, name=f'Town "{n}", }}]\\') for n in range(1, 13)], indent=2
    )


@many_examples
@given(
    elements=st.lists(json_values, max_size=8),
    indent=st.sampled_from([None, 1]),
    size=st.integers(1, 40),
)
def test_json_chunks_preserve_array_elements(elements, indent, size):
    chunks = split_into_chunks(
        json.dumps(elements, indent=indent, ensure_ascii=False), JSON_ARRAY_FORMAT, size
    )
    assert [
        item
        for first_pos, text in chunks
        for item in enumerate(json.loads(text), first_pos)
    ] == list(enumerate(elements))


@many_examples
@given(
    rows=st.lists(st.lists(special_char_text, min_size=2, max_size=2), max_size=12),
    size=st.integers(1, 40),
)
def test_csv_chunks_preserve_header_and_rows(rows, size):
    buffer, parsed_rows = io.StringIO(), []
    csv.writer(buffer).writerows([["a", "b"], *rows])
    for first_pos, text in split_into_chunks(
        buffer.getvalue(), CSV_RECORD_FORMAT, size
    ):
        header, *chunk_rows = csv.reader(io.StringIO(text, newline=""))
        assert header == ["a", "b"]
        parsed_rows += enumerate(chunk_rows, first_pos)
    assert parsed_rows == list(enumerate(rows))


def test_chunk_size_is_bounded_for_large_files():
    json_text = json.dumps([{"a": [1, 2]}] * 50_000)
    csv_text = "a,b\n" + '1,"x\ny"\n' * 50_000
    for text, record_format in (
        (json_text, JSON_ARRAY_FORMAT),
        (csv_text, CSV_RECORD_FORMAT),
    ):
        assert (
            max(len(chunk) for _, chunk in split_into_chunks(text, record_format, 1000))
            < 1100
        )


def test_chunked_json_read_matches_whole_file_read(spark, tmp_path, monkeypatch, batch):
    contents = {
        "good": batch,
        "middling": json.dumps([reading()]),
        "small": "[1]",
        "cut": batch[:-9],
        "stray comma": f"{batch[:-1]},]",
        "two arrays": batch + batch,
        "object": f'{{"a": {batch}, "b": 1}}',
        "latin": batch.replace('"12', '"\udce9'),
        "no records": f"[{' ' * 2000}]",
        "_hidden": batch,
    }
    files_df = read_folder(spark, write_text_files(tmp_path / "raw files", contents))
    expected = tuples(inspect_batches(files_df))
    lower_size_limits(monkeypatch)
    assert tuples(inspect_batches(files_df)) == expected


def test_chunked_csv_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    text = to_csv_text(
        [{"city_id": n, "city_name": f'Cape "{n}",\nEast'} for n in range(40)], "\r\n"
    )
    contents = {
        "good": text,
        "blank lines": text.replace("\r\n", "\r\n \n"),
        "open quote": text + '41,"Open\n42,Next\n' + "43,Last\n" * 90,
        "other header": f"x{text}",
        "latin": f"{text}41,\udce9",
    }
    files_df = read_folder(spark, write_text_files(tmp_path / "csv", contents))
    expected = list(map(tuples, stage_csv_files(files_df)))
    lower_size_limits(monkeypatch)
    assert list(map(tuples, stage_csv_files(files_df))) == expected


def test_oversized_file_is_read_across_multiple_partitions(
    spark, tmp_path, monkeypatch, batch
):
    lower_size_limits(monkeypatch)
    monkeypatch.setattr(folders, "MAX_FILE_BYTES", len(batch) // 2)
    records_df = split_records(
        read_folder(spark, write_text_files(tmp_path / "raw", {"huge": batch}))
    )
    rows = tuples(
        records_df.selectExpr("source_pos", "payload", "spark_partition_id()")
    )
    assert {position: json.loads(payload) for position, payload, _ in rows} == dict(
        enumerate(json.loads(batch))
    )
    assert len({partition_id for *_, partition_id in rows}) > 1
