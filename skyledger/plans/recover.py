"""Recovery: recover the complete readings from raw files that were truncated during a write.

Recovery matters because historical weather data cannot be fetched again. Only files that Spark's
parser rejects are scanned, token by token, to distinguish truncation from other corruption.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.functions.json_tokens import NUMBER, STRING
from skyledger.schemas import BIGINT, FILE, SOURCE_METADATA, columns, combine
from skyledger.schemas import STRING as TEXT
from skyledger.sources.folders import read_folder, restore_archive, write_folder
from skyledger.sources.raw_batches import UNUSABLE_STATES, parse_batches
from skyledger.sources.scratch import materialize, scratch_path, scratch_scope
from skyledger.sources.versioned import VERSION_COLUMN, VersionedTable

_REPAIRED_FILE_SCHEMA = combine(FILE, columns(outcome=TEXT, rescued=BIGINT))
_RECOVERED_RECORD_SCHEMA = combine(SOURCE_METADATA, columns(payload=TEXT))

_JSON_WHITESPACE = " \t\r\n"
_TOKEN = re.compile(
    rf"[{_JSON_WHITESPACE}]*+(?:(?P<s>{STRING})|(?P<v>(?>{NUMBER})(?![.eE])|true|false|null)|[\[\]{{}}:,])"
)
_TRUNCATED_STRING = re.compile(rf"{STRING[:-1]}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?")
_TRUNCATED_SCALAR = re.compile(
    r"-|-?(?:0|[1-9][0-9]*)(?:\.|(?:\.[0-9]+)?[eE][+-]?)|t(?:ru?)?|f(?:a(?:ls?)?)?|n(?:ul?)?"
)
# Expected token types are encoded as characters: s for a string, k for a key, v for any other scalar.
_VALUE_START_TOKENS = "sv[{"
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


class ArrayScanResult(NamedTuple):
    """Whether a JSON array is truncated but otherwise valid, and ``(position, start, end)`` of its complete objects."""

    is_cut: bool
    objects: list[tuple[int, int, int]]


class RecoveryResult(NamedTuple):
    """The ``folder`` of repaired raw files, and a ``report`` of each unusable file's outcome and recovered count."""

    folder: str
    report: DataFrame


def scan_array(text: str) -> ArrayScanResult:
    """Scan the well-formed prefix of a JSON array, with no limit on nesting depth or length."""
    bracket_stack: list[str] = []
    objects = []
    expected = "["
    end = 0
    position = 0
    start = 0
    while token := _TOKEN.match(text, end):
        end = token.end()
        token_type = token.lastgroup or token[0][-1]
        token_type = "k" if token_type == "s" and "k" in expected else token_type
        if token_type not in expected:
            return ArrayScanResult(False, objects)
        if token_type in _CLOSING_BRACKETS:
            start = end - 1 if len(bracket_stack) == 1 else start
            bracket_stack.append(token_type)
            expected = "k}" if token_type == "{" else f"{_VALUE_START_TOKENS}]"
        elif token_type in "k:":
            expected = ":" if token_type == "k" else _VALUE_START_TOKENS
        elif token_type == ",":
            position += len(bracket_stack) == 1
            expected = "k" if bracket_stack[-1] == "{" else _VALUE_START_TOKENS
        else:
            if (
                token_type in "]}"
                and bracket_stack.pop() == "{"
                and len(bracket_stack) == 1
            ):
                objects.append((position, start, end))
            expected = (
                f",{_CLOSING_BRACKETS[bracket_stack[-1]]}" if bracket_stack else ""
            )
    remainder = text[end:].lstrip(_JSON_WHITESPACE)
    ends_in_string = {"s", "k"} & set(expected) and _TRUNCATED_STRING.fullmatch(
        remainder
    )
    ends_in_scalar = "v" in expected and _TRUNCATED_SCALAR.fullmatch(remainder)
    return ArrayScanResult(
        bool(bracket_stack and (not remainder or ends_in_string or ends_in_scalar)),
        objects,
    )


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repair_file(file: dict) -> dict:
        is_truncated, objects = scan_array(file["content"] or "")
        if not is_truncated:
            return file | {"content": None, "rescued": 0}
        content = f"{file['content'][: objects[-1][2]]}]" if objects else "[]"
        return file | {
            "content": content,
            "outcome": "repaired",
            "rescued": len(objects),
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(repair_file, batch.to_pylist())),
            to_arrow_schema(_REPAIRED_FILE_SCHEMA),
        )


def repair_files(files: DataFrame, output_dir: str) -> RecoveryResult:
    """Repair truncated files for the transformation stage by closing each array after its last complete object.

    Repaired files keep their names. An incomplete element is dropped rather than patched, and the
    others keep their positions. The input is not modified. Each run writes a new directory, which
    is committed by the matching version of ``report``.
    """
    report_table = VersionedTable(files.sparkSession, f"{output_dir}/report")
    batches_table = VersionedTable(files.sparkSession, f"{output_dir}/batches")
    version = max(report_table.next_version(), batches_table.next_version())
    unusable_files = parse_batches(files).where(F.col("state").isin(*UNUSABLE_STATES))
    with scratch_scope(files.sparkSession):
        outcomes = materialize(
            unusable_files.selectExpr(*FILE.names, "state AS outcome").mapInArrow(
                _repair_batches, _REPAIRED_FILE_SCHEMA
            )
        )
        write_folder(
            outcomes.where("outcome = 'repaired'"), batches_table.folder(version)
        )
        report_table.write(outcomes.select("file_name", "outcome", "rescued"), version)
    return RecoveryResult(
        batches_table.folder(version), report_table.read([version]).drop(VERSION_COLUMN)
    )


def extract_raw_objects(files: DataFrame) -> DataFrame:
    """Return the top-level JSON objects in raw files, each with its array position and verbatim text."""

    def extract_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {
                    "source_file": file["file_name"],
                    "source_pos": position,
                    "payload": file["content"][start:end],
                }
                for file in batch.to_pylist()
                for position, start, end in scan_array(file["content"] or "").objects
            ]
            yield pa.RecordBatch.from_pylist(
                rows, to_arrow_schema(_RECOVERED_RECORD_SCHEMA)
            )

    return files.select("file_name", "content").mapInArrow(
        extract_objects, _RECOVERED_RECORD_SCHEMA
    )


def recover_cut_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the truncated raw files in the archive and return the recovered readings."""
    recovery = repair_files(
        restore_archive(spark, data_dir, "raw_files"), scratch_path(spark, "recovered")
    )
    return extract_raw_objects(read_folder(spark, recovery.folder))
