"""Read and write processed readings as CSV and Parquet files.

The CSV dialect is RFC 4180: a header row, comma delimiters, doubled quotes inside quoted fields and
no other escapes. An empty field is null.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.numbers import nan_as_null
from skyledger.functions.parsing import as_type
from skyledger.operators.enrich import enrich_readings
from skyledger.session import run_concurrently
from skyledger.sources.folders import restore_archive, split_files
from skyledger.sources.pieces import SplitPoint, RecordFormat
from skyledger.sources.scratch import materialize, scratch_path
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import VERSION_COLUMN, VersionedTable, publish

FORMATS = ("csv", "parquet")

_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Quoted line breaks make a CSV file unsplittable, so each file is limited to about 100 MB.
_CSV_FILE_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "maxRecordsPerFile": "250000",
    "mode": "FAILFAST",
}
# A record starts on a non-blank line and ends at the first unquoted line break. An opening quote
# is only recognized at the start of a field.
_RECORD_START = r"(?<![^\n])(?![ \t]*+\r?(?:\n|\z))"
_QUOTED_FIELD = r'(?<![^,\n])(?:"[^"]*+")++'
_RECORD = rf'{_RECORD_START}(?:{_QUOTED_FIELD}|[^"\r\n]++|"|\r(?!\n))++'
# Variants for a partially read file, where an open quote may be closed beyond the end of the buffer.
_OPEN_FIELD = r'(?<![^,\n])(?:"[^"]*+"?)++'
_PARTIAL_RECORD = re.compile(
    _RECORD.replace(_QUOTED_FIELD, _OPEN_FIELD).replace(r"\z", r"\Z").encode()
)
# Loader input files contain the reading columns, optionally followed by the derived columns.
_HEADER = rf"\A({','.join(schemas.READING.names)}|{','.join(schemas.ENRICHED_READING.names)})(\r?\n|\z)"


def _export_table(spark: SparkSession, folder: str, file_format: str) -> VersionedTable:
    if file_format not in FORMATS:
        raise ValueError(
            f"Readings are kept as {' or '.join(FORMATS)}, not as {file_format!r}."
        )
    options = {**_CSV_DIALECT, **_CSV_FILE_OPTIONS} if file_format == "csv" else {}
    path = f"{folder}/{file_format}"
    return VersionedTable(
        spark, path, schemas.PROCESSED_READING, format=file_format, options=options
    )


def batch_counts_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the counts table: one row per ``source_file`` and export version, even for batches with no readings left."""
    return VersionedTable(spark, f"{folder}/counts")


def next_export_version(spark: SparkSession, folder: str) -> int:
    """Return the next version that is unused in both export formats and in ``batch_counts_table``."""
    tables = (
        batch_counts_table(spark, folder),
        *(_export_table(spark, folder, name) for name in FORMATS),
    )
    return max(table.next_version() for table in tables)


def has_export(spark: SparkSession, folder: str, file_format: str) -> bool:
    """Return whether readings have been exported to the directory in this format."""
    return bool(_export_table(spark, folder, file_format).versions())


def export_readings(
    readings: DataFrame, folder: str, file_format: str, version: int | None = None
) -> DataFrame:
    """Write enriched readings, preserving precision and whitespace, and return them as read back from storage."""
    return _export_table(readings.sparkSession, folder, file_format).store(
        nan_as_null(readings), version
    )


def read_export(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest exported version of each batch, even if that version has no rows."""
    table = _export_table(spark, folder, file_format)
    counts = batch_counts_table(spark, folder)
    versions = table.versions()
    join_keys = ["source_file", VERSION_COLUMN]
    df = table.read(versions)
    if len(versions) > 1:
        batch_versions = df.select(join_keys)
        if versions_with_counts := set(counts.versions()).intersection(versions):
            batch_versions = (
                counts.read(versions_with_counts)
                .select(join_keys)
                .union(
                    batch_versions.filter(
                        ~F.col(VERSION_COLUMN).isin(versions_with_counts)
                    )
                )
            )
        df = df.join(
            batch_versions.groupBy("source_file").agg(
                F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
            ),
            join_keys,
            "left_semi",
        )
    return df.select(*schemas.PROCESSED_READING.names)


def _header_error() -> Column:
    content = F.col("content")
    return (
        F.when(content.isNull(), "the file is not readable text")
        .when(content == "", "the file is empty")
        .when(~content.rlike(_HEADER), "the header is not as expected")
    )


def _find_csv_split_point(start: bytes) -> SplitPoint | None:
    """Find the split point before a CSV buffer's last record, which may be incomplete. Both parts get the header."""
    offsets = [record.start() for record in _PARTIAL_RECORD.finditer(start)][1:]
    return (
        SplitPoint(len(offsets) - 1, offsets[-1], b"", start[: offsets[0]], offsets[-1])
        if len(offsets) > 1
        else None
    )


CSV_RECORD_FORMAT = RecordFormat(
    _find_csv_split_point, lambda: _header_error().isNull()
)


def check_csv_files(files: DataFrame) -> DataFrame:
    """Return ``source_file`` and ``error`` for each file. ``error`` is null if the file is readable."""
    return files.select(
        F.col("file_name").alias("source_file"), _header_error().alias("error")
    )


def _inspect_csv_files(files: DataFrame) -> DataFrame:
    """Return one row per reading, plus a header row per file with a null position and the file's ``error``."""

    def parse_records(df: DataFrame) -> DataFrame:
        record_texts = F.when(
            F.isnull("error"), F.regexp_extract_all("content", F.lit(_RECORD), 0)
        )
        validated = df.withColumns(
            {"source_file": F.col("file_name"), "error": _header_error()}
        )
        lines = validated.select(
            "source_file",
            "first_pos",
            "error",
            F.posexplode_outer(record_texts).alias("line", "text"),
        )
        data_row_exprs = (
            "if(line > 0, first_pos + line - 1, NULL) AS source_pos",
            "if(line > 0, text, NULL) AS text",
        )
        return lines.filter("first_pos = 0 OR line > 0").selectExpr(
            "source_file", "error", *data_row_exprs
        )

    fields = F.from_csv(
        "text",
        ", ".join(f"{name} string" for name in schemas.READING.names),
        _CSV_DIALECT,
    )
    cast_exprs = [
        f"{as_type(f'fields.{field.name}', field.dataType)} AS {field.name}"
        for field in schemas.READING
    ]
    records = split_files(files, CSV_RECORD_FORMAT, parse_records).withColumn(
        "fields", fields
    )
    return records.selectExpr(*schemas.SOURCE_METADATA.names, *cast_exprs, "error")


def _extract_readings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("source_pos")).drop("error")


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse CSV files of 36 or 48 columns into readings, each with its source file and position.

    Loading depends on record positions, which Spark's CSV source doesn't expose, so files are
    split into records first. A field that can't be cast to its type becomes null and the row is kept.
    """
    return _extract_readings(_inspect_csv_files(files))


def stage_csv_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the results of ``parse_csv_files`` and ``check_csv_files`` in a single pass over the files."""
    parsed = materialize(_inspect_csv_files(files))
    return _extract_readings(parsed), parsed.filter(F.isnull("source_pos")).select(
        "source_file", "error"
    )


def export_processed_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the staged readings, export them as CSV and Parquet, and read the CSV back."""
    enriched = enrich_readings(read_table(spark, data_dir, "staged_readings"))
    folder = scratch_path(spark, "processed")
    csv_readings, _ = run_concurrently(
        spark, *(partial(export_readings, enriched, folder, name) for name in FORMATS)
    )
    return csv_readings


def scan_processed_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files, report the unreadable ones and parse the rest."""
    files = restore_archive(spark, data_dir, "processed_files")
    unreadable_files = check_csv_files(files).filter(F.isnotnull("error"))
    publish(unreadable_files, scratch_path(spark, "unreadable_files"))
    return parse_csv_files(files)
